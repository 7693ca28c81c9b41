"""Tests for token IDs, the length histogram and token files against the ``tokenizers`` library."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.llm import jobs
from millwright.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from millwright.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from millwright.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    make_corpus_df,
    random_text,
)
from tests.support import assert_same_rows, records

TRICKY_TEXT = st.text(" \n\t\r\x1c\u0085   　'stlr1é日😀.<|", max_size=30)


@hypothesis.given(st.lists(TRICKY_TEXT | st.text(max_size=20), max_size=5))
@hypothesis.settings(max_examples=400, deadline=None, database=None)
def test_chunking_preserves_token_ids(tokenizer, library_ids, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [library_ids(text) for text in texts]


def test_normalizing_tokenizer_skips_chunking():
    path = resolve_vocabulary_path("word_bpe_49k.json")
    texts = [*EDGE_CASE_TEXTS[1:], "Two  Words", " "]
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in Tokenizer(path).encode(pa.array(texts))] == expected


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer):
    text = pa.array(["a <|endoftext|>"])
    plain_text_tokenizer = Tokenizer(
        resolve_vocabulary_path(jobs.BYTE_BPE_FILE), special_as_text=True
    )
    assert (
        50256 in tokenizer.encode(text).values
        and 50256 not in plain_text_tokenizer.encode(text).values
    )


def test_cache_eviction_preserves_token_ids(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "_cache_bytes", 1000)
    for text in (random_text(seed, 50, vocabulary=80) for seed in range(4)):
        assert tokenizer.encode(pa.array([text])).values.tolist() == library_ids(text)


def reference_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            length,
            count,
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length, count in Counter(lengths).items()
    ]


def test_sample_histogram_matches_reference(spark, medium, sample_rows, library_ids):
    lengths = [len(library_ids(text)) for _, text in sample_rows]
    assert_same_rows(jobs.token_lengths(spark, medium), reference_histogram(lengths))


def test_computes_truncated_totals_and_quantiles_from_histogram(
    spark, tokenizer, library_ids
):
    rows = edge_case_rows()
    lengths = sorted(len(library_ids(text)) for _, text in rows)
    docs_df = make_corpus_df(spark, rows).withColumns(
        {"length": F.lit("x"), "n_docs": F.lit(None)}
    )
    histogram_df = length_histogram(docs_df, tokenizer)
    assert_same_rows(histogram_df, reference_histogram(lengths))

    limits = [0, 1, 5, lengths[10], 2048, 10**9]
    quantiles = [0.0, 0.1, 0.5, 0.99, 1.0]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert_same_rows(
        truncated_totals(histogram_df, limits),
        [
            (
                limit,
                sum(n > limit for n in lengths),
                retained_tokens[limit],
                sum(lengths) - retained_tokens[limit],
            )
            for limit in limits
        ],
    )
    assert_same_rows(
        length_quantiles(histogram_df, quantiles),
        [(q, lengths[max(math.ceil(q * len(lengths)) - 1, 0)]) for q in quantiles],
    )


def test_empty_corpus_produces_no_histogram_rows_or_token_files(
    spark, tokenizer, tmp_path
):
    assert length_histogram(make_corpus_df(spark, []), tokenizer).count() == 0
    assert (
        write_token_files(
            make_corpus_df(spark, []), str(tmp_path), tokenizer, 2
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_export_is_ordered_by_doc_id(spark, medium, sample_rows, library_ids):
    expected, offset = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert_same_rows(jobs.token_file_export(spark, medium), expected)


@pytest.mark.parametrize("end_id, length", [(2, 16), (70_000, 1), (2, 100_000)])
def test_token_files_round_trip_with_fixed_length_sequences(
    spark, tokenizer, library_ids, tmp_path, settings, end_id, length
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = edge_case_rows()
    output_dir = str(tmp_path / "odd [name] 100%")
    docs_df = make_corpus_df(spark, rows).withColumn("start", F.lit("x"))
    manifest = records(
        write_token_files(docs_df, output_dir, tokenizer, end_id, length, pad_id=7)
    )
    Path(output_dir, "tokens-000000-of-a-lost-attempt.arrows").write_bytes(b"cut short")

    stored_rows = sorted(
        records(read_token_files(spark, output_dir)), key=lambda row: row["start"]
    )
    actual = [
        (row["doc_id"], tuple(np.frombuffer(row["ids"], "<u4").tolist()))
        for row in stored_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, (*library_ids(text), end_id)) for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda x: (x is None, x)
    )
    token_counts = [row["n_tokens"] for row in stored_rows]
    assert [row["start"] for row in stored_rows] == np.cumsum(
        [0, *token_counts[:-1]]
    ).tolist()

    token_stream = []
    assert len(manifest) > 1
    for entry in sorted(manifest, key=lambda entry: entry["first_sequence"]):
        assert entry["first_token"] == len(token_stream)
        table = pa.ipc.open_stream(f"{output_dir}/{entry['file']}").read_all()
        ids, mask = (
            table[name].combine_chunks() for name in ("input_ids", "attention_mask")
        )
        assert ids.type == pa.list_(pa.uint16() if end_id == 2 else pa.uint32(), length)
        token_stream += ids.flatten().filter(mask.flatten()).to_pylist()
        assert set(ids.flatten()[entry["n_tokens"] :].to_pylist()) <= {7}

        allocated_before = pa.total_allocated_bytes()
        reader = TokenFileReader(f"{output_dir}/{entry['file']}")
        sampled_sequences = {index: reader[index] for index in (0, len(ids) // 2, -1)}
        assert (
            pa.total_allocated_bytes() <= allocated_before
            and len(reader) == entry["n_sequences"]
        )
        assert sampled_sequences == {
            index: (ids[index].values, mask[index].values)
            for index in sampled_sequences
        }
    assert token_stream == [token for _, ids in actual for token in ids]

    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer, end_id)
