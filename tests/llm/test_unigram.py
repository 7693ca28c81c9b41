"""Tests for the trie and Viterbi search against brute force and the SentencePiece library."""

from __future__ import annotations

from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from millwright.llm import jobs
from millwright.llm.double_array import DoubleArrayTrie
from millwright.llm.tokenizer import resolve_vocabulary_path
from millwright.llm.unigram import (
    SPACE_MARKER,
    UnigramModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, edge_case_rows, make_corpus_df
from tests.support import records

SHORT_BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=6).map(bytes)


@hypothesis.given(
    st.sets(SHORT_BYTE_STRINGS.filter(len), max_size=30),
    SHORT_BYTE_STRINGS,
    SHORT_BYTE_STRINGS,
)
@hypothesis.settings(deadline=None, database=None)
def test_trie_finds_all_keys_within_segment_boundaries(
    keys, first_segment, second_segment
):
    ids_by_key = {key: index for index, key in enumerate(keys)}
    data = first_segment + second_segment
    limits = np.array(
        [len(first_segment)] * len(first_segment) + [len(data)] * len(second_segment),
        int,
    )
    matches = DoubleArrayTrie.of(ids_by_key).find_all(
        np.frombuffer(data, np.uint8), limits
    )
    assert sorted(zip(*matches)) == [
        (start, end, ids_by_key[data[start:end]])
        for start, limit in enumerate(limits)
        for end in range(start + 1, limit + 1)
        if data[start:end] in ids_by_key
    ]


@hypothesis.given(
    st.lists(
        st.text(max_size=30) | st.text(f" a\n{SPACE_MARKER}", max_size=40), max_size=4
    )
)
@hypothesis.settings(max_examples=200, deadline=None, database=None)
def test_arbitrary_text_round_trips(unigram, texts):
    decoded = unigram.decode(unigram.encode(pa.array(texts, pa.string())))
    assert [text.decode() for text in decoded] == texts


def test_viterbi_paths_score_at_least_as_high_as_sentencepiece(
    unigram, sample_rows, tmp_path
):
    model_bytes = Path(resolve_vocabulary_path(jobs.SENTENCEPIECE_FILE)).read_bytes()
    model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, unigram.scores):
        piece.score = score
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())

    texts = [text for _, text in sample_rows[:200]] + EDGE_CASE_TEXTS[1:-1]
    expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    actual = [ids.tolist() for ids in UnigramModel(str(path)).encode(pa.array(texts))]
    assert actual == [ids.tolist() for ids in unigram.encode(pa.array(texts))]
    # SentencePiece sums scores in single precision, so it may break near-ties differently.
    for actual_ids, expected_ids in zip(actual, expected):
        assert (
            -1e-6
            < unigram.scores[actual_ids].sum() - unigram.scores[expected_ids].sum()
            < 0.05
        )
        assert unigram.is_byte[actual_ids].sum() == unigram.is_byte[expected_ids].sum()
    assert sum(map(list.__eq__, actual, expected)) > 0.6 * len(texts)


def test_unknown_character_uses_byte_fallback(unigram):
    processor = sentencepiece.SentencePieceProcessor(
        resolve_vocabulary_path(jobs.SENTENCEPIECE_FILE)
    )
    pieces = processor.id_to_piece(
        unigram.encode(pa.array(["the world\n𝒳"])).values.tolist()
    )
    assert pieces == [
        "▁the",
        "▁world",
        "<0x0A>",
        "<0xF0>",
        "<0x9D>",
        "<0x92>",
        "<0xB3>",
    ]


def test_edge_case_rows_round_trip_on_spark(spark, unigram):
    docs_df = make_corpus_df(spark, edge_case_rows()).withColumns(
        {"piece_ids": F.lit(1), "computed": F.lit(2)}
    )
    encoded_df = encode_pieces(docs_df, unigram).withColumnRenamed("text", "original")
    rows = records(decode_pieces(encoded_df, unigram))
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert row["text"] == (row["original"] or "") and row["round_trip"]
        assert row["n_pieces"] == len(row["piece_ids"]) and row["computed"] == 2
        assert (row["n_pieces"] == 0) == (not row["original"])
    assert (
        records(
            decode_pieces(encode_pieces(make_corpus_df(spark, []), unigram), unigram)
        )
        == []
    )


def test_decoding_skips_null_control_and_out_of_range_ids(spark, unigram):
    rows = [(None,), ([1, 272, None, -5, 99_999, 2],), ([272, 3 + 0xF0],)]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "piece_ids ARRAY<INT>"), unigram
    )
    assert [row.text for row in decoded_df.collect()] == ["", "the", "the�"]


def test_every_sample_document_round_trips(spark, medium, sample_rows):
    rows = records(jobs.sentencepiece_ids(spark, medium))
    assert len(rows) == len(sample_rows) and all(row["round_trip"] for row in rows)
