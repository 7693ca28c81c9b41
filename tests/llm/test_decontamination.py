"""Test benchmark matching against a reference edit-distance DP over every item and document."""

from __future__ import annotations

from fractions import Fraction

import hypothesis
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.llm import decontamination, jobs
from millwright.llm.decontamination import (
    edit_distances,
    find_contamination,
    split_normalized_words,
)
from tests.llm.corpora import edge_case_rows, mutate_text, make_corpus_df, random_text
from tests.support import rows_by_key, records


def reference_dp_row(pattern: list, text: list, anchored: bool = False) -> list[int]:
    column = list(range(len(pattern) + 1))
    last_row = []
    for symbol in text:
        previous, column = column, [column[0] + anchored]
        for i, pattern_symbol in enumerate(pattern):
            substitution_cost = previous[i] + (pattern_symbol != symbol)
            column.append(min(substitution_cost, previous[i + 1] + 1, column[-1] + 1))
        last_row.append(column[-1])
    return last_row


SYMBOLS = st.lists(st.integers(0, 2), min_size=1, max_size=90)


@hypothesis.given(SYMBOLS, SYMBOLS, st.booleans())
@hypothesis.settings(deadline=None, database=None)
def test_bit_parallel_distances_match_reference_dp(pattern, text, anchored):
    assert edit_distances(pattern, text, anchored) == reference_dp_row(
        pattern, text, anchored
    )


@pytest.mark.parametrize("vocabulary, block_bytes", [(3, 10**6), (500, 500)])
def test_finds_exactly_the_passages_within_max_edit_distance(
    spark, vocabulary, block_bytes
):
    items = [
        (size, random_text(size, size, vocabulary))
        for size in (1, 4, 5, 9, 10, 14, 23, 70, 130)
    ]
    texts = [
        f"{random_text(edits, edits % 3 * 9, vocabulary)} {mutate_text(text, edits, size)} w1"
        for size, text in items
        for edits in {0, size // 10, size // 5, size // 5 + 1, size // 3}
    ]
    benchmark_df = make_corpus_df(spark, items, "item_id")
    result_df = find_contamination(
        make_corpus_df(spark, enumerate(texts)), benchmark_df, 0.2, block_bytes
    )
    rows = records(result_df)
    assert len(rows) == len(texts)
    for row in rows:
        words = row["text"].split()
        min_distances = {
            size: min(reference_dp_row(text.split(), words)) for size, text in items
        }
        expected = {
            size: edits for size, edits in min_distances.items() if edits <= size // 5
        }
        assert {
            match["item_id"]: match["distance"] for match in row["matches"]
        } == expected
        assert row["contaminated"] == bool(expected)
        for match in row["matches"]:
            passage = words[match["first_word"] : match["end_word"]]
            item = dict(items)[match["item_id"]].split()
            assert (
                reference_dp_row(item, passage, anchored=True)[-1] == match["distance"]
            )


def test_normalizes_case_punctuation_and_whitespace():
    assert (
        split_normalized_words("ÉTÉ,  Straße!! ﬁn—日本 x_1")
        == "été strasse fin 日 本 x 1".split()
    )


# Combining marks, characters that normalize to multiple words, and unusual separators.
TRICKY_CHARS = "aAI1 ,_<\n\x00éß½ﬁ™İΣя日ก한𝒳𐐀😀—…\u00a0\u0301\u0307\u0316\u0338"
TEXTS = st.lists(st.text(TRICKY_CHARS) | st.text(), min_size=1)


@hypothesis.given(TEXTS, TEXTS)
@hypothesis.settings(deadline=None, database=None)
def test_encodes_texts_as_normalized_word_ids(items, other_texts):
    index = decontamination._BenchmarkIndex(list(enumerate(items)), Fraction(1, 5))
    vocabulary = dict.fromkeys(
        word for item in items for word in split_normalized_words(item)
    )
    word_ids = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
    for texts in (items[:1], [""], [*items, *other_texts, random_text(1, 200)]):
        expected = [
            [word_ids.get(word, 0) for word in split_normalized_words(text)]
            for text in texts
        ]
        assert [row.tolist() for row in index.encode(pa.array(texts))] == expected


def test_single_word_chunks_skip_per_chunk_splitting(monkeypatch):
    index = decontamination._BenchmarkIndex([(7, "été straße мир")], Fraction(1, 5))
    seen_chunks = []
    original_encode = index.encode_chunks
    monkeypatch.setattr(
        index,
        "encode_chunks",
        lambda chunks: seen_chunks.extend(chunks) or original_encode(chunks),
    )
    [matches] = index.matches(
        pa.array([f"{random_text(1, 500)} (ÉTÉ), Straße! Мир. a—b"])
    ).to_pylist()
    assert matches == [dict(item_id=7, distance=0, first_word=500, end_word=503)]
    assert b"".join(seen_chunks).decode().split() == ["a—b"]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (1, random_text(2, 80).upper()),
        (1, random_text(2, 80).upper()),
        (2, None),
        (3, " ?! "),
    ]
    benchmark_df = make_corpus_df(
        spark, [*items, (None, random_text(5, 60))], "item_id"
    )
    docs_df = make_corpus_df(spark, edge_case_rows()).withColumns(
        {"matches": F.lit(1), "found": F.lit(2)}
    )
    rows = records(
        find_contamination(docs_df, benchmark_df.withColumn("doc_id", F.lit(0)))
    )
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        item_texts = {1: random_text(2, 80), None: random_text(5, 60)}
        expected = [
            item_id
            for item_id, text in item_texts.items()
            if text in (row["text"] or "")
        ]
        assert [match["item_id"] for match in row["matches"]] == expected and row[
            "found"
        ] == 2

    empty_benchmark_df = make_corpus_df(spark, [], "item_id")
    assert find_contamination(docs_df, empty_benchmark_df).where(
        "NOT contaminated"
    ).count() == len(rows)
    assert records(find_contamination(make_corpus_df(spark, []), benchmark_df)) == []


def test_detects_contamination_in_sample_dataset(spark, medium, sample_rows):
    items = pq.read_table(f"{medium}/benchmark.parquet")["text"].to_pylist()
    rows_by_id = rows_by_key(jobs.benchmark_contamination(spark, medium), "doc_id")
    expected_ids = {
        doc_id
        for doc_id, text in sample_rows
        if any(i.casefold() in text.casefold() for i in items)
    }
    assert expected_ids and expected_ids == {
        doc_id for doc_id, row in rows_by_id.items() if row["contaminated"]
    }
