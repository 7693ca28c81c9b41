"""Tests for repeated span removal against a brute-force n-gram reference implementation."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from millwright.llm import jobs
from millwright.llm.repeats import remove_repeated_spans
from tests.llm.corpora import (
    Row,
    edge_case_rows,
    make_corpus_df,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, records


def reference_remove_repeats(rows: list[Row], ngram_size: int) -> list[tuple]:
    def enumerate_ngrams(words: list[str]):
        return enumerate(
            " ".join(words[i : i + ngram_size])
            for i in range(len(words) - ngram_size + 1)
        )

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(
            split_words(text) if doc_id is not None else []
        ):
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        removal_mask = [False] * len(words)
        for start, ngram in enumerate_ngrams(words):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removal_mask[start : start + ngram_size] = [True] * ngram_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = " ".join(f"{run[0]}-{run[-1] + 1}" for run in runs)
        deduplicated_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(words), sum(removal_mask), spans, deduplicated_text)
        )
    return results


def assert_removal_matches_reference(spark, rows: list[Row], ngram_size: int) -> None:
    deduplicated_df = remove_repeated_spans(
        make_corpus_df(spark, rows).withColumn("found", F.lit(1)), ngram_size
    )
    spans = F.expr(
        "array_join(transform(repeats, r -> r.first_word || '-' || r.end_word), ' ')"
    )
    assert_same_rows(
        deduplicated_df.withColumn("repeats", spans),
        reference_remove_repeats(rows, ngram_size),
    )


@pytest.mark.parametrize("rows_per_batch", [1, 10_000])
def test_detects_minimum_length_spans_at_any_offset(spark, settings, rows_per_batch):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch))
    rows = []
    for offset in range(27):
        for length in (49, 50, 51):
            passage = random_text(1000 * offset + length, length)
            doc_id = len(rows)
            rows.append((doc_id, f"{random_text(doc_id + 10**6, offset)} {passage}"))
            rows.append(
                (
                    doc_id + 1,
                    f"{random_text(doc_id + 10**7, offset % 4)}\n{passage} end",
                )
            )
    assert_removal_matches_reference(spark, rows, 50)


@pytest.mark.parametrize("size", [1, 2, 7, 8])
def test_small_vocabulary_matches_reference(spark, settings, size):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    assert_removal_matches_reference(
        spark, [(n, random_text(n, n % 50, vocabulary=3)) for n in range(70)], size
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert_removal_matches_reference(spark, edge_case_rows(), 50)
    assert records(remove_repeated_spans(make_corpus_df(spark, []))) == []


def test_sample_corpus_matches_reference(spark, medium, sample_rows):
    expected = [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(deduplicated_text.encode()).hexdigest(),
        )
        for doc_id, n_words, n_removed, _, deduplicated_text in reference_remove_repeats(
            sample_rows, 50
        )
    ]
    assert_same_rows(jobs.repeated_passages(spark, medium).drop("repeats"), expected)
