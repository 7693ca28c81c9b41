"""Test that MinHash fingerprints give unbiased Jaccard similarity estimates at any text length."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millwright.llm.fingerprints import MinHash, fingerprint_documents
from tests.llm.corpora import edge_case_rows, make_corpus_df, random_text, make_shingles
from tests.support import records


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=512, bits=1), MinHash(128, 16, 2)]
)
def test_estimates_are_accurate_and_unbiased_for_short_and_long_texts(spark, minhash):
    pairs = []
    for size in (10, 60, 1500):
        for seed in range(60):
            words = random_text(seed + size, size, 10**6).split()
            num_shared = size * (seed % 6) // 5
            other_words = [
                *words[:num_shared],
                *random_text(-seed - 10**6, size - num_shared, 10**6).split(),
            ]
            pairs.append((size, " ".join(words), " ".join(other_words)))
    pairs_df = spark.createDataFrame(pairs, "size INT, a STRING, b STRING")
    fingerprints_df = pairs_df.withColumns(
        {side * 2: minhash.fingerprint(F.col(side)) for side in "ab"}
    )
    rows = records(
        fingerprints_df.withColumn(
            "estimate", minhash.likeness(F.col("aa"), F.col("bb"))
        )
    )

    errors_by_size = {}
    for row in rows:
        a, b = (make_shingles(row[side], minhash.shingle_words) for side in "ab")
        assert len(row["aa"]) * 8 == minhash.bins * minhash.bits
        assert a != b or row["estimate"] == 1
        errors_by_size.setdefault(row["size"], []).append(
            row["estimate"] - len(a & b) / len(a | b)
        )
    for errors in errors_by_size.values():
        assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.17


def test_edge_case_fingerprints_match_only_when_shingles_match(spark):
    rows = [*edge_case_rows(), (30, "TWO\twords")]
    fingerprints_df = fingerprint_documents(
        make_corpus_df(spark, rows).withColumn("fingerprint", F.lit(0))
    )
    by_shingle_set = {}
    for row in records(fingerprints_df):
        by_shingle_set.setdefault(frozenset(make_shingles(row["text"], 5)), []).append(
            row["fingerprint"]
        )
    assert sum(map(len, by_shingle_set.values())) == len(rows)
    assert all(len(set(fingerprints)) == 1 for fingerprints in by_shingle_set.values())
    for a, b in combinations(by_shingle_set, 2):
        assert by_shingle_set[a][0] != by_shingle_set[b][0] or len(a & b) > 0.99 * len(
            a | b
        )
    assert records(fingerprint_documents(make_corpus_df(spark, []))) == []


def test_similarity_to_null_fingerprint_is_null(spark):
    similarity = MinHash().likeness(F.lit(bytes(128)), F.lit(None).cast("binary"))
    assert spark.range(1).select(similarity).first()[0] is None


@pytest.mark.parametrize(
    "wrong", [{"bins": 100}, {"bins": 16}, {"bits": 3}, {"shingle_words": 0}]
)
def test_rejects_invalid_minhash_settings(wrong):
    with pytest.raises(ValueError):
        MinHash(**wrong)
