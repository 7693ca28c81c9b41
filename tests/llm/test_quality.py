"""Tests for text statistics, boosted trees and the quality classifier's held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millwright.llm import jobs, quality
from millwright.llm.boosted_trees import TreeSettings, fit_trees
from millwright.llm.text_statistics import (
    build_statistics_matrix,
    compute_text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    make_corpus_df,
    random_text,
)
from tests.support import rows_by_key, records

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(pa.array(["", "GO GO GO now!\n\nfine.\nfine."]))
    assert not any(values[0] for values in stats.values())
    expected = {
        "bytes": 26,
        "upper_case_share": 6 / 26,
        "words": 6,
        "mean_word_length": 20 / 6,
        "top_word_share": 3 / 6,
        "doubled_word_share": 3 / 6,
        "repeated_phrase_share": 0,
        "lines": 3,
        "finished_line_share": 1,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], "a a", "a a", random_text(1, 40)]
    unbatched_stats = np.vstack(
        [build_statistics_matrix(pa.array([text])) for text in texts]
    )
    assert np.array_equal(build_statistics_matrix(pa.array(texts)), unbatched_stats)


def test_trees_learn_feature_interaction_and_match_naive_traversal():
    rows = np.random.default_rng(1).random((4000, 5), np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 3] > 0.6)).astype(float)
    model = fit_trees(rows[:3000], labels[:3000], TreeSettings(trees=30))
    scores = model.probabilities(rows[3000:])
    assert np.mean((scores > 0.5) == labels[3000:]) > 0.97

    for row, score in zip(rows[3000:3020], scores):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    scores_by_id = rows_by_key(jobs.quality_scores(spark, medium), "doc_id")
    labels = pq.read_table(f"{medium}/labels.parquet").to_pylist()
    for doc_id, row in scores_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    held_out_labels = [
        label for label in labels if scores_by_id[label["doc_id"]]["held_out"]
    ]
    is_correct = [
        scores_by_id[label["doc_id"]]["predicted"] == label["quality"]
        for label in held_out_labels
    ]
    assert np.mean(is_correct) >= 0.95

    for label in held_out_labels:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    assert (
        rows_by_key(jobs.quality_scores(spark, str(tmp_path)), "doc_id") == scores_by_id
    )


def test_training_respects_max_examples(spark, monkeypatch):
    training_sizes = []
    monkeypatch.setattr(
        quality, "fit_trees", lambda rows, labels, _: training_sizes.append(len(rows))
    )
    docs_df = make_corpus_df(
        spark, [(i // 3, random_text(i, 9 + i)) for i in range(90)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(1000)], LABEL_SCHEMA
    )
    quality.train_quality_model(docs_df, labels_df, max_examples=20)
    assert training_sizes == [20]


def test_scores_every_row_with_edge_case_texts_and_labels(spark):
    docs_df = make_corpus_df(spark, edge_case_rows()).withColumns(
        {"score": F.lit("x"), "label": F.lit("y")}
    )
    labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (20, 1),
        (22, 1),
        (22, 0),
        (23, 7),
        (999, 0),
    ]
    model = quality.train_quality_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    rows = records(quality.score_quality(docs_df, model))
    assert len(rows) == len(edge_case_rows())
    assert all(0 < row["score"] < 1 and row["label"] == "y" for row in rows)
    assert len({row["score"] for row in rows if not row["text"]}) == 1


def test_score_falls_back_to_prior_without_labels(spark):
    model = quality.train_quality_model(
        make_corpus_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert records(quality.score_quality(make_corpus_df(spark, []), model)) == []
    [row] = records(quality.score_quality(make_corpus_df(spark, [(1, "any")]), model))
    assert (row["score"], row["predicted"]) == (pytest.approx(0.9), 1)
