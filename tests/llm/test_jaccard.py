"""Test the Jaccard similarity join and its stages against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millwright.llm import jaccard, jobs
from millwright.llm.components import connected_components
from millwright.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_components,
)
from millwright.llm.ragged import RaggedArray
from millwright.llm.shingles import (
    CommonShingles,
    build_shingle_sets,
    compute_signatures,
)
from millwright.llm.sparse_product import overlap_counts
from millwright.operators import joining
from tests.llm.corpora import (
    Row,
    edge_case_rows,
    mutate_text,
    make_corpus_df,
    random_text,
    make_shingles,
)
from tests.support import assert_same_rows, records


def reference_edges(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def reference_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for i, j in edges:
        if components[i] is not components[j]:
            components[i].update(components[j])
            for node in components[j]:
                components[node] = components[i]
    return components


def reference_similarity_join(
    rows: list[Row], settings: JaccardSettings
) -> list[tuple]:
    shingle_sets = [make_shingles(text, settings.shingle_words) for _, text in rows]
    edges = reference_edges(shingle_sets, settings.exact_threshold)
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return [
        (
            doc_id,
            len(shingles),
            min({rows[n][0] for n in component} - {None}, default=None),
            degree,
        )
        for (doc_id, _), shingles, component, degree in zip(
            rows, shingle_sets, reference_components(len(rows), edges), degrees
        )
    ]


def make_near_duplicates() -> list[str]:
    """Return near-duplicates above and below any threshold, and chains with dissimilar endpoints."""
    texts = []
    for size in (12, 21, 40, 95, 300):
        base_text = random_text(size, size)
        texts += [
            mutate_text(base_text, seed % 4 * (1 + size // 80), seed)
            for seed in range(14)
        ]
    words = random_text(9, 200).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 100, 4)]
    return texts + [" ".join(words[:size]) for size in range(1, 70)]


@pytest.mark.parametrize(
    "threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(3, 10)]
)
def test_similar_sets_always_share_a_signature(threshold):
    shingle_sets = build_shingle_sets(pa.array(make_near_duplicates()), 2)
    common_hashes = np.unique(shingle_sets.values)[::3]
    common_shingles = CommonShingles(common_hashes, np.arange(len(common_hashes)) % 5)
    signatures = compute_signatures(
        shingle_sets, np.arange(len(shingle_sets)), threshold, common_shingles
    )
    row_signatures = [
        set(signatures.hashes[signatures.owners == row])
        for row in range(len(shingle_sets))
    ]
    python_sets = [set(row.tolist()) for row in shingle_sets]
    edges = [
        (i, j)
        for i, j in reference_edges(python_sets, threshold)
        if python_sets[i] != python_sets[j]
    ]
    assert len(edges) > 100 and all(
        row_signatures[i] & row_signatures[j] for i, j in edges
    )


def test_shared_boilerplate_produces_no_candidate_pairs():
    boilerplate = random_text(0, 100)
    shingle_sets = build_shingle_sets(
        pa.array([f"{boilerplate} {random_text(n, 300)}" for n in range(1, 300)]), 5
    )
    common_hashes = build_shingle_sets(pa.array([boilerplate]), 5).values
    common_shingles = CommonShingles(common_hashes, np.full(len(common_hashes), 8))
    signatures = compute_signatures(
        shingle_sets, np.arange(len(shingle_sets)), Fraction(4, 5), common_shingles
    )
    assert not signatures.holders().is_shared().any()


def test_overlap_counts_handles_sparse_and_dense_columns():
    rng = random.Random(1)
    rows = [
        {*rng.sample(range(3000), 1800), *rng.sample(range(9000), 300)}
        for _ in range(70)
    ]
    left = [set(), *rows[:20]]
    right = [*rows[20:], set()]
    matrices = [
        RaggedArray.of_lengths(
            np.array([v for row in side for v in row]), [len(row) for row in side]
        )
        for side in (left, right)
    ]
    assert overlap_counts(*matrices).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_connected_components_handles_chains_and_high_degree_node_across_tasks(spark):
    nodes = random.Random(2).sample(range(120), 120)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[50], n) for n in nodes[51:110]),
        (3, 3),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "node LONG, parent LONG"), 25
    )
    expected = [
        (n, min(component))
        for n, component in enumerate(reference_components(120, edges))
    ]
    assert_same_rows(
        result_df, [(node, root) for node, root in expected if node != root]
    )


@pytest.mark.parametrize(
    "join", [JaccardSettings(3, 0.9, block_rows=3), JaccardSettings(block_shingles=700)]
)
def test_small_blocks_and_shuffle_joins_preserve_all_edges(
    spark, settings, monkeypatch, join
):
    monkeypatch.setattr(joining, "BROADCAST_ROWS", -1)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [*enumerate(make_near_duplicates(), 100), *edge_case_rows()[:8]]
    assert_same_rows(
        jaccard_components(make_corpus_df(spark, rows), join),
        reference_similarity_join(rows, join),
    )


def test_large_clusters_of_mixed_similarity_preserve_edges_and_components(spark):
    base_text = random_text(7, 160)
    join_settings = JaccardSettings(block_rows=40)
    texts = [mutate_text(base_text, 1 + seed % 7, seed) for seed in range(280)]
    rows = list(enumerate([*texts, *texts[:30], *make_near_duplicates()]))
    expected = reference_similarity_join(rows, join_settings)
    assert_same_rows(
        jaccard_components(make_corpus_df(spark, rows), join_settings), expected
    )
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, rows), join_settings
    ).select("doc_id")
    assert_same_rows(
        deduplicated_df, list({(component,) for _, _, component, _ in expected})
    )


def test_tight_cluster_is_connected_without_block_multiplication(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("Two blocks were multiplied.")

    monkeypatch.setattr(jaccard, "_link_blocks", fail_if_called)
    rows = [
        (doc_id, f"{random_text(7, 100)} visitor {doc_id}") for doc_id in range(3000)
    ]
    result_df = (
        jaccard_components(make_corpus_df(spark, rows)).drop("doc_id").distinct()
    )
    assert_same_rows(result_df, [(98, 0, 2999)])


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = edge_case_rows()
    join_settings = JaccardSettings()
    docs_df = make_corpus_df(spark, rows).withColumns(
        {"row": F.lit(1), "n_shingles": F.lit("x")}
    )
    assert_same_rows(
        jaccard_components(docs_df, join_settings),
        reference_similarity_join(rows, join_settings),
    )
    assert records(jaccard_components(make_corpus_df(spark, []))) == []


def test_deduplication_keeps_one_full_row_per_component(spark):
    a, b, c = (random_text(seed, 200) for seed in range(3))
    retained_rows = [(1, a), (2, b), (None, c), (7, None), (8, ""), (8, "")]
    duplicate_rows = [
        (1, a),
        (2, mutate_text(a, 1, 1)),
        (None, a),
        (5, b.upper()),
        (None, c),
    ]
    result_df = drop_near_duplicates(
        make_corpus_df(spark, retained_rows + duplicate_rows).withColumn(
            "row", F.lit("own")
        )
    )
    assert_same_rows(result_df, [(*row, "own") for row in retained_rows])


def test_sample_dataset_matches_reference(spark, medium, sample_rows):
    expected = reference_similarity_join(sample_rows, JaccardSettings(3, 0.9))
    assert_same_rows(jobs.near_copy_groups(spark, medium), expected)
