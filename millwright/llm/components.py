"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.session import materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node in the component of each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum node in its connected component.

    Each task first contracts its partition of the edges (``node``, ``parent``) to stars. The
    small-star and large-star steps of Kiveris et al. (2014) then merge stars across partitions, in
    a number of iterations polylogarithmic in the component size. Both steps are aggregations and
    joins that Spark can split, so no task holds all edges of a high-degree node. ``edges`` is
    scanned twice.
    """
    num_partitions = max(-(-edges.count() // edges_per_task), 1)
    edges = edges.select("node", "parent").repartition(num_partitions)
    edges = materialize(
        edges.mapInArrow(_contract_local_edges, "node BIGINT, parent BIGINT")
    )
    while not _is_star_forest(edges):
        min_parents = _find_min_parents(edges)
        relinked = (
            edges.join(min_parents, "node")
            .where("parent != lowest")
            .select("parent", "lowest")
        )
        edges = materialize(
            relinked.union(min_parents).distinct().toDF("node", "parent")
        )
        compressed = edges.join(
            _find_min_parents(edges).toDF("parent", "lowest"), "parent", "left"
        )
        compressed = compressed.select(
            "node", F.coalesce("lowest", "parent").alias("parent")
        )
        edges = materialize(compressed.distinct())
    return edges.toDF("node", "root")


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
        roots = nodes[find_component_roots(*np.split(endpoints, 2), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "parent": roots[roots != nodes]}
        )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, is_child, is_parent)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("is_child") + F.max("is_parent")).alias("duties")
    )
    return role_counts.where("duties > 1").isEmpty()
