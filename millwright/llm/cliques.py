"""Cluster near-duplicates around a centroid to avoid pairwise comparisons.

Suppose a set is missing ``m`` of a centroid's ``c`` shingles and has ``e`` extra ones. Two such
sets share at least ``c - m1 - m2`` shingles, and their union has at most ``c + e1 + e2``. All sets
with ``c - 2m >= threshold * (c + 2e)`` therefore meet the Jaccard threshold with each other. If
only connected components are needed, it is enough for the centroid to be a member and for each set
to meet the threshold with it, which doubles the radius.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.operators.joining import broadcast_if_small
from millwright.session import materialize

# Approximate sample size per group. Any centroid gives exact results; a good one saves more work.
_CENTROID_SAMPLE_SIZE = 31


def find_cliques(members: DataFrame, threshold: Fraction, pairwise: bool) -> DataFrame:
    """Return ``node`` and ``clique`` for the ``members`` near the centroid of their ``home`` group.

    If ``pairwise``, any two nodes in a clique meet the threshold directly. Otherwise they may only
    be connected through a third node. ``members`` must have one row per node, with sorted
    ``shingles``, and is scanned more than once.
    """
    group_sizes = materialize(members.groupBy("home").agg(F.count("*").alias("crowd")))
    is_sampled = F.pmod(F.xxhash64("node"), F.col("crowd")) < _CENTROID_SAMPLE_SIZE
    sampled = members.join(broadcast_if_small(group_sizes), "home").where(is_sampled)
    centroids = (
        sampled.selectExpr(
            "home", "shingles", "count(*) OVER (PARTITION BY home) AS voters"
        )
        .select("home", "voters", F.explode("shingles").alias("shingle"))
        .groupBy("home", "voters", "shingle")
        .count()
        .where("2 * count > voters")
        .groupBy("home")
        .agg(F.sort_array(F.collect_list("shingle")).alias("centre"))
    )
    if not pairwise:
        nearest = F.max_by(
            "shingles", F.struct(_similarity_margin(threshold, 1), "node")
        )
        centroids = (
            sampled.join(centroids, "home").groupBy("home").agg(nearest.alias("centre"))
        )
    # Use a content hash as the clique id so that groups with the same centroid are merged.
    centroids = materialize(centroids.withColumn("clique", F.xxhash64("centre")))
    num_shingles = centroids.agg(F.sum(F.size("centre"))).first()[0] or 0
    joined = members.join(broadcast_if_small(centroids, num_shingles), "home")
    return joined.where(
        _similarity_margin(threshold, 2 if pairwise else 1) >= 0
    ).select("node", "clique")


def build_clique_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge from each ``node`` in a ``clique`` to the clique's minimum node, ``parent``.

    ``n_links`` is the sum of ``copies`` over the other nodes in the clique.
    """
    members = nodes.where("clique IS NOT NULL")
    totals = members.groupBy("clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("total")
    )
    joined = members.join(broadcast_if_small(materialize(totals)), "clique")
    return joined.selectExpr("node", "parent", "total - copies AS n_links")


def _similarity_margin(threshold: Fraction, num_sides: int) -> Column:
    """Return a margin that is non-negative if the worst-case similarity meets ``threshold``.

    The row's differences from the centroid are counted for ``num_sides`` sides of a pair.
    """
    size = F.size("centre").cast("bigint")
    shared = F.size(F.array_intersect("shingles", "centre"))
    overlap = size - num_sides * (size - shared)
    union = size + num_sides * (F.size("shingles") - shared)
    return overlap * threshold.denominator - union * threshold.numerator
