"""Aggregation and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run ``groupBy().agg()`` with SQL expression strings, in the style of ``selectExpr``."""
    return df.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of at most one row each into exactly one row; empty inputs yield nulls."""
    unioned = union_by_name(dfs)
    return aggregate_by(
        unioned, [], *(f"max({name}) AS {name}" for name in unioned.columns)
    )


def value_distribution(
    df: DataFrame,
    columns: Sequence[str],
    count_col: str = "row_count",
    weight: str = "1",
) -> DataFrame:
    """Compute the count and share of each non-null value in the string ``columns``, in one pass.

    ``weight`` is a SQL expression for the amount each row contributes to the count.
    """
    stack_args = ", ".join(f"'{column}', {column}" for column in columns)
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (breakdown, category)",
        f"{weight} AS weight",
    )
    counts = aggregate_by(
        unpivoted.where("breakdown IS NOT NULL AND category IS NOT NULL"),
        ["breakdown", "category"],
        f"sum(weight) AS {count_col}",
    )
    totals = aggregate_by(counts, ["breakdown"], f"sum({count_col}) AS total")
    # Safe to broadcast: there is only one total per requested column.
    return counts.join(F.broadcast(totals), "breakdown").selectExpr(
        "breakdown", "category", count_col, f"100D * {count_col} / total AS share_pct"
    )
