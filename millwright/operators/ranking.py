"""Top-N and row numbering that avoid shuffling an entire table or group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.operators.grouping import aggregate_by
from millwright.session import materialize

Ordering = Sequence[Column]


def ascending(*expressions: str) -> list[Column]:
    """Return ascending sort columns with nulls last. Strings sort by code point."""
    return [F.expr(expression).asc_nulls_last() for expression in expressions]


def descending(*expressions: str) -> list[Column]:
    """Return descending sort columns with nulls last. Strings sort by code point."""
    return [F.expr(expression).desc_nulls_last() for expression in expressions]


def top_n(
    df: DataFrame, order_by: Ordering, limit: int, rank_col: str = "list_rank"
) -> DataFrame:
    """Return the top ``limit`` rows with a leading rank column. Each task emits at most that many."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).select(row_number.alias(rank_col), "*")


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank.

    Spark limits each group to ``limit`` rows per task before the shuffle, so a skewed group does
    not overload its reducer.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        f"{rank_col} <= {int(limit)}"
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Return the first row of each group according to ``order_by``, with all its columns."""
    return top_n_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")


def with_row_number(
    df: DataFrame, order_by: Ordering, rank_col: str = "list_rank", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as the first column. The sort runs eagerly.

    Rows are numbered within each partition of a range-partitioned sort, then offset by the row
    count of the preceding partitions. The sorted rows are materialized so that both steps see the
    same partitions, even if executors are lost in between.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = aggregate_by(
        sorted_df, ["_range"], "min(_place)", "count(*)"
    ).collect()
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - min_row_id
        start += row_count
    offsets_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})"
    return sorted_df.selectExpr(
        f"_place + {offsets_sql}[_range] AS {rank_col}", "* EXCEPT (_range, _place)"
    )


def with_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, rank_col: str
) -> DataFrame:
    """Number rows from 1 within groups that may be too large for one task."""
    numbered = with_row_number(df, [*ascending(*group_by), *order_by], "_overall")
    if not group_by:
        return numbered.withColumnRenamed("_overall", rank_col)
    # Null struct fields compare as equal, so wrapping the join key in a struct makes it null-safe.
    numbered = numbered.selectExpr("*", f"struct({', '.join(group_by)}) AS _group")
    group_starts = aggregate_by(numbered, ["_group"], "min(_overall) AS _first")
    return numbered.join(group_starts, "_group").selectExpr(
        "* EXCEPT (_group, _overall, _first)", f"_overall - _first + 1 AS {rank_col}"
    )
