"""Regression evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwright.operators.grouping import aggregate_by


def regression_metrics(
    scored_df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``point_count``, ``mae``, ``rmse`` and ``r2`` in one pass.

    ``r2`` is null when the labels are constant.
    """
    error = f"({label} - {prediction})"
    total_sum_squares = f"(var_pop({label}) * count(*))"
    return aggregate_by(
        scored_df,
        by,
        "count(*) AS point_count",
        f"avg(abs({error})) AS mae",
        # RMSE is never below MAE mathematically; guard against floating-point rounding.
        f"greatest(sqrt(avg({error} * {error})), avg(abs({error}))) AS rmse",
        f"IF({total_sum_squares} < 1e-9, NULL, 1 - sum({error} * {error}) / {total_sum_squares}) AS r2",
    )
