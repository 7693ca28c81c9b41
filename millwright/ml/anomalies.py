"""Flag hours in which an asset's vibration is outside the interval predicted from its history.

A model is one row of coefficients per series. Fitting is an aggregation and scoring is a join, so
the same code scales to millions of series with no per-series Python overhead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from millwright.functions.calendar import (
    truncate_to_hour,
    hours_between,
    timestamp_literal,
    to_naive_utc,
)
from millwright.functions.numbers import snap_to_zero
from millwright.ml.metrics import regression_metrics
from millwright.operators.grouping import aggregate_by

# Half-width of a 99% prediction interval, in standard deviations.
INTERVAL_Z_SCORE = 2.576
# Prevents a zero-width interval for a stuck sensor.
MIN_SIGMA = 0.001


def readings_before(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return readings in hours that start before ``cutoff``, allowing predicate pushdown."""
    return readings.where(f"reading_ts < {_ceil_hour_literal(cutoff)}")


def readings_from(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return readings in hours that start at or after ``cutoff``."""
    return readings.where(f"reading_ts >= {_ceil_hour_literal(cutoff)}")


def _ceil_hour_literal(timestamp: datetime) -> str:
    timestamp = to_naive_utc(timestamp)
    return timestamp_literal(
        timestamp + (datetime.min - timestamp) % timedelta(hours=1)
    )


def hourly_totals(readings: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Sum (``total``) and count (``samples``) vibration readings per asset (``series``) and hour.

    Any ``extra_aggregates`` are computed in the same aggregation.
    """
    return aggregate_by(
        readings,
        ["equipment_id AS series", f"{truncate_to_hour('reading_ts')} AS ds"],
        "sum(vibration_mm_s) AS total",
        "count(vibration_mm_s) AS samples",
        *extra_aggregates,
    )


def hourly_means(totals: DataFrame) -> DataFrame:
    """Convert ``hourly_totals`` output to means, with the same schema as ``hourly_series``."""
    return totals.selectExpr("series", "ds", "try_divide(double(total), samples) AS y")


def hourly_series(readings: DataFrame) -> DataFrame:
    """Compute mean vibration ``y`` per asset (``series``) and hour (``ds``).

    Hours without readings have no row.
    """
    return hourly_means(hourly_totals(readings))


def points_before(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the non-null hourly points before ``cutoff``, for training."""
    return _drop_null_points(series).where(f"ds < {timestamp_literal(cutoff)}")


def points_from(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the non-null hourly points at or after ``cutoff``, for scoring."""
    return _drop_null_points(series).where(f"ds >= {timestamp_literal(cutoff)}")


def _drop_null_points(series: DataFrame) -> DataFrame:
    return series.where("series IS NOT NULL AND y IS NOT NULL")


def fit_trend_models(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a least-squares linear trend per series on the hours before ``cutoff``.

    ``intercept`` is the level at the cutoff, ``slope`` the change per hour and ``sigma`` the
    residual standard error. All three are null for a series with fewer than three points.
    """
    points = points_before(series, cutoff).selectExpr(
        "series", "y", f"{hours_between(timestamp_literal(cutoff), 'ds')} AS x"
    )
    moments = aggregate_by(
        points,
        ["series"],
        "count(*) AS n",
        "avg(x) AS mean_x",
        "avg(y) AS mean_y",
        "var_pop(y) AS yy",
        "covar_pop(x, y) AS xy",
        "IF(count(*) >= 3, try_divide(covar_pop(x, y), var_pop(x)), NULL) AS gradient",
    )
    residual_std = "sqrt(greatest(n * (yy - gradient * xy), 0) / (n - 2))"
    return moments.selectExpr(
        "series",
        "n AS train_points",
        f"{snap_to_zero('gradient')} AS slope",
        f"{snap_to_zero('(mean_y - gradient * mean_x)')} AS intercept",
        f"IF(n >= 3, greatest({residual_std}, {MIN_SIGMA}D), NULL) AS sigma",
        f"{timestamp_literal(cutoff)} AS cutoff",
    )


def detect_anomalies(
    series: DataFrame,
    models: DataFrame,
    start: datetime,
    z_score: float = INTERVAL_Z_SCORE,
) -> DataFrame:
    """Add a forecast, prediction interval and anomaly flag to the hours at or after ``start``."""
    forecast = f"intercept + slope * {hours_between('cutoff', 'ds')}"
    joined_df = points_from(series, start).join(models, "series", "left")
    return with_anomaly_flag(joined_df, series.columns, forecast, f"{z_score}D * sigma")


def with_anomaly_flag(
    points: DataFrame, columns: list[str], forecast: str, margin: str
) -> DataFrame:
    """Select ``columns`` and add the forecast, its bounds and ``is_anomaly``.

    ``is_anomaly`` is true when ``y`` is outside the bounds, and null when that is unknown.
    """
    return points.selectExpr(
        *columns,
        f"{forecast} AS forecast",
        f"forecast - {margin} AS lower_bound",
        f"forecast + {margin} AS upper_bound",
        "y < lower_bound OR y > upper_bound AS is_anomaly",
    )


def forecast_errors(scored_df: DataFrame, equipment: DataFrame) -> DataFrame:
    """Compute forecast error metrics on the holdout hours, per equipment type."""
    equipment_types = equipment.where("equipment_type IS NOT NULL").selectExpr(
        "equipment_id AS series", "equipment_type"
    )
    forecasts = scored_df.where("forecast IS NOT NULL").join(equipment_types, "series")
    return regression_metrics(forecasts, "y", "forecast", by=["equipment_type"])
