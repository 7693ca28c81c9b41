"""Jobs that fit a vibration baseline per asset and detect hourly anomalies."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.calendar import resolve_as_of, to_naive_utc
from millwright.ml import anomalies, seasonal
from millwright.plans.fleet import Fleet
from millwright.sources.tables import TableFolder, register_view

SCORED_DAYS = 3

_MODELS_TABLE = "vibration_models"


def _series_before(fleet: Fleet, cutoff: datetime) -> DataFrame:
    return anomalies.hourly_series(anomalies.readings_before(fleet.readings, cutoff))


def _build_hourly_series(fleet: Fleet, cutoff: datetime) -> DataFrame:
    return anomalies.hourly_series(anomalies.readings_from(fleet.readings, cutoff))


def _fit_and_save_models(
    fleet: Fleet, target: TableFolder, cutoff: datetime
) -> DataFrame:
    models = anomalies.fit_trend_models(_series_before(fleet, cutoff), cutoff)
    return target.replace(_MODELS_TABLE, models)


def training_cutoff(as_of: datetime | None, scored_days: int) -> datetime:
    """Return the UTC midnight that ends the training period and starts the scoring period."""
    as_of_utc = to_naive_utc(resolve_as_of(as_of))
    return datetime.combine(as_of_utc, time.min) - timedelta(days=scored_days)


def hourly_vibration_series(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean vibration per asset and hour, and register the ``hourly_vibration_series`` view."""
    series = anomalies.hourly_series(Fleet(spark, source).readings)
    return register_view("hourly_vibration_series", series)


def vibration_anomaly_fit(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    scored_days: int = SCORED_DAYS,
) -> DataFrame:
    """Fit and save a linear vibration trend model per asset, holding out the scoring period."""
    fleet = Fleet(spark, source)
    target = TableFolder(spark, destination)
    return _fit_and_save_models(
        fleet, target, training_cutoff(as_of, scored_days)
    ).drop("cutoff")


def vibration_anomaly_detect(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    scored_days: int = SCORED_DAYS,
) -> DataFrame:
    """Flag hours in the scoring period that fall outside the bounds of the asset's trend model.

    If ``destination`` has no saved models yet, they are fitted and saved first.
    """
    fleet = Fleet(spark, source)
    target = TableFolder(spark, destination)
    cutoff = training_cutoff(as_of, scored_days)
    is_fitted = target.is_complete(_MODELS_TABLE)
    models = (
        target.read(_MODELS_TABLE)
        if is_fitted
        else _fit_and_save_models(fleet, target, cutoff)
    )
    return anomalies.detect_anomalies(
        _build_hourly_series(fleet, cutoff), models, cutoff
    )


def forecast_error_metrics(
    spark: SparkSession,
    source: str,
    as_of: datetime | None = None,
    scored_days: int = SCORED_DAYS,
) -> DataFrame:
    """Compute the trend models' forecast error on the holdout period, per equipment type."""
    fleet = Fleet(spark, source)
    cutoff = training_cutoff(as_of, scored_days)
    models = anomalies.fit_trend_models(_series_before(fleet, cutoff), cutoff)
    scored = anomalies.detect_anomalies(
        _build_hourly_series(fleet, cutoff), models, cutoff
    )
    return anomalies.forecast_errors(scored, fleet.equipment)


def seasonal_anomaly_model(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    scored_days: int = SCORED_DAYS,
) -> DataFrame:
    """Fit and save each asset's trend and daily seasonality, and flag scoring-period anomalies."""
    fleet = Fleet(spark, source)
    cutoff = training_cutoff(as_of, scored_days)
    models = seasonal.fit_seasonal_models(_series_before(fleet, cutoff), cutoff)
    saved_models = TableFolder(spark, destination).replace(
        "seasonal_vibration_models", models
    )
    return seasonal.detect_seasonal_anomalies(
        _build_hourly_series(fleet, cutoff), saved_models, cutoff
    )
