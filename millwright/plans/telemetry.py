"""Jobs that reshape, inspect and profile the raw sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import listings, profiling, readings
from millwright.plans.fleet import Fleet
from millwright.sources.tables import TableFolder


def readings_long(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write historical, live and single-sensor readings in long format, one row per sensor value."""
    fleet = Fleet(spark, source)
    long_df = readings.readings_long(fleet.readings, fleet.values)
    return TableFolder(spark, destination).replace("readings_long", long_df)


def sensor_trends(spark: SparkSession, source: str) -> DataFrame:
    """Return every sensor's current value and recent trend, whether or not it is alerting."""
    return Fleet(spark, source).trends.drop("rise", "run")


def sensor_peaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each asset's all-time sensor peaks, and its last reading time to detect stale feeds."""
    fleet = Fleet(spark, source)
    return readings.sensor_peaks(fleet.equipment, fleet.readings, fleet.values)


def recent_readings(
    spark: SparkSession, source: str, limit: int = listings.RECENT_READINGS_LIMIT
) -> DataFrame:
    """Return the most recently loaded live readings, to confirm that ingestion is running."""
    return listings.recent_readings(Fleet(spark, source).realtime, limit)


def approximate_sensor_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate sensor percentiles per equipment type, to review alarm thresholds."""
    fleet = Fleet(spark, source)
    return profiling.sensor_percentiles(fleet.equipment, fleet.readings, fleet.values)


def approximate_reporting_assets(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct count of reporting assets per hour and day, to detect feed gaps."""
    fleet = Fleet(spark, source)
    return profiling.reporting_assets(fleet.history, fleet.realtime, fleet.values)
