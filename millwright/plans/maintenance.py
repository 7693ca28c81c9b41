"""Jobs that analyse the maintenance backlog and the failure history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.calendar import resolve_as_of
from millwright.operators import (
    backlog,
    backtest,
    failures,
    listings,
    readings,
    summaries,
)
from millwright.operators.grouping import value_distribution, aggregate_by
from millwright.plans.fleet import Fleet
from millwright.sources.tables import TableFolder


def maintenance_schedule(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the active work orders with their asset name and days overdue."""
    schedule_df = Fleet(spark, source, as_of).schedule
    return TableFolder(spark, destination).replace("maintenance_schedule", schedule_df)


def backlog_kpis(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the backlog KPIs: size, overdue work and estimated cost."""
    return summaries.backlog_kpis(Fleet(spark, source, as_of).backlog)


def backlog_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of active work orders by status and by priority."""
    fleet = Fleet(spark, source)
    dimensions = ["wo_status", "priority"]
    counts_df = aggregate_by(
        fleet.orders, ["equipment_id", *dimensions], "count(*) AS orders"
    )
    return value_distribution(
        fleet.of_known_assets(counts_df), dimensions, "order_count", weight="orders"
    )


def most_overdue_orders(
    spark: SparkSession, source: str, as_of: datetime | None = None, limit: int = 30
) -> DataFrame:
    """List the most overdue active work orders."""
    return listings.most_overdue_orders(Fleet(spark, source, as_of).schedule, limit)


def at_risk_without_orders(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Find the assets predicted to fail soon that have no work in progress or scheduled in time."""
    fleet = Fleet(spark, source, as_of)
    return backlog.at_risk_without_orders(fleet.predictions, fleet.backlog, fleet.as_of)


def exposure_by_location(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarise each location's health and its backlog on assets predicted to fail soon."""
    fleet = Fleet(spark, source, as_of)
    return backlog.exposure_by_location(
        fleet.predictions, fleet.equipment, fleet.backlog
    )


def failure_statistics(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute each asset's failure count, mean failure cost and most recent failure."""
    return failures.failure_statistics(
        Fleet(spark, source).failures, resolve_as_of(as_of)
    )


def time_between_failures(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the mean time between failures (MTBF) and mean downtime per equipment type."""
    fleet = Fleet(spark, source)
    return failures.time_between_failures(
        fleet.failures, fleet.equipment, resolve_as_of(as_of)
    )


def downtime_cost_by_plant(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate failure costs by plant and month, with the most expensive cause."""
    fleet = Fleet(spark, source)
    return failures.downtime_cost_by_plant(fleet.failures, fleet.hierarchy)


def failure_warning_backtest(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Report whether a sensor alert preceded each past failure, and the lead time in hours."""
    fleet = Fleet(spark, source, as_of)
    long_df = readings.readings_long(fleet.readings, fleet.values)
    return backtest.backtest_warnings(
        fleet.equipment, fleet.failures, long_df, fleet.as_of
    )
