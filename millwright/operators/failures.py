"""Reliability and cost metrics derived from failure history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from millwright.functions.calendar import days_since, seconds_between, timestamp_literal
from millwright.functions.numbers import exact_mean, sum_money
from millwright.operators.grouping import aggregate_by

COST_COLUMNS = ("repair_cost", "production_loss", "total_impact")
INTERVAL_FEATURES = ("age_days", "earlier_failures", "last_gap_days", "mean_gap_days")


def failure_statistics(failures: DataFrame, as_of: date) -> DataFrame:
    """Compute failure count, mean downtime, mean cost and last failure date per asset."""
    return aggregate_by(
        failures.where("equipment_id IS NOT NULL"),
        ["equipment_id"],
        "count(*) AS failures",
        "avg(downtime_hours) AS mean_downtime_hours",
        f"{exact_mean('total_impact')} AS mean_impact",
        "CAST(max(failure_date) AS DATE) AS last_failure_date",
        f"{days_since('max(failure_date)', as_of)} AS days_since_failure",
    )


def time_between_failures(
    failures: DataFrame, equipment: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute mean time between failures (MTBF) and mean downtime per equipment type.

    Failures are deduplicated by asset and timestamp. An asset's intervals sum to the span from
    its first failure to its last, so no window or self-join is needed.
    """
    failure_events = aggregate_by(
        failures.where(f"failure_date < {timestamp_literal(as_of)}"),
        ["equipment_id", "failure_date"],
        "max(downtime_hours) AS downtime",
    )
    per_asset = aggregate_by(
        failure_events,
        ["equipment_id"],
        "count(*) AS events",
        f"{seconds_between('min(failure_date)', 'max(failure_date)')} AS span",
        "sum(double(downtime)) AS downtime",
        "count(downtime) AS timed_events",
    )
    return aggregate_by(
        per_asset.join(equipment.where("equipment_type IS NOT NULL"), "equipment_id"),
        ["equipment_type"],
        "count(*) AS failed_assets",
        "sum(events) AS breakdowns",
        "sum(events - 1) AS gap_count",
        "try_divide(double(sum(span)) / 86400, sum(events - 1)) AS mtbf_days",
        "try_divide(sum(downtime), sum(timed_events)) AS avg_downtime_hours",
    )


def downtime_cost_by_plant(failures: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Aggregate failures, downtime and costs by plant and month, with the costliest root cause."""
    measure_cols = ("downtime_hours", *COST_COLUMNS)
    month = "trunc(CAST(failure_date AS DATE), 'month')"
    # Pre-aggregate to one row per asset, month and root cause to limit skew in the join.
    per_asset = aggregate_by(
        failures.where("failure_date IS NOT NULL"),
        ["equipment_id", f"{month} AS failure_month", "root_cause"],
        "count(*) AS failure_count",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in measure_cols),
    )
    per_cause = aggregate_by(
        per_asset.join(hierarchy, "equipment_id"),
        ["plant_name", "failure_month", "root_cause"],
        *(f"sum({name}) AS {name}" for name in ("failure_count", *measure_cols)),
    )
    return aggregate_by(
        per_cause,
        ["plant_name", "failure_month"],
        "sum(failure_count) AS failure_count",
        "sum(downtime_hours) AS downtime_hours",
        *(f"{sum_money(name, digits=22)} AS {name}" for name in COST_COLUMNS),
        """(min(struct(-total_impact, root_cause)) FILTER (WHERE root_cause != '')).root_cause
           AS top_cause""",
    )


def failure_intervals(failures: DataFrame, equipment: DataFrame) -> DataFrame:
    """Build one training example per asset and failure day that has a subsequent failure.

    The label is ``days_to_next``; the features use only data available on that day. Failures are
    deduplicated by day first, which limits each asset's window partition to one row per day.
    """
    failure_days = (
        failures.where("failure_date IS NOT NULL")
        .selectExpr("equipment_id", "CAST(failure_date AS DATE) AS failure_day")
        .distinct()
        .join(equipment.selectExpr("equipment_id", "install_date"), "equipment_id")
    )
    asset_window = "OVER (PARTITION BY equipment_id ORDER BY failure_day)"
    return failure_days.selectExpr(
        "equipment_id",
        "failure_day",
        f"datediff(lead(failure_day) {asset_window}, failure_day) AS days_to_next",
        "datediff(failure_day, install_date) AS age_days",
        f"row_number() {asset_window} - 1L AS earlier_failures",
        f"datediff(failure_day, lag(failure_day) {asset_window}) AS last_gap_days",
        f"""try_divide(datediff(failure_day, first(failure_day) {asset_window}),
                       row_number() {asset_window} - 1)
            AS mean_gap_days""",
    ).where("days_to_next IS NOT NULL")
