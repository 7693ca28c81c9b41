"""Ranked lists for dispatchers and managers, with tie-breakers for deterministic ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwright.functions.condition import UNHEALTHY_STATUSES
from millwright.functions.text import is_in
from millwright.operators.ranking import (
    ascending,
    descending,
    with_row_number,
    with_group_row_number,
    top_n,
)
from millwright.sources.schemas import REALTIME_READINGS, SENSOR_READINGS

RECENT_READINGS_LIMIT = 200

_HEALTH_ORDER = ("health_score", "equipment_id")
# Round hours to six decimals so that floating-point error does not affect the ranking.
_URGENCY_ORDER = ("round(hours_to_breach_estimate, 6)", "equipment_id", "sensor_type")


def worst_assets(health: DataFrame, limit: int = 20) -> DataFrame:
    """Return the assets with the lowest health scores, regardless of status."""
    projected = health.selectExpr(
        "equipment_id", "name", "equipment_type", "location", "status", "health_score"
    )
    return top_n(projected, ascending(*_HEALTH_ORDER), limit)


def health_listing(health: DataFrame) -> DataFrame:
    """Rank all assets by health score, lowest first."""
    return with_row_number(health.drop("last_maintenance"), ascending(*_HEALTH_ORDER))


def work_order_candidates(
    health: DataFrame, statuses: Sequence[str] = UNHEALTHY_STATUSES, limit: int = 30
) -> DataFrame:
    """Return the least healthy assets with the given statuses, each with a pick list label."""
    candidates = health.where(is_in("status", statuses)).selectExpr(
        "equipment_id", "name", "status", "criticality", "health_score"
    )
    return top_n(candidates, ascending(*_HEALTH_ORDER), limit).selectExpr(
        "*",
        """concat(equipment_id, ' - ', name, ' (', status, ', health ', string(health_score), ')')
           AS option_label""",
    )


def alerts_by_urgency(alerts: DataFrame) -> DataFrame:
    """Rank all alerts by estimated hours to breach, oldest breaches first and nulls last."""
    return with_row_number(alerts.drop("is_breached"), ascending(*_URGENCY_ORDER))


def nearest_breaches(alerts: DataFrame, limit: int = 15) -> DataFrame:
    """Return the rising sensors with the fewest hours to breach, already breached ones first."""
    rising_alerts = alerts.where(
        "trend_direction = 'INCREASING' AND hours_to_breach_estimate IS NOT NULL"
    )
    projected = rising_alerts.selectExpr(
        "equipment_id",
        "equipment_name",
        "sensor_type",
        "current_value",
        "threshold_high",
        "hours_to_breach_estimate",
    )
    return top_n(projected, ascending(*_URGENCY_ORDER), limit)


def most_overdue_orders(schedule: DataFrame, limit: int = 30) -> DataFrame:
    """Return the active work orders with the most days overdue."""
    leading_cols = ("wo_id", "equipment_name", "wo_type", "priority")
    trailing_cols = ("cost_usd", "description")
    overdue = schedule.where("days_overdue > 0").selectExpr(
        *leading_cols, "days_overdue", *trailing_cols
    )
    return top_n(
        overdue,
        descending("days_overdue") + ascending(*leading_cols, *trailing_cols),
        limit,
    )


def recent_readings(
    realtime: DataFrame, limit: int = RECENT_READINGS_LIMIT
) -> DataFrame:
    """Return the most recently ingested real-time readings, regardless of event time."""
    order_by = descending("ingested_at", *SENSOR_READINGS.names)
    return top_n(realtime.selectExpr(*REALTIME_READINGS.names), order_by, limit)


def rul_listing(predictions: DataFrame) -> DataFrame:
    """Rank all assets by predicted days to failure, most urgent first."""
    projected = predictions.selectExpr(
        "equipment_id",
        "equipment_name",
        "equipment_type",
        "status",
        "health_score",
        "predicted_days_to_failure",
        "failure_risk",
        "failure_count",
    )
    return with_row_number(
        projected, ascending("predicted_days_to_failure", "equipment_id")
    )


def hierarchy_listing(hierarchy_health: DataFrame) -> DataFrame:
    """Rank the assets of each production line by name and by ascending health score.

    Each line holds a fixed fraction of the fleet, so a window partitioned by line would not scale.
    """
    line_keys = ("plant_name", "production_line")
    listing = hierarchy_health.selectExpr(
        *line_keys,
        "equipment_id",
        "equipment_name",
        "equipment_type",
        "status",
        "health_score",
        "critical_sensors",
        "warning_sensors",
    )
    name_order = ascending("equipment_name", "equipment_id")
    listing = with_group_row_number(listing, line_keys, name_order, "rank_by_name")
    return with_group_row_number(
        listing, line_keys, ascending(*_HEALTH_ORDER), "rank_by_score"
    )
