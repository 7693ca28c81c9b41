"""Alerts for sensors near or past a threshold, with the estimated time to breach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwright.functions.condition import DEFAULT_POLICY, HealthPolicy
from millwright.functions.text import case_when


def _filter_near_or_past_limit(
    equipment: DataFrame, sensors: DataFrame, policy: HealthPolicy
) -> DataFrame:
    high_thresholds = {
        limit.sensor_type: limit.threshold_high for limit in policy.limits
    }
    low_thresholds = {limit.sensor_type: limit.threshold_low for limit in policy.limits}
    sensor_columns = ("current_value", "threshold_low", "threshold_high")
    return (
        sensors.join(equipment, "equipment_id")
        .selectExpr(
            "*",
            f"{case_when('sensor_type', high_thresholds)} AS threshold_high",
            f"{case_when('sensor_type', low_thresholds)} AS threshold_low",
            f"{policy.is_breached(*sensor_columns)} AS is_breached",
        )
        .where(f"is_breached OR {policy.is_near_limit(*sensor_columns)}")
    )


def sensor_alerts(
    equipment: DataFrame, trends: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ``sensor_trends`` rows near or past a threshold, with estimated hours to breach.

    The estimate uses the low threshold for a value below it and the high threshold otherwise. It is
    negative once the threshold is crossed, and null unless the trend is in the direction of the
    breach, which is why ``is_breached`` is also included.
    """

    def hours_to_breach(threshold: str) -> str:
        return (
            f"double(({threshold} - current_value) * 1000) * run / (1000 * rise) + 0D"
        )

    return _filter_near_or_past_limit(equipment, trends, policy).selectExpr(
        "equipment_id",
        "equipment_name",
        "equipment_type",
        "sensor_type",
        "current_value",
        "threshold_high",
        "threshold_low",
        "trend_direction",
        f"""CASE WHEN current_value < threshold_low
                 THEN IF(slope_per_hour < 0, {hours_to_breach('threshold_low')}, NULL)
                 ELSE IF(slope_per_hour > 0, {hours_to_breach('threshold_high')}, NULL)
            END AS hours_to_breach_estimate""",
        "try_divide(double(100 * current_value), double(threshold_high)) AS pct_to_threshold",
        "is_breached",
    )


def alerting_sensors(
    equipment: DataFrame, summary: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ``sensor_alerts`` sensors without trends, using the cheaper ``sensor_summary``."""
    sensor_structs = ", ".join(
        f"struct('{sensor_type}' AS sensor_type, latest_{sensor_type}.value AS current_value)"
        for sensor_type in policy.sensor_types
    )
    current_values = summary.selectExpr(
        "equipment_id", f"inline(array({sensor_structs}))"
    )
    return _filter_near_or_past_limit(equipment, current_values, policy).selectExpr(
        "equipment_id", "equipment_type", "sensor_type", "is_breached"
    )


def with_alert_flags(alerts: DataFrame, urgent_hours: float = 6) -> DataFrame:
    """Add the four flags counted in reports. Time-based flags are false if the estimate is null."""
    hours_column = "hours_to_breach_estimate"
    return alerts.selectExpr(
        "*",
        f"coalesce({hours_column} < 0, false) AS has_crossed",
        "trend_direction <=> 'INCREASING' AS is_increasing",
        f"is_increasing AND coalesce({hours_column} < {urgent_hours}, false) AS is_urgent",
        f"is_urgent AND {hours_column} > 0 AS is_upcoming",
    )
