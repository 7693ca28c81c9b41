"""Health, alert and backlog views with business-friendly column names and column comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Views are registered with this prefix to avoid shadowing raw tables of the same name.
VIEW_PREFIX = "analytics_"

# Column definitions for each view, as (name, source expression, comment).
_EQUIPMENT_COLUMNS = (
    (
        "equipment_name",
        "equipment_name",
        "What the asset is called on the floor; not unique",
    ),
    (
        "equipment_type",
        "equipment_type",
        "Kind of machine, as written in the asset register",
    ),
    (
        "criticality",
        "criticality",
        "How much production depends on the asset, LOW to CRITICAL",
    ),
    (
        "health_status",
        "health_status",
        "Rating of the latest reading against the asset's limits",
    ),
    (
        "health_score",
        "health_score_pct",
        "Headroom to the nearest limit, %; negative past it",
    ),
    ("vibration", "current_vibration", "Vibration in the latest reading, mm/s"),
    (
        "vibration_limit",
        "vibration_threshold",
        "The asset's own upper limit for vibration, mm/s",
    ),
    ("temperature", "current_temperature", "Temperature in the latest reading, °C"),
    (
        "temperature_limit",
        "temperature_threshold",
        "The asset's own upper temperature limit, °C",
    ),
)
_ALERT_COLUMNS = (
    (
        "equipment_name",
        "equipment_name",
        "The asset whose sensor is near or past a limit",
    ),
    (
        "alert_type",
        "IF(sensor_type = 'vibration_mm_s', 'VIBRATION', 'TEMPERATURE')",
        "Which of the two sensors raised the alert",
    ),
    ("current_reading", "current_value", "The sensor's latest value, in its own unit"),
    (
        "threshold",
        "threshold_high",
        "The upper limit that applies to this sensor on this asset",
    ),
    (
        "trend_direction",
        "trend_direction",
        "Which way the sensor's latest values are moving",
    ),
    (
        "hours_remaining",
        "hours_to_breach_estimate",
        "Hours to the limit; negative once crossed",
    ),
)
_WORK_ORDER_COLUMNS = (
    ("equipment_name", "equipment_name", "The asset to be worked on"),
    (
        "work_order_type",
        "wo_type",
        "Why the order was raised, such as PREVENTIVE or EMERGENCY",
    ),
    ("priority", "priority", "How urgent the planner rated the order, LOW to CRITICAL"),
    ("status", "wo_status", "Where the order stands; only active orders are listed"),
    (
        "days_overdue",
        "days_overdue",
        "Calendar days behind schedule; negative if still ahead",
    ),
)


def _select_with_comments(
    df: DataFrame, columns: tuple[tuple[str, str, str], ...]
) -> DataFrame:
    return df.select(
        *(
            F.expr(expr).alias(name, metadata={"comment": comment})
            for name, expr, comment in columns
        )
    )


def build_business_views(
    threshold_health: DataFrame, alerts: DataFrame, schedule: DataFrame
) -> dict[str, DataFrame]:
    """Build the ``equipment``, ``alerts`` (vibration and temperature) and ``work_orders`` views."""
    filtered_alerts = alerts.where("sensor_type IN ('vibration_mm_s', 'temperature_c')")
    return {
        "equipment": _select_with_comments(threshold_health, _EQUIPMENT_COLUMNS),
        "alerts": _select_with_comments(filtered_alerts, _ALERT_COLUMNS),
        "work_orders": _select_with_comments(schedule, _WORK_ORDER_COLUMNS),
    }
