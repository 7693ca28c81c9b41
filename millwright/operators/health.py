"""Score current asset health by per-asset thresholds or by a fleet-wide health policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.condition import (
    DEFAULT_POLICY,
    HealthPolicy,
    threshold_score,
    threshold_status,
)
from millwright.functions.text import string_literal

HEALTH_COLUMNS = (
    "equipment_id",
    "equipment_name AS name",
    "equipment_type",
    "location",
    "health_status AS status",
    "criticality",
    "health_score",
    "critical_sensors",
    "warning_sensors",
    "last_service_date AS last_maintenance",
)


def sensor_limits(
    spark: SparkSession, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the fleet-wide alarm limits as a lookup table for analysts."""
    rows = ", ".join(
        f"""({string_literal(limit.sensor_type)}, {string_literal(limit.unit)},
             {limit.threshold_low}, CAST({limit.high} AS DECIMAL(8, 2)))"""
        for limit in policy.limits
    )
    return spark.sql(
        f"VALUES {rows} AS limits(sensor_type, unit, alarm_low, alarm_high)"
    )


def threshold_health(
    equipment: DataFrame, latest_readings: DataFrame, severity_first: bool = False
) -> DataFrame:
    """Score each asset's row in ``latest_readings`` against the asset's own thresholds."""
    input_cols = (
        "vibration_mm_s",
        "temperature_c",
        "vibration_threshold",
        "temperature_threshold",
    )
    return equipment.join(latest_readings, "equipment_id").selectExpr(
        "equipment_id",
        "equipment_name",
        "equipment_type",
        "criticality",
        "location",
        "vibration_mm_s AS current_vibration",
        "vibration_threshold",
        "temperature_c AS current_temperature",
        "temperature_threshold",
        "pressure_bar AS current_pressure",
        "pressure_threshold",
        f"{threshold_status(*input_cols, severity_first)} AS health_status",
        f"{threshold_score(*input_cols)} AS health_score_pct",
    )


def score_asset_health(
    equipment: DataFrame, summary: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Join assets to their ``sensor_summary`` and score them on each sensor's latest value.

    All columns from both inputs are retained. ``is_rated`` is false and ``health_status`` is null
    for an asset with no timestamped value for any sensor that has limits.
    """
    sensors = [
        (f"latest_{limit.sensor_type}.value", limit.threshold_low, limit.threshold_high)
        for limit in policy.limits
    ]
    critical_count = " + ".join(
        f"IF({policy.is_breached(*sensor)}, 1L, 0L)" for sensor in sensors
    )
    warning_count = " + ".join(
        f"IF({policy.is_near_limit(*sensor)}, 1L, 0L)" for sensor in sensors
    )
    is_rated = " OR ".join(f"latest_{name} IS NOT NULL" for name in policy.sensor_types)
    with_counts = equipment.join(summary, "equipment_id").selectExpr(
        "*",
        f"{is_rated} AS is_rated",
        f"{critical_count} AS critical_sensors",
        f"{warning_count} AS warning_sensors",
    )
    score = policy.score("critical_sensors", "warning_sensors")
    return with_counts.selectExpr(
        "*",
        f"{score} AS health_score",
        f"IF(is_rated, {policy.status(score, 'status')}, NULL) AS health_status",
    )


def select_fleet_health(scored_assets: DataFrame) -> DataFrame:
    """Select the ``fleet_health`` rows and columns from the output of ``score_asset_health``."""
    return scored_assets.where("is_rated").selectExpr(*HEALTH_COLUMNS)


def fleet_health(
    equipment: DataFrame, summary: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Score each asset from 0 to 100 by how many of its sensors are near or past a limit."""
    return select_fleet_health(score_asset_health(equipment, summary, policy))
