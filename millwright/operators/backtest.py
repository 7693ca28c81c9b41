"""Backtest alarm limits against historical failures to measure detection and lead time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.calendar import (
    truncate_to_hour,
    hours_between,
    timestamp_literal,
)
from millwright.functions.condition import DEFAULT_POLICY, HealthPolicy
from millwright.functions.text import case_when, is_in
from millwright.operators.grouping import union_by_name, aggregate_by
from millwright.operators.joining import broadcast_if_small
from millwright.operators.readings import drop_incomplete_readings
from millwright.session import materialize

# Levels increase with the sensor value, so they break ties between readings in the same order.
_TOO_LOW = -1
_NORMAL = 0
_NEAR_LIMIT = 1
_TOO_HIGH = 2
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def backtest_warnings(
    equipment: DataFrame,
    failures: DataFrame,
    long_readings: DataFrame,
    as_of: datetime,
    policy: HealthPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute pre-failure health and warning lead time for each failure before ``as_of``.

    The ``outcome`` is WARNED if a sensor was near or past a limit just before the failure, MISSED
    if none was, and NO_DATA if there is no earlier reading. ``warned_since`` is the start of the
    longest consecutive run of abnormal values that lasted until the failure.

    To avoid a range join between readings and failures, the readings before an asset's last
    failure are reduced to one row per segment of at most an hour. Each failure is then evaluated
    with a window over the preceding segments.
    """
    failure_events = failures.where(
        f"failure_date < {timestamp_literal(as_of)}"
    ).selectExpr("equipment_id", "failure_date")
    sensor_indices = range(len(policy.limits))
    segments = _stretches(
        _build_timeline(equipment, failure_events, long_readings, policy),
        sensor_indices,
    )
    with_counts = _get_pre_failure_state(segments, sensor_indices).selectExpr(
        "*",
        f"{_count_sensors_at_levels(sensor_indices, _TOO_LOW, _TOO_HIGH)} AS critical_sensors",
        f"{_count_sensors_at_levels(sensor_indices, _NEAR_LIMIT)} AS warning_sensors",
    )
    score = policy.score("critical_sensors", "warning_sensors")
    return with_counts.selectExpr(
        "equipment_id",
        "failure_date",
        """CASE WHEN critical_sensors IS NULL THEN 'NO_DATA'
                WHEN warned_since IS NULL THEN 'MISSED' ELSE 'WARNED' END AS outcome""",
        f"IF(critical_sensors IS NULL, NULL, {score}) AS health_score",
        "critical_sensors",
        "warning_sensors",
        "warned_since",
        f"{hours_between('warned_since', 'failure_date')} AS lead_hours",
    )


def _build_timeline(
    equipment: DataFrame,
    failure_events: DataFrame,
    long_readings: DataFrame,
    policy: HealthPolicy,
) -> DataFrame:
    """Union each known asset's failures with the ``level`` of each reading before its last failure.

    ``sensor`` is the index of the reading's limit in the policy, and is null for failure rows.
    """
    index_by_sensor = {name: index for index, name in enumerate(policy.sensor_types)}
    high_thresholds = {
        limit.sensor_type: limit.threshold_high for limit in policy.limits
    }
    low_thresholds = {limit.sensor_type: limit.threshold_low for limit in policy.limits}
    low = case_when("sensor_type", low_thresholds)
    high = case_when("sensor_type", high_thresholds)
    threshold_cols = [
        limit.own_threshold for limit in policy.limits if limit.own_threshold
    ]
    last_failures = aggregate_by(
        failure_events, ["equipment_id"], "max(failure_date) AS last_failure"
    )
    failed_assets = equipment.select("equipment_id", *threshold_cols).join(
        last_failures, "equipment_id"
    )
    readings = drop_incomplete_readings(long_readings).where(
        is_in("sensor_type", policy.sensor_types)
    )
    return (
        union_by_name(
            [readings, failure_events.withColumnRenamed("failure_date", "reading_ts")]
        )
        .join(broadcast_if_small(materialize(failed_assets)), "equipment_id")
        .where("reading_ts < last_failure OR sensor_type IS NULL")
        .selectExpr(
            "equipment_id",
            "reading_ts AS moment",
            "reading_id",
            f"{case_when('sensor_type', index_by_sensor)} AS sensor",
            f"""CASE WHEN {policy.is_breached("sensor_value", low, high)}
                     THEN IF(sensor_value < {low}, {_TOO_LOW}, {_TOO_HIGH})
                     WHEN {policy.is_near_limit("sensor_value", low, high)} THEN {_NEAR_LIMIT}
                     WHEN sensor_type IS NOT NULL THEN {_NORMAL} END AS level""",
        )
    )


def _repartition_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` into exactly ``spark.sql.shuffle.partitions`` partitions.

    These rows compress so well that coalescing partitions by shuffle size would cause large sorts.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _stretches(timeline: DataFrame, sensor_indices: range) -> DataFrame:
    """Split the timeline at hour boundaries and failures, and return one row per segment.

    Each row holds the state accumulated from the start of the hour to the end of the segment. For
    each sensor, this is its last ``level``, whether it had any normal values (``has_normal``) and
    the start of its latest abnormal run (``since``). All windows share one ordering, so only one
    sort is needed.
    """
    hour = F.expr(truncate_to_hour("moment"))
    # Failure rows have a null ID and level, so they sort before readings with the same timestamp.
    window_spec = "PARTITION BY equipment_id, hour ORDER BY moment, reading_id, level"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    preceding_window = f"OVER ({window_spec} {_PRECEDING_ROWS_FRAME})"
    last_levels = [f"last(IF(sensor = {i}, level, NULL), true)" for i in sensor_indices]
    prev_level_cases = " ".join(
        f"WHEN {i} THEN {last_levels[i]} {preceding_window}" for i in sensor_indices
    )
    was_normal = f"coalesce(CASE sensor {prev_level_cases} END, {_NORMAL}) = {_NORMAL}"
    with_boundaries = (
        _repartition_by_keys(timeline, "equipment_id", hour)
        .withColumn("hour", hour)
        .selectExpr(
            "*",
            f"max(IF(sensor IS NULL, moment, NULL)) {running_window} AS breakdown",
            f"level <> {_NORMAL} AND {was_normal} AS starts_run",
            # A segment ends at the last row of the hour, or before a non-duplicate failure row.
            f"""lead(sensor) OVER ({window_spec}) IS NULL
                AND lead(moment) OVER ({window_spec}) IS DISTINCT FROM moment AS ends_stretch""",
        )
    )
    columns = [
        "coalesce(breakdown, hour) AS start",
        "breakdown IS NOT NULL AS is_breakdown",
    ]
    for i in sensor_indices:
        columns += [
            f"{last_levels[i]} {running_window} AS level_{i}",
            f"any(sensor = {i} AND level = {_NORMAL}) {running_window} AS has_normal_{i}",
            f"max(IF(sensor = {i} AND starts_run, moment, NULL)) {running_window} AS since_{i}",
        ]
    return with_boundaries.selectExpr("equipment_id", "ends_stretch", *columns).where(
        "ends_stretch"
    )


def _get_pre_failure_state(segments: DataFrame, sensor_indices: range) -> DataFrame:
    """Return one row per failure with each sensor's prior ``last_level`` and ``warned_since``."""
    preceding_window = (
        f"OVER (PARTITION BY equipment_id ORDER BY start {_PRECEDING_ROWS_FRAME})"
    )

    def build_run_start_expr(i: int) -> str:
        is_new_run = (
            f"has_normal_{i} OR coalesce(last_level_{i}, {_NORMAL}) = {_NORMAL}"
        )
        latest_start = f"max(IF({is_new_run}, since_{i}, NULL)) {preceding_window}"
        return f"IF(last_level_{i} <> {_NORMAL}, {latest_start}, NULL)"

    last_levels = (
        f"last(level_{i}, true) {preceding_window} AS last_level_{i}"
        for i in sensor_indices
    )
    return (
        _repartition_by_keys(segments, "equipment_id")
        .selectExpr("*", *last_levels)
        .selectExpr(
            "*",
            f"array_min(array({', '.join(map(build_run_start_expr, sensor_indices))})) AS warned_since",
        )
        .where("is_breakdown")
        .withColumnRenamed("start", "failure_date")
    )


def _count_sensors_at_levels(sensor_indices: range, *levels: int) -> str:
    """Build SQL that counts sensors whose last level is in ``levels``, or null if none reported."""
    last_levels = [f"last_level_{i}" for i in sensor_indices]
    levels_sql = ", ".join(map(str, levels))
    count_expr = " + ".join(
        f"IF({level} IN ({levels_sql}), 1L, 0L)" for level in last_levels
    )
    return f"IF(coalesce({', '.join(last_levels)}) IS NULL, NULL, {count_expr})"
