"""Aggregate sensor readings, by far the largest dataset, to a few rows per asset.

Readings come in two formats: *wide* rows with one column per sensor, and long-format *values* with
a ``sensor_type``. The wide format is used wherever possible, since it has a fifth of the rows.
Each aggregation reduces high-volume assets before the shuffle and can be reapplied to its own
output, which is how the streaming jobs merge new readings incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwright.functions.calendar import seconds_between
from millwright.functions.condition import trend_direction
from millwright.functions.numbers import snap_to_zero
from millwright.operators.grouping import union_by_name, aggregate_by
from millwright.operators.ranking import descending, first_per_group, top_n_per_group
from millwright.sources.schemas import READING_KEYS, SENSOR_COLUMNS, SENSOR_READINGS

KNOWN_SENSORS = (*SENSOR_COLUMNS, "rpm")
SENSOR_KEY = ("equipment_id", "sensor_type")
VALUE_TYPE = "DECIMAL(22, 3)"

_RECENCY_COLUMNS = ("reading_ts", "reading_id", "sensor_value")


def union_readings(history: DataFrame, realtime: DataFrame) -> DataFrame:
    """Union the historical and real-time readings without deduplicating."""
    columns = (*READING_KEYS, *SENSOR_COLUMNS)
    return history.selectExpr(*columns).union(realtime.selectExpr(*columns))


def readings_long(wide: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Return the readings in long format, with one row per non-null sensor value."""
    return unpivot_sensors(wide, values, READING_KEYS).selectExpr(
        "reading_id", "equipment_id", "sensor_type", "sensor_value", "reading_ts"
    )


def unpivot_sensors(
    wide: DataFrame, values: DataFrame | None, id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to ``id_columns``, ``sensor_type`` and ``sensor_value``, dropping null values."""
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS {VALUE_TYPE})" for name in SENSOR_COLUMNS
    )
    long = wide.selectExpr(
        *id_columns,
        f"stack({len(SENSOR_COLUMNS)}, {stack_args}) AS (sensor_type, sensor_value)",
    )
    if values is not None:
        long = long.union(
            values.selectExpr(
                *id_columns, "sensor_type", f"CAST(sensor_value AS {VALUE_TYPE})"
            )
        )
    return long.where("sensor_value IS NOT NULL")


def latest_readings(wide: DataFrame) -> DataFrame:
    """Return each asset's latest wide reading, breaking ties by highest ID, then highest values."""
    sort_columns = (
        "reading_ts",
        "reading_id",
        "vibration_mm_s",
        "temperature_c",
        "pressure_bar",
    )
    readings = wide.where("equipment_id IS NOT NULL").selectExpr(
        "equipment_id", *sort_columns
    )
    return first_per_group(readings, ["equipment_id"], descending(*sort_columns))


def sensor_summary(
    wide: DataFrame | None, values: DataFrame | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the non-null sensor values by asset and the ``per`` columns.

    For each known sensor, ``peak_<sensor>`` is the maximum value and ``latest_<sensor>`` is the
    maximum ``(reading_ts, reading_id, value)`` with a non-null timestamp. Spark prunes any
    aggregates that are not used.
    """
    keys = (*READING_KEYS, *per)
    wide_dfs = []
    if wide is not None:
        has_value = " OR ".join(f"{name} IS NOT NULL" for name in SENSOR_COLUMNS)
        null_rpm = "CAST(NULL AS DECIMAL(12, 3)) AS rpm"
        wide_dfs.append(
            wide.where(has_value).selectExpr(*keys, *SENSOR_COLUMNS, null_rpm)
        )
    if values is not None:
        pivot_exprs = (
            f"IF(sensor_type = '{s}', sensor_value, NULL) AS {s}" for s in KNOWN_SENSORS
        )
        wide_dfs.append(
            values.where("sensor_value IS NOT NULL").selectExpr(*keys, *pivot_exprs)
        )
    return aggregate_by(
        union_by_name(wide_dfs).where("equipment_id IS NOT NULL"),
        ["equipment_id", *per],
        *(f"max({name}) AS peak_{name}" for name in KNOWN_SENSORS),
        *(
            f"""max(struct(reading_ts, reading_id, {name} AS value))
                FILTER (WHERE {name} IS NOT NULL AND reading_ts IS NOT NULL) AS latest_{name}"""
            for name in KNOWN_SENSORS
        ),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial ``sensor_summary`` rows into one row per asset."""
    measures = [name for name in summaries.columns if name != "equipment_id"]
    return aggregate_by(
        summaries, ["equipment_id"], *(f"max({name}) AS {name}" for name in measures)
    )


def sensor_peaks(equipment: DataFrame, wide: DataFrame, values: DataFrame) -> DataFrame:
    """Return each asset's peak value per known sensor and its last reading timestamp.

    The timestamp also considers readings with null values or an unknown sensor type. Assets with
    no readings get nulls for every aggregate.
    """
    pivot_exprs = (
        f"IF(sensor_type = '{s}', sensor_value, NULL) AS {s}" for s in KNOWN_SENSORS
    )
    peaks = aggregate_by(
        union_by_name([wide, values.selectExpr(*READING_KEYS, *pivot_exprs)]),
        ["equipment_id"],
        *(f"CAST(max({name}) AS {VALUE_TYPE}) AS {name}" for name in KNOWN_SENSORS),
        "max(reading_ts) AS last_reading_ts",
    )
    return equipment.selectExpr("equipment_id").join(peaks, "equipment_id", "left")


def prefilter_recent_readings(wide: DataFrame, points: int = 5) -> DataFrame:
    """Filter to the wide readings that may contain one of a sensor's latest ``points`` values.

    Apply this to the history first to reduce the rows that are unpivoted and sorted. A reading is
    dropped once its asset has ``points`` later readings with the same set of non-null sensors.
    Readings tied on timestamp and ID share a rank, since each sensor breaks the tie by its own
    value.
    """
    sensor_bitmask = " + ".join(
        f"nvl2({name}, {1 << n}, 0)" for n, name in enumerate(SENSOR_COLUMNS)
    )
    rank_expr = """rank() OVER (PARTITION BY equipment_id, _reported
                            ORDER BY reading_ts DESC, reading_id DESC)"""
    return (
        wide.where("equipment_id IS NOT NULL")
        .selectExpr("*", f"{sensor_bitmask} AS _reported")
        .selectExpr("*", f"{rank_expr} AS _rank")
        .where(f"_rank <= {int(points)}")
        .drop("_reported", "_rank")
    )


def get_recent_values(
    wide: DataFrame, values: DataFrame | None = None, points: int = 5
) -> DataFrame:
    """Return each sensor's latest ``points`` timestamped values in long format."""
    return keep_recent(readings_long(wide, values), points)


def keep_recent(long: DataFrame, points: int = 5) -> DataFrame:
    """Keep each sensor's latest ``points`` long-format rows. Duplicates count toward the limit."""
    order = descending(*_RECENCY_COLUMNS)
    return top_n_per_group(
        drop_incomplete_readings(long), SENSOR_KEY, order, points, "_rank"
    ).drop("_rank")


def drop_incomplete_readings(long: DataFrame) -> DataFrame:
    """Drop long-format readings with a null equipment ID, sensor type or timestamp."""
    return long.dropna(subset=[*SENSOR_KEY, "reading_ts"])


def get_latest_rows(wide: DataFrame, values: DataFrame, points: int = 5) -> DataFrame:
    """Compute the rows for both ``get_recent_values`` and ``latest_readings`` in a single scan.

    Wide readings are ranked as an extra sensor with a null ``sensor_type``. Use
    ``split_latest_rows`` to separate the two results.
    """
    tie_breakers = ("temperature_c", "pressure_bar")
    stack_rows = [
        f"'{name}', CAST({name} AS {VALUE_TYPE}), NULL, NULL" for name in SENSOR_COLUMNS
    ]
    stack_rows.append(
        f"NULL, CAST(vibration_mm_s AS {VALUE_TYPE}), {', '.join(tie_breakers)}"
    )
    columns = ", ".join(["sensor_type", "sensor_value", *tie_breakers])
    candidates = (
        prefilter_recent_readings(wide, points)
        .selectExpr(
            *READING_KEYS,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({columns})",
        )
        .where(
            "sensor_type IS NULL OR sensor_value IS NOT NULL AND reading_ts IS NOT NULL"
        )
    )
    candidates = union_by_name(
        [candidates, drop_incomplete_readings(values).where("sensor_value IS NOT NULL")]
    )
    return top_n_per_group(
        candidates,
        SENSOR_KEY,
        descending(*_RECENCY_COLUMNS, *tie_breakers),
        points,
        "place",
    )


def split_latest_rows(latest_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``get_latest_rows`` into recent values and latest readings."""
    latest = latest_rows.where("sensor_type IS NULL AND place = 1")
    recent = latest_rows.where("sensor_type IS NOT NULL")
    vibration = latest["sensor_value"].cast(SENSOR_READINGS["vibration_mm_s"].dataType)
    return recent, latest.withColumn("vibration_mm_s", vibration)


def sensor_trends(recent: DataFrame) -> DataFrame:
    """Compute each sensor's current value and least-squares trend from ``get_recent_values``.

    The slope is also returned as a fraction: the value changes by ``rise`` in ``run`` hours. The
    sums use offsets from the latest point, in thousandths of a unit and in seconds. These are
    whole numbers, so a constant sensor has a slope of exactly zero regardless of row order.
    """
    latest_first_window = """OVER (PARTITION BY equipment_id, sensor_type
                      ORDER BY reading_ts DESC, reading_id DESC, sensor_value DESC
                      ROWS UNBOUNDED PRECEDING)"""
    points = recent.selectExpr(
        *SENSOR_KEY,
        f"first(sensor_value) {latest_first_window} AS current_value",
        f"first(reading_ts) {latest_first_window} AS last_reading_ts",
        f"double({seconds_between('last_reading_ts', 'reading_ts')}) AS x",
        "double((sensor_value - current_value) * 1000) AS y",
    )
    fitted = aggregate_by(
        points,
        [*SENSOR_KEY, "current_value", "last_reading_ts"],
        "int(count(*)) AS points_used",
        "3600 * (count(*) * sum(x * y) - sum(x) * sum(y)) AS rise",
        "1000 * (count(*) * sum(x * x) - sum(x) * sum(x)) AS run",
    )
    return fitted.selectExpr(
        "*",
        f"{snap_to_zero('try_divide(rise, run)')} AS slope_per_hour",
        f"{trend_direction('slope_per_hour')} AS trend_direction",
    )


def get_peak_values(wide: DataFrame, values: DataFrame) -> DataFrame:
    """Return each sensor's maximum from each input, in long format and without timestamps."""
    wide_peaks = aggregate_by(
        wide, ["equipment_id"], *(f"max({s}) AS {s}" for s in SENSOR_COLUMNS)
    )
    long_peaks = aggregate_by(values, SENSOR_KEY, "max(sensor_value) AS sensor_value")
    return unpivot_sensors(wide_peaks, long_peaks, ["equipment_id"])


def build_current_summary(
    trends: DataFrame, peaks: DataFrame | None = None
) -> DataFrame:
    """Build a ``sensor_summary`` from the current values in ``sensor_trends``.

    This is sufficient for health scoring. For a full summary, pass ``peaks``: long-format readings
    that include each sensor's maximum. They do not need timestamps.
    """
    current = trends.selectExpr(
        *SENSOR_KEY,
        "current_value AS sensor_value",
        "last_reading_ts AS reading_ts",
        "'' AS reading_id",
    )
    if peaks is not None:
        current = union_by_name(
            [current, peaks.selectExpr(*SENSOR_KEY, "sensor_value")]
        )
    return sensor_summary(None, current)
