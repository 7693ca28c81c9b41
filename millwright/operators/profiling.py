"""Profile sensor data using fixed-size sketches that are merged map-side before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwright.functions.calendar import truncate_to_day
from millwright.operators.grouping import union_by_name, aggregate_by
from millwright.operators.joining import broadcast_if_small
from millwright.operators.readings import VALUE_TYPE, unpivot_sensors
from millwright.session import materialize

_GROUP_KEYS = ["equipment_type", "sensor_type"]
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The sketch stores doubles, which preserve three decimals below _EXACT_BELOW. Above that, the
# rounding error is less than _BLUR, even for the largest 64-bit counter.
_EXACT_BELOW, _BLUR = 10**12, 4096


def sensor_percentiles(
    equipment: DataFrame,
    wide_readings: DataFrame,
    long_readings: DataFrame,
    accuracy: int = 5000,
) -> DataFrame:
    """Compute the min, max and 50th, 95th and 99th percentiles per equipment type and sensor.

    Counts, minimums and maximums are exact. Each percentile is an observed value with a relative
    rank error of at most ``1 / accuracy``.
    """
    typed_equipment = equipment.where("equipment_type IS NOT NULL")
    type_lookup = typed_equipment.selectExpr("equipment_id", "equipment_type")
    type_lookup = broadcast_if_small(type_lookup)
    readings = unpivot_sensors(
        wide_readings.join(type_lookup, "equipment_id"),
        long_readings.where("sensor_type IS NOT NULL").join(
            type_lookup, "equipment_id"
        ),
        ["equipment_type"],
    )
    quantiles_sql = ", ".join(map(str, _QUANTILES.values()))
    profile = aggregate_by(
        readings,
        _GROUP_KEYS,
        "count(*) AS value_count",
        "min(sensor_value) AS min_value",
        "max(sensor_value) AS max_value",
        f"percentile_approx(sensor_value, array({quantiles_sql}), {int(accuracy)}) AS found",
    )
    estimates = (f"found[{i}] AS {name}" for i, name in enumerate(_QUANTILES))
    profile = materialize(profile.selectExpr("* EXCEPT (found)", *estimates))
    is_imprecise = " OR ".join(f"abs({name}) >= {_EXACT_BELOW}" for name in _QUANTILES)
    imprecise_profile = profile.where(is_imprecise)
    if imprecise_profile.isEmpty():
        return profile
    return profile.where(f"NOT ({is_imprecise})").union(
        _refine_percentiles(imprecise_profile, readings, accuracy)
    )


def _refine_percentiles(
    imprecise_profile: DataFrame, readings: DataFrame, accuracy: int
) -> DataFrame:
    """Recompute percentiles on offsets from the initial estimates to avoid precision loss."""

    def build_percentile_expr(name: str, quantile: float) -> str:
        offset = f"greatest({-_BLUR}, least({_BLUR}, sensor_value - {name}))"
        tolerance_filter = f"FILTER (WHERE abs(sensor_value - {name}) < {_BLUR})"
        estimate = f"{name} + percentile_approx({offset}, {quantile}, {int(accuracy)})"
        return f"""CAST(greatest(min(sensor_value) {tolerance_filter},
                                 least(max(sensor_value) {tolerance_filter}, {estimate})) AS {VALUE_TYPE})"""

    percentiles_sql = ", ".join(
        build_percentile_expr(*item) for item in _QUANTILES.items()
    )
    with_estimates = readings.join(broadcast_if_small(imprecise_profile), _GROUP_KEYS)
    return aggregate_by(
        with_estimates,
        imprecise_profile.columns,
        f"sort_array(array({percentiles_sql})) AS found",
    ).selectExpr(
        f"* EXCEPT (found, {', '.join(_QUANTILES)})",
        *(f"found[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
    )


def reporting_assets(*readings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Compute the reading count and approximate distinct asset count per hour and per day.

    Daily sketches are unions of hourly ones. Theta sketches are exact up to ``2 ** sketch_bits``
    assets, have under 1% error beyond that, and are unaffected by row order or duplicates.
    """
    all_readings = union_by_name(
        df.selectExpr("equipment_id", "reading_ts") for df in readings
    )
    hourly = aggregate_by(
        all_readings.where("equipment_id IS NOT NULL AND reading_ts IS NOT NULL"),
        ["window(reading_ts, '1 hour').start AS hour"],
        "count(*) AS readings",
        f"theta_sketch_agg(xxhash64(equipment_id), {int(sketch_bits)}) AS assets",
    )
    periods = hourly.selectExpr(
        f"stack(2, 'hour', hour, 'day', {truncate_to_day('hour')}) AS (period_kind, period_start)",
        "readings",
        "assets",
    )
    return aggregate_by(
        periods,
        ["period_kind", "period_start"],
        "sum(readings) AS reading_count",
        f"theta_sketch_estimate(theta_union_agg(assets, {int(sketch_bits)})) AS reporting_assets",
    )
