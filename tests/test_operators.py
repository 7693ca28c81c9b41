"""Tests for the fleet operators, covering worked examples and configuration options."""

from __future__ import annotations

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from millwright.functions.condition import HealthPolicy, SensorLimit
from millwright.operators import (
    alerts,
    assets,
    health,
    profiling,
    ranking,
    readings,
    summaries,
)
from millwright.operators.backlog import (
    aggregate_backlog_by_asset,
    maintenance_schedule,
)
from millwright.plans import assets as asset_jobs
from millwright.plans import build, condition, reports, telemetry
from millwright.plans.fleet import Fleet
from millwright.plans.sql import build_standalone_sql
from millwright.sources.outbox import Outbox
from tests.support import (
    REPORTING_TIME,
    assert_same_rows,
    rows_by_key,
    make_source,
    records,
    run_sql,
)


def series(
    equipment_id: str, sensor: str, *values: float, hours_apart: int = 1
) -> list[dict]:
    start = datetime(2024, 1, 20)
    return [
        {"reading_id": "r", "equipment_id": equipment_id, sensor: value}
        | {"reading_ts": start + timedelta(hours=step * hours_apart)}
        for step, value in enumerate(values)
    ]


def failing_reading(equipment_id: str) -> dict:
    out_of_range_values = dict(temperature_c=99, pressure_bar=15, current_a=70)
    return series(equipment_id, "vibration_mm_s", 9)[0] | out_of_range_values


def test_hours_to_breach(table):
    equipment = [
        dict(equipment_id=name) for name in ("rising", "once", "draining", "easing")
    ]
    equipment.append(dict(equipment_id="cold", temperature_threshold=-15))
    rows = [
        *series("rising", "vibration_mm_s", 5.2, 5.4, 5.6, hours_apart=13),
        *series("cold", "temperature_c", -16.6, -15.8, hours_apart=57),
        *series("once", "current_a", 60),
        *series("draining", "pressure_bar", 9, 9, 3, 2.5, 2, 1.5, 1),
        *series("easing", "current_a", 70, 60),
    ]
    trends = readings.sensor_trends(
        readings.get_recent_values(table("sensor_readings", rows))
    )
    alerts_df = alerts.sensor_alerts(table("equipment", equipment), trends)
    assert_same_rows(
        alerts_df.select(
            "equipment_id", "trend_direction", "hours_to_breach_estimate", "is_breached"
        ),
        [
            ("rising", "INCREASING", 26, False),
            ("cold", "INCREASING", 57, False),
            ("once", "STABLE", None, True),
            ("draining", "DECREASING", -2, True),
            ("easing", "DECREASING", None, True),
        ],
    )


def test_alert_counts_at_zero_and_six_hour_boundaries(spark):
    alerts_df = spark.sql("""
        SELECT 'INCREASING' AS trend_direction,
               explode(array(-12D, 0D, 3D, 6D, NULL)) AS hours_to_breach_estimate""")
    assert tuple(summaries.alert_kpis(alerts_df).first()) == (5, 1, 5, 3)
    assert alerts.with_alert_flags(alerts_df).where("is_upcoming").count() == 1


def test_sensor_summary_includes_peak_and_latest_values(table):
    wide_df = table("sensor_readings", series("A", "vibration_mm_s", 9, 2, None))
    summary = readings.sensor_summary(wide_df).first()
    assert (summary.peak_vibration_mm_s, summary.latest_vibration_mm_s.value) == (9, 2)


@pytest.mark.parametrize("points", [1, 5])
def test_recent_values_are_exact_with_tied_timestamps(table, points):
    rng, rows = random.Random(4), []
    for ties in range(1, 30):
        for _ in range(ties):
            values = {
                sensor: rng.choice([1, 2, 3]) for sensor in readings.SENSOR_COLUMNS
            }
            rows += [series(f"A-{ties}", "current_a", 0)[0] | values] * rng.choice(
                [1, 1, 1, 7]
            )
        rows += [
            row | values for row in series(f"A-{ties}", "current_a", *range(ties % 7))
        ]
    wide_df = table("sensor_readings", rows).repartition(5)
    expected = readings.keep_recent(readings.readings_long(wide_df), points)
    assert_same_rows(readings.get_recent_values(wide_df, points=points), expected)


@pytest.mark.parametrize("points", [1, 5])
def test_prefilter_preserves_recent_values_with_nulls_ties_and_duplicates(
    table, points
):
    rng, rows = random.Random(6), []
    for _ in range(3000):
        day = rng.choice([None, *range(10, 30)])
        reading = dict(
            reading_id=rng.choice(["a", "b", None]),
            equipment_id=rng.choice(["A", "B", None]),
            reading_ts=day and f"2024-01-{day}",
            vibration_mm_s=rng.choice([None, *range(9)]),
            temperature_c=rng.choice([None, *range(9)]),
            current_a=rng.randrange(9) if day == 10 else None,
        )
        rows += [reading] * rng.choice([1, 1, 1, 2])
    wide_df = table("sensor_readings", rows).repartition(5)
    actual = readings.get_recent_values(
        readings.prefilter_recent_readings(wide_df, points), points=points
    )
    assert_same_rows(
        actual, readings.keep_recent(readings.readings_long(wide_df), points)
    )


def test_health_policy_supports_custom_sensors_and_weights(spark, table):
    policy = HealthPolicy(
        limits=(SensorLimit("rpm", "1/min", 0, 3000),), critical_sensor_cost=75
    )
    overspeed_reading = series("A", "sensor_value", 3100)[0] | {"sensor_type": "rpm"}
    summary = readings.sensor_summary(None, table("sensor_values", [overspeed_reading]))
    equipment = table("equipment", [dict(equipment_id="A")])
    health_row = health.fleet_health(equipment, summary, policy).first()
    assert (health_row.health_score, health_row.status) == (25, "CRITICAL")
    assert_same_rows(health.sensor_limits(spark, policy), [("rpm", "1/min", 0, 3000)])


def test_backlog_kpis(table):
    orders = [
        dict(equipment_id="A", status="OPEN", cost_usd=100)
        | {"scheduled_date": REPORTING_TIME - timedelta(days=days)}
        for days in (-5, 0, 10, 300)
    ]
    equipment = table("equipment", [dict(equipment_id="A")])
    schedule = maintenance_schedule(
        table("work_orders", orders), equipment, REPORTING_TIME
    )
    kpis = summaries.backlog_kpis(aggregate_backlog_by_asset(schedule))
    assert tuple(kpis.first()) == (4, 2, 50, 155, True, 400)


def test_assets_are_distributed_evenly_across_production_lines(table):
    equipment = table("equipment", [dict(equipment_id=f"E-{n}") for n in range(100)])
    lines = [dict(production_line=f"L{n}", plant_name="AAABBBCC"[n]) for n in range(8)]
    hierarchy = records(
        assets.plant_hierarchy(equipment, table("production_lines", lines))
    )
    assert Counter(row["plant_name"] for row in hierarchy) == {
        "A": 39,
        "B": 37,
        "C": 24,
    }


def test_asset_health_optionally_keeps_assets_missing_from_hierarchy(spark, small):
    fleet = Fleet(spark, small)
    empty_hierarchy = fleet.hierarchy.limit(0)
    assert assets.asset_health(empty_hierarchy, fleet.health).isEmpty()
    health_df = assets.asset_health(empty_hierarchy, fleet.health, keep_unplaced=True)
    hierarchy_columns = ("plant_name", "production_line")
    rollup = assets.sensor_rollup(health_df, fleet.alerts)
    assert_same_rows(
        rollup.drop(*hierarchy_columns), fleet.rollup.drop(*hierarchy_columns)
    )


def test_row_numbers_across_range_partitions_with_skewed_group(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [(rng.choice([*"aaabc", None]), rng.randrange(40), n) for n in range(3000)]
    df = spark.createDataFrame(rows, "line STRING, score INT, id INT")
    order = ranking.descending("score") + ranking.ascending("id")
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))

    expected_global = [(row_number, *row) for row_number, row in enumerate(sorted_rows)]
    assert_same_rows(ranking.with_row_number(df, order, start=0), expected_global)

    group_counts, expected_by_group = Counter(), []
    for row in sorted_rows:
        group_counts[row[0]] += 1
        expected_by_group.append((*row, group_counts[row[0]]))
    assert_same_rows(
        ranking.with_group_row_number(df, ["line"], order, "place"), expected_by_group
    )


def test_json_properties_match_non_null_values(spark, awkward):
    health_rows = rows_by_key(
        run_sql(build_standalone_sql("fleet_health"), awkward), "equipment_id"
    )
    exported = rows_by_key(
        asset_jobs.asset_model_by_location(spark, awkward), "asset_id"
    )
    assert exported.keys() == health_rows.keys()
    for asset_id, row in health_rows.items():
        row["last_maintenance"] = (
            row["last_maintenance"] and row["last_maintenance"].isoformat()
        )
        expected = {
            name: row[name]
            for name in assets.PROPERTY_TYPES
            if row.get(name) is not None
        }
        assert (
            json.loads(exported[asset_id]["properties_json"], parse_float=Decimal)
            == expected
        )
        assert exported[asset_id]["parent_asset"] == row["location"]


def test_registry_sync_is_idempotent(spark, awkward, target):
    first_run = records(asset_jobs.asset_registry_sync(spark, awkward, target.folder))
    second_run = records(asset_jobs.asset_registry_sync(spark, awkward, target.folder))
    assert "CREATED" not in {row["outcome"] for row in second_run}
    before = rows_by_key(
        Fleet(spark, awkward).tables.read("registered_assets"), "registry_id"
    )
    after = rows_by_key(target.read("registered_assets"), "registry_id")
    assert {key: after.pop(key) for key in before} == before
    created = sorted(
        row["asset_name"] for row in first_run if row["outcome"] == "CREATED"
    )
    assert created and created == sorted(row["asset_name"] for row in after.values())


def test_rebuild_overwrites_existing_tables(spark, awkward, small, target):
    build.build_derived_tables(spark, awkward, target.folder)
    build.build_derived_tables(spark, small, target.folder)
    assert len(target.names()) == 11
    for name in target.names():
        stored = target.read(name)
        stored = (
            assets.unpack_properties(stored)
            if "properties" in stored.columns
            else stored
        )
        assert_same_rows(stored, run_sql(build_standalone_sql(name), small))


def test_semantic_views_have_column_comments_and_do_not_shadow_tables(spark, small):
    Fleet(spark, small).equipment.createOrReplaceTempView("equipment")
    reports.semantic_views(spark, small)
    for view in ("analytics_equipment", "analytics_alerts", "analytics_work_orders"):
        assert all(column.comment for column in spark.sql(f"DESCRIBE {view}").collect())
    assert "manufacturer" in spark.table("equipment").columns


def test_headline_defaults_to_equipment_id_and_six_hours(spark, tmp_path):
    source = make_source(
        tmp_path,
        equipment=[dict(equipment_id="P-7")],
        sensor_readings=[failing_reading("P-7")],
    )
    row = reports.fleet_headline(spark, source).first()
    assert row.sensor_label == "Current"
    assert (row.breach_state, row.hours_to_breach) == ("APPROACHING", 6)
    assert all(part in row.headline for part in ("P-7", "Current", "10%"))


def test_headline_is_empty_when_worst_asset_has_no_alert(spark, tmp_path):
    source = make_source(
        tmp_path,
        equipment=[dict(equipment_id="P-7", status="OFFLINE")],
        sensor_readings=series("P-7", "current_a", 20),
    )
    assert reports.fleet_headline(spark, source).isEmpty()


def test_notification_is_published_once_per_triggered_check(
    spark, tmp_path, empty, target
):
    condition.critical_notification(spark, empty, target.folder)
    assert target.names() == []

    source = make_source(
        tmp_path / "source",
        equipment=[
            dict(equipment_id="A", equipment_name='Mill "1"'),
            dict(equipment_id="B"),
        ],
        sensor_readings=[failing_reading("A"), failing_reading("B")],
    )
    for minutes in (0, 4, 5):
        as_of = REPORTING_TIME + timedelta(minutes=minutes)
        condition.critical_notification(spark, source, target.folder, as_of)
    messages = rows_by_key(Outbox(target).read(), "check_ts")
    assert sorted(messages) == [REPORTING_TIME, REPORTING_TIME + timedelta(minutes=5)]
    assert json.loads(messages[REPORTING_TIME]["payload"]) == {
        "subject": "CRITICAL: Equipment Health Alert",
        "message": 'Mill "1" (health 10, CRITICAL)',
    }


def test_replay_does_not_publish_duplicate_notifications(spark, awkward, target):
    condition.critical_alert_outbox(spark, awkward, target.folder, hours=6)
    fired = rows_by_key(
        condition.critical_alert_outbox(spark, awkward, target.folder), "check_ts"
    )
    assert (
        fired and rows_by_key(Outbox(target).read(), "check_ts").keys() == fired.keys()
    )


def make_critical_assets(spark, count: int):
    return spark.range(count).selectExpr(
        "string(id) AS equipment_id", "-id AS health_score", "string(id) AS entry"
    )


def test_outbox_publishes_large_check_as_single_message(spark, target, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    Outbox(target).publish(make_critical_assets(spark, 100_001), REPORTING_TIME)
    [message] = records(Outbox(target).read())
    assert json.loads(message["payload"])["message"] == ", ".join(
        map(str, range(100_000, -1, -1))
    )


def test_outbox_paginates_when_page_size_is_set(spark, target):
    Outbox(target, page_size=4).publish(make_critical_assets(spark, 10), REPORTING_TIME)
    pages = rows_by_key(Outbox(target).read(), "page_no")
    messages = [
        json.loads(pages[page_no]["payload"])["message"] for page_no in sorted(pages)
    ]
    assert messages == ["9, 8, 7, 6", "5, 4, 3, 2", "1, 0"]


def test_percentiles_preserve_bigint_precision(table):
    counters = [2**63 - 1 - 7 * step for step in range(100)]
    rows = [
        dict(equipment_id="A", operational_hours=n, current_a=1.25) for n in counters
    ]
    percentiles = profiling.sensor_percentiles(
        table("equipment", [dict(equipment_id="A", equipment_type="Pump")]),
        table("sensor_readings", rows),
        table("sensor_values", []),
    )
    assert_same_rows(
        percentiles.select("sensor_type", "p50", "p95", "p99"),
        [
            ("operational_hours", counters[50], counters[5], counters[1]),
            ("current_a", *[1.25] * 3),
        ],
    )


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_approximate_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    source = request.getfixturevalue(data)
    key_columns = ("equipment_type", "sensor_type")
    groups = rows_by_key(
        run_sql(build_standalone_sql("sorted_sensor_values"), source), *key_columns
    )
    profile = rows_by_key(
        telemetry.approximate_sensor_percentiles(spark, source), *key_columns
    )
    assert profile.keys() == groups.keys()
    for group, row in profile.items():
        values = groups[group]["sensor_values"]
        size = len(values)
        assert row["value_count"] == size
        assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                max(min_rank - quantile * size, quantile * size - max_rank)
                <= 0.001 * size + 1
            )


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_approximate_asset_count_is_exact_for_small_fleets(spark, request, data):
    source = request.getfixturevalue(data)
    expected = run_sql(build_standalone_sql("exact_reporting_assets"), source)
    assert_same_rows(telemetry.approximate_reporting_assets(spark, source), expected)


def test_approximate_asset_count_is_accurate_for_large_fleets_and_ignores_duplicates(
    spark,
):
    readings_df = spark.range(300_000).selectExpr(
        "string(id) AS equipment_id",
        "TIMESTAMP_NTZ '2024-01-30 10:15:00' AS reading_ts",
    )
    baseline = rows_by_key(profiling.reporting_assets(readings_df), "period_kind")
    duplicates_df = readings_df.repartition(3)
    with_duplicates = rows_by_key(
        profiling.reporting_assets(readings_df, duplicates_df), "period_kind"
    )
    for period in ("hour", "day"):
        assert baseline[period]["reporting_assets"] == pytest.approx(300_000, rel=0.03)
        assert (
            baseline[period]["reporting_assets"]
            == with_duplicates[period]["reporting_assets"]
        )
