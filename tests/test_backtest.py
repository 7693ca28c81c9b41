"""Tests for the failure warning backtest: correctness on dense timelines and shuffle volume."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product

import pytest

from millwright.operators import joining
from millwright.plans.maintenance import failure_warning_backtest
from millwright.plans.sql import build_standalone_sql
from tests.support import assert_same_rows, make_source, run_sql
from tests.test_plans import count_shuffled_rows

START = datetime(2024, 1, 20)

# Per sensor: three normal values, one warning and one critical, given the fleet-wide thresholds.
LEVELS = {
    "vibration_mm_s": (1, 2, 3, 5.5, 7),
    "temperature_c": (20, 30, 40, 80, -30),
    "pressure_bar": (5, 6, 7, 11, 13),
    "current_a": (10, 20, 30, 46, 51),
    "operational_hours": (100, 200, 300, 46_000, 60_000),
}


def at(minutes: int) -> datetime:
    return START + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Build a synthetic fleet with nulls, duplicates and tied reading and failure timestamps."""
    choice = random.Random(1).choice
    assets = [f"A{i}" for i in range(12)]
    equipment_ids = [*assets, "unknown", None]
    timestamps = [*map(at, range(0, 480, 20)), None]

    def random_keys() -> dict:
        return dict(
            reading_id=choice("abc"),
            equipment_id=choice(equipment_ids),
            reading_ts=choice(timestamps),
        )

    wide_readings = [
        random_keys() | {s: choice([*LEVELS[s], None, None]) for s in LEVELS}
        for _ in range(300)
    ]
    long_readings = [
        random_keys()
        | dict(
            sensor_type=choice([sensor, "rpm", None]),
            sensor_value=choice([*levels, None]),
        )
        for sensor, levels in [*LEVELS.items()] * 60
    ]
    failures = [
        dict(
            equipment_id=choice([*equipment_ids, "silent"]),
            failure_date=choice([*timestamps, "2024-02-01"]),
        )
        for _ in range(120)
    ]
    return make_source(
        tmp_path_factory.mktemp("crowded"),
        equipment=[
            dict(equipment_id=asset_id, vibration_threshold=choice([None, 1, 9]))
            for asset_id in [*assets, "silent"]
        ],
        failure_history=failures + failures[:20],
        sensor_readings=wide_readings,
        sensor_readings_realtime=wide_readings[:50],
        sensor_values=long_readings,
    )


@pytest.mark.parametrize("broadcast_rows", [joining.BROADCAST_ROWS, 0])
def test_matches_reference_sql_with_nulls_duplicates_and_ties(
    spark, crowded, settings, monkeypatch, broadcast_rows
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joining, "BROADCAST_ROWS", broadcast_rows)
    expected = run_sql(build_standalone_sql("failure_warning_backtest"), crowded)
    assert set(expected["outcome"].to_pylist()) == {"WARNED", "MISSED", "NO_DATA"}
    assert_same_rows(failure_warning_backtest(spark, crowded), expected)


def test_readings_at_or_after_last_asset_failure_are_not_shuffled(spark, tmp_path):
    source = make_source(
        tmp_path,
        equipment=[dict(equipment_id=asset_id) for asset_id in "AB"],
        failure_history=[
            dict(equipment_id="A", failure_date=at(2)),
            dict(equipment_id="B", failure_date=at(5000)),
        ],
        sensor_readings=[
            dict(reading_id="r", equipment_id="A", reading_ts=at(minute), current_a=51)
            for minute in range(2000)
        ],
    )
    result_df = failure_warning_backtest(spark, source)
    assert 0 < count_shuffled_rows(result_df) < 50
    assert {row.equipment_id: row.warned_since for row in result_df.collect()} == dict(
        A=START, B=None
    )


def test_values_are_shuffled_once_then_aggregated_per_interval(
    spark, tmp_path, settings, monkeypatch
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    # This limit allows broadcasting the single asset row, but not its failures.
    monkeypatch.setattr(joining, "BROADCAST_ROWS", 1)
    hours = range(50)
    critical_values = {sensor: levels[-1] for sensor, levels in LEVELS.items()}
    source = make_source(
        tmp_path,
        equipment=[dict(equipment_id="A")],
        failure_history=[
            dict(equipment_id="A", failure_date=at(60 * hour + 60)) for hour in hours
        ],
        sensor_readings=[
            dict(
                reading_id="r",
                equipment_id="A",
                reading_ts=at(60 * hour),
                **critical_values,
            )
            for hour in hours
        ],
    )
    result_df = failure_warning_backtest(spark, source)
    n_values = len(LEVELS) * len(hours)
    n_failures = len(hours)
    n_intervals = len(hours) + 1
    assert 0 < count_shuffled_rows(result_df) <= n_values + n_failures + n_intervals
    actual = [(row.critical_sensors, row.warned_since) for row in result_df.collect()]
    assert actual == [(len(LEVELS), START)] * n_failures


def test_timestamp_and_id_ties_are_broken_by_value(spark, tmp_path):
    # Values are too low, normal, near the threshold and too high. The null reading IDs also tie.
    value_pairs = {
        f"{a} and {b}": (a, b) for a, b in product((-30, 20, 80, 90), repeat=2)
    }
    source = make_source(
        tmp_path,
        equipment=[dict(equipment_id=asset_id) for asset_id in value_pairs],
        failure_history=[
            dict(equipment_id=asset_id, failure_date=at(minute))
            for asset_id, minute in product(value_pairs, (70, 70, 80, 180))
        ],
        sensor_readings=[
            dict(equipment_id=asset_id, reading_ts=at(minute), temperature_c=value)
            for asset_id, (a, b) in value_pairs.items()
            for minute, value in [(0, 90), (70, a), (70, b)]
        ],
    )
    expected = run_sql(build_standalone_sql("failure_warning_backtest"), source)
    assert_same_rows(failure_warning_backtest(spark, source), expected)
