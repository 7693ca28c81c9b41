"""Boundary-value tests for the row-level rules."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from millwright.functions import calendar, chance, condition, remaining_life, text


def evaluate(spark, *expressions: str) -> tuple:
    return tuple(spark.range(1).selectExpr(*expressions).first())


def number(value, scale: int = 2) -> str:
    return f"CAST({'NULL' if value is None else value} AS DECIMAL(6, {scale}))"


@pytest.mark.parametrize(
    "vibration, vibration_limit, temperature, temperature_limit, status, score",
    [
        (2.5, 6, 45, 85, "HEALTHY", "47.1"),
        (5.4, 6, 45, 85, "HEALTHY", "10.0"),
        (5.6, 6, 45, 85, "WARNING", "6.7"),
        (7.2, 6, 45, 85, "WARNING", "-20.0"),
        (5.997, 6, 45, 85, "WARNING", "0.1"),
        (6.003, 6, 45, 85, "WARNING", "-0.1"),
        (2.5, 6, 96, 85, "WARNING", "-12.9"),
        (1, 6, -15.8, -18, "WARNING", "12.2"),
        (-0.95, -1, 45, 85, "CRITICAL", "5.0"),
        (1, 0, 45, 85, "WARNING", None),
        (None, 6, 45, 85, "HEALTHY", None),
    ],
)
def test_threshold_status_and_score(
    spark, vibration, vibration_limit, temperature, temperature_limit, status, score
):
    inputs = (
        number(vibration, 3),
        *map(number, (temperature, vibration_limit, temperature_limit)),
    )
    rules = (condition.threshold_status, condition.threshold_score)
    actual = evaluate(spark, *(rule(*inputs) for rule in rules))
    assert actual == (status, score and Decimal(score))


def test_severity_first_marks_vibration_above_limit_as_critical(spark):
    statuses = [
        condition.threshold_status(v, "45", "6", "85", True) for v in ("7.2", "6")
    ]
    assert evaluate(spark, *statuses) == ("CRITICAL", "WARNING")


@pytest.mark.parametrize(
    "days_since_failure, status, score, days, risk",
    [
        (100, "OFFLINE", 10, 5, "IMMINENT"),
        (365, "OFFLINE", 10, 135, "HEALTHY"),
        (7, "OPERATIONAL", 50, 7, "IMMINENT"),
        (6, "OPERATIONAL", 51, 8, "SOON"),
        (110, "WARNING", 50, 30, "SOON"),
        (109, "WARNING", 51, 31, "MONITOR"),
        (285, "CRITICAL", 20, 90, "MONITOR"),
        (365, "OPERATIONAL", 100, 365, "HEALTHY"),
    ],
)
def test_days_to_failure(spark, days_since_failure, status, score, days, risk):
    estimate = remaining_life.estimated_days(
        str(days_since_failure), f"'{status}'", number(score)
    )
    assert evaluate(spark, estimate, remaining_life.risk_band(estimate)) == (days, risk)


def test_round_and_clamp_days_propagates_null(spark):
    assert evaluate(spark, remaining_life.round_and_clamp_days("double(NULL)")) == (
        None,
    )


def test_terms_are_lowercase_alphanumeric_tokens(spark):
    tokens = evaluate(
        spark, text.terms("'AB-6208/2Z Wälzlager_ΟΔΟΣ ½🔧軸受'"), text.terms("NULL")
    )
    assert tokens == (["ab", "6208", "2z", "wälzlager", "οδος", "½", "軸受"], [])


def test_formats_sensor_labels_and_serial_ids(spark):
    labels = [
        text.sensor_label(f"'{limit.sensor_type}'") for limit in condition.SENSOR_LIMITS
    ]
    assert evaluate(spark, *labels) == (
        "Vibration",
        "Temperature",
        "Pressure",
        "Current",
        "Operational Hours",
    )
    serial_ids = [text.format_serial_id("'FN'", n) for n in ("7", "12345")]
    assert evaluate(spark, *serial_ids) == ("FN-0007", "FN-12345")


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${spark.app.name}", "a\nb", "%_", ""]
)
def test_string_literal_round_trips_special_characters(spark, value):
    assert evaluate(spark, text.string_literal(value)) == (value,)


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    # This time does not exist in the session time zone: it falls in the daylight saving gap.
    dst_gap_time = datetime(2024, 3, 10, 2, 45)
    end_ts, start_ts = map(
        calendar.timestamp_literal, (dst_gap_time, dst_gap_time - timedelta(hours=3))
    )
    assert evaluate(
        spark,
        calendar.truncate_to_hour(end_ts),
        calendar.hours_between(start_ts, end_ts),
        calendar.days_since(start_ts, date(2024, 3, 10)),
    ) == (datetime(2024, 3, 10, 2), 3.0, 1)


def test_timezone_aware_datetimes_are_converted_to_utc():
    local_time = datetime(2024, 1, 31, 1, tzinfo=timezone(timedelta(hours=8)))
    assert calendar.date_literal(local_time) == "DATE '2024-01-30'"
    assert calendar.timestamp_literal(local_time) == calendar.timestamp_literal(
        local_time.astimezone(UTC)
    )


def test_random_samples_are_uniform_and_uncorrelated(spark):
    samples = spark.range(122_000).selectExpr(
        f"{chance.random_int_between(-30, 30, 'string(id)', 42, 'noise')} AS noise",
        f"{chance.random_int_between(-30, 30, 'string(id)', 43, 'noise')} AS reseeded",
        f"int({chance.bernoulli_trial(0.2, 'string(id)', 42, 'split')}) AS held_out",
    )
    counts = dict(samples.groupBy("noise").count().collect())
    assert sorted(counts) == list(range(-30, 31))
    assert all(abs(count - 2000) < 200 for count in counts.values())
    holdout_fraction, *correlations = samples.selectExpr(
        "avg(held_out)", "corr(noise, held_out)", "corr(noise, reseeded)"
    ).first()
    assert holdout_fraction == pytest.approx(0.2, abs=0.005)
    assert all(abs(correlation) < 0.012 for correlation in correlations)
