"""Build critical-asset notifications for technicians, for the current check or past checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from millwright.functions.calendar import (
    seconds_between,
    timestamp_literal,
    to_naive_utc,
)
from millwright.functions.condition import DEFAULT_POLICY, HealthPolicy
from millwright.operators.grouping import union_by_name, aggregate_by
from millwright.operators.health import HEALTH_COLUMNS, score_asset_health
from millwright.operators.ranking import ascending, with_group_row_number
from millwright.operators.readings import sensor_summary

SUBJECT = "CRITICAL: Equipment Health Alert"
CHECK_INTERVAL = timedelta(minutes=5)


def latest_check_time(
    as_of: datetime, interval: timedelta = CHECK_INTERVAL
) -> datetime:
    """Return the latest scheduled check time at or before ``as_of``."""
    as_of = to_naive_utc(as_of)
    return as_of - (as_of - datetime.min) % interval


def critical_assets(
    health: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the health rows that require a notification, with their message text in ``entry``."""
    return health.where(policy.needs_notification("health_score", "status")).selectExpr(
        "*",
        "concat(name, ' (health ', string(int(round(health_score))), ', ', status, ')') AS entry",
    )


def build_messages(critical: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Build one message per ``group_by`` key, listing its assets by ascending health score.

    Assets without a name are counted but not listed. Entries are sorted and concatenated in
    parallel within range partitions, so only the partial results are merged at the end.
    ``critical`` is scanned twice.
    """
    partitioned = critical.repartitionByRange(*group_by, "health_score", "equipment_id")
    partial_messages = _concat_entries(
        _to_message_entries(partitioned), [*group_by, "piece_no"]
    )
    return _format_messages(_concat_entries(partial_messages, group_by), group_by)


def build_paged_messages(
    critical: DataFrame, page_size: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``build_messages``, but split into numbered pages of at most ``page_size`` assets."""
    numbered = with_group_row_number(
        critical, group_by, ascending("health_score", "equipment_id"), "place"
    )
    paged = numbered.selectExpr("*", f"(place - 1) DIV {int(page_size)} + 1 AS page_no")
    return _format_messages(
        _concat_entries(_to_message_entries(paged), [*group_by, "page_no"]),
        [*group_by, "page_no"],
    )


def _to_message_entries(critical: DataFrame) -> DataFrame:
    return critical.selectExpr(
        "*",
        "spark_partition_id() AS piece_no",
        "struct(health_score, equipment_id) AS worst",
        "1L AS critical_assets",
    )


def _concat_entries(entries: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Sort and concatenate entries, or partial concatenations, into one string per group."""
    return aggregate_by(
        entries,
        group_by,
        "min(worst) AS worst",
        "sort_array(collect_list(struct(worst, entry))).entry AS entries",
        "sum(critical_assets) AS critical_assets",
    ).selectExpr("* EXCEPT (entries)", "nullif(array_join(entries, ', '), '') AS entry")


def _format_messages(concatenated: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return concatenated.where("critical_assets > 0").selectExpr(
        *group_by,
        f"'{SUBJECT}' AS subject",
        "coalesce(entry, '') AS message",
        "critical_assets",
    )


def find_critical_assets_per_check(
    equipment: DataFrame,
    history: DataFrame,
    realtime: DataFrame,
    long_readings: DataFrame,
    start: datetime,
    end: datetime,
    interval: timedelta = CHECK_INTERVAL,
    policy: HealthPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the ``critical_assets`` for every check in ``(start, end]``, with ``check_ts``.

    A check includes real-time readings ingested before it and other readings measured before it.
    All checks are computed in a single pass: each reading is assigned to the first check that
    includes it, an asset is scored only at checks where it has new readings, and each score is
    forward-filled until the next. An asset therefore has at most one row per check, regardless
    of how many readings it sends.
    """
    num_checks = (end - start) // interval
    interval_seconds = int(interval.total_seconds())
    start_ts = timestamp_literal(start)

    def assign_check_number(readings: DataFrame, ts_col: str) -> DataFrame:
        first_check = f"""
            IF({ts_col} < {start_ts}, 1, {seconds_between(start_ts, ts_col)} DIV {interval_seconds} + 1)"""
        before_cutoff = readings.where(
            f"{ts_col} < {timestamp_literal(start + num_checks * interval)}"
        )
        return before_cutoff.selectExpr("*", f"{first_check} AS check_no")

    updates = sensor_summary(
        union_by_name(
            [
                assign_check_number(history, "reading_ts"),
                assign_check_number(realtime, "ingested_at"),
            ]
        ),
        assign_check_number(long_readings, "reading_ts"),
        per=["check_no"],
    )
    asset_window = "OVER (PARTITION BY equipment_id ORDER BY check_no)"
    snapshots = updates.selectExpr(
        "equipment_id",
        "check_no",
        f"coalesce(lead(check_no) {asset_window} - 1, {num_checks}) AS last_check_no",
        *(
            f"max(latest_{name}) {asset_window} AS latest_{name}"
            for name in policy.sensor_types
        ),
    )
    health_periods = score_asset_health(equipment, snapshots, policy).where(
        "is_rated AND check_no <= last_check_no"
    )
    return (
        critical_assets(
            health_periods.selectExpr(*HEALTH_COLUMNS, "check_no", "last_check_no"),
            policy,
        )
        .selectExpr("*", "explode(sequence(check_no, last_check_no)) AS steps")
        .selectExpr(
            f"{start_ts} + steps * INTERVAL {interval_seconds} SECONDS AS check_ts",
            "equipment_id",
            "status",
            "health_score",
            "entry",
        )
    )


def summarize_checks(critical: DataFrame) -> DataFrame:
    """Count critical and offline assets and find the lowest-scoring asset per ``check_ts``."""
    return aggregate_by(
        critical,
        ["check_ts"],
        "count(*) AS critical_assets",
        "count_if(status = 'OFFLINE') AS offline_assets",
        "min(health_score) AS lowest_score",
        "min_by(equipment_id, struct(health_score, equipment_id)) AS worst_equipment_id",
    )
