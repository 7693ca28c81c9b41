"""A kept table equals the batch result, whatever the order of arrival, restarts or failures."""

from __future__ import annotations

import os
import random
import time
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from millwright.plans import live
from millwright.plans.sql import build_standalone_sql
from millwright.sources.outbox import Outbox
from millwright.sources.schemas import REALTIME_READINGS
from millwright.sources.tables import TableFolder
from millwright.streaming.backlog import keep_maintenance_schedule, read_schedule
from millwright.streaming.ingest import audit_loaded_files
from tests import csv_by_hand
from tests.support import (
    REPORTING_TIME,
    add_file,
    assert_same_rows,
    read_raw_tables,
    rows_by_key,
    make_source,
    run_sql,
)

# For each job: the table that it follows and the SQL of the table that it keeps.
STREAMS = {
    live.threshold_health_stream: ("sensor_readings_realtime", "threshold_health"),
    live.fleet_health_stream: ("sensor_readings_realtime", "fleet_health"),
    live.sensor_alerts_stream: ("sensor_readings_realtime", "sensor_alerts"),
    live.rul_predictions_stream: ("sensor_readings_realtime", "rul_predictions"),
    live.vibration_anomaly_stream: (
        "sensor_readings_realtime",
        "vibration_anomaly_stream",
    ),
    live.maintenance_schedule_stream: ("work_orders", "maintenance_schedule"),
    live.search_index_refresh: ("maintenance_docs", "search_postings"),
}


def hold_back_rows(
    source: str, followed: str, folder, waves: int
) -> tuple[str, list[pa.Table]]:
    """A copy of ``source`` without the followed table's rows, and those rows in shuffled waves."""
    tables = read_raw_tables(source)
    rows = tables.pop(followed)
    order = random.Random(5).sample(range(rows.num_rows), rows.num_rows)
    return make_source(folder, **tables), [
        rows.take(order[n::waves]) for n in range(waves)
    ]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_waves_with_restarts_and_a_repeated_batch(
    spark, awkward, tmp_path, target, monkeypatch, job
):
    followed, sql_name = STREAMS[job]
    source, waves = hold_back_rows(awkward, followed, tmp_path / "source", 3)
    add_file(source, followed, waves[0])
    job(spark, source, target.folder)

    # The second batch does all its work but dies before Spark records it as done.
    writer = type(spark.readStream.format("rate").load().writeStream)
    start_batches = writer.foreachBatch

    def dying(self, handle):
        return start_batches(self, lambda *batch: (handle(*batch), 1 / 0))

    add_file(source, followed, waves[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="by zero"
    ):
        patch.setattr(writer, "foreachBatch", dying)
        job(spark, source, target.folder)

    # The last file arrives with a timestamp from long before the others.
    os.utime(add_file(source, followed, waves[2]), (0, 0))
    expected = run_sql(build_standalone_sql(sql_name), awkward)
    assert_same_rows(job(spark, source, target.folder), expected)
    assert_same_rows(job(spark, source, target.folder), expected)


def test_a_trigger_rewrites_only_what_has_changed(spark, tmp_path, target):
    def reading(asset: str, day: int, current: int) -> dict:
        time = f"2024-01-{day}"
        return dict(
            reading_id="r", equipment_id=asset, reading_ts=time, current_a=current
        )

    def files() -> set[Path]:
        found = Path(target.folder).rglob("part-*.parquet")
        return {file for file in found if "_spare" not in file.parts}

    def refresh() -> tuple[set[str], list[str]]:
        """The alerting assets, and the bucket of each folder that was written."""
        before = files()
        alerting = rows_by_key(
            live.sensor_alerts_stream(spark, source, target.folder), "equipment_id"
        )
        return set(alerting), [
            folder.name for folder in {new.parent for new in files() - before}
        ]

    source = make_source(
        tmp_path / "source",
        equipment=[dict(equipment_id=asset) for asset in "ABC"],
        sensor_readings=[reading(asset, 20, 99) for asset in "ABCD"],
    )
    live.sensor_alerts_stream(spark, source, target.folder, buckets=64)
    assert refresh() == ({"A", "B", "C"}, [])

    add_file(source, "sensor_readings_realtime", [reading("B", 21, 1)])
    alerting, (state_bucket, table_bucket) = refresh()
    assert alerting == {"A", "C"} and state_bucket == table_bucket

    add_file(source, "equipment", [dict(equipment_id="D")])
    assert refresh()[0] == {"A", "C", "D"}
    assert refresh()[1] == []


def test_predictions_follow_the_date_without_new_readings(spark, small, target):
    live.rul_predictions_stream(
        spark, small, target.folder, REPORTING_TIME - timedelta(days=9)
    )
    kept = live.rul_predictions_stream(spark, small, target.folder, REPORTING_TIME)
    assert_same_rows(kept, run_sql(build_standalone_sql("rul_predictions"), small))


def test_a_folder_name_may_look_like_a_pattern(spark, small, tmp_path):
    kept = live.sensor_files_to_notification(spark, small, str(tmp_path / "live [new]"))
    assert_same_rows(kept, live.sensor_files_to_notification(spark, small))


def test_files_announced_again_after_a_restart_load_once(
    spark, medium, tmp_path, target
):
    source, waves = hold_back_rows(medium, "staged_files", tmp_path / "source", 2)
    for wave in (waves[0], pa.concat_tables(waves), waves[1]):
        add_file(source, "staged_files", wave)
        live.realtime_ingest_stream(spark, source, target.folder)
    files = csv_by_hand.read_files(pa.concat_tables(waves).to_pylist(), "realtime")
    audit = rows_by_key(audit_loaded_files(target), "file_path")
    assert {path: row["rows_loaded"] for path, row in audit.items()} == {
        file.path: len(file.rows) for file in files if file.rows
    }
    assert len({row["run_id"] for row in audit.values()}) == 2


def test_landing_files_end_in_one_notification_per_check(
    spark, medium, tmp_path, target
):
    source, waves = hold_back_rows(medium, "staged_files", tmp_path / "source", 2)
    later = REPORTING_TIME + timedelta(minutes=5)
    idle = later + timedelta(minutes=5)
    for wave, as_of in zip([*waves, *waves], (REPORTING_TIME, later, later, idle)):
        add_file(source, "staged_files", wave)
        critical = live.sensor_files_to_notification(
            spark, source, target.folder, as_of
        ).toArrow()
    assert sorted(rows_by_key(Outbox(target).read(), "check_ts")) == [
        REPORTING_TIME,
        later,
        idle,
    ]

    files = csv_by_hand.read_files(pa.concat_tables(waves).to_pylist(), "realtime")
    landed = [
        dict(zip(REALTIME_READINGS.names, row)) for file in files for row in file.rows
    ]
    add_file(source, "sensor_readings_realtime", landed)
    assert_same_rows(
        critical, run_sql(build_standalone_sql("critical_entries"), source)
    )


def test_a_running_backlog_takes_in_orders_and_notices_midnight(
    spark, tmp_path, target
):
    order = dict(
        wo_id="W", equipment_id="A", status="OPEN", scheduled_date=REPORTING_TIME
    )
    equipment = [dict(equipment_id="A")]
    folder = make_source(tmp_path / "source", equipment=equipment, work_orders=[order])
    source = TableFolder(spark, folder)
    now = [REPORTING_TIME]
    query = keep_maintenance_schedule(
        source.stream("work_orders"), source, target, "200 milliseconds", lambda: now[0]
    )

    def days_overdue_after_more_batches() -> list[int]:
        def done() -> int:
            return query.lastProgress.batchId if query.lastProgress else -1

        wanted = done() + 3
        deadline = time.monotonic() + 120
        while done() < wanted:
            assert not query.awaitTermination(1) and time.monotonic() < deadline
        return [row.days_overdue for row in read_schedule(target).collect()]

    try:
        assert days_overdue_after_more_batches() == [0]
        add_file(folder, "work_orders", [order])
        assert days_overdue_after_more_batches() == [0, 0]
        now[0] += timedelta(days=1)
        assert days_overdue_after_more_batches() == [1, 1]
    finally:
        query.stop()
