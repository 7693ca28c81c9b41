"""Structured Streaming jobs that read a raw table and incrementally update an output table.

By default a job processes the data that has arrived since its last run, stops, and returns the
output table, which suits an external scheduler. With ``follow`` it instead runs continuously at
its default trigger interval, using wall-clock time, until it is stopped.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.calendar import resolve_as_of, utc_now
from millwright.operators.notifications import critical_assets
from millwright.plans.anomalies import SCORED_DAYS, training_cutoff
from millwright.plans.fleet import Fleet
from millwright.search.index import SearchIndex
from millwright.sources.landing import list_landing_files
from millwright.sources.outbox import Outbox
from millwright.sources.tables import TableFolder
from millwright.streaming.anomalies import keep_vibration_anomalies, read_anomalies
from millwright.streaming.backlog import keep_maintenance_schedule, read_schedule
from millwright.streaming.batches import CATCH_UP, Clock
from millwright.streaming.buckets import read_bucketed_table
from millwright.streaming.condition import DEFAULT_BUCKETS, ConditionMonitor
from millwright.streaming.ingest import ingest_live_files
from millwright.streaming.search_index import keep_search_index

_LIVE_READINGS_TABLE = "sensor_readings_realtime"


def _run_queries(*start_fns: Callable[..., StreamingQuery], follow: bool) -> None:
    """Run each query to completion in turn, or with ``follow`` concurrently until one terminates."""
    with ExitStack() as stack:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn() if follow else start_fn(every=CATCH_UP))
            stack.callback(queries[-1].stop)
            if not follow:
                queries[-1].awaitTermination()
        while all(query.isActive for query in queries):
            time.sleep(1)
    for query in queries:
        # All queries have terminated by now; this re-raises the exception if one failed.
        query.awaitTermination()


def _make_clock(as_of: datetime | None, follow: bool) -> Clock:
    fixed_time = resolve_as_of(as_of)
    return utc_now if follow else lambda: fixed_time


def _make_condition_monitor(
    fleet: Fleet, destination: str | None, follow: bool, buckets: int
) -> ConditionMonitor:
    return ConditionMonitor(
        stream=fleet.tables.stream(_LIVE_READINGS_TABLE),
        history=fleet.history,
        values=fleet.values,
        source=fleet.tables,
        target=TableFolder(fleet.tables.spark, destination),
        clock=_make_clock(fleet.as_of, follow),
        buckets=buckets,
    )


def realtime_ingest_stream(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Ingest live sensor files into the realtime table as they arrive, each file exactly once."""
    target = TableFolder(spark, destination)
    files_df = list_landing_files(TableFolder(spark, source), streaming=True)
    _run_queries(partial(ingest_live_files, files_df, target), follow=follow)
    return target.read(_LIVE_READINGS_TABLE)


def sensor_files_to_notification(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    follow: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Ingest sensor files, update fleet health and write critical-asset notifications to the outbox.

    Returns the assets that are critical after the last file is processed.
    """
    fleet = Fleet(spark, source)
    target = TableFolder(spark, destination)
    start_ingest = partial(
        ingest_live_files, list_landing_files(fleet.tables, streaming=True), target
    )
    target.files.make_folder(target.path(_LIVE_READINGS_TABLE))
    monitor = ConditionMonitor(
        stream=target.stream(_LIVE_READINGS_TABLE),
        history=fleet.readings,
        values=fleet.values,
        source=fleet.tables,
        target=target,
        clock=_make_clock(as_of, follow),
        buckets=buckets,
    )
    _run_queries(
        start_ingest,
        partial(monitor.keep_fleet_health, outbox=Outbox(target)),
        follow=follow,
    )
    critical_df = critical_assets(read_bucketed_table(target, "fleet_health"))
    return critical_df.selectExpr("equipment_id", "status", "health_score", "entry")


def threshold_health_stream(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    follow: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update each asset's threshold rating from the live readings, on a one-minute trigger."""
    monitor = _make_condition_monitor(
        Fleet(spark, source), destination, follow, buckets
    )
    _run_queries(monitor.keep_threshold_health, follow=follow)
    return read_bucketed_table(monitor.target, "threshold_health")


def fleet_health_stream(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    follow: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update health scores and statuses from the live readings, on a one-minute trigger."""
    monitor = _make_condition_monitor(
        Fleet(spark, source), destination, follow, buckets
    )
    _run_queries(monitor.keep_fleet_health, follow=follow)
    return read_bucketed_table(monitor.target, "fleet_health")


def sensor_alerts_stream(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    follow: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Raise, update and clear sensor alerts from the live readings, on a one-minute trigger."""
    monitor = _make_condition_monitor(
        Fleet(spark, source), destination, follow, buckets
    )
    _run_queries(monitor.keep_sensor_alerts, follow=follow)
    return read_bucketed_table(monitor.target, "sensor_alerts")


def rul_predictions_stream(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    follow: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Update days to failure and risk bands from the live readings, on a five-minute trigger."""
    monitor = _make_condition_monitor(
        Fleet(spark, source, as_of), destination, follow, buckets
    )
    _run_queries(monitor.keep_rul_predictions, follow=follow)
    return read_bucketed_table(monitor.target, "rul_predictions")


def maintenance_schedule_stream(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update the backlog as work orders arrive (one-minute trigger) and as the date changes."""
    tables = TableFolder(spark, source)
    target = TableFolder(spark, destination)
    start_query = partial(
        keep_maintenance_schedule, tables.stream("work_orders"), tables, target
    )
    _run_queries(partial(start_query, clock=_make_clock(as_of, follow)), follow=follow)
    return read_schedule(target)


def vibration_anomaly_stream(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    scored_days: int = SCORED_DAYS,
    follow: bool = False,
) -> DataFrame:
    """Update hourly vibration means and flag anomalies with models fitted once on historical data."""
    fleet = Fleet(spark, source)
    target = TableFolder(spark, destination)
    stream_df = fleet.tables.stream(_LIVE_READINGS_TABLE)
    cutoff = training_cutoff(as_of, scored_days)
    _run_queries(
        partial(keep_vibration_anomalies, stream_df, fleet.history, target, cutoff),
        follow=follow,
    )
    return read_anomalies(target)


def search_index_refresh(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert new and updated documents into the saved search index, on an hourly trigger."""
    doc_versions_df = TableFolder(spark, source).stream("maintenance_docs")
    target = TableFolder(spark, destination)
    _run_queries(partial(keep_search_index, doc_versions_df, target), follow=follow)
    postings_df = SearchIndex.load(target).postings
    return postings_df.selectExpr(
        "term", "doc_id", "term_count", "doc_length", "last_updated"
    )
