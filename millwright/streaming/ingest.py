"""Ingest live sensor files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.operators.grouping import aggregate_by
from millwright.sources.csv_files import LIVE_FEED
from millwright.sources.loader import FileLoader
from millwright.sources.schemas import REALTIME_READINGS, TEXT, make_schema
from millwright.sources.tables import TableFolder
from millwright.streaming.batches import for_each_batch

DEFAULT_TRIGGER_INTERVAL = "10 seconds"


def ingest_live_files(
    staged: DataFrame,
    target: TableFolder,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    run_id: str | None = None,
) -> StreamingQuery:
    """Load each file in a ``list_landing_files`` stream into ``sensor_readings_realtime`` once.

    A file with a bad record is marked REJECTED in the ledger and the stream continues. The ledger
    is a table rather than streaming state, so duplicate file notifications are detected no matter
    how late they arrive.
    """
    loader = FileLoader.for_live_feed(target)
    target.files.make_folder(target.path(LIVE_FEED.table))
    return for_each_batch(
        staged,
        lambda files_df, _: loader.load(files_df, run_id),
        target,
        "live_feed",
        every,
    )


def audit_loaded_files(target: TableFolder) -> DataFrame:
    """Return the run ID and load statistics for each source file in the realtime table."""
    readings = target.read(
        LIVE_FEED.table, make_schema(REALTIME_READINGS, file_path=TEXT, run_id=TEXT)
    )
    return aggregate_by(
        readings,
        ["file_path"],
        "min(run_id) AS run_id",
        "count(*) AS rows_loaded",
        "count(DISTINCT equipment_id) AS assets",
        "max(reading_ts) AS newest_reading_ts",
    )
