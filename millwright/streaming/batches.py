"""Run a function on each micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.sources.tables import TableFolder

Clock = Callable[[], datetime]

EVERY_MINUTE = "1 minute"
EVERY_FIVE_MINUTES = "5 minutes"
EVERY_HOUR = "1 hour"
# Pass instead of an interval to process all available data and then stop (availableNow trigger).
CATCH_UP = None


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: TableFolder,
    query_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointed in ``target`` under ``query_name``.

    After a failure, Spark replays the uncommitted micro-batch with the same rows and batch ID,
    so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", f"{target.folder}/_progress/{query_name}"
    )
    trigger = (
        {"availableNow": True}
        if trigger_interval is CATCH_UP
        else {"processingTime": trigger_interval}
    )
    return writer.trigger(**trigger).start()


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch, possibly empty, on every trigger without changing the stream's rows.

    Tables that depend on the clock or on other tables must refresh even when the stream is idle.
    """
    heartbeat_stream = stream.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return stream.unionByName(
        heartbeat_stream.where("false").select(), allowMissingColumns=True
    )
