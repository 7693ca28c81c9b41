"""Update the maintenance backlog as work orders arrive and the date changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.calendar import utc_now
from millwright.operators.backlog import active_orders, maintenance_schedule
from millwright.sources.schemas import WORK_ORDERS
from millwright.sources.tables import TableFolder
from millwright.streaming.batches import (
    EVERY_MINUTE,
    Clock,
    for_each_batch,
    with_heartbeat,
)

SCHEDULE_TABLE = "maintenance_schedule"


def keep_maintenance_schedule(
    orders: DataFrame,
    source: TableFolder,
    target: TableFolder,
    every: str | None = EVERY_MINUTE,
    clock: Clock = utc_now,
) -> StreamingQuery:
    """Write each micro-batch's active orders to a new partition of ``maintenance_schedule``.

    On startup, and whenever the date changes, the table is instead rebuilt from a log of all
    active orders. This full refresh recomputes days overdue, picks up equipment changes in
    ``source`` and compacts the day's small partitions into one.
    """
    state = target.subfolder(f"_state/{SCHEDULE_TABLE}")
    last_rebuild_date: date | None = None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_rebuild_date
        today = clock().date()
        if today == last_rebuild_date and batch_df.isEmpty():
            return
        equipment = source.read("equipment")
        new_orders = state.put_batch("active_orders", batch_id, active_orders(batch_df))
        if today == last_rebuild_date:
            target.put_batch(
                SCHEDULE_TABLE,
                batch_id,
                maintenance_schedule(new_orders, equipment, today),
            )
        else:
            all_orders = state.read("active_orders", WORK_ORDERS)
            schedule = maintenance_schedule(all_orders, equipment, today)
            target.replace_batches(SCHEDULE_TABLE, batch_id, schedule)
            last_rebuild_date = today

    return for_each_batch(
        with_heartbeat(orders), process_batch, target, SCHEDULE_TABLE, every
    )


def read_schedule(target: TableFolder) -> DataFrame:
    """Read the backlog that ``keep_maintenance_schedule`` writes to ``target``."""
    return target.read(SCHEDULE_TABLE).drop("batch")
