"""The outbox table from which an email or paging service consumes notifications."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from millwright.functions.calendar import date_literal, timestamp_literal
from millwright.operators.notifications import (
    latest_check_time,
    build_messages,
    build_paged_messages,
)
from millwright.session import materialize
from millwright.sources.schemas import DATE, TEXT, TIME, WHOLE, make_schema
from millwright.sources.tables import TableFolder

OUTBOX_TABLE = "notification_outbox"
OUTBOX_SCHEMA = make_schema(check_ts=TIME, page_no=WHOLE, payload=TEXT, check_date=DATE)


class Outbox:
    """Stores one JSON ``payload`` (subject and message) per check that found critical assets.

    Publishing is idempotent: a check already in the outbox is never written again, so restarts and
    replays are safe. For channels with a message size limit, set ``page_size`` to paginate each
    check with at most that many assets per page.
    """

    def __init__(self, tables: TableFolder, page_size: int | None = None):
        self.tables = tables
        self.page_size = page_size

    def read(self) -> DataFrame:
        """Return all notifications published so far."""
        if not self.tables.exists(OUTBOX_TABLE):
            return self.tables.spark.createDataFrame([], OUTBOX_SCHEMA)
        return self.tables.read(OUTBOX_TABLE, OUTBOX_SCHEMA)

    def has_check(self, as_of: datetime) -> bool:
        """Return whether the latest check scheduled at or before ``as_of`` has been published."""
        check_ts = latest_check_time(as_of)
        predicate = f"check_date = {date_literal(check_ts)} AND check_ts = {timestamp_literal(check_ts)}"
        return (
            self.tables.exists(OUTBOX_TABLE)
            and not self.read().where(predicate).isEmpty()
        )

    def publish(self, critical_assets: DataFrame, as_of: datetime) -> DataFrame:
        """Call ``publish_checks`` for the latest check scheduled at or before ``as_of``."""
        check_ts = latest_check_time(as_of)
        timestamped_assets = critical_assets.selectExpr(
            "*", f"{timestamp_literal(check_ts)} AS check_ts"
        )
        return self.publish_checks(timestamped_assets, check_ts)

    def publish_checks(self, critical_assets: DataFrame, since: datetime) -> DataFrame:
        """Publish ``critical_assets``, whose ``check_ts`` values must not be before ``since``.

        Returns the messages for all input checks, including those already published.
        ``critical_assets`` is scanned twice, so it should be a stored or materialized table.
        """
        if self.page_size is None:
            pages = build_messages(critical_assets, ["check_ts"]).selectExpr(
                "*", "1L AS page_no"
            )
        else:
            pages = build_paged_messages(critical_assets, self.page_size, ["check_ts"])
        unpublished = pages = materialize(pages)
        if self.tables.exists(OUTBOX_TABLE):
            published = self.read().where(f"check_date >= {date_literal(since)}")
            unpublished = pages.join(published, "check_ts", "left_anti")
        if not unpublished.isEmpty():
            outbox_rows = unpublished.selectExpr(
                "check_ts",
                "page_no",
                "to_json(struct(subject, message)) AS payload",
                "CAST(check_ts AS DATE) AS check_date",
            )
            self.tables.append(OUTBOX_TABLE, outbox_rows, partition_by=["check_date"])
        return pages
