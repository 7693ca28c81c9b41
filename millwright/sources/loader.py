"""Load staged CSV files into raw tables, with exactly-once, all-or-nothing semantics per file."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.text import string_literal
from millwright.operators.grouping import aggregate_by
from millwright.operators.joining import broadcast_if_small
from millwright.session import materialize, run_together
from millwright.sources import csv_files
from millwright.sources.csv_files import FileFormat
from millwright.sources.landing import PendingFiles
from millwright.sources.schemas import TEXT, WHOLE, make_schema
from millwright.sources.tables import TableFolder, with_missing_columns

EXPORT_LEDGER_TABLE = "export_ledger"
LEDGER_SCHEMA = make_schema(
    file_path=TEXT,
    table_name=TEXT,
    load_status=TEXT,
    record_count=WHOLE,
    rows_loaded=WHOLE,
    null_values=WHOLE,
    bad_records=WHOLE,
    first_bad_record=WHOLE,
    run_id=TEXT,
)
# Ledger compaction: target entries per file, and the number of excess files allowed before it runs.
_ENTRIES_PER_FILE, _LOOSE_FILES = 1_000_000, 200


class FileLoader:
    """Appends files from landing folders to their target tables and tracks them in a ledger.

    The ledger has one row per processed file, loaded or rejected, and those files are never read
    again. Loaded rows carry ``file_path``, ``record_no`` and ``run_id`` for lineage.
    The ledger is periodically compacted and sorted by path, so a load scans only the range that
    covers the incoming paths.

    A load first stages its data rows, then its ledger rows, in its own directory under
    ``_pending``. It then commits by moving the files into the tables. A failure during staging
    leaves the tables unchanged, and an interrupted commit is completed by the next load. Only one
    loader may use a ledger at a time.
    """

    def __init__(self, tables: TableFolder, formats: Sequence[FileFormat], ledger: str):
        self.tables = tables
        self.formats = tuple(formats)
        self.ledger = ledger

    @classmethod
    def for_exports(
        cls, tables: TableFolder, formats: Sequence[FileFormat] = csv_files.EXPORTS
    ) -> FileLoader:
        """Create a loader for bulk exports, tracked in ``export_ledger``."""
        return cls(tables, formats, EXPORT_LEDGER_TABLE)

    @classmethod
    def for_live_feed(cls, tables: TableFolder) -> FileLoader:
        """Create a loader for live sensor files, tracked in ``live_feed_ledger``."""
        return cls(tables, [csv_files.LIVE_FEED], "live_feed_ledger")

    def report(self) -> DataFrame:
        """Return the load status of every file processed so far."""
        return self.tables.read(self.ledger, LEDGER_SCHEMA)

    def load(self, file_listing: DataFrame, run_id: str | None = None) -> None:
        """Load the files from ``list_landing_files`` that are not yet in the ledger."""
        work_dir = self._begin()
        files = PendingFiles(file_listing).of_formats(self.formats)
        if self.tables.exists(self.ledger):
            new_paths = materialize(self._unknown(files.names()))
            if not (new_count := new_paths.count()):
                return
            files = files.only(new_paths, new_count)

        validated = csv_files.validate_records(files.records(), self.formats)
        records = work_dir.replace("records", validated)
        self._write(records, work_dir.subfolder("new_rows"), run_id or uuid.uuid4().hex)
        self._finish(work_dir)

    def append_once(self, table: str, rows: DataFrame, name: str) -> None:
        """Append ``rows`` by column name, using ``name`` as an idempotency key in the ledger."""
        work_dir = self._begin()
        entry = self.tables.spark.range(1).selectExpr(
            f"{string_literal(name)} AS file_path"
        )
        if self.tables.exists(self.ledger) and self._unknown(entry).isEmpty():
            return
        staging = work_dir.subfolder("new_rows")
        row_count = staging.replace(table, self.tables.conformed(table, rows)).count()
        entry = entry.selectExpr(
            "*",
            f"{string_literal(table)} AS table_name",
            "'LOADED' AS load_status",
            *(
                f"{row_count}L AS {column}"
                for column in ("record_count", "rows_loaded")
            ),
        )
        staging.append(self.ledger, with_missing_columns(entry, LEDGER_SCHEMA))
        self._finish(work_dir)

    def _begin(self) -> TableFolder:
        """Recover any interrupted commits and return a working directory for this load."""
        self.tables.finish_swap(self.ledger)
        pending = self.tables.subfolder(f"_pending/{self.ledger}")
        for interrupted_load in pending.files.names_in(pending.folder):
            self._publish(pending.subfolder(f"{interrupted_load}/new_rows"))
        return pending.subfolder(uuid.uuid4().hex)

    def _finish(self, work_dir: TableFolder) -> None:
        self._publish(work_dir.subfolder("new_rows"))
        work_dir.files.remove(work_dir.folder)
        file_count = self.tables.files.file_count(self.tables.path(self.ledger))
        if file_count > _LOOSE_FILES:
            num_partitions = self.report().count() // _ENTRIES_PER_FILE + 1
            if file_count > num_partitions + _LOOSE_FILES:
                repartitioned = self.report().repartitionByRange(
                    num_partitions, "file_path"
                )
                self.tables.replace(
                    self.ledger, repartitioned.sortWithinPartitions("file_path")
                )

    def _unknown(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate rows whose ``file_path`` is not in the ledger."""
        path_stats = candidates.selectExpr(
            "min(file_path)", "max(file_path)", "count(*)"
        )
        min_path, max_path, count = path_stats.first()
        pruned_ledger = self.report().where(
            F.col("file_path").between(F.lit(min_path), F.lit(max_path))
        )
        processed = pruned_ledger.join(
            broadcast_if_small(candidates, count), "file_path", "left_semi"
        )
        return candidates.join(processed, "file_path", "left_anti")

    def _write(self, records: DataFrame, staging: TableFolder, run_id: str) -> None:
        def stage_rows(table: str, rows: DataFrame) -> None:
            staging.append(table, rows.withColumn("run_id", F.lit(run_id)))

        rejected_files = materialize(
            records.where("reason IS NOT NULL").select("file_path").distinct()
        )
        accepted_records = records.where("record_no IS NOT NULL").join(
            broadcast_if_small(rejected_files), "file_path", "left_anti"
        )
        writes = [
            partial(
                stage_rows, fmt.table, csv_files.to_typed_rows(accepted_records, fmt)
            )
            for fmt in self.formats
        ]
        run_together(self.tables.spark, writes)
        stage_rows(self.ledger, self._ledger_rows(records))

    def _ledger_rows(self, records: DataFrame) -> DataFrame:
        table_expr = csv_files.case_by_folder(
            self.formats, lambda fmt: string_literal(fmt.table)
        )
        null_count_expr = csv_files.case_by_folder(self.formats, FileFormat.null_count)
        is_valid = "count(reason) = 0"
        return aggregate_by(
            records,
            ["file_path", f"{table_expr} AS table_name"],
            f"IF({is_valid}, 'LOADED', 'REJECTED') AS load_status",
            "count(record_no) AS record_count",
            f"IF({is_valid}, count(record_no), 0) AS rows_loaded",
            f"IF({is_valid}, sum(IF(record_no IS NOT NULL, {null_count_expr}, 0)), 0) AS null_values",
            "count(reason) AS bad_records",
            "min(record_no) FILTER (WHERE reason IS NOT NULL) AS first_bad_record",
        )

    def _publish(self, staging: TableFolder) -> None:
        """Commit a fully staged load by moving its files into their tables, ledger last."""
        if staging.is_complete(self.ledger):
            for table in sorted(staging.names(), key=lambda name: name == self.ledger):
                self.tables.take_files_from(staging, table)
