"""Read and write named Parquet tables stored under a common directory."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millwright.session import new_output_folder
from millwright.sources.filesystem import FILE_STREAM_OPTIONS, FileSystem, escape_glob
from millwright.sources.schemas import RAW_TABLES

_MAX_CONCURRENT_MOVES = 32


class TableFolder:
    """Reads and writes tables at ``<folder>/<name>.parquet``, each a file or a directory.

    If ``folder`` is omitted, a new one under the session's shared folder is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_output_folder(spark)).rstrip("/")

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def subfolder(self, name: str) -> TableFolder:
        return TableFolder(self.spark, f"{self.folder}/{name}")

    def names(self) -> list[str]:
        entries = self.files.names_in(self.folder)
        tables = [entry for entry in entries if entry.endswith(".parquet")]
        return sorted(table.removesuffix(".parquet") for table in tables)

    def exists(self, name: str) -> bool:
        return self.files.exists(self.path(name))

    def is_complete(self, name: str, batch_id: int | None = None) -> bool:
        """Return whether the table, or one ``put_batch`` partition, has a ``_SUCCESS`` marker."""
        batch_suffix = "" if batch_id is None else f"/batch={batch_id}"
        return self.files.exists(f"{self.path(name)}{batch_suffix}/_SUCCESS")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Raw tables default to their declared schema, avoiding a footer scan."""
        schema = schema or RAW_TABLES.get(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(escape_glob(self.path(name)))

    def read_all_columns(self, name: str) -> DataFrame:
        """Read a table, merging the schemas of all its files."""
        return self.spark.read.parquet(escape_glob(self.path(name)), mergeSchema=True)

    def stream(self, name: str) -> DataFrame:
        """Read a raw table as a stream: existing files first, then new ones as they arrive."""
        reader = self.spark.readStream.schema(RAW_TABLES[name]).options(
            **FILE_STREAM_OPTIONS
        )
        # The streaming file source only accepts a single file if it is given as a glob pattern.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")

    def read_if_any(self, name: str) -> DataFrame:
        """Read an optional raw table, returning an empty DataFrame if it does not exist."""
        if self.exists(name):
            return self.read(name)
        return with_missing_columns(
            self.spark.range(0).select(), RAW_TABLES[name]
        ).limit(0)

    def version(self, name: str) -> str:
        """Return a short hash that changes whenever a table file is added, removed or rewritten."""
        listing = repr(sorted(self.read(name).inputFiles())) + self.files.stamp(
            self.path(name)
        )
        return hashlib.sha256(listing.encode()).hexdigest()[:16]

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written data.

        An existing table is double-buffered: the data is written to a staging path under
        ``_spare`` and swapped in only after the write succeeds. A failed write therefore leaves
        the table intact, and ``df`` may be derived from the table itself. After the swap, the
        staging path holds the previous version.
        """
        self.finish_swap(name)
        if self.exists(name):
            _write(df, self._spare(name), "overwrite", partition_by)
            self.files.move(self.path(name), f"{self._spare(name)}.outgoing")
            self.finish_swap(name)
        else:
            _write(df, self.path(name), "overwrite", partition_by)
        return self.read(name, df.schema)

    def finish_swap(self, name: str) -> None:
        """Complete a ``replace`` whose data has been staged but not yet fully swapped in."""
        outgoing_path = f"{self._spare(name)}.outgoing"
        if self.files.exists(outgoing_path):
            if not self.exists(name):
                self.files.move(self._spare(name), self.path(name))
            self.files.move(outgoing_path, self._spare(name))

    def _spare(self, name: str) -> str:
        return f"{self.folder}/_spare/{name}"

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        _write(df, self.path(name), "overwrite", partition_by, dynamic=True)

    def empty_partition(
        self, name: str, partition: str, template_df: DataFrame
    ) -> None:
        """Truncate a partition, such as ``bucket=3``, using the schema of ``template_df``."""
        _write(template_df.limit(0), f"{self.path(name)}/{partition}", "overwrite")

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        _write(df, self.path(name), "append", partition_by)

    def take_files_from(self, other: TableFolder, name: str) -> None:
        """Append another folder's table by moving its files. Safe to retry if interrupted."""
        source, target = other.path(name), self.path(name)
        self.files.make_folder(target)
        files = [
            file for file in self.files.names_in(source) if file.endswith(".parquet")
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            futures = [
                pool.submit(self.files.move, f"{source}/{f}", f"{target}/{f}")
                for f in files
            ]
        for future in futures:
            future.result()

    def conformed(self, name: str, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table's schema, filling missing columns with nulls."""
        schema = self.read_all_columns(name).schema
        unknown_columns = [
            column for column in df.columns if column not in schema.names
        ]
        if unknown_columns:
            raise ValueError(f"Table {name} has no column {', '.join(unknown_columns)}")
        return with_missing_columns(df, schema).to(schema)

    def append_by_name(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` by column name, with missing columns as null, and return the full table."""
        df = self.conformed(name, df)
        self.append(name, df)
        return self.read(name, df.schema)

    def add_columns(self, name: str, schema: StructType) -> None:
        """Add any missing ``schema`` fields as nullable columns, without rewriting existing data."""
        existing_df = self.read_all_columns(name)
        if not set(schema.names) <= set(existing_df.columns):
            self.append(name, with_missing_columns(existing_df.limit(0), schema))

    def put_batch(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a micro-batch to the partition ``batch=<id>``, so replays are idempotent."""
        path = f"{self.path(name)}/batch={batch_id}"
        _write(df, path, "overwrite")
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def replace_batches(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Overwrite all existing batches with ``df`` as a single batch."""
        self.replace(name, df.withColumn("batch", F.lit(batch_id)), ["batch"])
        if not self.batch_ids(name):
            # An empty partitioned write produces no data files, so the schema would be lost.
            self.put_batch(name, batch_id, df.limit(0))

    def batch_ids(self, name: str) -> list[int]:
        """Return the table's batch IDs in ascending order."""
        parts = (entry.partition("=") for entry in self.files.names_in(self.path(name)))
        return sorted(int(value) for key, _, value in parts if key == "batch")


def _write(
    df: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
) -> None:
    """Write Parquet, overriding the two session settings that failure recovery relies on."""
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if dynamic else "static"
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, mode=mode, partitionBy=list(partition_by) or None)


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    missing = [field for field in schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def register_views(views: Mapping[str, DataFrame]) -> None:
    for name, df in views.items():
        register_view(name, df)
