"""Discover CSV files to load, stored as staging table rows or as files in a landing folder.

Both sources can be listed without reading file contents, so a load reads only the new files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millwright.operators.joining import broadcast_if_small
from millwright.sources.csv_files import (
    FileFormat,
    in_folders,
    assemble_records,
    split_records,
)
from millwright.sources.filesystem import FILE_STREAM_OPTIONS, escape_glob
from millwright.sources.tables import TableFolder

_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_LANDED_AT_EXPR = """timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time),
                             TIMESTAMP_NTZ '1970-01-01 00:00:00') AS landed_at"""
_FILE_PATH_EXPR = """url_decode(replace(substring_index(_metadata.file_path, '/', -2), '+', '%2B'))
                AS file_path"""


def list_landing_files(source: TableFolder, streaming: bool = False) -> DataFrame:
    """Return the ``staged_files`` table if it exists, otherwise one row per ``<folder>/*.csv``.

    Rows for physical files have a URI in ``address`` instead of a ``body``, so no file is opened.
    """
    if source.exists("staged_files"):
        return (
            source.stream("staged_files") if streaming else source.read("staged_files")
        )
    spark = source.spark
    reader = (
        spark.readStream.options(**FILE_STREAM_OPTIONS) if streaming else spark.read
    )
    binary_reader = reader.format("binaryFile").schema(_LISTING_SCHEMA)
    files = binary_reader.load(f"{escape_glob(source.folder)}/*/*.csv")
    return files.selectExpr(_FILE_PATH_EXPR, _LANDED_AT_EXPR, "path AS address")


@dataclass(frozen=True)
class PendingFiles:
    """The files in a ``list_landing_files`` listing, deduplicated by path when read."""

    notices: DataFrame

    def of_formats(self, formats: Sequence[FileFormat]) -> PendingFiles:
        return PendingFiles(self.notices.where(in_folders(formats)))

    def names(self) -> DataFrame:
        """Return the distinct ``file_path`` values without reading file contents."""
        return self.notices.select("file_path").distinct()

    def only(self, paths: DataFrame, max_count: int) -> PendingFiles:
        """Filter to the files in ``paths``, whose row count is at most ``max_count``."""
        selected_paths = broadcast_if_small(paths, max_count)
        return PendingFiles(self.notices.join(selected_paths, "file_path", "left_semi"))

    def records(self) -> DataFrame:
        """Return records in the ``split_records`` schema. Physical files are read line by line."""
        if "body" in self.notices.columns:
            return split_records(self.notices.dropDuplicates(["file_path"]))
        # Spark needs the paths on the driver to plan a scan; it already held them during listing.
        uris = self.notices.select("address").distinct().toArrow()["address"]
        reader = self.notices.sparkSession.read.schema("value STRING")
        lines = reader.text(
            [escape_glob(uri) for uri in uris.to_pylist()], lineSep="\n"
        )
        order_exprs = (
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
        )
        return assemble_records(
            lines.selectExpr(
                _FILE_PATH_EXPR, _LANDED_AT_EXPR, *order_exprs, "value AS line"
            )
        )
