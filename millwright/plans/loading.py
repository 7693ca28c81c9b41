"""Jobs that validate staged CSV files and load them into raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.sources import csv_files, schemas
from millwright.sources.landing import PendingFiles, list_landing_files
from millwright.sources.loader import FileLoader
from millwright.sources.tables import TableFolder


def _list_staged_files(spark: SparkSession, source: str) -> DataFrame:
    return list_landing_files(TableFolder(spark, source))


def _read_records(
    spark: SparkSession, source: str, *formats: csv_files.FileFormat
) -> DataFrame:
    return PendingFiles(_list_staged_files(spark, source)).of_formats(formats).records()


def staged_file_validation(spark: SparkSession, source: str) -> DataFrame:
    """List the invalid records that would block a load, with the reason and the failing column."""
    formats = (*csv_files.EXPORTS, csv_files.LIVE_FEED)
    return csv_files.bad_records(_read_records(spark, source, *formats), formats)


def bulk_load_raw_tables(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load the staged exports into the five raw tables and return each file's load status.

    Any bad record causes its entire file to be rejected. Reruns skip files already processed.
    """
    loader = FileLoader.for_exports(TableFolder(spark, destination))
    loader.load(_list_staged_files(spark, source))
    return loader.report().drop("bad_records", "first_bad_record", "run_id")


def load_work_order_files(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load the work-order exports and return the stored orders with their source file paths."""
    target = TableFolder(spark, destination)
    loader = FileLoader.for_exports(target, [csv_files.WORK_ORDER_EXPORTS])
    loader.load(_list_staged_files(spark, source))
    orders_df = target.read(
        "work_orders", schemas.make_schema(schemas.WORK_ORDERS, file_path=schemas.TEXT)
    )
    return orders_df.selectExpr("file_path", *schemas.WORK_ORDERS.names)


def doc_table_upgrade(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Load the six-column document exports, evolve the schema, and append the newer documents.

    Existing rows are not rewritten; they read as null in the five added columns. The append is
    recorded in the load ledger like a file, so retries are idempotent.
    """
    table_name = "maintenance_docs"
    target = TableFolder(spark, destination)
    tables = TableFolder(spark, source)
    loader = FileLoader.for_exports(target, [csv_files.DOCUMENT_EXPORTS])
    loader.load(list_landing_files(tables))
    target.add_columns(table_name, schemas.DOCUMENT_DETAILS)
    new_docs_df = tables.read(table_name).drop("embedding")
    loader.append_once(
        table_name, new_docs_df, tables.files.address_of(tables.path(table_name))
    )
    return target.read(table_name, new_docs_df.schema)


def lenient_numeric_readings(spark: SparkSession, source: str) -> DataFrame:
    """Parse readings from all live files, including rejected ones, with malformed numbers as null."""
    return csv_files.salvage_readings(_read_records(spark, source, csv_files.LIVE_FEED))
