"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from millwright.sources.schemas import RAW_TABLES

# The as-of timestamp of the sample tables.
REPORTING_TIME = datetime(2024, 1, 31)


def dataset_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``source_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(source_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts using the named raw table's schema.

    Missing columns are null. Dates and timestamps may be given as ISO 8601 strings.
    """
    schema = to_arrow_schema(RAW_TABLES[table_name])

    def cast_value(column: str, value):
        data_type = schema.field(column).type
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_temporal(data_type):
            return (date if pa.types.is_date(data_type) else datetime).fromisoformat(
                value
            )
        return value

    return pa.Table.from_pylist(
        [{k: cast_value(k, v) for k, v in row.items()} for row in rows], schema
    )


def add_file(
    source_dir: str | Path, table_name: str, rows: pa.Table | Iterable[Mapping]
) -> Path:
    """Append a Parquet file to a raw table, simulating an upstream feed."""
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.glob("*.parquet")))
    table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
    pq.write_table(table, table_dir / f"_{part_number}")
    return (table_dir / f"_{part_number}").rename(
        table_dir / f"part-{part_number}.parquet"
    )


def make_source(source_dir: str | Path, **tables: pa.Table | Iterable[Mapping]) -> str:
    """Write all raw tables to ``source_dir`` and return its path. Omitted tables are empty."""
    for name in RAW_TABLES:
        add_file(source_dir, name, tables.pop(name, []))
    assert not tables, f"not raw tables: {list(tables)}"
    return str(source_dir)


def read_raw_tables(source_dir: str) -> dict[str, pa.Table]:
    return {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in RAW_TABLES}


def records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows_by_key(result: DataFrame | pa.Table, *key_columns: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = records(result)
    by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key_columns} is not unique"
    return by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that two results contain the same rows, ignoring row order.

    Column names and types are also compared unless ``expected`` is a list. Floats are compared
    with a tolerance of 1e-9; all other values must match exactly.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if not isinstance(expected, list):
        expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
        schemas = [
            [(field.name, field.type) for field in t.schema] for t in (actual, expected)
        ]
        assert schemas[0] == schemas[1], f"columns {schemas[0]} are not {schemas[1]}"
        expected = [tuple(row.values()) for row in records(expected)]
    actual_rows = [tuple(row.values()) for row in records(actual)]
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows are not {len(expected)}"

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        float_keys = [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact_keys, float_keys

    float_mask = [pa.types.is_floating(field.type) for field in actual.schema]
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected, key=sort_key)
    ):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair) for pair in pairs
        ), f"{actual_row} is not {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
