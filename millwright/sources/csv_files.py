"""Parse staged CSV files into records, validate them against a schema and cast their fields.

A staged file is either one ``(file_path, landed_at, body)`` row or one row per line.
Records end at LF or CRLF. A field that starts with a double quote may contain commas, line breaks
and doubled quotes; in any other field a quote is a literal. Whitespace is not trimmed. Spark's CSV
reader can neither number records nor distinguish malformed quoting from text, so parsing uses
regular expressions that run in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from millwright.functions.calendar import timestamp_literal, utc_now
from millwright.functions.parsing import cast_text, parse_strict
from millwright.functions.text import case_when, string_literal
from millwright.operators.grouping import union_by_name, aggregate_by
from millwright.operators.joining import broadcast_if_small
from millwright.session import materialize
from millwright.sources import schemas


@dataclass(frozen=True)
class FileFormat:
    """The schema and target table for the files in one landing folder.

    ``null_text`` is a sentinel string that is read as null, like an empty field.
    ``load_time_column`` names an extra table column populated with the file's landing timestamp.
    """

    folder: str
    table: str
    columns: StructType
    null_text: str | None = None
    load_time_column: str | None = None

    def field(self, position: int) -> str:
        """Return a SQL expression for the nullable string at ``position`` in ``fields``."""
        expr = f"nullif(get(fields, {position}), '')"
        return (
            f"nullif({expr}, {string_literal(self.null_text)})"
            if self.null_text
            else expr
        )

    def null_count(self) -> str:
        """Return a SQL expression that counts the null values in a record's ``fields``."""
        non_null = f"array_remove(array_remove(fields, ''), {string_literal(self.null_text or '')})"
        return f"(size(fields) - size({non_null}))"


WORK_ORDER_EXPORTS = FileFormat("work_orders", "work_orders", schemas.WORK_ORDERS)
DOCUMENT_EXPORTS = FileFormat(
    "maintenance_docs", "maintenance_docs", schemas.DOCUMENT_BASICS
)
EXPORTS = (
    FileFormat("equipment", "equipment", schemas.EQUIPMENT),
    FileFormat("sensor_readings", "sensor_readings", schemas.SENSOR_READINGS),
    WORK_ORDER_EXPORTS,
    FileFormat("failure_history", "failure_history", schemas.FAILURE_HISTORY),
    DOCUMENT_EXPORTS,
)
LIVE_FEED = FileFormat(
    "realtime",
    "sensor_readings_realtime",
    schemas.SENSOR_READINGS,
    "NULL",
    "ingested_at",
)

# All quantifiers are possessive, so matching takes linear time and constant stack space for any
# field length. _ANY_FIELD also matches malformed quoting, which must still be assigned to a record.
_QUOTED_FIELD_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_ANY_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n|\z)"
# Matches a line that ends inside a quoted field when parsed from the start of a field.
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_ANY_FIELD},)*+{_QUOTED_FIELD_PREFIX}\z"
_VALID_FIELD_PATTERN = rf'({_QUOTED_FIELD_PREFIX}"|(?!")[^,]*+),'

_RECORD_FIELDS_EXPR = rf"""
    CASE WHEN NOT contains(record, '"') THEN split(record, ',')
         WHEN record || ',' RLIKE r'\A(?:{_VALID_FIELD_PATTERN})*+\z' THEN transform(
             regexp_extract_all(record || ',', r'\G{_VALID_FIELD_PATTERN}'),
             field -> IF(startswith(field, '"'),
                         replace(substring(field, 2, length(field) - 2), '""', '"'),
                         field))
    END"""


def in_folders(formats: Sequence[FileFormat]) -> str:
    """Return a SQL predicate that matches a ``file_path`` in the folder of any of ``formats``."""
    return " OR ".join(f"startswith(file_path, '{fmt.folder}/')" for fmt in formats)


def split_records(files: DataFrame) -> DataFrame:
    """Return one row per record, numbered from 1, skipping the header and empty lines.

    ``fields`` is null if the quoting is malformed. A file with no records produces one row with a
    null ``record_no``, so that it can still be reported.
    """
    records = files.selectExpr(
        "file_path",
        "landed_at",
        f"regexp_extract_all(body, r'{_RECORD_PATTERN}') AS records",
    )
    fields_expr = (
        f"transform(slice(records, 2, size(records)), record -> {_RECORD_FIELDS_EXPR})"
    )
    return records.selectExpr(
        "file_path",
        "landed_at",
        f"posexplode_outer({fields_expr}) AS (position, fields)",
    ).selectExpr(
        "file_path",
        "substring_index(file_path, '/', 1) AS folder",
        "landed_at",
        "position + 1L AS record_no",
        "fields",
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Build the output of ``split_records`` from ``(file_path, landed_at, split, place, line)``.

    A file split may start inside a quoted field, so its records are numbered speculatively for both
    start states. A pass over one summary row per split then resolves the actual state and record
    offset. No task needs more of a file than one split or record. The files are read eagerly.
    """
    # Checkpoint because a second scan might produce different split boundaries.
    lines = materialize(_add_speculative_record_counts(lines))
    splits = materialize(_resolve_split_starts(lines))
    numbered_lines = (
        lines.join(broadcast_if_small(splits.drop("landed_at")), ["file_path", "split"])
        .selectExpr(
            "*",
            "IF(starts_quoted, quoted_if_inside, quoted_if_outside) OR opens AS is_part",
            "earlier + IF(starts_quoted, begun_if_inside, begun_if_outside) - 1 AS record_no",
        )
        .where("record_no > 0")
    )
    file_keys = ["file_path", "landed_at"]
    record_keys = ["file_path", "landed_at", "record_no"]
    single_line_records = numbered_lines.where("NOT is_part AND NOT is_empty").select(
        *record_keys, "line"
    )
    multi_line_records = aggregate_by(
        numbered_lines.where("is_part"),
        record_keys,
        r"array_join(sort_array(collect_list(struct(split, place, line))).line, '\n') AS line",
    )
    empty_files = aggregate_by(splits, file_keys, "sum(begun) AS begun").where(
        "begun <= 1"
    )
    return (
        union_by_name(
            [single_line_records, multi_line_records, empty_files.select(*file_keys)]
        )
        .selectExpr("*", r"regexp_replace(line, r'\r\z', '') AS record")
        .selectExpr(
            "file_path",
            "substring_index(file_path, '/', 1) AS folder",
            "landed_at",
            "record_no",
            f"{_RECORD_FIELDS_EXPR} AS fields",
        )
    )


def _add_speculative_record_counts(lines: DataFrame) -> DataFrame:
    """Add running counts of record starts within each split, for both initial quote states."""
    split_window = "PARTITION BY file_path, split ORDER BY place"
    transitions = lines.selectExpr(
        "*",
        r"line IN ('', '\r') AS is_empty",
        f"""contains(line, '"') AND line RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS opens""",
        f"""NOT contains(line, '"') OR '"' || line RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS stays_open""",
    )
    count_exprs = (
        f"""count_if(NOT quoted_if_{start_state} AND NOT is_empty)
            OVER ({split_window} ROWS UNBOUNDED PRECEDING) AS begun_if_{start_state}"""
        for start_state in ("outside", "inside")
    )
    return _with_quote_state(transitions, split_window).selectExpr("*", *count_exprs)


def _resolve_split_starts(lines: DataFrame) -> DataFrame:
    """Compute each split's ``starts_quoted``, record count (``begun``) and offset (``earlier``)."""
    file_window = "PARTITION BY file_path ORDER BY split"
    transitions = aggregate_by(
        lines,
        ["file_path", "landed_at", "split"],
        "max_by(IF(quoted_if_outside, stays_open, opens), place) AS opens",
        "max_by(IF(quoted_if_inside, stays_open, opens), place) AS stays_open",
        *(
            f"max({column}) AS {column}"
            for column in ("begun_if_outside", "begun_if_inside")
        ),
    )
    resolved_splits = _with_quote_state(transitions, file_window).selectExpr(
        "file_path",
        "landed_at",
        "split",
        "quoted_if_outside AS starts_quoted",
        "IF(quoted_if_outside, begun_if_inside, begun_if_outside) AS begun",
    )
    offset_expr = (
        f"sum(begun) OVER ({file_window} ROWS UNBOUNDED PRECEDING) - begun AS earlier"
    )
    return resolved_splits.selectExpr("*", offset_expr)


def _with_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Flag whether each row starts inside a quoted field, for both initial states of the window.

    Each row is the state transition of a line or split: ``opens`` is its end state if it starts
    outside quotes, and ``stays_open`` if it starts inside. A transition therefore resets, toggles
    or preserves the state, so a row's start state follows from the last reset and the toggles since.
    """
    over_preceding = f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    last_reset_expr = f"last(IF(opens = stays_open, int(opens) + flips, NULL), true) {over_preceding} AS settled"
    return (
        transitions.selectExpr(
            "*", f"count_if(opens AND NOT stays_open) {over_preceding} AS flips"
        )
        .selectExpr("*", last_reset_expr)
        .selectExpr(
            *transitions.columns,
            "(coalesce(settled, 0) + flips) % 2 = 1 AS quoted_if_outside",
            "(coalesce(settled, 1) + flips) % 2 = 1 AS quoted_if_inside",
        )
    )


def case_by_folder(
    formats: Sequence[FileFormat], build_expr: Callable[[FileFormat], str]
) -> str:
    """Return a SQL CASE on ``folder`` with one ``build_expr`` branch per format."""
    return case_when("folder", {fmt.folder: build_expr(fmt) for fmt in formats})


def validate_records(records: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    """Add ``reason`` (MALFORMED, BAD_VALUE or null) and the first unparseable ``column_name``."""
    is_well_formed = f"array_size(fields) <=> {case_by_folder(formats, lambda fmt: str(len(fmt.columns)))}"
    return records.selectExpr(
        "*",
        f"IF({is_well_formed}, {case_by_folder(formats, _first_invalid_column_expr)}, NULL) AS column_name",
    ).selectExpr(
        "*",
        f"""CASE WHEN record_no IS NOT NULL AND NOT {is_well_formed} THEN 'MALFORMED'
                 WHEN column_name IS NOT NULL THEN 'BAD_VALUE' END AS reason""",
    )


def _first_invalid_column_expr(file_format: FileFormat) -> str:
    checks = []
    for position, column in enumerate(file_format.columns):
        if not isinstance(column.dataType, StringType):
            raw_value = file_format.field(position)
            is_invalid = f"{parse_strict(raw_value, column.dataType)} IS NULL AND {raw_value} IS NOT NULL"
            checks.append(f"IF({is_invalid}, '{column.name}', NULL)")
    # With a single CASE, codegen would produce a method too large for the JVM to compile.
    return f"string(get(array_compact(array({', '.join(checks)})), 0))"


def bad_records(records: DataFrame, formats: Sequence[FileFormat]) -> DataFrame:
    """Return the invalid records that would cause their file to be rejected on load."""
    validated = validate_records(records, formats)
    return validated.where("reason IS NOT NULL").select(
        "file_path", "record_no", "reason", "column_name"
    )


def to_typed_rows(records: DataFrame, file_format: FileFormat) -> DataFrame:
    """Cast one folder's valid records to its table schema and append the lineage columns."""
    column_exprs = [
        f"{cast_text(file_format.field(position), column.dataType)} AS {column.name}"
        for position, column in enumerate(file_format.columns)
    ]
    if file_format.load_time_column:
        column_exprs.append(f"landed_at AS {file_format.load_time_column}")
    folder_records = records.where(f"folder = '{file_format.folder}'")
    return folder_records.selectExpr(*column_exprs, *schemas.LINEAGE.names)


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to double, counting each row's parse failures in ``values_lost``."""
    casts = {name: parse_strict(name, DoubleType()) for name in columns}
    failure_count = " + ".join(
        f"int({name} IS NOT NULL AND {expr} IS NULL)" for name, expr in casts.items()
    )
    return df.withColumns(
        {k: F.expr(v) for k, v in {**casts, "values_lost": failure_count}.items()}
    )


def salvage_readings(records: DataFrame) -> DataFrame:
    """Return all well-formed live feed records, with unparseable numbers set to null."""
    column_names = (
        "reading_id",
        "equipment_id",
        "reading_time",
        *schemas.SENSOR_COLUMNS,
    )
    raw_readings = records.where(
        f"array_size(fields) = {len(column_names)}"
    ).selectExpr(
        "file_path",
        "record_no",
        *(
            f"{LIVE_FEED.field(position)} AS {name}"
            for position, name in enumerate(column_names)
        ),
    )
    return coerce_numeric(raw_readings, schemas.SENSOR_COLUMNS)


def read_csv(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    multi_line: bool = True,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Read trusted exports with Spark's built-in CSV reader, failing on the first bad record.

    No ledger is kept and records are not numbered. If no field contains a line break, pass
    ``multi_line=False`` so that a single file can be split across tasks.
    """
    df = spark.read.csv(
        path,
        schema=file_format.columns,
        header=True,
        escape='"',
        multiLine=multi_line,
        nullValue=file_format.null_text,
        mode="FAILFAST",
    )
    string_columns = [
        field.name
        for field in file_format.columns
        if isinstance(field.dataType, StringType)
    ]
    column_exprs = {name: f"nullif({name}, '')" for name in string_columns}
    if file_format.load_time_column:
        column_exprs[file_format.load_time_column] = timestamp_literal(
            loaded_at or utc_now()
        )
    return df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
