"""Strict parsers for string fields. Malformed input yields null."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Spark's casts also accept padding, exponents, 'NaN' and partial dates, which are invalid in feeds.
_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    DecimalType: _NUMBER_PATTERN,
    LongType: _NUMBER_PATTERN,
    DoubleType: _NUMBER_PATTERN,
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def cast_text(text: str, data_type: DataType) -> str:
    """Cast well-formed text, rounding half away from zero. Out-of-range values become null."""
    if isinstance(data_type, LongType):
        text = f"try_cast({text} AS DECIMAL(19, 0))"
    return f"try_cast({text} AS {data_type.simpleString()})"


def parse_strict(text: str, data_type: DataType) -> str:
    """Parse text as ``data_type`` only if it fully matches that type's pattern."""
    if isinstance(data_type, StringType):
        return text
    pattern = _TYPE_PATTERNS[type(data_type)]
    return rf"IF({text} RLIKE r'\A{pattern}\z', {cast_text(text, data_type)}, NULL)"
