"""Slow, character-by-character reference CSV parser used to verify the Spark loader."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import NamedTuple

from pyspark.sql.types import DateType, DecimalType, StringType, TimestampNTZType

from millwright.sources.csv_files import EXPORTS, LIVE_FEED

FORMATS = {csv_format.folder: csv_format for csv_format in (*EXPORTS, LIVE_FEED)}
NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


class ParsedRecord(NamedTuple):
    texts: list | None
    values: list | None
    reason: str | None
    column_name: str | None


def split(body: str) -> list[list[str] | None]:
    """Return the fields of each record after the header, or None if its quoting is malformed."""
    records = []
    fields = [""]
    state = "start"
    is_malformed = False
    record_length = 0
    for token in re.findall(r"\r\n|.", body, re.DOTALL):
        if state == "quoted":
            state = "closed" if token == '"' else state
            fields[-1] += token.strip('"')
        elif token in ("\n", "\r\n"):
            if record_length:
                records.append(None if is_malformed else fields)
            fields = [""]
            state = "start"
            is_malformed = False
            record_length = -1
        elif token == ",":
            fields.append("")
            state = "start"
        elif token == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        else:
            is_malformed |= state == "closed"
            fields[-1] += token
            state = "plain"
        record_length += 1
    if record_length:
        records.append(None if is_malformed or state == "quoted" else fields)
    return records[1:]


def parse_value(text: str | None, data_type):
    if text is None or isinstance(data_type, StringType):
        return text
    if isinstance(data_type, (DateType, TimestampNTZType)):
        timestamp = datetime.fromisoformat(text).replace(microsecond=0, tzinfo=None)
        value = timestamp.date() if isinstance(data_type, DateType) else timestamp
        if str(value) != text:
            raise ValueError(text)
        return value
    if not NUMBER_PATTERN.fullmatch(text):
        raise ValueError(text)
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    value = Decimal(text).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=500)
    )
    if isinstance(data_type, DecimalType) and abs(value) < 10 ** (
        data_type.precision - scale
    ):
        return value
    if not isinstance(data_type, DecimalType) and -(2**63) <= value < 2**63:
        return int(value)
    raise ValueError(text)


def read(folder: str, body: str) -> list[ParsedRecord]:
    csv_format = FORMATS[folder]

    def parse_record(fields: list[str] | None) -> ParsedRecord:
        if fields is None or len(fields) != len(csv_format.columns):
            return ParsedRecord(None, None, "MALFORMED", None)
        texts = [
            None if field in ("", csv_format.null_text) else field for field in fields
        ]
        values = []
        for text, column in zip(texts, csv_format.columns):
            try:
                values.append(parse_value(text, column.dataType))
            except ValueError:
                return ParsedRecord(texts, None, "BAD_VALUE", column.name)
        return ParsedRecord(texts, values, None, None)

    return [parse_record(fields) for fields in split(body)]


class ParsedFile(NamedTuple):
    path: str
    folder: str
    landed_at: datetime
    records: list[ParsedRecord]

    @property
    def is_sound(self) -> bool:
        return not any(record.reason for record in self.records)

    @property
    def rows(self) -> list[list]:
        return [record.values for record in self.records] if self.is_sound else []


def read_files(notifications: list[dict], *folders: str) -> list[ParsedFile]:
    files = []
    for path, notification in {
        item["file_path"]: item for item in notifications
    }.items():
        folder, separator, _ = path.partition("/")
        if separator and folder in (folders or FORMATS):
            files.append(
                ParsedFile(
                    path,
                    folder,
                    notification["landed_at"],
                    read(folder, notification["body"]),
                )
            )
    return files
