from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from millwright import cli
from millwright.plans import build, live, loading
from millwright.plans.sql import build_standalone_sql
from millwright.sources import csv_files, schemas
from millwright.sources import loader as loader_module
from millwright.sources.filesystem import FileSystem
from millwright.sources.landing import PendingFiles, list_landing_files
from millwright.sources.loader import FileLoader
from millwright.sources.tables import TableFolder
from tests import csv_by_hand
from tests.support import assert_same_rows, rows_by_key, make_source, records, run_sql

LANDED_AT = datetime(2024, 1, 30, 21)
VALID_READING = "r1,P-1,2024-01-30 20:00:00,2.5,45,8,25,100"

# Synthetic malformed and boundary-value CSV fields.
EDGE_CASE_FIELDS = [
    *("", '""', "NULL", '"NULL"', "null", " "),
    *('a"b', '"a""b"', '"a,b"', '"a\r\nb"', '"\n\n"', "a\rb"),
    *('"a"b', '"a" ', '"open', '"', '"""', 'x""', "Ünï🔧", "\\"),
    *("1e3", "+1", " 1", "1.", ".5", "-"),
    *(
        "NaN",
        "٣",
        "-0",
        "007",
        '"1\n"',
        "0.0005",
        "-0.005",
        "999.9994",
        "999.9995",
        "1" * 60,
    ),
    *(
        "0." + "9" * 60,
        "9223372036854775807.4",
        "9223372036854775807.5",
        "-9223372036854775808",
    ),
    *("2024-02-29", "2023-02-29", "2024-1-5"),
    *("0000-01-01", "0001-01-01", "1582-10-10", "2024-13-01"),
    *(
        "2024-01-30 24:00:00",
        "2024-01-30 23:59:60",
        "2024-01-30T10:00:00",
        "2024-03-10 02:30:00",
    ),
    *(
        "2024-01-30 10:00:00.5",
        "2024-01-30 10:00",
        "9999-12-31 23:59:59",
        "1500-02-28 00:00:00",
    ),
]
VALID_FIELDS = {
    "string": "text",
    "date": "2024-01-05",
    "timestamp_ntz": "2024-01-05 06:07:08",
}


def make_staged_file(path: str, *lines: str) -> dict:
    return dict(
        file_path=path, landed_at=LANDED_AT, body="\n".join(["header", *lines]) + "\n"
    )


@pytest.fixture(scope="module")
def corrupted(tmp_path_factory) -> str:
    rng = random.Random(3)

    def make_random_record(schema) -> str:
        fields = [
            VALID_FIELDS.get(column.dataType.simpleString(), "12.5")
            for column in schema
        ]
        if rng.random() < 0.7:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        return ",".join(
            rng.choices([fields, fields[1:], [*fields, ""], []], [20, 1, 1, 2])[0]
        )

    staged_files = [
        make_staged_file(path, "x")
        for path in ("Realtime/a.csv", "realtime_old/a.csv", "realtime")
    ]
    staged_files.append(dict(make_staged_file("equipment/nothing.csv"), body=""))
    for file_no in range(4000):
        folder, file_format = rng.choice(list(csv_by_hand.FORMATS.items()))
        lines = [rng.choice(["a,b", '"a\nb",c'])]
        lines += [
            make_random_record(file_format.columns) for _ in range(rng.randrange(4))
        ]
        line_sep = rng.choice(["\n", "\r\n"])
        body = line_sep.join(lines) + rng.choice([line_sep, line_sep * 2, ""])
        staged_files.append(
            dict(file_path=f"{folder}/{file_no}.csv", landed_at=LANDED_AT, body=body)
        )
    return make_source(
        tmp_path_factory.mktemp("corrupted"),
        staged_files=staged_files + staged_files[::7],
    )


@pytest.fixture(params=["medium", "corrupted", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def parse_with_reference(source: str, *folders: str) -> list[csv_by_hand.ParsedFile]:
    staged_files = pq.read_table(f"{source}/staged_files.parquet").to_pylist()
    return csv_by_hand.read_files(staged_files, *folders)


def test_validation_reports_exactly_the_invalid_records(spark, source):
    expected = [
        (file.path, record_no, record.reason, record.column_name)
        for file in parse_with_reference(source)
        for record_no, record in enumerate(file.records, start=1)
        if record.reason
    ]
    assert_same_rows(loading.staged_file_validation(spark, source), expected)


def test_bulk_load_writes_valid_files_and_reports_all_files(spark, source, target):
    files = parse_with_reference(
        source, *(export.folder for export in csv_files.EXPORTS)
    )
    expected = [
        (
            file.path,
            file.folder,
            "LOADED" if file.is_sound else "REJECTED",
            len(file.records),
            len(file.rows),
            sum(row.count(None) for row in file.rows),
        )
        for file in files
    ]
    for _ in range(2):
        assert_same_rows(
            loading.bulk_load_raw_tables(spark, source, target.folder), expected
        )
    for export in csv_files.EXPORTS:
        rows = [
            tuple(row)
            for file in files
            if file.folder == export.folder
            for row in file.rows
        ]
        assert_same_rows(target.read(export.table, export.columns), rows)


def test_work_orders_include_source_file_path(spark, source):
    expected = [
        (file.path, *row)
        for file in parse_with_reference(source, "work_orders")
        for row in file.rows
    ]
    assert_same_rows(loading.load_work_order_files(spark, source), expected)


def test_live_feed_rows_include_landing_timestamp(spark, source):
    expected = [
        (*row, file.landed_at)
        for file in parse_with_reference(source, "realtime")
        for row in file.rows
    ]
    assert_same_rows(live.realtime_ingest_stream(spark, source), expected)


def test_doc_table_upgrade_keeps_old_and_new_rows_and_is_idempotent(
    spark, source, target
):
    files = parse_with_reference(source, "maintenance_docs")
    new_docs = pq.read_table(f"{source}/maintenance_docs.parquet").drop_columns(
        "embedding"
    )
    expected = [(*row, *[None] * 5) for file in files for row in file.rows]
    expected += [tuple(row.values()) for row in new_docs.to_pylist()]
    for _ in range(2):
        assert_same_rows(
            loading.doc_table_upgrade(spark, source, target.folder), expected
        )


def test_lenient_parsing_nulls_invalid_numbers_and_keeps_rows(spark, source):
    expected = []
    for file in parse_with_reference(source, "realtime"):
        for record_no, record in enumerate(file.records, start=1):
            if record.texts:
                raw_values = record.texts[3:]
                is_number = csv_by_hand.NUMBER_PATTERN.fullmatch
                values = [
                    float(text) if text and is_number(text) else None
                    for text in raw_values
                ]
                invalid_count = values.count(None) - raw_values.count(None)
                expected.append(
                    (file.path, record_no, *record.texts[:3], *values, invalid_count)
                )
    assert_same_rows(loading.lenient_numeric_readings(spark, source), expected)


def test_long_fields_are_not_truncated(table, target):
    content = 'a "quoted", line\r\n' * 100_000
    escaped = content.replace('"', '""')
    staged_df = table(
        "staged_files",
        [make_staged_file("maintenance_docs/big.csv", f'D-1,,,,"{escaped}",')],
    )
    FileLoader.for_exports(target, [csv_files.DOCUMENT_EXPORTS]).load(staged_df)
    assert target.read("maintenance_docs").first().content == content


@pytest.mark.parametrize("moves_before_failure", [0, 1])
def test_retry_after_publish_failure_loads_exactly_once(
    table, target, monkeypatch, moves_before_failure
):
    staged_df = table(
        "staged_files",
        [make_staged_file("realtime/a.csv", VALID_READING, VALID_READING)],
    )
    loader = FileLoader.for_live_feed(target)
    original_move = FileSystem.move
    remaining_moves = [moves_before_failure]

    def failing_move(self, source, destination):
        if remaining_moves[0] == 0:
            raise OSError("lost the file system")
        remaining_moves[0] -= 1
        original_move(self, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "move", failing_move)
        loader.load(staged_df)
    loader.load(staged_df)
    assert target.read("sensor_readings_realtime").count() == 2
    assert loader.report().count() == 1


def test_failure_before_ledger_write_commits_nothing(table, target, monkeypatch):
    valid_file = make_staged_file("realtime/a.csv", VALID_READING)
    invalid_file = make_staged_file("realtime/b.csv", "short")
    loader = FileLoader.for_live_feed(target)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileLoader, "_ledger_rows", lambda *_: 1 / 0)
        loader.load(table("staged_files", [valid_file]))
    assert not target.exists("sensor_readings_realtime")
    loader.load(table("staged_files", [valid_file, invalid_file]))
    assert target.read("sensor_readings_realtime").count() == 1
    rejected = rows_by_key(loader.report(), "file_path")["realtime/b.csv"]
    assert (rejected["load_status"], rejected["first_bad_record"]) == ("REJECTED", 1)


def test_landing_folder_files_load_like_staged_rows(spark, tmp_path):
    for folder in ("sensor_readings", "realtime"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.csv").write_text(f"header\n{VALID_READING}\n")
    report_df = loading.bulk_load_raw_tables(spark, str(tmp_path))
    assert_same_rows(
        report_df, [("sensor_readings/a.csv", "sensor_readings", "LOADED", 1, 1, 0)]
    )
    assert live.realtime_ingest_stream(spark, str(tmp_path)).first().reading_id == "r1"


def write_landing_files(folder: Path, staged_files: list[dict]) -> str:
    for file in staged_files:
        (folder / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (folder / file["file_path"]).write_bytes(file["body"].encode())
    return str(folder)


def test_landing_files_read_in_splits_match_staged_records(
    spark, tmp_path, table, settings
):
    rng = random.Random(8)
    bodies = ["\n\r\n", "header", '\n"head\n\ner"\r\n\n'] + [
        "".join(rng.choices([*EDGE_CASE_FIELDS[:18], *",,,,\n\n", "\r\n"], k=120))
        for _ in range(25)
    ]
    staged_files = [
        dict(file_path=f"realtime/[{n}] +%.csv", body=b) for n, b in enumerate(bodies)
    ]
    expected = (
        PendingFiles(table("staged_files", staged_files))
        .records()
        .drop("landed_at")
        .toArrow()
    )
    settings("spark.sql.files.maxPartitionBytes", "150")
    landing_files = PendingFiles(
        list_landing_files(
            TableFolder(spark, write_landing_files(tmp_path, staged_files))
        )
    )
    assert_same_rows(landing_files.records().drop("landed_at"), expected)


def test_large_file_is_loaded_in_parallel_or_rejected_entirely(
    spark, tmp_path, target, settings
):
    contents = [f"note {n}" + '\n\n"see, also"\n' * (n % 5 == 0) for n in range(4000)]
    contents[2000] = "a field that runs through several splits\n" * 400
    lines = [
        'D-{},,,,"{}",'.format(n, text.replace('"', '""'))
        for n, text in enumerate(contents)
    ]
    files = [make_staged_file("maintenance_docs/sound.csv", *lines)]
    files.append(make_staged_file("maintenance_docs/spoilt.csv", *lines, "short"))
    settings("spark.sql.files.maxPartitionBytes", "4k")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    report_df = loading.bulk_load_raw_tables(
        spark, write_landing_files(tmp_path / "landing", files), target.folder
    )
    status_df = report_df.select("load_status", "record_count", "rows_loaded")
    assert_same_rows(status_df, [("LOADED", 4000, 4000), ("REJECTED", 4001, 0)])

    stored_df = target.read_all_columns("maintenance_docs")
    assert_same_rows(
        stored_df.select("record_no", "content"), list(enumerate(contents, start=1))
    )
    rows_per_task = records(stored_df.groupBy("_metadata.file_name").count())
    assert max(row["count"] for row in rows_per_task) < len(contents) / 3


def test_rerun_skips_files_already_in_ledger(spark, tmp_path, target, monkeypatch):
    landing_dir = write_landing_files(
        tmp_path / "landing", [make_staged_file("sensor_readings/a.csv", VALID_READING)]
    )
    loading.bulk_load_raw_tables(spark, landing_dir, target.folder)
    opened_paths, reader_cls = [], type(spark.read)
    original_text = reader_cls.text
    monkeypatch.setattr(
        reader_cls,
        "text",
        lambda self, paths, **kwargs: opened_paths.extend(paths)
        or original_text(self, paths, **kwargs),
    )
    loading.bulk_load_raw_tables(spark, landing_dir, target.folder)
    write_landing_files(
        tmp_path / "landing", [make_staged_file("sensor_readings/b.csv", VALID_READING)]
    )
    loading.bulk_load_raw_tables(spark, landing_dir, target.folder)
    assert [Path(path).name for path in opened_paths] == ["b.csv"]
    assert target.read("sensor_readings").count() == 2


def test_ledger_compaction_preserves_all_entries(table, target, monkeypatch):
    monkeypatch.setattr(loader_module, "_LOOSE_FILES", 1)
    loader = FileLoader.for_live_feed(target)
    for name in "abca":
        loader.load(
            table(
                "staged_files",
                [make_staged_file(f"realtime/{name}.csv", VALID_READING)],
            )
        )
    assert len(loader.report().inputFiles()) == 1
    assert (
        loader.report().count() == target.read("sensor_readings_realtime").count() == 3
    )


def test_cli_builds_derived_tables_from_loaded_exports(spark, tmp_path):
    def make_equipment_record(equipment_id: str, name: str) -> str:
        return f"{equipment_id},{name},Pump" + "," * 9

    exports = [
        make_staged_file(
            "equipment/1.csv",
            make_equipment_record("P-1", "first"),
            make_equipment_record("P-1", "second"),
            make_equipment_record("", "none"),
        ),
        make_staged_file(
            "equipment/2.csv",
            make_equipment_record("P-1", "third"),
            make_equipment_record("P-1", "last"),
        ),
        make_staged_file(
            "equipment/3.csv", make_equipment_record("P-1", "rejected"), "short"
        ),
        make_staged_file("sensor_readings/a.csv", VALID_READING),
    ]
    landing_dir = write_landing_files(tmp_path / "landing", exports)
    lines_csv = tmp_path / "lines.csv"
    lines_csv.write_text("production_line,plant_name\nLine 1,North\n")
    raw_dir = str(tmp_path / "raw")
    derived_dir = str(tmp_path / "derived")
    cli.main(["bulk_load_raw_tables", landing_dir, "--destination", raw_dir])
    cli.main(
        [
            "build_derived_tables",
            raw_dir,
            "--destination",
            derived_dir,
            "--lines",
            str(lines_csv),
        ]
    )
    tables = TableFolder(spark, derived_dir)
    assert_same_rows(
        tables.read("fleet_health").select("name", "health_score"), [("last", 100)]
    )
    assert_same_rows(tables.read("plant_hierarchy").select("plant_name"), [("North",)])


def test_end_to_end_build_matches_sql_on_valid_files(spark, medium, tmp_path, target):
    raw_tables = {
        "production_lines": pq.read_table(f"{medium}/production_lines.parquet")
    }
    for export in csv_files.EXPORTS:
        files = sorted(
            parse_with_reference(medium, export.folder), key=lambda file: file.path
        )
        raw_tables[export.table] = [
            dict(zip(export.columns.names, row)) for f in files for row in f.rows
        ]
    equipment_by_id = {
        row["equipment_id"]: row
        for row in raw_tables["equipment"]
        if row["equipment_id"]
    }
    clean_source = make_source(
        tmp_path / "clean", **raw_tables | {"equipment": equipment_by_id.values()}
    )

    overview = build.staged_files_to_derived_tables(
        spark, medium, target.folder
    ).toArrow()
    assert_same_rows(
        build.staged_files_to_derived_tables(spark, medium, target.folder), overview
    )
    expected = {
        equipment_id: dict.fromkeys(overview.column_names[-3:], 0)
        for equipment_id in equipment_by_id
    }
    for table_name, columns in {
        "plant_hierarchy": ["equipment_id", "production_line"],
        "threshold_health": ["health_status"],
        "fleet_health": ["status", "health_score"],
        "rul_predictions": ["predicted_days_to_failure", "failure_risk"],
        "sensor_alerts": ["alert_count"],
        "maintenance_schedule": ["active_orders"],
        "hourly_vibration_series": ["vibration_hours"],
    }.items():
        rows = run_sql(build_standalone_sql(table_name), clean_source)
        assert_same_rows(target.read(table_name), rows)
        for row in records(rows):
            expected_row = expected.get(row.get("equipment_id", row.get("series")), {})
            expected_row |= {
                c: row[c] if c in row else expected_row.get(c, 0) + 1 for c in columns
            }
    rows = [
        tuple(map(summary.get, overview.column_names)) for summary in expected.values()
    ]
    assert_same_rows(overview, rows)


def test_failed_write_leaves_existing_table_readable(spark, target, monkeypatch):
    target.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="out of order"):
        target.replace(
            "numbers", spark.range(9).where("raise_error('out of order') IS NULL")
        )
    doubled_df = target.read("numbers").selectExpr("2 * id AS id")
    assert_same_rows(target.replace("numbers", doubled_df), [(0,), (2,), (4,)])

    original_move = FileSystem.move
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "move", lambda *args: (original_move(*args), 1 / 0))
        target.replace("numbers", spark.range(1))
    target.finish_swap("numbers")
    assert_same_rows(target.read("numbers"), [(0,)])


def test_read_csv_handles_all_three_null_representations(spark, tmp_path):
    lines = [
        "header",
        '"a,""b""",NULL,2024-01-30 20:00:00,2.5,,NULL,25,100',
        '"",,,,,,,',
    ]
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    df = csv_files.read_csv(
        spark, str(tmp_path), csv_files.LIVE_FEED, loaded_at=LANDED_AT
    )
    populated_row = (
        'a,"b"',
        None,
        datetime(2024, 1, 30, 20),
        Decimal("2.5"),
        None,
        None,
        25,
        100,
        LANDED_AT,
    )
    assert_same_rows(df, [populated_row, (*[None] * 8, LANDED_AT)])


def test_add_columns_is_idempotent_and_append_matches_columns_by_name(spark, target):
    target.replace("notes", spark.sql("SELECT 'D-1' AS doc_id"))
    target.add_columns(
        "notes", schemas.make_schema(author=schemas.TEXT, pages=schemas.WHOLE)
    )
    files_before = target.files.names_in(target.path("notes"))
    target.add_columns("notes", schemas.make_schema(author=schemas.TEXT))
    assert target.files.names_in(target.path("notes")) == files_before

    stored_df = target.append_by_name(
        "notes", spark.sql("SELECT 3 AS pages, 'D-2' AS doc_id")
    )
    assert sorted(records(stored_df), key=lambda row: row["doc_id"]) == [
        dict(doc_id="D-1", author=None, pages=None),
        dict(doc_id="D-2", author=None, pages=3),
    ]
    with pytest.raises(ValueError, match="shelf"):
        target.append_by_name("notes", spark.sql("SELECT 1 AS shelf"))
