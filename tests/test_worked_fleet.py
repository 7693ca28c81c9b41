"""Test reports against hand-computed expected rows for a synthetic fleet of three assets.

A is critical and failed a few days ago. B is healthy and has never failed. C has no readings.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from millwright.plans import maintenance, search, telemetry
from tests.support import assert_same_rows, make_source


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> str:
    return make_source(
        tmp_path_factory.mktemp("worked"),
        equipment=rows(
            "equipment_id equipment_type location",
            ("A", "Pump", "Hall 1"),
            ("B", "Fan", "Hall 1"),
            ("C", "Pump", None),
        ),
        production_lines=rows(
            "production_line plant_name", ("L1", "North"), ("L2", "South")
        ),
        sensor_readings=rows(
            "reading_id equipment_id reading_ts"
            " vibration_mm_s temperature_c pressure_bar current_a",
            ("r", "A", "2024-01-20 06:00", 5.5, 40, 8, 10),
            ("r", "A", "2024-01-20 08:10", 1, 40, 8, 10),
            ("r", "A", "2024-01-20 08:30", 5.5, 40, 8, 10),
            ("r", "A", "2024-01-20 11:00", 7, 80, 8, 10),
            ("r", "A", "2024-01-20 11:15", 9, 99, 15, 70),
            ("r", "B", "2024-01-21 00:00", 1, 40, 8, 10),
        ),
        sensor_values=rows(
            "reading_id equipment_id sensor_type sensor_value reading_ts",
            ("r", "B", "humidity_pct", 55, "2024-01-25"),
        ),
        failure_history=rows(
            "equipment_id failure_date root_cause downtime_hours repair_cost total_impact",
            ("A", "2024-01-10 11:15", "Wear", 2, 1, 30),
            ("A", "2024-01-10 11:15", "Wear", 6, 1, 30),
            ("A", "2024-01-20 08:20", None, None, 1, 500),
            ("A", "2024-01-20 11:15", "Rust", 3, None, 50),
            ("C", "2023-12-31 23:59", "", 9, None, None),
        ),
        work_orders=rows(
            "wo_id equipment_id status scheduled_date cost_usd",
            ("1", "A", "OPEN", "2024-01-30", 100),
            ("2", "A", "OPEN", "2024-02-06", 20),
            ("3", "A", "COMPLETED", "2024-02-01", 999),
            ("4", "B", "IN_PROGRESS", None, 7),
            ("5", "C", "OPEN", None, 999),
        ),
        maintenance_docs=rows(
            "doc_id last_updated category equipment_type equipment_id part_number content",
            ("M1", "2024-01-01", "Machine_Manual", "Pump", None, None, "AB-6208"),
            ("M2", "2024-01-03", "Machine_Manual", "Pump", None, None, None),
            ("M3", "2024-01-09", "Machine_Manual", "Fan", None, None, None),
            ("S1", "2024-01-01", "Spare_Parts", "Fan", None, "AB-6208", None),
            ("S2", "2024-01-01", "Spare_Parts", "Fan", None, "CD-1", None),
            ("N1", "2024-01-01", "Field_Note", None, "A", None, "CD-1"),
            ("N1", "2024-01-05", "Field_Note", None, "A", None, "ab 6208-2Z, AB/6208"),
            ("N2", "2024-01-05", "Field_Note", None, "A", None, "AB-6208"),
            ("N3", "2024-01-06", "Field_Note", "Pump", "B", None, "AB-62080"),
        ),
    )


EXPECTED = {
    telemetry.sensor_peaks: [
        ("A", 9, 99, 15, 70, None, None, datetime(2024, 1, 20, 11, 15)),
        ("B", 1, 40, 8, 10, None, None, datetime(2024, 1, 25)),
        ("C", *[None] * 7),
    ],
    maintenance.time_between_failures: [("Pump", 2, 4, 2, 10 / 2, (6 + 3 + 9) / 3)],
    maintenance.downtime_cost_by_plant: [
        ("North", date(2024, 1, 1), 4, 11, 3, 0, 610, "Wear"),
        ("North", date(2023, 12, 1), 1, 9, 0, 0, 0, None),
    ],
    maintenance.at_risk_without_orders: [("A", "IMMINENT", 5, date(2024, 2, 5), 2, 1)],
    maintenance.exposure_by_location: [("Hall 1", 2, (10 + 100) / 2, 1, 3, 127, 120)],
    maintenance.failure_warning_backtest: [
        ("A", datetime(2024, 1, 10, 11, 15), "NO_DATA", *[None] * 5),
        ("A", datetime(2024, 1, 20, 8, 20), "MISSED", 100, 0, 0, None, None),
        ("A", datetime(2024, 1, 20, 11, 15), "WARNED", 67.5, 1, 1)
        + (datetime(2024, 1, 20, 8, 30), 2.75),
        ("C", datetime(2023, 12, 31, 23, 59), "NO_DATA", *[None] * 5),
    ],
    search.dispatch_documents: [
        ("A", "Machine_Manual", 2, "M2", None, datetime(2024, 1, 3)),
        ("A", "Field_Note", 2, "N1", None, datetime(2024, 1, 5)),
    ],
    search.part_number_mentions: [("AB-6208", 2, 1, None), ("CD-1", 0, 0, None)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, fleet, job):
    assert_same_rows(job(spark, fleet), EXPECTED[job])
