"""Synthetic fleet dataset made up mostly of edge cases.

Values are drawn from small pools, so ties, duplicates, nulls and boundary values are common. The
data is also skewed: one asset accounts for a third of the rows in every table.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import make_source

NOW = datetime(2024, 1, 31)
SKEWED_ASSET = "A-0"

_ASSETS = [f"A-{n}" for n in range(44)] + ["", "a-1", "Ä-1", "A-1 ", "🔧", "￮"]
_TYPES = ["Pump", "pump", "Gantry_Crane", "Cold_Store_Unit", "Überhitzer", "", None]
_WORDS = """seal SEAL bearing vibration temperature pressure current pump gantry crane the the the
    AB-6208 ab 6208 AB-62080 6208-2Z Wälzlager ΣΕΛΙΔΑ 軸受 № ½ 🔧 , . --""".split()
_VALUES = {
    "vibration_mm_s": [-0.5, 0, 2.5, 5.4, 5.401, 5.997, 6, 6.001, 7.2, 9, 999.99, None],
    "temperature_c": [-999, -20.01, -20, -16.5, -15.8, 45, 76.5, 85, 96, 120, None],
    "pressure_bar": [0.5, 1.99, 2, 8, 10.81, 12, 14, 19, None],
    "current_a": [-1, 25, 45.01, 50, 50.01, 70, 80, None],
    "operational_hours": [100, 45_000, 49_994, 50_001, 50_100, 60_000, None],
}


def write_edge_case_fleet(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def pick(*choices):
        return rng.choice(choices)

    def random_asset_id():
        if rng.random() < 1 / 3:
            return SKEWED_ASSET
        return pick(*_ASSETS[:40], *_ASSETS[44:], None, "unknown")

    def random_timestamp(step: timedelta, past_steps: int, future_steps: int = 0):
        return (
            None
            if rng.random() < 0.06
            else NOW - step * rng.randint(-future_steps, past_steps)
        )

    def make_rows_with_duplicates(count: int, make_row) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        rows += rng.choices(rows, k=count // 5)
        rng.shuffle(rows)
        return rows

    def make_reading() -> dict:
        return dict(
            reading_id=pick("0a", "0b", "0B", "é"),
            equipment_id=random_asset_id(),
            reading_ts=random_timestamp(timedelta(minutes=445), 22),
            **{sensor: pick(*values) for sensor, values in _VALUES.items()},
        )

    def make_realtime_reading() -> dict:
        return dict(
            make_reading(),
            ingested_at=NOW - timedelta(seconds=150 * rng.randint(-5, 600)),
        )

    def make_sensor_value() -> dict:
        sensor = pick(*_VALUES, "rpm", "RPM", "humidity_pct", None)
        return dict(
            reading_id=pick("0a", "0c"),
            equipment_id=random_asset_id(),
            sensor_type=sensor,
            sensor_value=pick(*_VALUES.get(sensor, [-3, 1450.125, None])),
            reading_ts=random_timestamp(timedelta(minutes=445), 22),
        )

    def make_equipment(equipment_id: str) -> dict:
        return dict(
            equipment_id=equipment_id,
            equipment_name=pick(
                "Mixer 2", "Mixer 10", "mixer", '"Öld" one\\', "%s {}", "", None
            ),
            equipment_type=pick(*_TYPES),
            install_date=pick("2015-03-08", "2024-02-10", None),
            last_service_date=pick("2023-11-05", "2024-02-02", None),
            location=pick("Hall 1", "hall 1", "UNKNOWN", None),
            criticality=pick("HIGH", "LOW", 'v"ery\n', "42", None),
            status=pick("OPERATIONAL", "STANDBY", "OFFLINE", "offline", None),
            vibration_threshold=pick(6, 4, 0, -1, None),
            temperature_threshold=pick(85, 80, -15, -25, 0, None),
            pressure_threshold=pick(12, 1, 0, None),
        )

    def make_work_order() -> dict:
        return dict(
            wo_id=f"WO-{rng.randrange(12)}",
            equipment_id=random_asset_id(),
            wo_type=pick("PREVENTIVE", "EMERGENCY", None),
            priority=pick("LOW", "Low", "HIGH", "", None),
            scheduled_date=random_timestamp(
                timedelta(hours=pick(12, 721)), 12, future_steps=14
            ),
            status=pick(
                "OPEN",
                "OPEN",
                "OVERDUE",
                "IN_PROGRESS",
                "open",
                "OPEN ",
                "ON_HOLD",
                None,
            ),
            cost_usd=pick(100, -20.55, 99_999_999.99, None),
            description=pick("", 'Says "no",\nthen stops', "🔧" * 500, "x" * 501, None),
        )

    def make_failure() -> dict:
        return dict(
            failure_id=f"F-{rng.randrange(20)}",
            equipment_id=random_asset_id(),
            failure_date=random_timestamp(
                timedelta(hours=pick(7, 200)), 30, future_steps=2
            ),
            root_cause=pick("Wear", "wear", "Dirt", "", None),
            downtime_hours=pick(0, 4, 31, None),
            repair_cost=pick(10, 9_999_999_999.99, None),
            production_loss=pick(0, 25.5, None),
            total_impact=pick(100, 100, -40, None),
        )

    def random_embedding():
        vector = [rng.gauss(0, 1) for _ in range(64)]
        invalid_vectors = [None, [0.0] * 64, vector[:63], [None, *vector[1:]]]
        invalid_vectors += [
            [float(non_finite), *vector[1:]] for non_finite in ("nan", "inf", "-inf")
        ]
        collinear_vectors = [[scale] * 64 for scale in (1.0, 1e-30, 1e30, -2.0)]
        return pick(vector, vector, pick(*collinear_vectors), pick(*invalid_vectors))

    def random_text(max_words: int):
        words = rng.choices(_WORDS, k=rng.randint(1, max_words))
        return pick(*[" ".join(words)] * 6, "ab 6208 seal", "?!", "", None)

    attributes = {
        "category": [
            *["Field_Note"] * 3,
            *["Spare_Parts"] * 2,
            *["Machine_Manual", "Safety_Bulletin", "field_note", None],
        ],
        "equipment_type": _TYPES,
        "equipment_id": [SKEWED_ASSET, "A-1", "A-2", "", None],
        "author": ["desk", "desk=1", None],
        "severity": ["INFO", None],
    }

    def make_doc_version(doc_number: int, age_days: int) -> dict:
        return dict(
            doc_id=f"D-{doc_number}",
            title=pick("Seals", None),
            content=random_text(pick(12, 12, 900)),
            last_updated=NOW - timedelta(days=age_days),
            doc_date=pick("2023-05-01", "2023-12-24", None),
            part_number=pick(
                "AB-6208", "ab 6208", "AB", "the the", "ab-6208-2z", "--", "Z", None
            ),
            embedding=random_embedding(),
            **{name: pick(*values) for name, values in attributes.items()},
        )

    def make_search_request(request_id: int) -> dict:
        attribute = pick(None, None, None, "shelf", "title", *attributes)
        return dict(
            request_id=request_id,
            query_text=random_text(4),
            filter_attribute=attribute,
            filter_value=pick(*attributes.get(attribute, ["Seals", None])),
            embedding=random_embedding(),
        )

    doc_versions = [
        make_doc_version(n, age)
        for n in range(160)
        for age in rng.sample(range(4), pick(1, 2))
    ]
    null_timestamp_row = dict(reading_id="0d", equipment_id="A-40", vibration_mm_s=9)
    null_sensor_type_row = dict(
        reading_id="0d", equipment_id="A-41", sensor_value=1, reading_ts=NOW
    )
    null_values_row = dict(reading_id="0d", equipment_id="A-42", reading_ts=NOW)
    return make_source(
        output_dir,
        equipment=[
            make_equipment(asset_id) for asset_id in rng.sample(_ASSETS, len(_ASSETS))
        ],
        sensor_readings=[
            *make_rows_with_duplicates(900, make_reading),
            null_timestamp_row,
            null_values_row,
        ],
        sensor_readings_realtime=make_rows_with_duplicates(350, make_realtime_reading),
        sensor_values=[
            *make_rows_with_duplicates(250, make_sensor_value),
            null_sensor_type_row,
        ],
        work_orders=make_rows_with_duplicates(200, make_work_order),
        failure_history=make_rows_with_duplicates(150, make_failure),
        maintenance_docs=rng.sample(
            doc_versions + doc_versions[:30], len(doc_versions) + 30
        ),
        search_requests=[make_search_request(n) for n in range(60)],
        registered_assets=[
            dict(
                registry_id=f"R-{n}",
                asset_name=f"A-{n // 4}-{pick('Pump', 'pump', 'Gantry-Crane')}",
            )
            for n in range(120)
        ],
        production_lines=[
            dict(production_line=line, plant_name=plant)
            for line, plant in [("L2", "North"), ("L10", "North"), ("all", "Süd")]
        ],
    )
