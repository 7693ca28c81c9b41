"""Schemas for the raw tables. CSV exports contain these columns in the same order."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
WHOLE = LongType()
DATE = DateType()
TIME = TimestampNTZType()


def make_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable columns: the fields of ``base_schemas``, then ``columns``."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


EQUIPMENT = make_schema(
    equipment_id=TEXT,
    equipment_name=TEXT,
    equipment_type=TEXT,
    manufacturer=TEXT,
    install_date=DATE,
    last_service_date=DATE,
    location=TEXT,
    criticality=TEXT,
    status=TEXT,
    vibration_threshold=DecimalType(5, 2),
    temperature_threshold=DecimalType(5, 2),
    pressure_threshold=DecimalType(5, 2),
)

SENSOR_READINGS = make_schema(
    reading_id=TEXT,
    equipment_id=TEXT,
    reading_ts=TIME,
    vibration_mm_s=DecimalType(6, 3),
    temperature_c=DecimalType(6, 2),
    pressure_bar=DecimalType(6, 2),
    current_a=DecimalType(6, 2),
    operational_hours=WHOLE,
)
READING_KEYS = tuple(SENSOR_READINGS.names[:3])
SENSOR_COLUMNS = tuple(SENSOR_READINGS.names[3:])

REALTIME_READINGS = make_schema(SENSOR_READINGS, ingested_at=TIME)

SENSOR_VALUES = make_schema(
    reading_id=TEXT,
    equipment_id=TEXT,
    sensor_type=TEXT,
    sensor_value=DecimalType(12, 3),
    reading_ts=TIME,
)

WORK_ORDERS = make_schema(
    wo_id=TEXT,
    equipment_id=TEXT,
    wo_type=TEXT,
    priority=TEXT,
    created_date=TIME,
    scheduled_date=TIME,
    completed_date=TIME,
    status=TEXT,
    cost_usd=DecimalType(10, 2),
    description=TEXT,
    root_cause=TEXT,
)

FAILURE_HISTORY = make_schema(
    failure_id=TEXT,
    equipment_id=TEXT,
    failure_date=TIME,
    failure_type=TEXT,
    root_cause=TEXT,
    downtime_hours=WHOLE,
    repair_cost=DecimalType(12, 2),
    production_loss=DecimalType(12, 2),
    total_impact=DecimalType(12, 2),
    description=TEXT,
)

# Document exports contain only the basic columns; the detail columns were added to the table later.
DOCUMENT_BASICS = make_schema(
    doc_id=TEXT,
    title=TEXT,
    category=TEXT,
    equipment_type=TEXT,
    content=TEXT,
    last_updated=TIME,
)
DOCUMENT_DETAILS = make_schema(
    equipment_id=TEXT, author=TEXT, doc_date=DATE, severity=TEXT, part_number=TEXT
)
MAINTENANCE_DOCS = make_schema(
    DOCUMENT_BASICS, DOCUMENT_DETAILS, embedding=ArrayType(FloatType())
)

STAGED_FILES = make_schema(file_path=TEXT, landed_at=TIME, body=TEXT)
# The source file and record number of each loaded row.
LINEAGE = make_schema(file_path=TEXT, record_no=WHOLE)

RAW_TABLES = {
    "equipment": EQUIPMENT,
    "sensor_readings": SENSOR_READINGS,
    "sensor_readings_realtime": REALTIME_READINGS,
    "sensor_values": SENSOR_VALUES,
    "work_orders": WORK_ORDERS,
    "failure_history": FAILURE_HISTORY,
    "maintenance_docs": MAINTENANCE_DOCS,
    "staged_files": STAGED_FILES,
    "registered_assets": make_schema(
        registry_id=TEXT, asset_name=TEXT, registered_at=TIME
    ),
    "search_requests": make_schema(
        request_id=WHOLE,
        query_text=TEXT,
        filter_attribute=TEXT,
        filter_value=TEXT,
        embedding=ArrayType(FloatType()),
    ),
    "production_lines": make_schema(production_line=TEXT, plant_name=TEXT),
    "doc_templates": make_schema(
        template_id=WHOLE, category=TEXT, topic=TEXT, severity=TEXT, part_prefix=TEXT
    ),
}
