"""The plant hierarchy, and the asset views and exports that are built on it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.calendar import timestamp_literal
from millwright.functions.text import registry_name, string_literal
from millwright.operators.grouping import aggregate_by
from millwright.operators.ranking import ascending, with_row_number

DEFAULT_ASSET_MODEL = "fleet/assets"

# Asset model properties and their SQL types.
PROPERTY_TYPES = {
    "health_score": "decimal(4,1)",
    "critical_sensors": "bigint",
    "warning_sensors": "bigint",
    "criticality": "string",
    "plant": "string",
    "last_maintenance": "string",
}


def plant_hierarchy(equipment: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign assets (ordered by id) to production lines (ordered by name) round-robin.

    ``lines`` is a small, static table of production lines; it does not grow with the fleet.
    """
    assets = with_row_number(
        equipment.selectExpr("equipment_id", "equipment_type", "install_date"),
        ascending("equipment_id"),
        "asset_no",
        start=0,
    )
    sorted_lines = lines.selectExpr(
        "sort_array(collect_list(struct(production_line, plant_name)))"
    )
    assigned_line = "get(lines, int(try_mod(asset_no, size(lines))))"
    return assets.withColumn("lines", sorted_lines.scalar()).selectExpr(
        f"{assigned_line}.plant_name AS plant_name",
        f"{assigned_line}.production_line AS production_line",
        "equipment_id",
        "equipment_type",
        f"{registry_name('equipment_id', 'equipment_type')} AS asset_name",
        "install_date AS installed_date",
    )


def asset_health(
    hierarchy: DataFrame, health: DataFrame, keep_unplaced: bool = False
) -> DataFrame:
    """Join each asset's health to its plant and production line.

    Assets missing from the hierarchy are dropped, or kept with null hierarchy columns if
    ``keep_unplaced`` is set.
    """
    join_type = "right" if keep_unplaced else "inner"
    return hierarchy.join(
        health.drop("equipment_type"), "equipment_id", join_type
    ).selectExpr(
        "plant_name",
        "production_line",
        "equipment_id",
        "equipment_type",
        "asset_name",
        "name AS equipment_name",
        "health_score",
        "status",
        "criticality",
        "critical_sensors",
        "warning_sensors",
        "last_maintenance",
    )


def sensor_rollup(asset_health_df: DataFrame, alerts: DataFrame) -> DataFrame:
    """Left join ``asset_health`` to alerts: one row per alert, or one for an asset with none."""
    alert_details = alerts.drop("equipment_name", "equipment_type")
    return asset_health_df.join(alert_details, "equipment_id", "left").selectExpr(
        "plant_name",
        "production_line",
        "equipment_id AS asset_id",
        "equipment_name AS asset_name",
        "health_score",
        "critical_sensors",
        "warning_sensors",
        "status",
        "criticality",
        "sensor_type AS anomaly_type",
        "trend_direction AS severity",
        "current_value AS sensor_value",
        "threshold_high AS threshold",
        "hours_to_breach_estimate AS hours_to_breach",
    )


def _properties_json(names: Sequence[str]) -> str:
    fields = ", ".join(
        f"CAST({name} AS {PROPERTY_TYPES[name]}) AS {name}" for name in names
    )
    return f"to_json(struct({fields}), map('ignoreNullFields', 'true'))"


def build_asset_model(
    asset_health_df: DataFrame, as_of: datetime, model_id: str = DEFAULT_ASSET_MODEL
) -> DataFrame:
    """Build the asset model from ``asset_health`` rows.

    Each asset's parent is its production line, and its non-null properties form one VARIANT column.
    """
    return asset_health_df.withColumnRenamed("plant_name", "plant").selectExpr(
        "equipment_id AS asset_id",
        "equipment_name AS asset_name",
        f"{string_literal(model_id)} AS asset_model_id",
        "production_line AS parent_asset",
        f"parse_json({_properties_json(list(PROPERTY_TYPES))}) AS properties",
        f"{timestamp_literal(as_of)} AS created_at",
    )


def unpack_properties(asset_model_df: DataFrame) -> DataFrame:
    """Expand the properties from ``build_asset_model`` into typed columns, null where absent."""
    return asset_model_df.selectExpr(
        "* EXCEPT (properties, created_at)",
        *(
            f"variant_get(properties, '$.{name}', '{data_type}') AS {name}"
            for name, data_type in PROPERTY_TYPES.items()
        ),
        "created_at",
    )


def asset_model_by_location(
    health: DataFrame, as_of: datetime, model_id: str = DEFAULT_ASSET_MODEL
) -> DataFrame:
    """Build the asset model for a fleet without production lines.

    Each asset's parent is its location, and its properties are serialized as a JSON string.
    """
    properties = [name for name in PROPERTY_TYPES if name != "plant"]
    return health.selectExpr(
        "equipment_id AS asset_id",
        "name AS asset_name",
        f"{string_literal(model_id)} AS asset_model_id",
        "location AS parent_asset",
        f"{_properties_json(properties)} AS properties_json",
        f"{timestamp_literal(as_of)} AS created_at",
    )


def classify_registrations(hierarchy: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify each asset as CREATED (new name), SKIPPED (already registered) or FAILED (no name)."""
    registered_names = aggregate_by(registry, ["asset_name"], "count(*) AS entries")
    # Unnamed assets bypass the join to avoid skew: null join keys all land in one partition.
    named_df = hierarchy.where("asset_name IS NOT NULL").join(
        registered_names, "asset_name", "left"
    )
    unnamed_df = hierarchy.where("asset_name IS NULL").withColumn(
        "entries", F.lit(None)
    )
    return named_df.unionByName(unnamed_df).selectExpr(
        "equipment_id",
        "asset_name",
        """CASE WHEN asset_name IS NULL THEN 'FAILED'
                WHEN entries > 0 THEN 'SKIPPED'
                ELSE 'CREATED' END AS outcome""",
        """IF(outcome = 'CREATED',
              concat_ws(' ', equipment_type, equipment_id, 'on', production_line, 'at', plant_name),
              NULL) AS description""",
    )


def build_registry_entries(outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Build registry rows for the CREATED assets. Ids are deterministic across retries."""
    return outcomes.where("outcome = 'CREATED'").selectExpr(
        "sha2(concat(equipment_id, '/', asset_name), 256) AS registry_id",
        "asset_name",
        f"{timestamp_literal(as_of)} AS registered_at",
    )
