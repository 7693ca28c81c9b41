"""Jobs that assign assets to plants and production lines and export them to external systems."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.calendar import resolve_as_of
from millwright.operators import assets
from millwright.plans.fleet import Fleet
from millwright.sources.tables import TableFolder, register_view

log = logging.getLogger(__name__)


def plant_hierarchy(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Distribute all assets evenly across the production lines and write the assignments."""
    hierarchy = Fleet(spark, source).hierarchy
    return TableFolder(spark, destination).replace("plant_hierarchy", hierarchy)


def asset_health(spark: SparkSession, source: str) -> DataFrame:
    """Join each asset's health to its plant and line, and register the ``asset_health`` view."""
    return register_view("asset_health", Fleet(spark, source).placed_health)


def sensor_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Join each asset to its alerts, and register the ``sensor_rollup`` view."""
    return register_view("sensor_rollup", Fleet(spark, source).rollup)


def asset_model_snapshot(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    model_id: str = assets.DEFAULT_ASSET_MODEL,
) -> DataFrame:
    """Overwrite the asset model snapshot and return it with its properties unpacked to columns."""
    model = assets.build_asset_model(
        Fleet(spark, source).placed_health, resolve_as_of(as_of), model_id
    )
    snapshot = TableFolder(spark, destination).replace("asset_model_snapshot", model)
    return assets.unpack_properties(snapshot)


def asset_model_by_location(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    model_id: str = assets.DEFAULT_ASSET_MODEL,
) -> DataFrame:
    """Write an asset model organized by location, for fleets without production lines."""
    fleet = Fleet(spark, source, as_of)
    model = assets.asset_model_by_location(fleet.health, fleet.as_of, model_id)
    return TableFolder(spark, destination).replace("asset_model_by_location", model)


def asset_registry_sync(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Append the assets missing from the external registry to a stored copy of that registry.

    Returns each asset's sync outcome for this run. A rerun creates no new entries.
    """
    table_name = "registered_assets"
    fleet = Fleet(spark, source)
    target = TableFolder(spark, destination)
    registry = entries_to_copy = fleet.tables.read(table_name)
    if target.exists(table_name):
        existing_entries = target.read(table_name)
        entries_to_copy = registry.join(existing_entries, "registry_id", "left_anti")
        registry = registry.unionByName(existing_entries)
    outcomes = target.replace(
        "registry_sync", assets.classify_registrations(fleet.hierarchy, registry)
    )
    new_entries = assets.build_registry_entries(outcomes, resolve_as_of(as_of))
    target.append(table_name, entries_to_copy.unionByName(new_entries))
    log.info("Registry sync: %s", dict(outcomes.groupBy("outcome").count().collect()))
    return outcomes
