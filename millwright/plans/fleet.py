"""Define how the derived tables are computed from the raw tables."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.calendar import resolve_as_of
from millwright.functions.condition import DEFAULT_POLICY, HealthPolicy
from millwright.operators import (
    alerts,
    assets,
    backlog,
    health,
    readings,
    remaining_life,
)
from millwright.operators.ranking import descending, first_per_group
from millwright.session import materialize, run_together
from millwright.sources.loader import EXPORT_LEDGER_TABLE
from millwright.sources.schemas import EQUIPMENT, LINEAGE, make_schema
from millwright.sources.tables import TableFolder


def _raw_table_property(name: str) -> cached_property:
    return cached_property(lambda fleet: fleet.tables.read(name))


def _optional_table_property(name: str) -> cached_property:
    return cached_property(lambda fleet: fleet.tables.read_if_any(name))


class Fleet:
    """Expose the raw tables in ``source`` and the tables derived from them as DataFrames.

    Each DataFrame is built lazily on first access. A raw table's files are listed only once, so
    all results from one ``Fleet`` reflect the same snapshot even while new files arrive. The
    real-time readings, sensor values and production lines tables are optional and are treated as
    empty when missing.
    """

    history = _raw_table_property("sensor_readings")
    realtime = _optional_table_property("sensor_readings_realtime")
    values = _optional_table_property("sensor_values")
    work_orders = _raw_table_property("work_orders")
    failures = _raw_table_property("failure_history")
    lines = _optional_table_property("production_lines")

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        as_of: datetime | None = None,
        policy: HealthPolicy = DEFAULT_POLICY,
    ):
        self.tables = TableFolder(spark, source)
        self.as_of = resolve_as_of(as_of)
        self.policy = policy

    @cached_property
    def equipment(self) -> DataFrame:
        """The equipment table, with exports deduplicated to each asset's last record.

        The last record is the one that appears last in the last export file containing the asset.
        """
        if not self.tables.exists(EXPORT_LEDGER_TABLE):
            return self.tables.read("equipment")
        raw_df = self.tables.read("equipment", make_schema(EQUIPMENT, LINEAGE))
        valid_df = raw_df.where("equipment_id IS NOT NULL")
        latest_df = first_per_group(
            valid_df, ["equipment_id"], descending(*LINEAGE.names)
        )
        return latest_df.drop(*LINEAGE.names)

    def of_known_assets(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``equipment_id`` exists in the equipment table."""
        return df.join(self.equipment, "equipment_id", "left_semi")

    @cached_property
    def readings(self) -> DataFrame:
        return readings.union_readings(self.history, self.realtime)

    @cached_property
    def summary(self) -> DataFrame:
        return readings.sensor_summary(self.readings, self.values)

    @cached_property
    def trends(self) -> DataFrame:
        points = self.policy.trend_points
        candidates = readings.prefilter_recent_readings(self.readings, points)
        return readings.sensor_trends(
            readings.get_recent_values(candidates, self.values, points)
        )

    @cached_property
    def threshold_health(self) -> DataFrame:
        return health.threshold_health(
            self.equipment, readings.latest_readings(self.readings)
        )

    @cached_property
    def health(self) -> DataFrame:
        return health.fleet_health(self.equipment, self.summary, self.policy)

    @cached_property
    def alerts(self) -> DataFrame:
        return alerts.sensor_alerts(self.equipment, self.trends, self.policy)

    @cached_property
    def health_and_alerts(self) -> tuple[DataFrame, DataFrame]:
        """Both ``health`` and ``alerts``, computed in a single pass over the readings."""
        trends = materialize(self.trends)
        return (
            health.fleet_health(
                self.equipment, readings.build_current_summary(trends), self.policy
            ),
            alerts.sensor_alerts(self.equipment, trends, self.policy),
        )

    @cached_property
    def orders(self) -> DataFrame:
        return backlog.get_active_orders(self.work_orders, self.as_of)

    @cached_property
    def backlog(self) -> DataFrame:
        """Per-asset totals of ``schedule``, aggregated before the equipment join."""
        return self.of_known_assets(backlog.aggregate_backlog_by_asset(self.orders))

    @cached_property
    def schedule(self) -> DataFrame:
        return backlog.maintenance_schedule(
            self.work_orders, self.equipment, self.as_of
        )

    @cached_property
    def hierarchy(self) -> DataFrame:
        """Each asset's plant and line. Accessing this triggers the sort that numbers the assets."""
        return assets.plant_hierarchy(self.equipment, self.lines)

    @cached_property
    def placed_health(self) -> DataFrame:
        return assets.asset_health(self.hierarchy, self.health)

    @cached_property
    def rollup(self) -> DataFrame:
        (health_df, alerts_df), hierarchy = run_together(
            self.tables.spark, [lambda: self.health_and_alerts, lambda: self.hierarchy]
        )
        return assets.sensor_rollup(
            assets.asset_health(hierarchy, health_df), alerts_df
        )

    @cached_property
    def profiles(self) -> DataFrame:
        return remaining_life.build_asset_profiles(
            self.equipment, self.summary, self.failures, self.as_of, self.policy
        )

    @cached_property
    def predictions(self) -> DataFrame:
        return remaining_life.rul_predictions(self.profiles, self.as_of)
