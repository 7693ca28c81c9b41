"""Jobs that rebuild all derived tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwright.ml.anomalies import hourly_means, hourly_totals
from millwright.operators import alerts, assets, health, readings, remaining_life
from millwright.operators.grouping import union_by_name, aggregate_by
from millwright.plans import loading
from millwright.plans.fleet import Fleet
from millwright.session import materialize, run_together
from millwright.sources.filesystem import escape_glob
from millwright.sources.schemas import RAW_TABLES, SENSOR_COLUMNS
from millwright.sources.tables import TableFolder

_ASSET_COLUMNS = ("equipment_id", "asset_id", "series")


def build_derived_tables(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    lines: str | None = None,
) -> DataFrame:
    """Overwrite all eleven derived tables and return the row and asset counts of each.

    ``lines`` is the path to a Parquet table, or a CSV file with a header, containing
    ``production_line`` and ``plant_name``. It defaults to the source's ``production_lines`` table.
    If there are no lines, the four tables that depend on the plant hierarchy are empty.
    """
    fleet = Fleet(spark, source, as_of)
    fleet.lines = _read_production_lines(fleet.tables, lines)
    return _compute_table_stats(
        spark, _build_tables(fleet, TableFolder(spark, destination))
    )


def staged_files_to_derived_tables(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    lines: str | None = None,
) -> DataFrame:
    """Load a site's CSV exports, build all derived tables and return a per-asset overview.

    Raw and derived tables are both written to ``destination``, along with ``export_ledger``, which
    records the rejected files. See ``build_derived_tables`` for ``lines``.
    """
    target = TableFolder(spark, destination)
    loading.bulk_load_raw_tables(spark, source, target.folder)
    fleet = Fleet(spark, target.folder, as_of)
    fleet.lines = _read_production_lines(TableFolder(spark, source), lines)
    return _build_asset_overview(fleet.equipment, _build_tables(fleet, target))


def _read_production_lines(tables: TableFolder, path: str | None) -> DataFrame:
    if path is None:
        return tables.read_if_any("production_lines")
    reader = tables.spark.read.schema(RAW_TABLES["production_lines"])
    if path.endswith(".csv"):
        return reader.csv(escape_glob(path), header=True, escape='"', mode="FAILFAST")
    return reader.parquet(escape_glob(path))


def _build_tables(fleet: Fleet, target: TableFolder) -> dict[str, DataFrame]:
    """Build all derived tables from two scans of the readings: latest rows and hourly totals."""
    spark = target.spark
    equipment = fleet.equipment
    policy = fleet.policy
    outputs: dict[str, DataFrame] = {}

    def write_table(name: str, df: DataFrame) -> None:
        outputs[name] = target.replace(name, df)

    def make_write_tasks(**tables: DataFrame) -> list[Callable[[], None]]:
        return [partial(write_table, name, df) for name, df in tables.items()]

    latest_rows = readings.get_latest_rows(
        fleet.readings, fleet.values, policy.trend_points
    )
    hourly_stats = hourly_totals(
        fleet.readings, *(f"max({name}) AS {name}" for name in SENSOR_COLUMNS)
    )
    latest_rows, hourly_stats, *_ = run_together(
        spark,
        [
            partial(materialize, latest_rows),
            partial(materialize, hourly_stats),
            lambda: write_table("plant_hierarchy", fleet.hierarchy),
            lambda: write_table("maintenance_schedule", fleet.schedule),
        ],
    )

    recent, latest = readings.split_latest_rows(latest_rows)
    trends = materialize(readings.sensor_trends(recent))
    hourly_peaks = hourly_stats.withColumnRenamed("series", "equipment_id")
    peaks = readings.get_peak_values(hourly_peaks, fleet.values)
    profiles = remaining_life.build_asset_profiles(
        equipment,
        readings.build_current_summary(trends, peaks),
        fleet.failures,
        fleet.as_of,
        policy,
    )
    reading_tasks = make_write_tasks(
        threshold_health=health.threshold_health(equipment, latest),
        sensor_alerts=alerts.sensor_alerts(equipment, trends, policy),
        hourly_vibration_series=hourly_means(hourly_stats),
    )
    profiles = run_together(spark, [partial(materialize, profiles), *reading_tasks])[0]

    profile_tasks = make_write_tasks(
        fleet_health=health.select_fleet_health(profiles),
        rul_features=remaining_life.rul_features(profiles),
    )
    run_together(spark, profile_tasks)

    asset_health = assets.asset_health(
        outputs["plant_hierarchy"], outputs["fleet_health"]
    )
    predictions = remaining_life.rul_predictions(profiles, fleet.as_of)
    run_together(
        spark, make_write_tasks(asset_health=asset_health, rul_predictions=predictions)
    )

    export_tasks = make_write_tasks(
        asset_model_snapshot=assets.build_asset_model(
            outputs["asset_health"], fleet.as_of
        ),
        sensor_rollup=assets.sensor_rollup(
            outputs["asset_health"], outputs["sensor_alerts"]
        ),
    )
    run_together(spark, export_tasks)
    return outputs


def _build_asset_overview(
    equipment: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Return each asset's production line, ratings and row counts in the one-to-many tables."""
    columns_by_table = {
        "plant_hierarchy": ["production_line"],
        "threshold_health": ["health_status"],
        "fleet_health": ["status", "health_score"],
        "rul_predictions": ["predicted_days_to_failure", "failure_risk"],
    }
    count_sources = {
        "alert_count": tables["sensor_alerts"],
        "active_orders": tables["maintenance_schedule"],
        "vibration_hours": tables["hourly_vibration_series"].selectExpr(
            "series AS equipment_id"
        ),
    }
    asset_dfs = [
        tables[name].select("equipment_id", *columns)
        for name, columns in columns_by_table.items()
    ]
    asset_dfs += [
        aggregate_by(df, ["equipment_id"], f"count(*) AS {alias}")
        for alias, df in count_sources.items()
    ]
    overview = equipment.select("equipment_id")
    for asset_df in asset_dfs:
        overview = overview.join(asset_df, "equipment_id", "left")
    return overview.fillna(0, list(count_sources))


def _compute_table_stats(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> DataFrame:
    """Count the rows and distinct assets of every table in a single aggregation."""
    name_values = ", ".join(f"('{name}')" for name in tables)
    # Add an uncounted placeholder row per table so that empty tables still appear in the report.
    dfs = [spark.sql(f"VALUES {name_values} AS listed(table_name)")]
    for name, table in tables.items():
        asset_col = next(column for column in _ASSET_COLUMNS if column in table.columns)
        dfs.append(
            table.selectExpr(
                f"'{name}' AS table_name", f"{asset_col} AS asset", "1 AS one"
            )
        )
    return aggregate_by(
        union_by_name(dfs),
        ["table_name"],
        "count(one) AS row_count",
        "count(DISTINCT asset) AS assets",
    )
