"""Jobs for ad hoc queries and dashboards. They run on any folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.dashboards import definitions, panels
from millwright.operators.health import sensor_limits
from millwright.sources.tables import TableFolder, register_views


def sql(spark: SparkSession, source: str, query: str) -> DataFrame:
    """Run a Spark SQL query with all source tables and ``sensor_limits`` registered as views."""
    tables = TableFolder(spark, source)
    source_dfs = {name: tables.read(name) for name in tables.names()}
    register_views({"sensor_limits": sensor_limits(spark), **source_dfs})
    return spark.sql(query)


def dashboard(
    spark: SparkSession, source: str, table: str, definition: str
) -> DataFrame:
    """Compute a predefined dashboard, such as ``shipments``, over a stored table."""
    return panels.render(
        TableFolder(spark, source).read(table), definitions.get_dashboard(definition)
    )
