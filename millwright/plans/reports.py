"""Reporting jobs that compute KPIs, listings, SQL views and dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwright.dashboards import definitions, panels
from millwright.functions.condition import UNHEALTHY_STATUSES
from millwright.operators import listings, summaries
from millwright.operators.business_views import VIEW_PREFIX, build_business_views
from millwright.operators.grouping import value_distribution, union_by_name
from millwright.operators.health import select_fleet_health
from millwright.operators.remaining_life import rul_predictions
from millwright.plans.fleet import Fleet
from millwright.session import materialize
from millwright.sources.tables import register_views


def fleet_headline(spark: SparkSession, source: str) -> DataFrame:
    """Report the least healthy asset, its most urgent sensor alert and the fleet totals."""
    fleet = Fleet(spark, source)
    return summaries.fleet_headline(*fleet.health_and_alerts, fleet.backlog)


def fleet_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fleet KPIs: asset counts by status, mean health, breaches and backlog cost."""
    fleet = Fleet(spark, source)
    return summaries.fleet_kpis(*fleet.health_and_alerts, fleet.backlog)


def alert_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Count the active, breached, rising and urgent sensor alerts."""
    return summaries.alert_kpis(Fleet(spark, source).alerts)


def rul_kpis(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Count the assets predicted to fail within a week or a month, and compute the mean RUL."""
    return summaries.rul_kpis(Fleet(spark, source, as_of).predictions)


def hierarchy_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Count the monitored plants, lines and assets, and the live readings ingested."""
    fleet = Fleet(spark, source)
    return summaries.hierarchy_kpis(fleet.placed_health, fleet.realtime)


def hierarchy_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the monitored assets per plant and per production line."""
    return summaries.hierarchy_counts(Fleet(spark, source).placed_health)


def health_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Rank the equipment types from worst to best mean health."""
    return summaries.health_by_type(Fleet(spark, source).health)


def status_and_risk_distribution(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the distribution of assets by health status and by failure risk."""
    # Every asset with a health status has a prediction, so one table covers both dimensions.
    predictions_df = Fleet(spark, source, as_of).predictions
    return value_distribution(predictions_df, ["status", "failure_risk"], "assets")


def worst_assets(spark: SparkSession, source: str, limit: int = 20) -> DataFrame:
    """List the assets with the lowest health scores."""
    return listings.worst_assets(Fleet(spark, source).health, limit)


def health_listing(spark: SparkSession, source: str) -> DataFrame:
    """List all assets from worst to best health."""
    return listings.health_listing(Fleet(spark, source).health)


def alerts_by_urgency(spark: SparkSession, source: str) -> DataFrame:
    """List all sensor alerts, the most urgent first."""
    return listings.alerts_by_urgency(Fleet(spark, source).alerts)


def nearest_breaches(spark: SparkSession, source: str, limit: int = 15) -> DataFrame:
    """List the rising sensors with the fewest hours until they breach their threshold."""
    return listings.nearest_breaches(Fleet(spark, source).alerts, limit)


def work_order_candidates(
    spark: SparkSession,
    source: str,
    statuses: Sequence[str] = UNHEALTHY_STATUSES,
    limit: int = 30,
) -> DataFrame:
    """List the assets that most need a work order, with display labels for the dispatcher."""
    return listings.work_order_candidates(Fleet(spark, source).health, statuses, limit)


def rul_listing(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """List all assets by predicted days to failure, the most urgent first."""
    return listings.rul_listing(Fleet(spark, source, as_of).predictions)


def hierarchy_listing(spark: SparkSession, source: str) -> DataFrame:
    """List each production line's assets, ranked by name and by health."""
    return listings.hierarchy_listing(Fleet(spark, source).placed_health)


def standard_questions(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Answer the standard management questions on health, alerts, backlog and risk in one table."""
    fleet = Fleet(spark, source, as_of)
    profiles_df = materialize(fleet.profiles)
    predictions_df = rul_predictions(profiles_df, fleet.as_of)
    return summaries.standard_questions(
        select_fleet_health(profiles_df), predictions_df, fleet.backlog
    )


def semantic_views(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Register three commented SQL views for analysts, and return the union of their rows.

    The views are ``analytics_equipment``, ``analytics_alerts`` and ``analytics_work_orders``.
    """
    fleet = Fleet(spark, source, as_of)
    views = build_business_views(fleet.threshold_health, fleet.alerts, fleet.schedule)
    register_views({VIEW_PREFIX + name: view for name, view in views.items()})
    return union_by_name(
        view.selectExpr(f"'{name}' AS view_name", "*") for name, view in views.items()
    )


def health_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Compute the health dashboard: four KPIs, the status distribution and mean health by type."""
    return panels.render_derived(Fleet(spark, source).health, definitions.HEALTH)


def rul_dashboard(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the RUL dashboard: four KPIs, the risk distribution and days to failure by type."""
    predictions_df = Fleet(spark, source, as_of).predictions
    return panels.render_derived(predictions_df, definitions.REMAINING_LIFE)


def maintenance_spend_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Compute the spend dashboard: completed work cost in whole dollars, by work type and cause."""
    return panels.render(Fleet(spark, source).work_orders, definitions.SPEND)
