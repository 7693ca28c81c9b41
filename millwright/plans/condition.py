"""Jobs that assess the fleet's current health and notify technicians of critical assets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millwright.operators import health, notifications, readings
from millwright.plans.fleet import Fleet
from millwright.session import materialize
from millwright.sources.outbox import Outbox
from millwright.sources.tables import TableFolder


def threshold_health(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Rate each asset's latest wide reading against its own thresholds, and write the ratings."""
    ratings = Fleet(spark, source).threshold_health
    return TableFolder(spark, destination).replace("threshold_health", ratings)


def threshold_health_by_severity(spark: SparkSession, source: str) -> DataFrame:
    """Rate assets like ``threshold_health``, but classify any vibration breach as CRITICAL."""
    fleet = Fleet(spark, source)
    latest = readings.latest_readings(fleet.readings)
    return health.threshold_health(fleet.equipment, latest, severity_first=True)


def fleet_health(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write a 0-100 health score per asset, based on its sensors near or past a limit."""
    return TableFolder(spark, destination).replace(
        "fleet_health", Fleet(spark, source).health
    )


def sensor_alerts(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write an alert for each sensor near or past a limit, with its trend and hours to breach."""
    return TableFolder(spark, destination).replace(
        "sensor_alerts", Fleet(spark, source).alerts
    )


def critical_notification(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Publish a single message listing all critical assets to the outbox.

    If no asset is critical, the result is empty and nothing is written.
    """
    fleet = Fleet(spark, source, as_of)
    critical = materialize(notifications.critical_assets(fleet.health))
    published = Outbox(TableFolder(spark, destination)).publish(critical, fleet.as_of)
    return published.drop("check_ts", "page_no")


def critical_notification_pages(
    spark: SparkSession, source: str, page_size: int = 25
) -> DataFrame:
    """List all critical assets, worst first, paginated to fit an SMS or pager message."""
    critical = notifications.critical_assets(Fleet(spark, source).health)
    return notifications.build_paged_messages(critical, page_size)


def critical_alert_outbox(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    hours: int = 24,
) -> DataFrame:
    """Backfill the five-minute checks of the past ``hours`` using point-in-time readings.

    Each check that finds a critical asset is published unless it is already in the outbox, and is
    returned with its counts and its worst asset.
    """
    fleet = Fleet(spark, source, as_of)
    end = notifications.latest_check_time(fleet.as_of)
    start = end - timedelta(hours=hours)
    critical = materialize(
        notifications.find_critical_assets_per_check(
            fleet.equipment, fleet.history, fleet.realtime, fleet.values, start, end
        )
    )
    Outbox(TableFolder(spark, destination)).publish_checks(critical, since=start)
    return notifications.summarize_checks(critical)
