"""Maintenance backlog metrics and work order coverage of at-risk assets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from millwright.functions.calendar import date_literal, days_since
from millwright.functions.numbers import exact_mean, sum_money
from millwright.functions.remaining_life import AT_RISK_BANDS
from millwright.functions.text import is_in
from millwright.operators.grouping import aggregate_by

ACTIVE_STATUSES = ("OPEN", "IN_PROGRESS", "OVERDUE")


def active_orders(work_orders: DataFrame) -> DataFrame:
    """Filter work orders to active statuses. Rows that share an ID are not deduplicated."""
    return work_orders.where(is_in("status", ACTIVE_STATUSES))


def get_active_orders(work_orders: DataFrame, as_of: date) -> DataFrame:
    """Return active orders with ``days_overdue``, which is negative for upcoming work."""
    return active_orders(work_orders).selectExpr(
        "*",
        "status AS wo_status",
        f"{days_since('scheduled_date', as_of)} AS days_overdue",
    )


def maintenance_schedule(
    work_orders: DataFrame, equipment: DataFrame, as_of: date
) -> DataFrame:
    """Return the ``get_active_orders`` rows for known assets, with the equipment name.

    Orders are not aggregated, so the join relies on adaptive query execution to handle skew.
    """
    equipment_names = equipment.selectExpr("equipment_id", "equipment_name")
    return (
        get_active_orders(work_orders, as_of)
        .join(equipment_names, "equipment_id")
        .selectExpr(
            "wo_id",
            "equipment_id",
            "equipment_name",
            "wo_type",
            "priority",
            "scheduled_date",
            "wo_status",
            "days_overdue",
            "cost_usd",
            "description",
        )
    )


def aggregate_backlog_by_asset(orders: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_active_orders`` or ``maintenance_schedule`` by asset.

    The result has one row per asset, so downstream joins are one-to-one regardless of skew.
    """
    return aggregate_by(
        orders,
        ["equipment_id"],
        "count(*) AS orders",
        "count_if(days_overdue > 0) AS late_orders",
        "sum(days_overdue) FILTER (WHERE days_overdue > 0) AS late_days",
        "sum(cost_usd) AS cost",
        "any(wo_status = 'IN_PROGRESS') AS is_under_way",
        "min(-days_overdue) FILTER (WHERE days_overdue <= 0) AS days_to_next_order",
    )


def at_risk_without_orders(
    predictions: DataFrame, backlog: DataFrame, as_of: date
) -> DataFrame:
    """Return at-risk assets with no work in progress or upcoming by the predicted failure date."""
    is_covered = "is_under_way OR days_to_next_order <= predicted_days_to_failure"
    return (
        predictions.where(is_in("failure_risk", AT_RISK_BANDS))
        .join(backlog, "equipment_id", "left")
        .where(f"({is_covered}) IS NOT TRUE")
        .selectExpr(
            "equipment_id",
            "failure_risk",
            "predicted_days_to_failure",
            f"date_add({date_literal(as_of)}, predicted_days_to_failure) AS due_date",
            "coalesce(orders, 0) AS active_orders",
            "coalesce(late_orders, 0) AS overdue_orders",
        )
    )


def exposure_by_location(
    predictions: DataFrame, equipment: DataFrame, backlog: DataFrame
) -> DataFrame:
    """Aggregate asset health, total backlog and the backlog cost of at-risk assets by location."""
    is_at_risk = is_in("failure_risk", AT_RISK_BANDS)
    with_location = predictions.join(
        equipment.selectExpr("equipment_id", "location"), "equipment_id"
    )
    return aggregate_by(
        with_location.join(backlog, "equipment_id", "left"),
        ["coalesce(location, 'UNKNOWN') AS location"],
        "count(*) AS assets",
        f"{exact_mean('health_score')} AS avg_health",
        f"count_if({is_at_risk}) AS at_risk_assets",
        "coalesce(sum(orders), 0) AS active_orders",
        f"{sum_money('cost')} AS backlog_cost",
        f"{sum_money(f'IF({is_at_risk}, cost, NULL)')} AS at_risk_cost",
    )
