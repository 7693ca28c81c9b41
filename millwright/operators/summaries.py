"""KPIs and summaries for the fleet, its alerts, its maintenance backlog and its plants.

Every ``backlog`` argument is the output of ``aggregate_backlog_by_asset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.condition import DOWN_STATUSES
from millwright.functions.numbers import exact_mean, sum_money
from millwright.functions.text import is_in, sensor_label
from millwright.operators.alerts import with_alert_flags
from millwright.operators.grouping import (
    combine_single_rows,
    union_by_name,
    aggregate_by,
)
from millwright.operators.listings import RECENT_READINGS_LIMIT
from millwright.operators.ranking import ascending, with_row_number

# Fallback used in the headline when a sensor's trend gives no time-to-breach estimate.
ASSUMED_HOURS_TO_BREACH = 6


def _breach_totals(alerts: DataFrame) -> DataFrame:
    return with_alert_flags(alerts).selectExpr(
        "count_if(has_crossed) AS breached_sensors",
        "count_if(is_upcoming) AS upcoming_breaches",
    )


def _backlog_cost(backlog: DataFrame) -> DataFrame:
    return backlog.selectExpr(f"{sum_money('cost')} AS backlog_cost")


def _least_healthy_asset(health: DataFrame) -> DataFrame:
    return health.orderBy("health_score", "equipment_id").limit(1)


def fleet_kpis(health: DataFrame, alerts: DataFrame, backlog: DataFrame) -> DataFrame:
    """Return one row with asset counts by status, mean health, breach counts and backlog cost."""
    health_totals = health.selectExpr(
        "count(*) AS assets",
        "count_if(status = 'CRITICAL') AS critical_assets",
        "count_if(status = 'WARNING') AS warning_assets",
        "count_if(status = 'OFFLINE') AS offline_assets",
        f"{exact_mean('health_score')} AS avg_health",
    )
    return combine_single_rows(
        health_totals, _breach_totals(alerts), _backlog_cost(backlog)
    )


def alert_kpis(alerts: DataFrame) -> DataFrame:
    """Return one row with counts of active, breached, increasing and urgent alerts."""
    return with_alert_flags(alerts).selectExpr(
        "count(*) AS active_alerts",
        "count_if(has_crossed) AS already_breached",
        "count_if(is_increasing) AS increasing_alerts",
        "count_if(is_urgent) AS urgent_alerts",
    )


def rul_kpis(predictions: DataFrame) -> DataFrame:
    """Return one row with counts of assets predicted to fail in a week or a month, and mean RUL."""
    return predictions.selectExpr(
        "count(*) AS assets",
        "count_if(failure_risk = 'IMMINENT') AS imminent_assets",
        "count_if(failure_risk = 'SOON') AS soon_assets",
        "avg(predicted_days_to_failure) AS avg_days_to_failure",
    )


def backlog_kpis(backlog: DataFrame, far_behind_days: float = 150) -> DataFrame:
    """Return one row with the backlog's order count, overdue metrics and total cost."""
    totals = backlog.selectExpr(
        "coalesce(sum(orders), 0) AS active_orders",
        "coalesce(sum(late_orders), 0) AS overdue_orders",
        "coalesce(try_divide(sum(late_days), sum(late_orders)), 0) AS avg_days_overdue",
        f"{sum_money('cost')} AS cost_exposure",
    )
    return totals.selectExpr(
        "active_orders",
        "overdue_orders",
        "coalesce(try_divide(100D * overdue_orders, active_orders), 0) AS overdue_pct",
        "avg_days_overdue",
        f"avg_days_overdue > {far_behind_days} AS far_behind",
        "cost_exposure",
    )


def hierarchy_kpis(asset_health: DataFrame, realtime: DataFrame) -> DataFrame:
    """Return one row with counts of monitored plants, lines and assets, and real-time readings."""
    assets_per_line = aggregate_by(
        asset_health, ["plant_name", "production_line"], "count(*) AS assets"
    )
    monitored_counts = assets_per_line.selectExpr(
        "count(DISTINCT plant_name) AS plant_count",
        "count(DISTINCT production_line) AS line_count",
        "coalesce(sum(assets), 0) AS assets",
    )
    realtime_counts = realtime.selectExpr(
        "count(*) AS realtime_rows",
        f"least(count(*), {RECENT_READINGS_LIMIT}) AS realtime_rows_shown",
    )
    return combine_single_rows(monitored_counts, realtime_counts)


def hierarchy_counts(asset_health: DataFrame) -> DataFrame:
    """Count monitored assets per line and per plant. Plant totals use the line name 'all'."""
    nodes = asset_health.selectExpr(
        "plant_name",
        "stack(2, 'line', production_line, 'plant', 'all') AS (node_level, production_line)",
    )
    return aggregate_by(
        nodes, ["node_level", "plant_name", "production_line"], "count(*) AS assets"
    )


def _mean_health_by_type(health: DataFrame) -> DataFrame:
    return aggregate_by(
        health.where("equipment_type IS NOT NULL"),
        ["equipment_type"],
        "count(*) AS assets",
        f"{exact_mean('health_score')} AS avg_health",
    )


def health_by_type(health: DataFrame) -> DataFrame:
    """Rank all equipment types by mean health score, lowest first."""
    ranked = with_row_number(
        _mean_health_by_type(health), ascending("avg_health", "equipment_type")
    )
    return ranked.selectExpr("equipment_type", "assets", "avg_health", "list_rank")


def fleet_headline(
    health: DataFrame, alerts: DataFrame, backlog: DataFrame
) -> DataFrame:
    """Summarize the worst CRITICAL or OFFLINE asset, its most urgent alert and the fleet totals.

    The result is empty if no asset is down, or if the worst one has no alert.
    """
    worst_asset = _least_healthy_asset(health.where(is_in("status", DOWN_STATUSES)))
    top_alert = (
        alerts.join(F.broadcast(worst_asset.drop("equipment_type")), "equipment_id")
        .orderBy(*ascending("hours_to_breach_estimate", "sensor_type"))
        .limit(1)
        .selectExpr(
            "equipment_id",
            "name",
            "int(floor(health_score)) AS health_pct",
            f"{sensor_label('sensor_type')} AS sensor_label",
            "IF(hours_to_breach_estimate < 0, 'EXCEEDED', 'APPROACHING') AS breach_state",
            "current_value",
            "threshold_high",
            f"coalesce(hours_to_breach_estimate, {ASSUMED_HOURS_TO_BREACH}) AS hours_to_breach",
        )
    )
    headline_expr = """
        format_string('%s is at %d%% health and its %s sensor %s, with $%s of work in the backlog.',
            coalesce(name, equipment_id), health_pct, sensor_label,
            IF(breach_state = 'EXCEEDED',
               format_string('is past its limit at %s (%d breached across the fleet)',
                             string(current_value), breached_sensors),
               format_string('reads %s against a limit of %s, about %.0f h from a breach '
                             || '(%d more expected across the fleet)',
                             string(current_value), string(threshold_high), hours_to_breach,
                             upcoming_breaches)),
            format_number(backlog_cost, 0))"""
    return (
        combine_single_rows(top_alert, _breach_totals(alerts), _backlog_cost(backlog))
        .where("equipment_id IS NOT NULL")
        .selectExpr("*", f"{headline_expr} AS headline")
    )


def standard_questions(
    health: DataFrame, predictions: DataFrame, backlog: DataFrame
) -> DataFrame:
    """Answer common management questions as ``(question, subject, answer)`` rows."""

    def select_answers(
        df: DataFrame, question: str, subject_col: str, answer_col: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{question}' AS question",
            f"{subject_col} AS subject",
            f"double({answer_col}) AS answer",
        )

    def aggregate_fleet_answers(df: DataFrame, **agg_exprs: str) -> DataFrame:
        totals = df.selectExpr(
            *(f"double({expr}) AS {name}" for name, expr in agg_exprs.items())
        )
        subject = F.lit("fleet").alias("subject")
        return totals.unpivot([subject], list(agg_exprs), "question", "answer")

    down = health.where(is_in("status", DOWN_STATUSES))
    critical = health.where("status = 'CRITICAL'")
    imminent = predictions.where("failure_risk = 'IMMINENT'")
    type_health = _mean_health_by_type(health)
    return union_by_name(
        [
            select_answers(
                _least_healthy_asset(health),
                "lowest_health",
                "equipment_id",
                "health_score",
            ),
            select_answers(
                _least_healthy_asset(down),
                "most_critical",
                "equipment_id",
                "health_score",
            ),
            select_answers(
                critical, "critical_equipment", "equipment_id", "health_score"
            ),
            select_answers(
                imminent,
                "imminent_equipment",
                "equipment_id",
                "predicted_days_to_failure",
            ),
            select_answers(
                type_health, "avg_health_by_type", "equipment_type", "avg_health"
            ),
            aggregate_fleet_answers(
                health,
                # Each critical or warning sensor corresponds to exactly one alert.
                active_alerts="coalesce(sum(critical_sensors + warning_sensors), 0)",
                warning_assets="count_if(status = 'WARNING')",
            ),
            aggregate_fleet_answers(
                backlog, overdue_orders="coalesce(sum(late_orders), 0)"
            ),
            aggregate_fleet_answers(
                predictions,
                imminent_assets="count_if(failure_risk = 'IMMINENT')",
                avg_days_to_failure="avg(predicted_days_to_failure)",
            ),
        ]
    )
