from __future__ import annotations

import math
import random
from dataclasses import replace

import pytest

from millwright.dashboards import definitions, panels
from millwright.dashboards.model import BarChart, Dashboard, Field, total
from millwright.plans import reports
from tests.dashboards_by_hand import get_measures, reference_render
from tests.support import assert_same_rows, rows_by_key, make_source


@pytest.mark.parametrize("name", definitions.DASHBOARDS_BY_NAME)
def test_dashboard_matches_reference_on_edge_case_rows(spark, name):
    dashboard = replace(definitions.get_dashboard(name), fields={})
    rng = random.Random(name)
    value_pools = {
        column: [None, "", *(f"v{n}" for n in range(25))]
        for column in dashboard.columns
    }
    column_types = dict.fromkeys(dashboard.columns, "STRING")
    for measure in get_measures(dashboard):
        if measure.kind != "distinct":
            value_pools[measure.column] = [
                None,
                math.nan,
                math.inf,
                -math.inf,
                0.0,
                1.0,
                2.5,
                40.0,
            ]
            column_types[measure.column] = "DOUBLE"
        if measure.filter_column:
            filter_value = measure.filter_values[0]
            value_pools[measure.filter_column] += [filter_value, filter_value.lower()]
    rows = [
        {column: rng.choice(pool) for column, pool in value_pools.items()}
        for _ in range(150)
    ]
    df = spark.createDataFrame(
        rows, ", ".join(f"{c} {dtype}" for c, dtype in column_types.items())
    )
    assert_same_rows(panels.render(df, dashboard), reference_render(rows, dashboard))


def test_custom_dashboard_supports_scaling_limit_and_special_column_names(spark):
    sales_df = spark.sql(
        "VALUES ('a', 1e6), ('b', 3e6), ('b', 2e6) AS sales(`shop no.`, `US $`)"
    )
    revenue_millions = total("US $").in_units_of(1e6)
    dashboard = Dashboard(
        {"revenue_m": revenue_millions},
        {"best": BarChart("shop no.", revenue_millions, limit=1)},
    )
    assert_same_rows(
        panels.render(sales_df, dashboard),
        [("kpi", "revenue_m", "all", 6, None), ("best", "b", "all", 5, None)],
    )


def test_builtin_dashboard_supports_column_mapping_and_casts(spark):
    exams_df = spark.sql(
        "VALUES ('CT', '2', 30, 0), ('CT', 'n/a', 50, 1) AS t(kind, n, mins, late)"
    )
    dashboard = definitions.RADIOLOGY.reading(
        modality=Field("kind"),
        studies_completed=Field("n", cast="INT"),
        avg_tat_minutes=Field("mins"),
        tat_sla_breach_count=Field("late"),
    )
    for render in (panels.render, panels.render_derived):
        kpi_df = (
            render(exams_df, dashboard)
            .where("panel = 'kpi'")
            .select("category", "measure_value")
        )
        expected = dict(studies=2, avg_turnaround=40, sla_breaches=1, modalities=1)
        assert dict(kpi_df.collect()) == expected


def test_spend_is_cast_to_whole_dollars_and_zero_sum_slice_is_kept(spark, tmp_path):
    columns = ("wo_id", "wo_type", "root_cause", "cost_usd", "completed_date")
    orders = [
        ("1", "EMERGENCY", "Wear", 2.5, "2024-01-02"),
        ("1", "EMERGENCY", None, 2.49, "2024-01-02"),
        ("2", "INSPECTION", "Wear", 3, "2024-01-02"),
        ("3", "INSPECTION", "Rust", -2.5, "2024-01-02"),
        ("4", None, "Rust", 10, "2024-01-02"),
        ("5", "EMERGENCY", "Wear", 99, None),
    ]
    source = make_source(
        tmp_path, work_orders=[dict(zip(columns, row)) for row in orders]
    )
    assert_same_rows(
        reports.maintenance_spend_dashboard(spark, source),
        [
            ("kpi", "jobs", "all", 4, None),
            ("kpi", "emergency_jobs", "all", 1, None),
            ("kpi", "total_spend", "all", 15, None),
            ("kpi", "avg_spend", "all", 3, None),
            ("share", "EMERGENCY", "all", 5, 100),
            ("share", "INSPECTION", "all", 0, 0),
            ("bar", "Wear", "EMERGENCY", 3, None),
            ("bar", "Wear", "INSPECTION", 3, None),
            ("bar", "Rust", "INSPECTION", -3, None),
        ],
    )


# Per dashboard: input rows, column names, the four expected KPIs, and the expected chart values
# keyed by category and series.
WORKED_EXAMPLES = {
    "demand": (
        "(1, 'STOCKOUT', 'a', 5), (2, 'OVERSTOCK', 'a', 7), (3, 'OVERSTOCK', 'a', 9)",
        "product_id, risk_level, category, value_at_risk",
        dict(products=3, stockout=1, overstock=2, value_at_risk=21),
        dict(
            share={"STOCKOUT": 1, "OVERSTOCK": 2},
            bar={"a/STOCKOUT": 5, "a/OVERSTOCK": 16},
        ),
    ),
    "ports": (
        "('a', 1, 10, 50, 2), ('a', 2, 20, 70, 4), ('b', 4, 40, 90, 8)",
        "terminal_name, vessels_berthed, queue_depth, utilization_pct, avg_wait_hours",
        dict(terminals=2, vessels_berthed=7, vessels_waiting=70, avg_utilization=70),
        dict(utilization_bar={"a": 60, "b": 90}, wait_bar={"a": 3, "b": 8}),
    ),
    "payments": (
        "(1, 10, 'BREACHED', 2, 'a', 'x'), (2, 30, 'MET', 6, 'a', 'y')",
        "payment_id, amount_sgd, sla_status, settlement_latency_seconds, corridor,"
        " settlement_status",
        dict(payments=2, total_amount=40, sla_breaches=1, avg_latency=4),
        dict(bar={"a": 40}, share={"x": 1, "y": 1}),
    ),
    "inventory": (
        "(1, 'STOCKOUT', 'a', 0), (2, 'HEALTHY', 'a', 7), (3, 'HEALTHY', 'b', 9)",
        "product_id, inventory_status, category, inventory_value",
        dict(products=3, stockout=1, healthy=2, total_value=16),
        dict(share={"STOCKOUT": 1, "HEALTHY": 2}, bar={"a": 7, "b": 9}),
    ),
    "channels": (
        "('a', 2, 100, 50, 1), ('a', 5, 50, 10, 2), ('b', 1, 90, 90, 6)",
        "channel_name, order_count, revenue, aov, avg_items",
        dict(orders=8, total_revenue=240, avg_order_value=50, avg_items=3),
        dict(share={"a": 150, "b": 90}, bar={"a": 30, "b": 90}),
    ),
    "claims": (
        "(1, 'Pending', 10, 4, 'a', 'x', 'p'), (2, 'Paid', 30, 8, 'a', 'y', 'p')",
        "claim_id, status, claim_amount, premium, country, claim_type, policy_type",
        dict(claims=2, pending=1, total_amount=40, avg_premium=6),
        dict(bar={"a/x": 1, "a/y": 1}, share={"p": 2}),
    ),
    "trade_surveillance": (
        "(1, 'CRITICAL', 'IN_REVIEW', 0.75, 'a'), (2, 'LOW', 'IN_REVIEW', 0.25, 'a')",
        "alert_id, severity, status, ml_fraud_probability, alert_type",
        dict(alerts=2, critical=1, in_review=2, avg_fraud_probability=0.5),
        dict(bar={"a/CRITICAL": 1, "a/LOW": 1}, share={"IN_REVIEW": 2}),
    ),
    "radiology": (
        "('a', 3, 10, 1), ('a', 5, 30, 4), ('b', 9, 80, 0)",
        "modality, studies_completed, avg_tat_minutes, tat_sla_breach_count",
        dict(studies=17, avg_turnaround=40, sla_breaches=5, modalities=2),
        dict(turnaround_bar={"a": 20, "b": 80}, breach_bar={"a": 5, "b": 0}),
    ),
    "genomics": (
        "('a', 10, 3, 1, 'x'), ('a', 20, 5, 0, 'y'), ('b', 40, 9, 2, 'x')",
        "gene, patient_count, variant_count, pathogenic_count, clinical_significance",
        dict(genes=2, patients=70, variants=17, pathogenic=3),
        dict(bar={"a/x": 3, "a/y": 5, "b/x": 9}, share={"x": 12, "y": 5}),
    ),
    "care_quality": (
        "('a', 80, 2, 10), ('a', 60, 8, 20), ('b', NULL, 50, 50)",
        "measure_name, compliance_pct, gap_count, denominator",
        dict(measures=1, avg_compliance=70, gaps=10, patients=30),
        dict(compliance_bar={"a": 70}, gap_bar={"a": 10}),
    ),
}


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_dashboard_matches_hand_computed_values(spark, name):
    rows, columns, expected_kpis, expected_charts = WORKED_EXAMPLES[name]
    rendered_df = panels.render(
        spark.sql(f"VALUES {rows} AS t({columns})"), definitions.get_dashboard(name)
    )
    actual = {}
    for (panel, *key_parts), row in rows_by_key(
        rendered_df, "panel", "category", "series"
    ).items():
        actual.setdefault(panel, {})["/".join(key_parts).removesuffix("/all")] = row[
            "measure_value"
        ]
    assert actual == {"kpi": expected_kpis, **expected_charts}
