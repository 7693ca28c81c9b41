"""Compute a dashboard as rows of ``(panel, category, series, measure_value, share_pct)``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.dashboards.model import BarChart, Dashboard, Field, Measure, ShareChart
from millwright.functions.text import quoted, string_literal
from millwright.operators.grouping import union_by_name, aggregate_by
from millwright.operators.ranking import ascending, descending
from millwright.session import materialize

_DEFAULT_SERIES_SQL = "'all' AS series"
_NULL_SHARE_SQL = "CAST(NULL AS DOUBLE) AS share_pct"


def prepare_dataset(table: DataFrame, dashboard: Dashboard) -> DataFrame:
    """Select, rename and cast the dashboard's columns, and drop rows missing a required value."""
    fields = {
        name: dashboard.fields.get(name, Field(name)) for name in dashboard.columns
    }
    projected_df = table.selectExpr(
        *(f"{field.sql} AS {quoted(name)}" for name, field in fields.items())
    )
    not_null_filter = " AND ".join(
        f"{quoted(column)} IS NOT NULL" for column in dashboard.required
    )
    return projected_df.where(not_null_filter or "true")


def figures(table: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    """Return one row per measure from a single aggregation, even if the table is empty."""
    agg_df = table.selectExpr(
        *(f"{m.sql} AS _{i}" for i, m in enumerate(measures.values()))
    )
    row_structs = ", ".join(
        f"""struct({string_literal(name)} AS category, {_DEFAULT_SERIES_SQL},
                   _{i} AS measure_value, {_NULL_SHARE_SQL})"""
        for i, name in enumerate(measures)
    )
    return agg_df.selectExpr(f"inline(array({row_structs}))")


def _aggregate_by_category(
    table: DataFrame, chart: BarChart | ShareChart, *extra_keys: str
) -> DataFrame:
    return aggregate_by(
        table.where(f"{quoted(chart.category)} IS NOT NULL"),
        [f"string({quoted(chart.category)}) AS category", *extra_keys],
        f"{chart.measure.sql} AS measure_value",
    )


def _top_categories(
    categories_df: DataFrame, chart: BarChart | ShareChart
) -> DataFrame:
    sort_key = "measure_value"
    if chart.tie_decimals is not None:
        sort_key = f"round(measure_value, {chart.tie_decimals})"
    return categories_df.orderBy(*descending(sort_key), *ascending("category")).limit(
        chart.limit
    )


def build_bar_chart(table: DataFrame, chart: BarChart) -> DataFrame:
    """Return one row per bar. Categories are ranked by their measure across all series."""
    top_df = _top_categories(_aggregate_by_category(table, chart), chart)
    if chart.series is None:
        return top_df.selectExpr(
            "category", _DEFAULT_SERIES_SQL, "measure_value", _NULL_SHARE_SQL
        )
    top_keys_df = F.broadcast(top_df.selectExpr("category AS _shown"))
    filtered_df = table.join(
        top_keys_df, F.expr(f"string({quoted(chart.category)}) = _shown"), "left_semi"
    )
    series_df = _aggregate_by_category(
        filtered_df, chart, f"string({quoted(chart.series)}) AS series"
    )
    return series_df.where(f"{chart.null_series} OR series IS NOT NULL").selectExpr(
        "*", _NULL_SHARE_SQL
    )


def build_share_chart(table: DataFrame, chart: ShareChart) -> DataFrame:
    """Return one row per slice. Shares are computed before the limit, so may not sum to 100."""
    non_empty_check = "> 0" if chart.measure.kind == "distinct" else "IS NOT NULL"
    slices_df = _aggregate_by_category(table, chart).where(
        f"measure_value {non_empty_check}"
    )
    grand_total = slices_df.selectExpr("sum(measure_value)").scalar()
    return (
        _top_categories(slices_df, chart)
        .withColumn("whole", grand_total)
        .selectExpr(
            "category",
            _DEFAULT_SERIES_SQL,
            "measure_value",
            "try_divide(100 * measure_value, whole) AS share_pct",
        )
    )


def render(table: DataFrame, dashboard: Dashboard) -> DataFrame:
    """Compute all dashboard panels from a stored table. Each scans only the columns it needs."""
    prepared_df = prepare_dataset(table, dashboard)
    panels = (
        {"kpi": figures(prepared_df, dashboard.figures)} if dashboard.figures else {}
    )
    for name, chart in dashboard.charts.items():
        panels[name] = (
            build_bar_chart(prepared_df, chart)
            if isinstance(chart, BarChart)
            else build_share_chart(prepared_df, chart)
        )
    return union_by_name(
        panel.selectExpr(f"{string_literal(name)} AS panel", "*")
        for name, panel in panels.items()
    )


def render_derived(query: DataFrame, dashboard: Dashboard) -> DataFrame:
    """Like ``render``, but materialize an expensive query once and reuse it for all panels."""
    return render(
        materialize(prepare_dataset(query, dashboard)), replace(dashboard, fields={})
    )
