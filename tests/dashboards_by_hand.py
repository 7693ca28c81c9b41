"""Pure-Python reference implementation of dashboard rendering over a list of rows."""

from __future__ import annotations

import math
from collections import defaultdict

from millwright.dashboards.model import Dashboard, Measure, ShareChart


def get_measures(dashboard: Dashboard) -> list[Measure]:
    return [
        *dashboard.figures.values(),
        *(chart.measure for chart in dashboard.charts.values()),
    ]


def _compute_measure(rows: list[dict], measure: Measure) -> float | None:
    if measure.filter_column:
        rows = [
            row for row in rows if row[measure.filter_column] in measure.filter_values
        ]
    values = [row[measure.column] for row in rows if row[measure.column] is not None]
    if measure.kind == "distinct":
        return len(set(values))
    values = [value for value in values if math.isfinite(value)]
    if measure.kind == "total":
        return math.fsum(values)
    return math.fsum(values) / len(values) if values else None


def _groups(rows: list[dict], column: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def reference_render(rows: list[dict], dashboard: Dashboard) -> list[tuple]:
    rows = [
        row
        for row in rows
        if all(row[column] is not None for column in dashboard.required)
    ]
    result = [
        ("kpi", name, "all", _compute_measure(rows, m), None)
        for name, m in dashboard.figures.items()
    ]
    for panel, chart in dashboard.charts.items():
        groups = _groups(rows, chart.category)
        values = {
            key: _compute_measure(group, chart.measure)
            for key, group in groups.items()
            if key is not None
        }
        if isinstance(chart, ShareChart):
            empty_value = 0 if chart.measure.kind == "distinct" else None
            values = {
                key: value for key, value in values.items() if value != empty_value
            }
        ranked_keys = sorted(
            values, key=lambda k: (values[k] is None, -round(values[k] or 0, 6), k)
        )
        for key in ranked_keys[: chart.limit]:
            if isinstance(chart, ShareChart):
                share = 100 * values[key] / sum(values.values())
                result.append((panel, key, "all", values[key], share))
            elif chart.series is None:
                result.append((panel, key, "all", values[key], None))
            else:
                for series, series_rows in _groups(groups[key], chart.series).items():
                    if series is not None or chart.null_series:
                        result.append(
                            (
                                panel,
                                key,
                                series,
                                _compute_measure(series_rows, chart.measure),
                                None,
                            )
                        )
    return result
