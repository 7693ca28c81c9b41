"""Data model for dashboard definitions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Literal

from millwright.functions.numbers import finite_or_null
from millwright.functions.text import is_in, quoted


@dataclass(frozen=True)
class Measure:
    """An aggregation over one column. Nulls, NaN and infinities are ignored.

    With no input values, a sum is 0 and a mean is null. The result is divided by ``unit``.
    """

    kind: Literal["distinct", "total", "mean"]
    column: str
    filter_column: str | None = None
    filter_values: tuple[str, ...] = ()
    unit: float = 1

    def where(self, column: str, *values: str) -> Measure:
        """Return a copy of this measure filtered to rows where ``column`` is in ``values``."""
        return replace(self, filter_column=column, filter_values=values)

    def in_units_of(self, unit: float) -> Measure:
        return replace(self, unit=unit)

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            (self.column, self.filter_column) if self.filter_column else (self.column,)
        )

    @property
    def sql(self) -> str:
        """The measure as a SQL aggregate expression of type double."""
        column, filter_clause = quoted(self.column), ""
        if self.filter_column:
            filter_clause = f"FILTER (WHERE {is_in(quoted(self.filter_column), self.filter_values)})"
        agg_expr = {
            "distinct": f"count(DISTINCT {column}) {filter_clause}",
            "total": f"coalesce(sum({finite_or_null(column)}) {filter_clause}, 0)",
            "mean": f"avg({finite_or_null(column)}) {filter_clause}",
        }[self.kind]
        return f"({agg_expr} / {self.unit}D)"


def distinct(column: str) -> Measure:
    return Measure("distinct", column)


def total(column: str) -> Measure:
    return Measure("total", column)


def mean(column: str) -> Measure:
    return Measure("mean", column)


@dataclass(frozen=True)
class BarChart:
    """A bar chart of the top ``limit`` categories by measure, optionally split by ``series``.

    Categories are ranked on the measure rounded to ``tie_decimals`` (None disables rounding), with
    ties broken by name. Rows with a null series get their own bar only if ``null_series`` is true.
    """

    category: str
    measure: Measure
    series: str | None = None
    limit: int = 20
    tie_decimals: int | None = 6
    null_series: bool = True

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.category, *self.measure.columns, *filter(None, [self.series]))


@dataclass(frozen=True)
class ShareChart:
    """The top ``limit`` categories by measure, each as a percentage of the grand total.

    Categories that sum to zero are included; those with a zero count or a null mean are excluded.
    """

    category: str
    measure: Measure
    limit: int = 10
    tie_decimals: int | None = 6

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.category, *self.measure.columns)


@dataclass(frozen=True)
class Field:
    """A source column, optionally cast to a SQL type. Values that fail the cast become null."""

    column: str
    cast: str | None = None

    @property
    def sql(self) -> str:
        column = quoted(self.column)
        return f"try_cast({column} AS {self.cast})" if self.cast else column


@dataclass(frozen=True)
class Dashboard:
    """Named KPIs (``figures``) and ``charts`` over rows where no ``required`` column is null.

    ``fields`` maps names to source columns. Unmapped names resolve to the column of the same name.
    """

    figures: Mapping[str, Measure]
    charts: Mapping[str, BarChart | ShareChart]
    required: tuple[str, ...] = ()
    fields: Mapping[str, Field] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names in use. Any not mapped in ``fields`` must exist in the source table."""
        components = (*self.figures.values(), *self.charts.values())
        referenced_columns = [
            column for component in components for column in component.columns
        ]
        return tuple(dict.fromkeys([*referenced_columns, *self.required]))

    def reading(self, **fields: Field) -> Dashboard:
        """Return a copy with field mappings for a table with different column names or types."""
        return replace(self, fields={**self.fields, **fields})
