"""Numeric helpers with explicit handling of nulls and non-finite values."""

from __future__ import annotations


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a value to a range, preserving nulls (``least`` and ``greatest`` alone skip them)."""
    return f"IF({value} IS NULL, NULL, greatest({low}, least({high}, {value})))"


def finite_or_null(value: str) -> str:
    """Cast a value to double, replacing NaN and infinities with null."""
    as_double = f"CAST({value} AS DOUBLE)"
    return f"IF(abs({as_double}) < double('Infinity'), {as_double}, NULL)"


def snap_to_zero(value: str, tolerance: float = 1e-9) -> str:
    """Replace values within ``tolerance`` of zero with zero to remove floating-point error."""
    return f"IF(abs({value}) <= {tolerance}D, 0D, {value})"


def sum_money(amount: str, digits: int = 20) -> str:
    """Aggregate dollar amounts into an exact decimal sum, or 0 if there are none."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL({digits}, 2))"


def exact_mean(value: str) -> str:
    """Aggregate values into a mean (double), using an exact sum so row order has no effect."""
    return f"try_divide(CAST(sum({value}) AS DOUBLE), count({value}))"
