"""Numeric SQL expressions, including handling of null, NaN and infinite values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from cardloom.functions.text import sql_literals, quoted


def nan_as_null(expr: str) -> str:
    """Replace NaN with null. Spark would otherwise treat NaN as the largest number."""
    return f"nanvl({expr}, NULL)"


def finite_or_null(expr: str) -> str:
    """Cast a number or boolean to double, returning null if it is null, NaN or infinite."""
    return f"IF(abs(double({expr})) < double('inf'), double({expr}), NULL)"


def number_array(columns: Iterable[str]) -> str:
    """Combine the named columns into an array of doubles."""
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"


def filled_array(fill_values: Mapping[str, float]) -> str:
    """Build a ``number_array``, replacing null, NaN and infinite values with each column's fill value."""
    fill_expr = f"array({sql_literals(fill_values.values())})[place]"
    return f"transform({number_array(fill_values)}, (x, place) -> coalesce({finite_or_null('x')}, {fill_expr}))"


def sign_label(expr: str) -> str:
    """Label a number as 'positive', 'negative', 'zero' or 'missing'."""
    return (
        f"CASE WHEN {nan_as_null(expr)} IS NULL THEN 'missing' "
        f"WHEN {expr} > 0 THEN 'positive' WHEN {expr} < 0 THEN 'negative' ELSE 'zero' END"
    )


def floor_divide(dividend: str, divisor: int) -> str:
    """Divide integers, rounding down even when the dividend is negative."""
    return f"(({dividend} - pmod({dividend}, {divisor})) DIV {divisor})"
