"""Arithmetic that never raises under ANSI mode.

Spark 4 runs with ANSI mode on, where ``x / 0`` throws even for doubles. The
price jobs must turn a zero base or zero volume into NULL instead, so every
division goes through ``try_divide``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator``; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_c(numerator), _c(denominator))


def relative_change(new: Column | str, base: Column | str) -> Column:
    """Fractional change ``(new - base) / base``; NULL for a NULL or zero base."""
    return F.try_divide(_c(new) - _c(base), _c(base))


def percent_change(new: Column | str, base: Column | str) -> Column:
    """Percentage change ``(new - base) / base * 100``.

    The multiplication comes after the division, in that order, so results
    agree bit for bit with the same formula written in SQL.
    """
    return relative_change(new, base) * F.lit(100.0)
