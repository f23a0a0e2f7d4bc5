"""Percentages and sums with well-defined rounding and empty-input behavior."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def _to_decimal(count: Column | str | int) -> Column:
    column = col(count) if isinstance(count, str) else lit(count)
    return column.cast("decimal(19, 0)")


def percent(numerator: Column | str, denominator: Column | str | int) -> Column:
    """Return a percentage rounded half-up to two places, or null if ``denominator`` is zero.

    Decimal division keeps ties exact: 201 of 20,000 is 1.01, whereas doubles would give 1.0.
    """
    return F.round(
        try_divide(_to_decimal(numerator) * 100, _to_decimal(denominator)), 2
    ).cast("double")


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(values), lit(0))


def sum_if(condition: Column, values: Column | str) -> Column:
    """Sum the values in rows that match a condition, returning 0 if none match."""
    return total(when(condition, col(values) if isinstance(values, str) else values))
