"""Sum and rounding helpers shared across models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def totals(*column_names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in column_names]


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places, with ties away from zero (HALF_UP)."""
    return F.round(amount, 2)


def percentage(fraction: Column) -> Column:
    """Convert a fraction to a percentage, rounded to two decimal places."""
    return F.round(fraction * 100, 2)
