"""Approximate distinct counts using mergeable, bounded-size HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_PRECISION = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate the non-null values of a string column into an HLL sketch."""
    # The sketch ignores empty strings, so prefix every value to make sure they are counted.
    return F.hll_sketch_agg(F.concat(F.lit("#"), column), _PRECISION)


def distinct_estimate(column: Column) -> Column:
    """Aggregate a string column into an approximate count of its distinct non-null values."""
    return F.hll_sketch_estimate(distinct_sketch(column))


def merged_estimate(sketch: Column | str) -> Column:
    """Aggregate HLL sketches into an approximate distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
