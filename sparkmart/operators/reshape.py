"""Union DataFrames and unpivot expressions or aggregates into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The values of one output row, keyed by column name. Non-Column values are treated as literals.
RowValues = Mapping[str, Column | str | int | None]


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; with ``fill_missing``, missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def expand_rows(df: DataFrame, row_specs: Iterable[RowValues]) -> DataFrame:
    """Explode each row of ``df`` into one row per entry in ``row_specs``."""
    return df.select(F.inline(_to_struct_array(row_specs)))


def aggregate_rows(df: DataFrame, row_specs: Iterable[RowValues]) -> DataFrame:
    """Compute one row of aggregates per spec in a single pass over ``df``, even if it is empty."""
    return df.agg(_to_struct_array(row_specs).alias("rows")).select(F.inline("rows"))


def _to_struct_array(row_specs: Iterable[RowValues]) -> Column:
    def to_field(name: str, value: Column | str | int | None) -> Column:
        return (
            F.lit(value).cast("long") if isinstance(value, int) else F.lit(value)
        ).alias(name)

    return F.array(
        *[F.struct(*[to_field(*item) for item in spec.items()]) for spec in row_specs]
    )
