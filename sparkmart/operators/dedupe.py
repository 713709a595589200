"""Deduplication and top-N selection that avoid shuffling all of a key's rows to one partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` ascending with nulls first.

    The remaining columns break ties, so the result is independent of input order. Partial
    aggregation means each task shuffles only one row per key, regardless of skew.
    """
    return _select_row_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, using the same ordering as ``first_per_key``."""
    return _select_row_per_key(df, keys, order_by, F.max)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    columns = df.columns
    tiebreakers = [
        name for name in columns if name not in keys and name not in order_by
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*order_by, *tiebreakers)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in columns]
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    Hot keys are reduced before the final shuffle. Spark applies small limits map-side; above its
    window group limit threshold, keys are salted and the limit is applied per salt bucket first.
    """

    def rank_and_limit(candidates: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys, *salt).orderBy(*order_by)
        )
        return candidates.withColumn(rank_column, row_number).filter(
            F.col(rank_column) <= limit
        )

    conf = df.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salt_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        df = rank_and_limit(
            df, F.pmod(F.xxhash64(*df.columns), F.lit(num_salt_buckets))
        )
    return rank_and_limit(df).withColumn(rank_column, F.col(rank_column).cast("long"))
