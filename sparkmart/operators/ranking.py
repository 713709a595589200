"""Exact ranks and ntiles over entire datasets, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.sequences import with_global_row_number

_HASH_PREFIX_DIGITS = 4


def with_ntiles(
    df: DataFrame, key: str, measures: Mapping[str, Column], num_tiles: int = 5
) -> DataFrame:
    """Add an ``ntile(num_tiles)`` column per named measure, ordered by that measure, then ``key``.

    ``key`` must be unique and the measures numeric. All measures share one distributed sort.
    """
    values = F.array(*[measure.cast("double") for measure in measures.values()])
    unpivoted = df.select("*", F.posexplode(values).alias("_measure", "_value"))
    ranked = with_global_row_number(
        unpivoted, ["_measure"], ["_value", key], "_rank", "_size"
    )
    ntile = _ntile_from_rank(F.col("_rank"), F.col("_size"), num_tiles)
    ntile_exprs = [
        F.max(F.when(F.col("_measure") == i, ntile)) for i in range(len(measures))
    ]
    return ranked.groupBy(key).agg(
        *[F.any_value(name).alias(name) for name in df.columns if name != key],
        *[column.alias(name) for column, name in zip(ntile_exprs, measures)],
    )


def _ntile_from_rank(rank: Column, row_count: Column, num_tiles: int) -> Column:
    """Convert a rank to its ntile, with tile sizes as equal as possible and larger tiles first."""
    size = F.floor(row_count / num_tiles)
    remainder = row_count - size * num_tiles
    in_larger_tile = rank <= remainder * (size + 1)
    return F.ceil(
        F.when(in_larger_tile, rank / (size + 1)).otherwise((rank - remainder) / size)
    )


def with_hash_rank(
    df: DataFrame, group_col: str, digest_col: str, key: str, name: str
) -> DataFrame:
    """Number each group's rows from 1, ordered by the hexadecimal ``digest_col``, then ``key``.

    Digests of distinct keys are uniformly distributed, so their prefixes split a group into evenly
    sized range buckets. A row's rank is its row number within the bucket plus the row count of all
    preceding buckets.
    """
    bucketed = df.withColumn("_bucket", F.substring(digest_col, 1, _HASH_PREFIX_DIGITS))
    cumulative_window = Window.partitionBy(group_col).orderBy("_bucket")
    bucket_offset = F.sum("count").over(cumulative_window) - F.col("count")
    bucket_keys = [group_col, "_bucket"]
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, bucket_offset.alias("_offset"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(digest_col, key)
    )
    return (
        bucketed.join(offsets, bucket_keys, "left")
        .withColumn(name, F.col("_offset") + rank_in_bucket)
        .drop("_bucket", "_offset")
    )
