"""Lookup joins for data that may have skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``details`` to ``rows`` in a way that lets Spark split skewed partitions of ``rows``.

    Adaptive query execution broadcasts ``details`` if it is small at runtime, and otherwise splits
    skewed partitions across tasks. Splitting requires that both sides come directly from a shuffle
    and that no downstream step relies on the join's partitioning. A plain join does not qualify if
    either input or the result is grouped by the join key. Adding a derived flag to the join keys
    forces dedicated shuffles, so splitting is always possible. The flag is almost always false, so
    it adds negligible size to a compressed shuffle.

    The keys must have the same types on both sides. As in any join, null keys never match.
    """
    key_flag = F.xxhash64(*keys) == 0
    left, right = (df.withColumn("_key_hash", key_flag) for df in (rows, details))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def merge_lookup(
    rows: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a sort-merge ``lookup`` for ``details`` that grow with the data, e.g. a row per shopper.

    Spark chooses to broadcast based on compressed size, but each task then holds the whole lookup
    table in a much larger hash table that cannot spill, alongside those of adjacent broadcast
    joins. A sort-merge join holds only the task's partition of one lookup table, and can spill it.
    """
    return lookup(rows, details.hint("merge"), keys, how)
