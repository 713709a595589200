"""Histogram sort: range partitioning with boundaries from exact counts instead of a sample.

Each pass sums the weight between candidate keys (probes) across all partitions. If no probe is
close enough to a target split point, the next pass subdivides the interval containing it with new
probes. Once the splitters converge, the rows are shuffled once (Kale and Krishnan, "A comparison
based parallel sorting algorithm", 1993). Each pass scans only keys and weights and returns a
histogram whose size depends on the number of partitions, not the number of rows.

The counts also give each partition's exact offset. Rows therefore get their global position
without a second shuffle, and a part of any size can be sorted by many tasks in parallel.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from sparkmart.llm.columns import constant_array, pack_row_struct, bucket_index
from sparkmart.sources.scratch import materialized

_PROBES_PER_SPLITTER = 16
# Splits within a part only balance load, so they may be off by this fraction of a partition.
_INNER_TOLERANCE = 0.1


class _Interval(NamedTuple):
    """Key range, total weight and row count of the rows between two probes."""

    first_key: str
    last_key: str
    weight: int
    rows: int


class _Splitter(NamedTuple):
    """A partition's first key, with the cumulative weight and row count before it."""

    key: str
    weight: int
    rows: int


def histogram_sort(
    df: DataFrame,
    keys: Sequence[Column | str],
    weight: Column,
    parts: int = 1,
    tolerance: float = 0.01,
) -> DataFrame:
    """Sort ``df`` by ``keys`` and split it into ``parts`` of nearly equal total ``weight``.

    Returns each ``row`` as a struct with its ``weight``, its zero-based ``part``, and its offsets
    within that part, ``rows_before`` and ``weight_before``.

    Each part's weight is within a relative ``tolerance`` of the mean unless key skew prevents it,
    since rows with the same key are never split. Keys must be integers or short strings and sort
    ascending with nulls first. Weights must be non-negative integers; null counts as 0. ``df`` is
    scanned twice and must return the same rows both times.
    """
    if parts < 1 or tolerance < 0:
        raise ValueError("parts must be positive, and tolerance must not be negative")
    weight = F.coalesce(weight.cast("long"), F.lit(0))
    keyed = pack_row_struct(df, key=_encode_sort_key(df, keys), weight=weight)

    partitions_per_part = -(
        -int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // parts
    )
    num_partitions = parts * partitions_per_part
    tolerances = [
        (
            _INNER_TOLERANCE / num_partitions
            if split % partitions_per_part
            else tolerance / parts / 2
        )
        for split in range(1, num_partitions)
    ]
    with materialized(keyed.select("key", "weight")) as weights:
        splitters = [_Splitter("", 0, 0), *_find_splitters(weights, tolerances)]

    def get_partition_offset(measure: str) -> Column:
        cumulative = [getattr(splitter, measure) for splitter in splitters]
        offsets = [
            value - cumulative[i - i % partitions_per_part]
            for i, value in enumerate(cumulative)
        ]
        return F.get(constant_array(offsets, "long"), F.col("partition"))

    partition_id = (
        bucket_index(F.col("key"), [splitter.key for splitter in splitters], "string")
        - 1
    )
    shuffled = keyed.withColumn("partition", partition_id).repartitionById(
        num_partitions, "partition"
    )
    window = Window.partitionBy("partition").orderBy("key", "weight")
    running_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return shuffled.select(
        "row",
        "weight",
        F.floor(F.col("partition") / partitions_per_part).cast("int").alias("part"),
        (get_partition_offset("rows") + F.row_number().over(window) - 1).alias(
            "rows_before"
        ),
        (get_partition_offset("weight") + running_weight - F.col("weight")).alias(
            "weight_before"
        ),
    )


def _find_splitters(weights: DataFrame, tolerances: Sequence[float]) -> list[_Splitter]:
    """Find splitters that divide the weight evenly, with tolerances as fractions of the total."""
    probes: set[str] = set()
    while intervals := _compute_histogram(weights, sorted(probes)):
        weight_below = [0, *accumulate(interval.weight for interval in intervals)]
        rows_below = [0, *accumulate(interval.rows for interval in intervals)]
        edges = [
            *(interval.first_key for interval in intervals),
            intervals[-1].last_key + "0",
        ]
        splitters = []
        probes = set()
        unresolved = Counter()
        for split, tolerance in enumerate(tolerances, 1):
            target = weight_below[-1] * split / (len(tolerances) + 1)
            i = min(bisect_right(weight_below, target), len(intervals)) - 1
            error, nearest = min(
                (abs(weight_below[edge] - target), edge) for edge in (i, i + 1)
            )
            splitters.append(
                _Splitter(edges[nearest], weight_below[nearest], rows_below[nearest])
            )
            probes.update(edges[i : i + 2])
            if (
                error > tolerance * weight_below[-1]
                and edges[i] != intervals[i].last_key
            ):
                unresolved[intervals[i]] += 1
        if not unresolved:
            return splitters
        for interval, num_splits in unresolved.items():
            probes.update(
                _interpolate_probes(interval, num_splits * _PROBES_PER_SPLITTER)
            )
    return []


def _compute_histogram(weights: DataFrame, probes: Sequence[str]) -> list[_Interval]:
    """Return the non-empty intervals between the probes, in key order."""
    intervals = weights.groupBy(
        bucket_index(F.col("key"), probes, "string").alias("interval")
    )
    histogram = intervals.agg(F.min("key"), F.max("key"), F.sum("weight"), F.count("*"))
    return sorted(_Interval(*row) for row in histogram.drop("interval").collect())


def _interpolate_probes(interval: _Interval, count: int) -> list[str]:
    """Return evenly spaced keys in the range ``(first_key, last_key]``."""
    digits = max(len(interval.first_key), len(interval.last_key))
    low, high = (int(key.ljust(digits, "0"), 16) for key in interval[:2])
    points = (high - (high - low) * step // (count + 1) for step in range(1, count + 1))
    return [f"{point:0{digits}X}".rstrip("0") for point in points]


def _encode_sort_key(df: DataFrame, keys: Sequence[Column | str]) -> Column:
    """Encode the keys as one order-preserving hex fraction so that probes can be interpolated."""
    encoded = []
    for key, field in zip(keys, df.select(*keys).schema):
        value = F.col(key) if isinstance(key, str) else key
        if isinstance(field.dataType, IntegralType):
            digits = F.lpad(F.hex(value.cast("long").bitwiseXOR(-(2**63))), 16, "0")
        elif isinstance(field.dataType, StringType):
            # NUL terminates the string, so escape embedded NULs with a byte above all null flags.
            escaped = F.replace(value, F.lit("\x00"), F.lit("\x00\x7f"))
            digits = F.concat(F.hex(escaped), F.lit("000"))
        else:
            raise TypeError(
                f"Cannot sort by {field.name} of type {field.dataType.simpleString()}"
            )
        encoded.append(F.coalesce(F.concat(F.lit("1"), digits), F.lit("0")))
    return F.concat(*encoded)
