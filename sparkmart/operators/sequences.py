"""Row numbers, running sums and previous values within groups of any size.

A window function processes each group in a single task, which becomes a straggler when one shopper
or one resent event accounts for much of the log. These operators first detect skew by counting
rows per hash bucket of the keys. Non-skewed groups use a plain window. Skewed groups are
range-partitioned into sorted chunks; each chunk is scanned independently and then combined with
the aggregate of the preceding chunks. Both paths give the same result.

Skew detection reads the key columns an extra time, so pass a materialized DataFrame if they are
expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkmart.sources.scratch import materialize

# A bucket is skewed if it exceeds the median by this many rows, and by more than random variation.
HOT_GROUP_SETTING = "spark.sparkmart.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000
_SKEW_TOLERANCE = 0.02
_HASH_BUCKETS = 4096
# Maximum size, in 64-bit words, of the broadcast bitmap of duplicate keys.
_BITMAP_WORDS = 2**20

_CHUNK_KEYS = ["_group", "_piece"]


class _Scan(NamedTuple):
    """An associative aggregate over the rows of a group, from its first row to ``last_row``.

    Attributes:
        aggregate: The window aggregate function.
        summarise: The equivalent grouped aggregate over a whole chunk.
        combine: Merges the result of the preceding chunks with the result within a chunk.
        last_row: The end of the window frame, relative to the current row.
    """

    aggregate: Callable[[Column], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    last_row: int


_RUNNING_SUM = _Scan(
    aggregate=F.sum,
    summarise=F.sum,
    combine=lambda preceding, current: F.coalesce(
        preceding + current, current, preceding
    ),
    last_row=Window.currentRow,
)
_PREVIOUS_VALUE = _Scan(
    aggregate=lambda value: F.last(value, ignorenulls=True),
    summarise=lambda value: F.max_by(
        value, F.when(value.isNotNull(), F.col("_position"))
    ),
    combine=lambda preceding, current: F.coalesce(current, preceding),
    last_row=-1,
)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each group from 1 in ascending ``order``."""
    non_skewed, chunks = _split_skewed_rows(rows, keys, order)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    numbered = non_skewed.withColumn(name, row_number.cast("long"))
    if chunks is None:
        return numbered
    return numbered.unionByName(
        _number_chunk_rows(chunks, materialize(_compute_chunk_offsets(chunks)), name)
    )


def with_repeat_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Like ``with_row_number``, but optimized for wide rows with few duplicate keys.

    Only key hashes are counted, and duplicates are flagged in a bitmap so that unique rows skip the
    shuffle. False positives are numbered along with the duplicates, so a saturated bitmap affects
    performance but not correctness.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    word_index = F.pmod(F.shiftright("_hash", 6), _BITMAP_WORDS)
    bit_mask = F.expr("1L << int(_hash & 63)")
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    flagged = hashed.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    may_be_duplicate = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    unique_rows = flagged.filter(~may_be_duplicate).select(
        *rows.columns, F.lit(1).cast("long").alias(name)
    )
    possible_duplicates = flagged.filter(may_be_duplicate).select(*rows.columns)
    return unique_rows.unionByName(
        with_row_number(possible_duplicates, keys, order, name)
    )


def with_global_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, size: str
) -> DataFrame:
    """Like ``with_row_number``, for a small, fixed set of large groups with no ties in ``order``.

    Also adds the group's row count as ``size``.
    """
    chunks = _split_into_chunks(rows, keys, order)
    group_size = F.sum("_rows").over(Window.partitionBy("_group"))
    # Small enough to broadcast: one offset per shuffle partition, plus one per group.
    offsets = _compute_chunk_offsets(chunks).withColumn(size, group_size)
    return _number_chunk_rows(chunks, F.broadcast(offsets), name)


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry in ``values``."""
    return _scan(rows, keys, order, values, _RUNNING_SUM)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the group's last non-null value before the current row, for each entry in ``values``."""
    return _scan(rows, keys, order, values, _PREVIOUS_VALUE)


def _split_skewed_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of non-skewed buckets and the chunked rows of skewed buckets, if any."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS))
    counts = rows.groupBy(bucket.alias("slot")).count().toArrow().to_pydict()
    sizes = dict.fromkeys(range(_HASH_BUCKETS), 0) | dict(
        zip(counts["slot"], counts["count"])
    )
    median_size = median(sizes.values())
    hot_group_rows = int(
        rows.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    skew_threshold = median_size + max(hot_group_rows, median_size * _SKEW_TOLERANCE)
    skewed_buckets = [
        bucket_id for bucket_id, size in sizes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return rows, None
    is_skewed = bucket.isin(skewed_buckets)
    # Range partitioning cannot split identical rows. Use their position in the materialized table
    # as a tiebreaker, since it is stable across task retries.
    skewed = materialize(rows.filter(is_skewed))
    with_tiebreaker = skewed.withColumn("_copy", F.monotonically_increasing_id())
    chunks = _split_into_chunks(with_tiebreaker, keys, [*order, "_copy"])
    return rows.filter(~is_skewed), chunks.drop("_copy")


def _split_into_chunks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort rows into chunks, adding ``_group``, a chunk id (``_piece``) and ``_position`` in it."""
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    chunk_cols = {
        "_piece": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize the chunks to keep them stable across reads.
    # Wrapping the keys in a struct makes joins on the group null-safe.
    return materialize(sorted_rows.withColumns(chunk_cols)).withColumn(
        "_group", F.struct(*keys)
    )


def _compute_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute the offset that converts each chunk's positions to row numbers within its group."""
    chunk_stats = chunks.groupBy(*_CHUNK_KEYS).agg(
        F.count("*").alias("_rows"), F.max("_position").alias("last")
    )
    last_row_number = F.sum("_rows").over(
        _cumulative_window(["_group"], ["_piece"], Window.currentRow)
    )
    return chunk_stats.select(
        *_CHUNK_KEYS, "_rows", (last_row_number - F.col("last")).alias("_offset")
    )


def _number_chunk_rows(chunks: DataFrame, offsets: DataFrame, name: str) -> DataFrame:
    numbered = chunks.join(offsets, _CHUNK_KEYS, "left").withColumn(
        name, F.expr("_position + _offset")
    )
    return numbered.drop(*_CHUNK_KEYS, "_position", "_rows", "_offset")


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    scan: _Scan,
) -> DataFrame:
    non_skewed, chunks = _split_skewed_rows(rows, keys, order)
    window = _cumulative_window(keys, order, scan.last_row)
    scanned = non_skewed.withColumns(
        {name: scan.aggregate(value).over(window) for name, value in values.items()}
    )
    return (
        scanned
        if chunks is None
        else scanned.unionByName(_scan_chunks(chunks, values, scan))
    )


def _scan_chunks(
    chunks: DataFrame, values: Mapping[str, Column], scan: _Scan
) -> DataFrame:
    summaries = chunks.groupBy(*_CHUNK_KEYS).agg(
        *[scan.summarise(value).alias(name) for name, value in values.items()]
    )
    preceding_window = _cumulative_window(["_group"], ["_piece"], -1)
    carry_cols = [
        scan.aggregate(F.col(name)).over(preceding_window).alias(name)
        for name in values
    ]
    carry = materialize(
        summaries.select(*_CHUNK_KEYS, F.struct(*carry_cols).alias("_carry"))
    )
    chunk_window = _cumulative_window(_CHUNK_KEYS, ["_position"], scan.last_row)
    result_cols = {
        name: scan.combine(
            F.col("_carry")[name], scan.aggregate(value).over(chunk_window)
        )
        for name, value in values.items()
    }
    # Give each chunk its own partition; hash partitioning would assign several to the same one.
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.join(carry, _CHUNK_KEYS, "left").repartitionById(
        num_partitions, "_piece"
    )
    return repartitioned.withColumns(result_cols).drop(
        *_CHUNK_KEYS, "_position", "_carry"
    )


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str], last_row: int
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, last_row)
