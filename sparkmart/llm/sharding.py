"""Partition a corpus into shards of equal byte size using histogram sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.columns import unpack_row_struct, text_or_empty
from sparkmart.llm.histogram_sort import histogram_sort

TOLERANCE = 0.005


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    *,
    keys: Sequence[Column | str] | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and ``slot``, the zero-based row number in the shard.

    ``size`` is the UTF-8 byte length plus one for a separator, so null and empty texts have size 1.
    Documents are range-partitioned and ordered by ``keys``, which default to the text hash and the
    id. This mixes sources evenly and keeps duplicates adjacent, while still letting a large group
    of them span shards. Shard sizes are within a relative ``tolerance`` of the mean, or as close as
    document boundaries allow, since even a very long text is never split.

    The row count is preserved. Null keys sort first; rows that tie on all keys get consecutive
    slots in the same shard. Empty input returns no rows. Other columns are preserved unless they
    share a name with one of the three new columns.
    """
    keys = keys or [F.xxhash64(text_or_empty()), "doc_id"]
    partitioned = histogram_sort(
        documents, keys, F.octet_length(text_or_empty()) + 1, num_shards, tolerance
    )
    return unpack_row_struct(
        partitioned,
        size=F.col("weight"),
        shard=F.col("part"),
        slot=F.col("rows_before"),
    )


def write_shards(sharded: DataFrame, out_dir: str) -> DataFrame:
    """Write documents to a new directory as Parquet, partitioned by ``shard`` in ``slot`` order.

    Returns the ``documents`` and ``bytes`` totals per ``shard``, computed from the written files.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        out_dir
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(out_dir)
    totals = F.count("*").alias("documents"), F.sum("size").alias("bytes")
    return written.groupBy("shard").agg(*totals)
