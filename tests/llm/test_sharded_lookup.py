"""Tests that sharded lookups use bounded memory with identical rows and keys in every shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from sparkmart.llm.batches import TARGET_CHUNK_BYTES
from sparkmart.llm.ngram_model import sum_counts_by_key
from sparkmart.llm.sharded_lookup import ShardedTable, memoise_lookup


def test_identical_rows_are_split_into_blocks_and_lookups_are_streamed(
    spark, configure
):
    class AllShardsScorer:
        keys = np.arange(4, dtype=np.uint64) << 62

        def __init__(self, block: pa.RecordBatch) -> None:
            self.size = pc.sum(pc.binary_length(block["text"])).as_py()

        def finish(self, values: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"size": [self.size], "values": [values]})

    def read_first_byte(contents, starts, sizes, keys):
        assert len(keys) <= 2
        return np.frombuffer(contents, np.uint8)[starts]

    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "1"})
    shards = [(0, bytes([7])), (1, bytes([8])), (3, bytes([9]))]
    shards_df = spark.createDataFrame(shards, "shard bigint, content binary")
    text = F.repeat(F.lit("x"), TARGET_CHUNK_BYTES // 100)
    duplicates_df = spark.range(500).select(
        F.lit(1).alias("doc_id"), text.alias("text")
    )
    schema = "size bigint, values array<double>"
    blocks = (
        ShardedTable(shards_df, 4, read_first_byte)
        .score(duplicates_df, AllShardsScorer, schema, 0)
        .collect()
    )
    assert sum(block.size for block in blocks) == TARGET_CHUNK_BYTES // 100 * 500
    assert max(block.size for block in blocks) < 1.5 * TARGET_CHUNK_BYTES
    assert all(block.values == [7, 8, 0, 9] for block in blocks)


def test_memoisation_reduces_lookups_and_handles_slot_collisions():
    random = np.random.default_rng(4)
    requested_keys = []

    def lookup(keys: np.ndarray) -> np.ndarray:
        requested_keys.extend(keys)
        return keys % 1000 + 0.5

    keys = np.append(
        random.integers(2**64, size=40, dtype=np.uint64), np.uint64([0, 1, 2**64 - 1])
    )
    chunks = [random.choice(keys, (2, length)) for length in (0, *[50] * 20)]
    cached_lookup = memoise_lookup(lookup, bits=6)
    assert all(
        np.array_equal(cached_lookup(chunk), chunk % 1000 + 0.5) for chunk in chunks
    )
    assert len(requested_keys) < sum(len(np.unique(chunk)) for chunk in chunks) / 2


def test_counts_sum_incrementally_without_32_bit_overflow():
    def make_batch(keys: list[int], counts: list[int]) -> pa.RecordBatch:
        blobs = (
            np.array(keys, np.uint64).tobytes(),
            np.array(counts, np.uint32).tobytes(),
        )
        return pa.record_batch([[blob] for blob in blobs], ["keys", "counts"])

    batches = [
        make_batch([rare_key, 2**64 - 1], [1, 2**31]) for rare_key in (5, 3, 5, 4)
    ]
    for merge_threshold in (1, 3, 100):
        keys, counts = sum_counts_by_key(batches, merge_threshold)
        assert (keys.tolist(), counts.tolist()) == (
            [3, 4, 5, 2**64 - 1],
            [1, 1, 2, 2**33],
        )
