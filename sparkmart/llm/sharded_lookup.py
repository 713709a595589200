"""Distributed lookup of keys extracted from text, against a table that grows with the corpus.

The table is range-partitioned into shards on its 64-bit keys. If its measured size is within the
broadcast threshold, all shards are broadcast to avoid a shuffle. Otherwise the keys are shuffled:
each block of documents requests each distinct key once, and requests are streamed against their
shard, so a hot key needs no more memory than a rare one. Both strategies return the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.batches import (
    TARGET_CHUNK_BYTES,
    to_binary_array,
    from_binary_array,
    iter_chunks,
    lengths_to_offsets,
)
from sparkmart.sources.scratch import materialize

MAX_BROADCAST_BYTES = 256 * 2**20

# Keep batches small: broadcast shards leave little free memory, and keys are larger than the text.
_TEXT_BYTES_PER_BATCH = 2**20
# Each task caches 2**_CACHE_BITS key-value pairs (16 MB).
_CACHE_BITS = 20


class Scorer(Protocol):
    """Scores a batch of documents once the values of its ``keys`` have been looked up."""

    keys: np.ndarray

    def finish(self, values: np.ndarray) -> pa.RecordBatch:
        """Compute the results from ``values``, which has the same shape as ``keys``."""


def split_by_shard(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids and their boundary offsets for keys sorted ascending."""
    shard_ids = _shard_ids(keys, num_shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[starts], np.append(starts, len(keys))


def estimate_text_bytes(texts: DataFrame) -> int:
    """Estimate the total text size in bytes, with a per-row overhead so empty texts count too."""
    return texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0


def memoise_lookup(
    lookup_fn: Callable[[np.ndarray], np.ndarray], bits: int = _CACHE_BITS
) -> Callable[[np.ndarray], np.ndarray]:
    """Wrap ``lookup_fn`` in a direct-mapped cache with ``2**bits`` slots.

    Frequent keys benefit most, as they need the most probes and appear in every chunk.
    """
    cached_keys = np.zeros(2**bits, np.uint64)
    cached_values = lookup_fn(cached_keys[:1]).repeat(len(cached_keys))

    def cached_lookup(keys: np.ndarray) -> np.ndarray:
        slots = _shard_ids(keys, len(cached_keys))
        values = cached_values[slots]
        is_miss = cached_keys[slots] != keys
        new_keys, inverse = np.unique(keys[is_miss], return_inverse=True)
        new_values = lookup_fn(new_keys)
        values[is_miss] = new_values[inverse]
        new_slots, offsets = split_by_shard(new_keys, len(cached_keys))
        cached_keys[new_slots], cached_values[new_slots] = (
            new_keys[offsets[:-1]],
            new_values[offsets[:-1]],
        )
        return values

    return cached_lookup


@dataclass(frozen=True)
class ShardedTable:
    """A materialized lookup table of numeric values. Keys whose shard is missing map to 0.

    Attributes:
        rows: One row per ``shard``, with its binary ``content``.
        shards: Number of key ranges the table is partitioned into.
        probe: Function that takes the concatenated shard contents, the offset and size of each
            key's shard, and the keys, and returns their values.
    """

    rows: DataFrame
    shards: int
    probe: Callable[[bytes, np.ndarray, np.ndarray, np.ndarray], np.ndarray]

    def score(
        self,
        texts: DataFrame,
        scorer_factory: Callable[[pa.RecordBatch], Scorer],
        schema: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Score every row of ``texts``, which must have ``doc_id`` and ``text`` columns."""
        table_bytes = self.rows.agg(F.sum(F.octet_length("content"))).first()[0] or 0
        strategy = (
            self._send_shards if table_bytes <= max_broadcast_bytes else self._send_keys
        )
        return strategy(texts, scorer_factory, schema)

    def _send_shards(
        self,
        texts: DataFrame,
        scorer_factory: Callable[[pa.RecordBatch], Scorer],
        schema: str,
    ) -> DataFrame:
        num_shards, probe = self.shards, self.probe
        contents = bytearray()
        extents = np.zeros((num_shards, 2), np.int64)
        for shard, content in self.rows.toLocalIterator():
            extents[shard] = len(contents), len(content)
            contents += content
        broadcast_table = texts.sparkSession.sparkContext.broadcast((contents, extents))

        def broadcast_lookup(keys: np.ndarray) -> np.ndarray:
            shard_contents, shard_extents = broadcast_table.value
            key_extents = shard_extents.take(_shard_ids(keys, num_shards), axis=0)
            return _look_up(probe, shard_contents, key_extents, keys)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cached_lookup = memoise_lookup(broadcast_lookup)
            for scorer in map(
                scorer_factory, iter_chunks(batches, limit=_TEXT_BYTES_PER_BATCH)
            ):
                yield scorer.finish(cached_lookup(scorer.keys))

        return texts.mapInArrow(score_batches, schema)

    def _send_keys(
        self,
        texts: DataFrame,
        scorer_factory: Callable[[pa.RecordBatch], Scorer],
        schema: str,
    ) -> DataFrame:
        num_shards, probe = self.shards, self.probe

        def build_requests(block: pa.Table) -> pa.Table:
            keys = np.unique(scorer_factory(_to_single_batch(block)).keys)
            shard_ids, offsets = split_by_shard(keys, num_shards)
            block_ids = pa.repeat(block["block"][0], len(shard_ids))
            return pa.table(
                {
                    "block": block_ids,
                    "shard": shard_ids,
                    "keys": to_binary_array(keys, offsets),
                }
            )

        def resolve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for content, requests in _group_requests_by_shard(batches):
                keys = from_binary_array(requests["keys"], np.uint64)
                values = _look_up(
                    probe, content, np.tile([0, len(content)], (len(keys), 1)), keys
                )
                lengths = pc.binary_length(requests["keys"]).to_numpy() // keys.itemsize
                packed_values = to_binary_array(values, lengths_to_offsets(lengths))
                yield requests.drop_columns("keys").append_column(
                    "values", packed_values
                )

        def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            scorer = scorer_factory(_to_single_batch(block))
            values = from_binary_array(responses.sort_by("shard")["values"], np.float64)
            _, inverse = np.unique(scorer.keys, return_inverse=True)
            return pa.table(scorer.finish(values[inverse]))

        # Assign blocks by row position so that duplicate rows do not cause skew. Materialize the
        # assignment so that a retried task sees the same blocks.
        position_hash = F.xxhash64(F.monotonically_increasing_id())
        block_id = F.pmod(
            position_hash, F.lit(estimate_text_bytes(texts) // TARGET_CHUNK_BYTES + 1)
        )
        blocks = materialize(texts.withColumn("block", block_id)).groupBy("block")
        requests = blocks.applyInArrow(
            build_requests, "block bigint, shard bigint, keys binary"
        )
        partitioned = requests.unionByName(
            self.rows, allowMissingColumns=True
        ).repartition("shard")
        sorted_rows = partitioned.sortWithinPartitions(
            "shard", F.asc_nulls_first("block")
        )
        responses = sorted_rows.mapInArrow(
            resolve_requests, "block bigint, shard bigint, values binary"
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            score_block, schema
        )


def _group_requests_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    """Yield ``(content, requests)`` by shard. A shard's content row, if any, must come first."""
    shard, content = None, b""
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            if shard_ids[start] != shard:
                shard = shard_ids[start]
                content = batch["content"][start].as_py() or b""
            requests = (
                batch.drop_columns("content").slice(start, stop - start).drop_null()
            )
            if len(requests):
                yield content, requests


def _shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def _look_up(
    probe: Callable, contents: bytes, extents: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    values = np.zeros(len(keys))
    has_shard = extents[:, 1] > 0
    values[has_shard] = probe(
        contents, *extents.T.compress(has_shard, axis=1), keys[has_shard]
    )
    return values


def _to_single_batch(table: pa.Table) -> pa.RecordBatch:
    return table.combine_chunks().to_batches()[0]
