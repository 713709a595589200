"""Aggregate large, wide DataFrames by key without sorting the input rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An aggregate function and its per-row input expression.
Measure = tuple[Callable[[Column | str], Column], Column]

CHUNK_BYTES = 32 * 2**20

_ARROW_MERGES = {F.min: "min", F.max: "max", F.sum: "sum", F.bool_or: "any"}


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Group by ``keys`` and aggregate ``measures``, which may include ``min`` over structs.

    For a struct minimum, Spark sorts a task's entire input before aggregating. Here each task
    pre-aggregates ``chunk_bytes`` of rows at a time, and only the partial aggregates are shuffled,
    sorted and merged. A hot key produces one row per chunk.

    Supported aggregates are ``min``, ``max``, ``sum`` and ``bool_or``. Sums must be over longs and
    structs must be flat. Floating-point values are unsupported, as Arrow orders them differently.
    """
    values = [value.alias(name) for name, (_, value) in measures.items()]
    arrow_aggs = {
        name: _ARROW_MERGES[agg_func] for name, (agg_func, _) in measures.items()
    }
    projected = df.select(*keys, *values)
    return (
        projected.mapInArrow(
            _make_chunk_merger(list(keys), arrow_aggs, chunk_bytes), projected.schema
        )
        .repartition(*keys)
        .groupBy(*keys)
        .agg(*[agg_func(name).alias(name) for name, (agg_func, _) in measures.items()])
    )


def _make_chunk_merger(
    keys: list[str], arrow_aggs: Mapping[str, str], chunk_bytes: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the partial aggregation function as a closure so executors do not need this package."""

    def rank_structs(structs: pa.StructArray) -> tuple[pa.Array, pa.Array]:
        """Return the sort indices in Spark's ordering and the rank of each non-null struct."""
        sort_keys = [(field.name, "ascending") for field in structs.type]
        indices = pc.sort_indices(
            pa.RecordBatch.from_struct_array(structs),
            sort_keys,
            null_placement="at_start",
        )
        ranks = np.empty(len(indices), np.int64)
        ranks[indices.to_numpy()] = np.arange(len(indices))
        return indices, pc.if_else(structs.is_valid(), ranks, None)

    def aggregate_chunk(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches).combine_chunks()
        columns = dict(zip(chunk.column_names, chunk.columns))
        sort_indices = {}
        # Arrow does not support min/max on structs, so aggregate their ranks instead.
        for name in arrow_aggs:
            if pa.types.is_struct(chunk[name].type):
                sort_indices[name], columns[name] = rank_structs(
                    chunk[name].combine_chunks()
                )
        groups = (
            pa.table(columns)
            .group_by(keys, use_threads=False)
            .aggregate(list(arrow_aggs.items()))
        )
        results = {
            name: groups[f"{name}_{agg_name}"] for name, agg_name in arrow_aggs.items()
        }
        for name, indices in sort_indices.items():
            results[name] = chunk[name].take(indices.take(results[name]))
        output_cols = [*groups.select(keys).columns, *results.values()]
        return pa.table(output_cols, schema=chunk.schema).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from aggregate_chunk(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from aggregate_chunk(buffer)

    return aggregate_partition
