"""Nearest-neighbour search by cosine distance.

Queries and candidates are DataFrames with an ``id`` and a valid ``vector``. Both are split into
blocks of bounded size, and each pair of blocks (a tile) is compared by matrix multiplication, so
the cross join is never materialized: a task emits only each query's top matches. Results have the
columns ``query_id``, ``candidate_id``, ``distance`` and ``result_rank``; ties are broken by
ascending candidate id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sparkmart.operators import vector_blocks
from sparkmart.operators.dedupe import top_per_key
from sparkmart.operators.joins import lookup
from sparkmart.operators.vector_blocks import (
    nearest_centres,
    nearest_in_balls,
    nearest_in_block,
    probed_balls_in_block,
    search_radius_in_block,
    centres_within_radius,
    balls_within_radius_in_block,
)

# Serialize the block functions with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(vector_blocks)

BLOCK_ROWS = 8192

_TILE_KEYS = ["cell", "rows", "columns"]


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Find each query's exact ``k`` nearest candidates by comparing every pair of blocks.

    Pass upper bounds on the two row counts as ``sizes``, if known, to avoid counting the inputs.
    """
    return _search_tiles(
        *_with_single_cell_grid(queries, candidates, block_rows, sizes), k
    )


def nearest_in_cells(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Find each query's ``k`` nearest candidates among those that share a ``cell`` with it.

    A query has one row per cell it probes. Large cells are split into a grid of blocks, so no task
    holds much more than ``block_rows`` rows from either side. Pass ``sizes``, with each ``cell``
    and its candidate count, to avoid counting the candidates.
    """
    inputs = [df.select("cell", "id", "vector") for df in (queries, candidates)]
    return _search_tiles(*_with_grid(*inputs, block_rows, sizes), k)


def find_probed_balls(
    queries: DataFrame, balls: DataFrame, num_probes: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``id`` of every ball among a query's ``num_probes`` nearest within a block.

    Both inputs need a ``cell`` column, with few enough cells for their sizes to be broadcast.
    """

    def search(query_block: pa.Table, ball_block: pa.Table) -> pa.Table:
        return probed_balls_in_block(query_block, ball_block, num_probes)

    queries, balls = _with_broadcast_grid(queries, balls, block_rows)
    tiles = _group_by_tile(queries, "rows", "columns").cogroup(
        _group_by_tile(balls, "columns", "rows")
    )
    return tiles.applyInArrow(search, f"id {dict(balls.dtypes)['id']}").distinct()


def estimate_search_radius(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    num_probes: int,
    block_rows: int = BLOCK_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return each query's ``id`` and a radius (``reach``) covering its ``k`` nearest candidates.

    Inputs are as for ``nearest_within_radius``. Only the ``num_probes`` nearest balls in each block
    are searched.
    """

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return search_radius_in_block(query_block, candidate_block, k, num_probes)

    queries, candidates = _with_broadcast_grid(queries, candidates, block_rows, sizes)
    candidate_blocks = _group_by_tile(candidates, "columns", "rows", "ball", by="ball")
    tiles = _group_by_tile(queries, "rows", "columns").cogroup(candidate_blocks)
    bounds = tiles.applyInArrow(
        search, f"id {dict(queries.dtypes)['id']}, reach double"
    )
    return bounds.groupBy("id").agg(F.min("reach").alias("reach"))


def nearest_within_radius(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Search a few large cells like ``nearest_in_cells``, using a per-query radius (``reach``).

    Nearby candidates share a ``ball``, which must be much smaller than a block. A query is compared
    only with the balls that intersect its search radius.
    """

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return nearest_in_balls(query_block, candidate_block, k)

    queries, candidates = _with_broadcast_grid(queries, candidates, block_rows, sizes)
    candidate_blocks = _group_by_tile(candidates, "columns", "rows", "ball", by="ball")
    tiles = _group_by_tile(queries, "rows", "columns", "reach").cogroup(
        candidate_blocks
    )
    hits = tiles.applyInArrow(search, _hit_schema(queries, candidates))
    return top_per_key(
        hits, ["query_id"], ["distance", "candidate_id"], k, "result_rank"
    )


def balls_within_radius(
    queries: DataFrame, balls: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``id`` of every ball that intersects any query's search radius (``reach``).

    A ball covers all directions within the angle ``radius`` of its ``vector``.
    """

    def search(query_block: pa.Table, ball_block: pa.Table) -> pa.Table:
        return balls_within_radius_in_block(query_block, ball_block)

    queries, balls = _with_single_cell_grid(queries, balls, block_rows)
    ball_blocks = _group_by_tile(balls, "columns", "rows", "radius")
    tiles = _group_by_tile(queries, "rows", "columns", "reach").cogroup(ball_blocks)
    return tiles.applyInArrow(search, f"id {dict(balls.dtypes)['id']}").distinct()


def _with_single_cell_grid(
    queries: DataFrame,
    candidates: DataFrame,
    block_rows: int,
    sizes: tuple[int, int] | None = None,
) -> list[DataFrame]:
    """Assign both inputs to one ``cell`` and add its grid dimensions, ``rows`` and ``columns``."""
    block_counts = [
        size // block_rows + 1
        for size in sizes or (queries.count(), candidates.count())
    ]
    grid = dict(zip(_TILE_KEYS, map(F.lit, [0, *block_counts])))
    return [df.withColumns(grid) for df in (queries, candidates)]


def _compute_grid_sizes(
    queries: DataFrame, candidates: DataFrame, block_rows: int, sizes: DataFrame | None
) -> DataFrame:
    """Count the query blocks (``rows``) and candidate blocks (``columns``) in each ``cell``."""
    query_counts = queries.groupBy("cell").count().toDF("cell", "rows")
    candidate_counts = candidates.groupBy("cell").count() if sizes is None else sizes
    block_counts = {
        axis: F.ceil(F.col(axis) / block_rows) for axis in ("rows", "columns")
    }
    return query_counts.join(
        candidate_counts.toDF("cell", "columns"), "cell"
    ).withColumns(block_counts)


def _with_grid(
    queries: DataFrame,
    candidates: DataFrame,
    block_rows: int,
    sizes: DataFrame | None = None,
) -> list[DataFrame]:
    """Join the grid dimensions of each ``cell`` to both inputs."""
    grid = _compute_grid_sizes(queries, candidates, block_rows, sizes)
    return [lookup(df, grid, ["cell"], "inner") for df in (queries, candidates)]


def _with_broadcast_grid(
    queries: DataFrame,
    candidates: DataFrame,
    block_rows: int,
    sizes: DataFrame | None = None,
) -> list[DataFrame]:
    """Like ``_with_grid``, but broadcast a bounded number of cells to avoid shuffling vectors."""
    grid = F.broadcast(_compute_grid_sizes(queries, candidates, block_rows, sizes))
    return [df.join(grid, "cell") for df in (queries, candidates)]


def _group_by_tile(
    df: DataFrame,
    partition_axis: str,
    replication_axis: str,
    *extra_cols: str,
    by: str = "id",
) -> GroupedData:
    block_index = F.pmod(F.xxhash64(by), partition_axis)
    replica_index = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col(replication_axis) - 1)
    )
    tiled = df.withColumn(partition_axis, block_index).withColumn(
        replication_axis, replica_index
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from one DataFrame.
    columns = [*_TILE_KEYS, "id", "vector", *extra_cols]
    return tiled.select(columns).toDF(*columns).groupBy(*_TILE_KEYS)


def _search_tiles(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Search every tile and keep the top ``k`` hits per query.

    Both inputs need a ``cell`` column and its grid dimensions, ``rows`` and ``columns``.
    """

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return nearest_in_block(query_block, candidate_block, k)

    tiles = _group_by_tile(queries, "rows", "columns").cogroup(
        _group_by_tile(candidates, "columns", "rows")
    )
    hits = tiles.applyInArrow(search, _hit_schema(queries, candidates))
    return top_per_key(
        hits, ["query_id"], ["distance", "candidate_id"], k, "result_rank"
    )


def nearest_cells(df: DataFrame, centres: np.ndarray, num_cells: int) -> Column:
    """Return the indices of the ``num_cells`` centres nearest each ``vector``, nearest first."""
    if len(centres) == 1:
        return F.array(F.lit(0))
    broadcast_centres = df.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("array<int>")
    def find_cells(vectors: pa.Array) -> pa.Array:
        return nearest_centres(vectors, broadcast_centres.value, num_cells)

    return find_cells("vector")


def cells_within_radius(
    df: DataFrame, centres: np.ndarray, radii: np.ndarray
) -> Column:
    """Return the indices of all cells that may have a member within ``reach`` of each ``vector``.

    Every member must be assigned to its nearest centre, as ranked by ``nearest_cells``.
    """
    if len(centres) == 1:
        return F.array(F.lit(0))
    broadcast_cells = df.sparkSession.sparkContext.broadcast((centres, radii))

    @F.arrow_udf("array<bigint>")
    def find_cells(vectors: pa.Array, search_radii: pa.Array) -> pa.Array:
        return centres_within_radius(vectors, search_radii, *broadcast_cells.value)

    return find_cells("vector", "reach").cast("array<int>")


def _hit_schema(queries: DataFrame, candidates: DataFrame) -> str:
    query_type, candidate_type = (dict(df.dtypes)["id"] for df in (queries, candidates))
    return f"query_id {query_type}, candidate_id {candidate_type}, distance double"
