"""A persistent two-level index for nearest-neighbour search."""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmart.functions.vectors import cosine
from sparkmart.operators.clustering import fit_centres
from sparkmart.operators.dedupe import top_per_key
from sparkmart.operators.joins import lookup
from sparkmart.operators.neighbours import (
    BLOCK_ROWS,
    balls_within_radius,
    cells_within_radius,
    nearest_cells,
    nearest_within_radius,
    find_probed_balls,
    estimate_search_radius,
)
from sparkmart.operators.vector_blocks import (
    MAX_COSINE_DISTANCE,
    group_centres,
    split_into_cells,
)
from sparkmart.session import map_concurrently
from sparkmart.sources.files import join_path, read_json, write_json
from sparkmart.sources.scratch import materialize, materialized, release_materialized
from sparkmart.sources.tables import MissingTableError

CELL_ROWS = 128
PROBES = 16
REGION_PROBES = 4

# Only the region centres are broadcast: at most 32 MB with 64 dimensions. Beyond two billion
# vectors, each region holds more cells and the cell size stays the same.
_MAX_REGIONS = 2**16
# Each task splits about this many vectors into cells; larger regions span several tasks.
_TASK_ROWS = 2**16
_TRAINING_PASSES = 4
# Maximum number of cell ranges pushed down to a scan. Together they cover all probed cells.
_SCAN_RANGES = 32
_CELL_KEYED_TABLES = ("cells", "entries", "members")
# A cell id packs its region, its task within the region, and its position within the task.
_TASK_BITS = 24
_PLACE_BITS = 20
# Searches join by shard: neighbouring regions that hold at most this fraction of the vectors. As
# the index grows, shards grow in size rather than number, until they reach the per-task row limit.
_SHARD_FRACTION = 1 / 6
_SHARD_ROWS = 2**17


class VectorIndex:
    """An index that partitions vectors into regions, and regions into small cells.

    Regions come from k-means over all vectors, and each is bisected until no cell has more than
    ``cell_rows`` vectors. A search first probes a few nearby cells to get an upper bound on the
    distance to a query's neighbours, then scans every cell that overlaps that search radius.
    Results are exact, and the cost depends on the data: if the vectors do not cluster, all cells
    are scanned.

    Attributes:
        regions: The centre of each region.
        radii: For each region, the maximum angle between its centre and any of its vectors.
        cells: The centre, ``radius`` and row count (``rows``) of each cell.
        entries: The deduplicated vectors, each keyed by its smallest id.
        members: The mapping from each id to the ``entry_id`` of its vector.
    """

    def __init__(
        self,
        regions: np.ndarray,
        radii: np.ndarray,
        cells: DataFrame,
        entries: DataFrame,
        members: DataFrame,
    ) -> None:
        self.regions = regions
        self.radii = radii
        self.cells = cells
        self.entries = entries
        self.members = members

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, cell_rows: int = CELL_ROWS
    ) -> VectorIndex:
        """Build an index from ``id`` and ``vector`` rows and write it to ``path``."""
        spark = vectors.sparkSession
        inputs = materialize(vectors.select("id", "vector"))
        deduped = materialize(inputs.groupBy("vector").agg(F.min("id").alias("id")))
        size = deduped.count()
        num_regions = math.ceil(max(math.sqrt(size / cell_rows), 2 * size / _TASK_ROWS))
        regions = fit_centres(
            deduped, min(num_regions, _MAX_REGIONS), _TRAINING_PASSES, "random"
        )
        assigned = materialize(
            deduped.withColumn("region", nearest_cells(deduped, regions, 1)[0])
        )
        indexed = materialize(_assign_cells(assigned, cell_rows))

        entries = indexed.select("region", "cell", "id", "vector")
        entry_lookup = entries.withColumnRenamed("id", "entry_id")
        cell_stats = indexed.filter(F.col("centre").isNotNull())
        region_table = pa.table(
            {"number": range(len(regions)), "centre": list(regions)}
        )
        tables = {
            "regions": _with_radius(
                spark.createDataFrame(region_table), assigned
            ).repartition(1),
            "cells": cell_stats.select("region", "cell", "centre", "rows", "radius"),
            "entries": entries,
            "members": lookup(inputs, entry_lookup, ["vector"], "inner").drop("vector"),
        }
        write_json(spark, join_path(path, "index.json"), {})
        map_concurrently(
            spark,
            lambda name: _write_partitioned(
                tables[name], join_path(path, name), cell_rows
            ),
            tables,
        )
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        write_json(spark, join_path(path, "index.json"), schemas)
        release_materialized(inputs, deduped, assigned, indexed)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index from ``path``."""
        schemas = read_json(spark, join_path(path, "index.json"))
        if not schemas:
            raise MissingTableError(f"{path} holds no complete vector index")
        if "radius" not in StructType.fromJson(schemas["cells"]).names:
            raise MissingTableError(
                f"{path} holds an index without radii; build it again"
            )

        def read(name: str) -> DataFrame:
            reader = spark.read.schema(StructType.fromJson(schemas[name]))
            return reader.parquet(join_path(path, name))

        regions = read("regions").toArrow().sort_by("number")
        centres = np.stack(regions["centre"].to_numpy())
        return cls(
            centres, regions["radius"].to_numpy(), *map(read, _CELL_KEYED_TABLES)
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int = PROBES,
        regions: int = REGION_PROBES,
    ) -> DataFrame:
        """Return the ``k`` nearest ids for each query, with the same schema as ``nearest``.

        A query first probes its ``max(probes, k)`` nearest cells in each shard that contains one
        of its nearest ``regions``. Both ``probes`` and ``regions`` affect only the cost, never the
        result. A query is shuffled once per shard, however many regions and cells it scans there.
        """
        shards, shard_rows = self._shelves()
        bounded = self._with_reach(queries, shards, k, max(probes, k), regions)
        balls = self.cells.select("cell", "centre", "radius").toDF(
            "id", "vector", "radius"
        )
        overlapping = balls_within_radius(bounded, balls, max(shard_rows, BLOCK_ROWS))
        with materialized(overlapping.toDF("cell")) as cells_to_scan:
            cell_filter = _build_pushdown_filter(cells_to_scan)
        entries, sizes = self._shelved_entries(shards, cell_filter)
        top_k = nearest_within_radius(
            _explode_query_shards(bounded), entries, k, _SHARD_ROWS, sizes
        )
        # When several ids share a vector, only the first k can appear in the results.
        top_members = top_per_key(
            self.members.filter(cell_filter), ["entry_id"], ["id"], k, "copy"
        )
        ids = top_members.select("entry_id", F.col("id").alias("candidate_id"))
        hits = lookup(
            top_k.withColumnRenamed("candidate_id", "entry_id"), ids, ["entry_id"]
        )
        hits = hits.select("query_id", "candidate_id", "distance")
        return top_per_key(
            hits, ["query_id"], ["distance", "candidate_id"], k, "result_rank"
        )

    def _shelves(self) -> tuple[Column, int]:
        """Return an array mapping each region to its shard, and the target rows per shard."""
        counts = self.cells.groupBy("region").agg(F.sum("rows").alias("rows")).toArrow()
        sizes = np.zeros(len(self.regions), np.int64)
        sizes[counts["region"].to_numpy()] = counts["rows"].to_numpy()
        shard_rows = min(math.ceil(sizes.sum() * _SHARD_FRACTION), _SHARD_ROWS)
        shards = ", ".join(map(str, group_centres(self.regions, sizes, shard_rows)))
        return F.expr(f"array({shards})"), shard_rows

    def _shelved_entries(
        self, shards: Column, cell_filter: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the filtered entries (shard as ``cell``, cell as ``ball``) and the shard sizes."""
        shard = F.get(shards, "region").alias("shelf")
        entries = self.entries.filter(cell_filter).select(shard, "cell", "id", "vector")
        sizes = self.cells.filter(cell_filter).groupBy(shard).agg(F.sum("rows"))
        return entries.toDF("cell", "ball", "id", "vector"), sizes

    def _with_reach(
        self, queries: DataFrame, shards: Column, k: int, probes: int, regions: int
    ) -> DataFrame:
        """Add each query's search radius (``reach``) and candidate shards (``shelves``).

        The radius is the ``k``-th distance in the probed cells, which no true neighbour exceeds.
        """
        nearby = _shards_for_regions(
            nearest_cells(queries, self.regions, max(regions, 1)), shards
        )
        centres = self.cells.select(F.get(shards, "region"), "cell", "centre")
        with materialized(queries.select("id", "vector", nearby)) as assigned:
            routed = _explode_query_shards(assigned)
            cell_ids = find_probed_balls(
                routed, centres.toDF("cell", "id", "vector"), probes, _SHARD_ROWS
            )
            with materialized(cell_ids.toDF("cell")) as probed:
                entries, sizes = self._shelved_entries(
                    shards, _build_pushdown_filter(probed)
                )
            bounds = estimate_search_radius(
                routed, entries, k, probes, _SHARD_ROWS, sizes
            )
            deduped = (
                assigned.select("id", "vector")
                .dropna(subset="id")
                .dropDuplicates(["id"])
            )
            bounded = deduped.join(bounds, "id", "left").fillna(
                {"reach": MAX_COSINE_DISTANCE}
            )
            in_radius = _shards_for_regions(
                cells_within_radius(bounded, self.regions, self.radii), shards
            )
            return materialize(bounded.select("*", in_radius))


def related_articles(
    vectors: DataFrame,
    index: VectorIndex,
    k: int,
    probes: int = PROBES,
    regions: int = REGION_PROBES,
) -> DataFrame:
    """Return each article's ``k`` nearest neighbours in the full index, excluding itself."""
    hits = index.search(vectors, k + 1, probes, regions)
    neighbours = hits.filter(F.col("query_id") != F.col("candidate_id"))
    ranked = top_per_key(neighbours, ["query_id"], ["result_rank"], k, "rank")
    return ranked.select("query_id", "rank", "candidate_id", "distance").toDF(
        "news_id", "result_rank", "related_news_id", "distance"
    )


def _shards_for_regions(regions: Column, shards: Column) -> Column:
    shard_ids = F.transform(regions, lambda region: F.get(shards, region))
    return F.array_distinct(shard_ids).alias("shelves")


def _explode_query_shards(queries: DataFrame) -> DataFrame:
    """Explode ``shelves`` to one row per query and shard, with the shard id as ``cell``."""
    return queries.withColumn("cell", F.explode("shelves")).drop("shelves")


def _with_radius(regions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add each region's angular ``radius``. A region with a zero centre spans the whole sphere."""
    keyed = vectors.withColumn("number", F.col("region").cast("long"))
    joined = keyed.join(F.broadcast(regions), "number")
    bounds = joined.groupBy("number").agg(
        F.min(cosine("vector", "centre")).alias("cosine")
    )
    radius = F.acos(F.least(F.greatest("cosine", F.lit(-1.0)), F.lit(1.0)))
    return regions.join(bounds, "number", "left").select(
        "number", "centre", radius.alias("radius")
    )


def _assign_cells(vectors: DataFrame, cell_rows: int) -> DataFrame:
    """Assign each vector a ``cell``; one row per cell has ``centre``, ``rows`` and ``radius``."""
    tasks = vectors.groupBy("region").agg(
        F.ceil(F.count("*") / _TASK_ROWS).alias("tasks")
    )
    first_task = F.shiftleft(F.col("region").cast("long"), _TASK_BITS)
    task = first_task + F.pmod(F.xxhash64("id"), "tasks")
    salted = vectors.join(F.broadcast(tasks), "region").select(
        *vectors.columns, task.alias("task")
    )
    input_schema = ", ".join(map(" ".join, salted.dtypes))
    schema = f"{input_schema}, place bigint, centre array<double>, rows bigint, radius double"

    def split_group(group: pa.Table) -> pa.Table:
        return split_into_cells(group, cell_rows)

    cells = salted.groupBy("task").applyInArrow(split_group, schema)
    return cells.withColumn("cell", F.shiftleft("task", _PLACE_BITS) + F.col("place"))


def _write_partitioned(df: DataFrame, path: str, cell_rows: int) -> None:
    """Write Parquet, partitioning cell-keyed tables by region and sorting them by cell.

    Pages are sized to roughly one cell, so scans can skip the other cells.
    """
    writer = df.write
    if "cell" in df.columns:
        sorted_df = df.hint("rebalance", "region").sortWithinPartitions(
            "region", "cell"
        )
        writer = sorted_df.write.partitionBy("region")
        writer = writer.option("parquet.page.row.count.limit", max(cell_rows // 2, 1))
    writer.mode("overwrite").parquet(path)


def _build_pushdown_filter(probed_cells: DataFrame) -> Column:
    """Build a pushdown predicate of bounded size that covers all probed cells."""
    cells = (
        probed_cells.select("cell").distinct().repartitionByRange(_SCAN_RANGES, "cell")
    )
    ranges = (
        cells.groupBy(F.spark_partition_id())
        .agg(F.min("cell"), F.max("cell"))
        .collect()
    )
    shift = _TASK_BITS + _PLACE_BITS
    predicates = [
        F.col("region").between(low >> shift, high >> shift)
        & F.col("cell").between(low, high)
        for _, low, high in ranges
    ]
    return reduce(or_, predicates, F.lit(False))
