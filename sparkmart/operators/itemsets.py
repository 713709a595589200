"""Item co-occurrence counts and frequent itemset mining.

Each basket is a row with a sorted, deduplicated ``items`` array. To avoid self-joins, combinations
are exploded from the arrays directly into a partial aggregation, so each task shuffles only one
row per distinct combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.joins import lookup
from sparkmart.operators.reshape import union_all
from sparkmart.sources.scratch import materialize, release_materialized

BLOCK_ITEMS = 64


def pair_counts(baskets: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Count the ``baskets`` containing both ``item_a`` and ``item_b``, where item_a < item_b.

    Large baskets are split into blocks, and the block pairs are distributed across the cluster.
    No row therefore explodes into more than ``block_items`` squared pairs, and duplicate block
    pairs, such as those from the many identical small baskets, are exploded only once.
    """

    def explode_block_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size("items"), F.lit(block_items)))

    block_pairs = (
        baskets.filter(F.size("items") > 1)
        .withColumn("start_a", explode_block_starts(F.lit(1)))
        .withColumn("start_b", explode_block_starts(F.col("start_a")))
        .groupBy(
            F.slice("items", "start_a", block_items).alias("block_a"),
            F.slice("items", "start_b", block_items).alias("block_b"),
        )
        .count()
    )
    return (
        block_pairs.withColumn("item_a", F.explode("block_a"))
        .withColumn("item_b", F.explode("block_b"))
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("baskets"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find all sorted itemsets of up to ``max_size`` items in at least ``min_baskets`` baskets.

    Itemsets grow one item at a time. Each projected basket holds a frequent ``prefix`` and a
    ``tail`` of later items that could extend it. Infrequent items are pruned from the tails after
    each level, so a large basket's cost depends on its frequent subsets, not on all its subsets.
    """
    projected = baskets.selectExpr(
        "slice(items, 1, 0) AS prefix", "items AS tail", "1 AS weight"
    )
    levels = []
    for size in range(1, max_size + 1):
        extensions = materialize(
            projected.withColumn("item", F.explode("tail"))
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
        levels.append(extensions)
        if size < max_size:
            previous = projected
            projected = materialize(_extend_prefixes(projected, extensions, size))
            if size > 1:
                release_materialized(previous)
    itemsets = union_all(levels)
    return itemsets.select(
        F.array_append("prefix", F.col("item")).alias("items"), "baskets"
    )


def _extend_prefixes(
    projected: DataFrame, extensions: DataFrame, size: int
) -> DataFrame:
    # A prefix has at most (basket lines / min_baskets) frequent extensions.
    frequent_items = extensions.groupBy("prefix").agg(
        F.collect_list("item").alias("frequent")
    )
    if size == 1:
        # All baskets start with the empty prefix, so joining on it would put them in one partition.
        candidates = projected.withColumn(
            "frequent", extensions.agg(F.collect_list("item")).scalar()
        )
    else:
        candidates = lookup(projected, frequent_items, ["prefix"], "inner")
    return (
        candidates.withColumn(
            "tail", F.sort_array(F.array_intersect("tail", "frequent"))
        )
        .select("prefix", "tail", "weight", F.posexplode("tail").alias("index", "item"))
        .filter(F.col("index") + 1 < F.size("tail"))
        .groupBy(
            F.array_append("prefix", F.col("item")).alias("prefix"),
            F.slice("tail", F.col("index") + 2, F.size("tail")).alias("tail"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
