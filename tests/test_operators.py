"""Compare generic operators with window functions and brute force, with and without key skew."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.components import connected_components
from sparkmart.operators.dedupe import first_per_key, last_per_key, top_per_key
from sparkmart.operators.folding import (
    count_distinct_by_top_labels,
    collapse_long_tail,
    top_labels,
)
from sparkmart.operators.itemsets import find_frequent_itemsets, pair_counts
from sparkmart.operators.joins import lookup
from sparkmart.operators.neighbours import nearest, nearest_in_cells
from sparkmart.operators.ranking import with_hash_rank, with_ntiles
from sparkmart.operators.sequences import (
    with_previous,
    with_row_number,
    with_running_sums,
)
from sparkmart.operators.trends import with_trend
from tests.compare import assert_same_rows, get_executed_plan
from tests.rows import collect_as_dict


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Skewed data: about a third of the keys are 'hot' and a third null; most values are null."""
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"k{step // 6}"]),
            step,
            rng.choice([None] * 30 + [1, 5]),
        )
        for step in range(900)
    ]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, step long, value long"
    )


def _get_max_partition_share(df: DataFrame) -> float:
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.usefixtures("as_if_large")
class TestSkewedKeys:
    @property
    def in_order(self):
        return Window.partitionBy("key").orderBy("step")

    def test_row_numbers_match_window_function(self, skewed):
        expected = skewed.withColumn("n", F.row_number().over(self.in_order))
        assert_same_rows(with_row_number(skewed, ["key"], ["step"], "n"), expected)

    def test_running_sums_match_window_function(self, skewed):
        expected = skewed.withColumn("sum", F.sum("value").over(self.in_order))
        actual = with_running_sums(skewed, ["key"], ["step"], {"sum": F.col("value")})
        assert_same_rows(actual, expected)
        assert _get_max_partition_share(actual) < 0.15

    def test_previous_values_match_window_function(self, skewed):
        preceding_window = self.in_order.rowsBetween(Window.unboundedPreceding, -1)
        expected = skewed.withColumn(
            "last", F.last("value", ignorenulls=True).over(preceding_window)
        )
        assert_same_rows(
            with_previous(skewed, ["key"], ["step"], {"last": F.col("value")}), expected
        )

    def test_duplicate_rows_are_numbered_across_partitions(self, spark):
        duplicates = spark.range(4000).select(
            F.lit("same").alias("key"), F.lit(0).alias("step")
        )
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
        numbered = with_row_number(duplicates, ["key"], ["step"], "n")
        assert sorted(row.n for row in numbered.collect()) == list(range(1, 4001))
        assert _get_max_partition_share(numbered) < 0.25

    def test_lookup_uses_skew_join_between_aggregations(self, spark):
        key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500).alias("key")
        df = spark.range(40_000, numPartitions=8).select(
            key, F.rand(1).alias("payload")
        )
        lookup_df = spark.range(2000).groupBy((F.col("id") % 500).alias("key")).count()
        aggregated = (
            lookup(df, lookup_df, ["key"]).groupBy("key").sum("count", "payload")
        )
        assert "skew=true" in get_executed_plan(aggregated)
        assert collect_as_dict(aggregated, "key", "sum(count)")[0] == 80_000

    @pytest.mark.parametrize("size", [0, 1, 4, 5, 7, 203])
    def test_ntiles_match_window_function(self, spark, size):
        df = spark.range(size).withColumn("value", F.col("id") * 7 % 3)
        measures = {"up": F.col("value"), "down": -F.col("value")}
        windows = {
            name: F.ntile(5).over(Window.orderBy(col, "id"))
            for name, col in measures.items()
        }
        assert_same_rows(with_ntiles(df, "id", measures), df.withColumns(windows))


def test_hash_rank_matches_window_function(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 2 AS kind", "md5(string(id DIV 4)) AS digest"
    )
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("digest", "id"))
    ranked = with_hash_rank(df, "kind", "digest", "id", "rank")
    assert_same_rows(ranked.select("id", "rank"), df.select("id", rank))


def test_first_and_last_per_key_break_ties_by_content(spark):
    df = spark.createDataFrame(
        [("a", 1, "y"), ("a", 1, "x"), ("a", None, "z")], ["k", "at", "v"]
    )
    assert_same_rows(first_per_key(df, ["k"], ["at"]), [("a", None, "z")])
    assert_same_rows(last_per_key(df, ["k"], ["at"]), [("a", 1, "y")])


def test_top_per_key_applies_limit_before_shuffle(skewed):
    top_df = top_per_key(skewed, ["key"], ["step"], 2, "rank")
    assert top_df.filter("key = 'hot'").count() == 2
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_collapse_long_tail_preserves_rows_and_breaks_ties_by_name(spark):
    df = spark.createDataFrame(
        [("c", 5), ("b", 2), ("a", 1), ("a", 1), ("d", 0)], ["name", "n"]
    )
    expected = [("c", 5), ("Other", 2), ("a", 1), ("a", 1), ("Other", 0)]
    assert_same_rows(collapse_long_tail(df, "name", [F.sum("n")], 2), expected)


@pytest.mark.parametrize("keep", [0, 1, 6, 64, 65, 200])
def test_distinct_counts_by_top_labels_match_collapse_then_count(spark, keep):
    rng = Random(2)
    names = [*map(str, range(140)), *["Other"] * 5, *[None] * 3]
    choices = ([1, 2, None], names, [*range(60), None])
    rows = [tuple(map(rng.choice, choices)) for _ in range(3_000)]
    df = spark.createDataFrame([*rows, (3, "0", None)], "day int, name string, who int")
    rank_by = [F.count("*")]
    top_names = top_labels(df, "name", rank_by, keep)
    assert_same_rows(
        count_distinct_by_top_labels(df, ["day"], "name", top_names, "who", "people"),
        collapse_long_tail(df, "name", rank_by, keep)
        .groupBy("day", "name")
        .agg(F.count_distinct("who")),
    )


def test_trend_is_flat_when_change_equals_threshold(spark):
    values = [1.0, 1.1, 0.99, 0.0, 0.0, 3.0, 3.31]
    df = spark.createDataFrame(
        [("p", *point) for point in enumerate(values)], ["who", "at", "v"]
    )
    trends = [
        row.trend
        for row in with_trend(df, "who", "at", "v", 0.1).orderBy("at").collect()
    ]
    assert trends == [
        "Baseline",
        "Flat",
        "Flat",
        "Contraction",
        "Flat",
        "Expansion",
        "Expansion",
    ]


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    rng = Random(2)
    return [sorted(rng.sample("abcdefghijkl", rng.randrange(9))) for _ in range(60)] * 2


def _count_itemsets(baskets: list[list[str]], *sizes: int) -> Counter:
    return Counter(
        itemset
        for items in baskets
        for n in sizes
        for itemset in combinations(items, n)
    )


@pytest.mark.parametrize("block_items", [1, 3, 64])
def test_pair_counts_are_independent_of_block_size(spark, baskets, block_items):
    df = spark.createDataFrame([(items,) for items in baskets], "items array<string>")
    counts = collect_as_dict(pair_counts(df, block_items), "item_a item_b", "baskets")
    assert counts == _count_itemsets(baskets, 2)


def test_frequent_itemsets_match_brute_force(spark, baskets):
    df = spark.createDataFrame([(items,) for items in baskets], "items array<string>")
    counts = _count_itemsets(baskets, 1, 2, 3, 4)
    expected = [(list(items), count) for items, count in counts.items() if count >= 8]
    assert any(len(items) == 4 for items, _ in expected)
    assert_same_rows(find_frequent_itemsets(df, 8, 4), expected)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1999, leaf) for leaf in range(1000, 1200)],
        *[
            (2000, 2001),
            (2001, 2002),
            (2002, 2000),
            (2001, 2000),
            (3000, 3000),
            (3001, None),
        ],
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    nodes = [*chain, *range(1000, 1200), 1999, 2000, 2001, 2002]
    assert_same_rows(components, [(node, node // 1000 * 1000) for node in nodes])


def _find_nearest_in_single_cell(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    inputs = [df.withColumn("cell", F.lit(0)) for df in (queries, candidates)]
    return nearest_in_cells(*inputs, k, block_rows=2)


@pytest.mark.parametrize(
    "search",
    [nearest, lambda *args: nearest(*args, block_rows=4), _find_nearest_in_single_cell],
)
def test_nearest_neighbours_match_brute_force(spark, search):
    points = np.random.default_rng(4).normal(size=(60, 5))
    points[::3] = points[0]
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, vector array<double>"
    )
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = []
    for query in range(9):
        distances = sorted(
            (1 - float((normalized[query] * vector).sum()), i)
            for i, vector in enumerate(normalized)
        )
        expected += [
            (query, i, dist, rank)
            for rank, (dist, i) in enumerate(distances[:7], start=1)
        ]
    assert_same_rows(search(df.filter("id < 9"), df, 7), expected)


def test_top_per_key_salts_keys_above_window_group_limit_threshold(skewed, configure):
    expected = top_per_key(skewed, ["key"], ["step"], 20, "rank").collect()
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "10"})
    salted = top_per_key(skewed, ["key"], ["step"], 20, "rank")
    assert get_executed_plan(salted).count("Window ") == 2
    assert_same_rows(salted, expected)


def test_connected_components_keeps_only_last_checkpoint(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    chain = spark.range(9).selectExpr("id", "id + 1 AS next")
    assert_same_rows(
        connected_components(chain, "id", "next"), [(node, 0) for node in range(10)]
    )
    assert len(list(tmp_path.glob("*/*"))) == 1
