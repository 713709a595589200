"""Tests for cross-sell recommendations over many distinct baskets, using synthetic orders."""

from __future__ import annotations

from sparkmart.shop.cross_sell import next_best_category, next_category
from sparkmart.sources.scratch import materialize
from tests.compare import measure_stage_metrics


def _orders(spark, num_orders: int):
    category_ids_expr = (
        "filter(sequence(10, 23), number -> pmod(xxhash64(id, number), 5) < 2)"
    )
    df = spark.range(num_orders, numPartitions=1).selectExpr(
        "string(id DIV 2) AS user_pseudo_id",
        "timestamp_seconds(id) AS purchase_ts",
        "string(id) AS transaction_key",
        "concat('Channel ', id DIV 2 % 9) AS acquisition_channel",
        f"transform({category_ids_expr}, number -> concat('Category ', number)) AS categories",
    )
    return materialize(df)


def test_memory_growth_is_bounded_as_distinct_baskets_increase(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    small_df = _orders(spark, 2_000)
    large_df = _orders(spark, 20_000)
    transitions = materialize(next_category(small_df))

    def measure_memory(orders) -> int:
        return measure_stage_metrics(
            spark, next_best_category(orders, transitions).collect
        )["memory"]

    assert measure_memory(large_df) - measure_memory(small_df) < 100 * 2**20
