"""Tests for chunked aggregation, using synthetic rows and events."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkmart.operators.summaries import CHUNK_BYTES, summarise
from sparkmart.shop.events import flatten_events
from sparkmart.shop.sessions import shopper_visits
from tests.compare import assert_same_rows, measure_stage_metrics
from tests.rows import to_arrow_table, make_event


@pytest.mark.parametrize("chunk_bytes", [1, 20_000, CHUNK_BYTES])
def test_summarise_matches_group_by_with_ties_and_nulls(spark, configure, chunk_bytes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    df = spark.range(3_000, numPartitions=3).selectExpr(
        "nullif(string(id % 31), '0') AS person",
        "nullif(id % 11, 0) AS visit",
        "nullif(pmod(xxhash64(id), 4) - 2, 0) AS number",
        "get(array('', 'a', 'B', 'é', 'ｚ', '😀', NULL), pmod(hash(id), 7)) AS text",
    )
    group_keys = ["person", "visit"]
    struct_col = F.struct("number", "text")
    aggregations = {
        "first": (F.min, struct_col),
        "last": (F.max, struct_col),
        "first_marked": (F.min, F.when(F.col("text") == "a", struct_col)),
        "never": (F.min, F.when(F.col("text") == "absent", struct_col)),
        "highest": (F.max, F.col("number")),
        "total": (F.sum, F.when(F.col("text") == "B", F.col("number"))),
        "any": (F.bool_or, F.when(F.col("text") == "", F.col("number") > 0)),
    }
    expected_df = df.groupBy(*group_keys).agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        ]
    )
    actual_df = summarise(df, group_keys, aggregations, chunk_bytes)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_memory_stays_bounded_as_session_event_count_grows(spark):
    single_event_df = flatten_events(
        spark.createDataFrame(
            to_arrow_table("shop_events", [make_event("a", "2020-11-02")])
        )
    )

    def measure_memory(num_events: int) -> int:
        events_df = spark.range(num_events, numPartitions=1).crossJoin(
            F.broadcast(single_event_df)
        )
        visits_df = shopper_visits(
            events_df.withColumn("event_ts", F.timestamp_seconds("id"))
        )
        visits = []
        metrics = measure_stage_metrics(
            spark, lambda: visits.extend(visits_df.collect())
        )
        assert [(visit.events, visit.event_ts.timestamp()) for visit in visits] == [
            (num_events, 0)
        ]
        return metrics["memory"]

    assert measure_memory(400_000) - measure_memory(1_000) < 16 * 2**20
