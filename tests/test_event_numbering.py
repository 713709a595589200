"""Tests for numbering events when few share a user and timestamp, using synthetic events."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmart.operators import sequences
from sparkmart.shop.events import shop_events_flat
from sparkmart.sources.schemas import INPUT_SCHEMAS
from sparkmart.sources.scratch import materialize
from tests.compare import assert_same_rows, measure_stage_metrics
from tests.rows import make_event


def test_events_with_unique_user_and_timestamp_are_not_shuffled(spark):
    rows = [make_event(f"s{i % 1990}", "2020-12-01T10:00:00") for i in range(2000)]
    events = spark.createDataFrame(rows, INPUT_SCHEMAS["shop_events"])
    events = materialize(
        events.withColumn("user_id", F.sha2("user_pseudo_id", 512)).coalesce(1)
    )
    flat_rows = []
    metrics = measure_stage_metrics(
        spark, lambda: flat_rows.extend(shop_events_flat(events).collect())
    )
    assert len({row.event_id for row in flat_rows}) == len(flat_rows) == len(rows)
    assert metrics["bytes"] < 50 * len(rows)


@pytest.mark.parametrize("words", [1, 2**20])
def test_repeat_number_matches_row_number_at_any_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sequences, "_BITMAP_WORDS", words)
    df = spark.range(500).selectExpr("nullif(id % 450, 0) AS key", "id AS step")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("step"))
    numbered_df = sequences.with_repeat_number(df, ["key"], ["step"], "n")
    assert_same_rows(numbered_df, df.withColumn("n", row_number))
