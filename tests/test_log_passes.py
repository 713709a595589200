"""Tests for how the analytics models scan and parse the logs, using synthetic impressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkmart import Marts
from sparkmart.news.impressions import clicked_items, impression_items, news_impressions
from sparkmart.sources.tables import read_table
from tests.compare import assert_same_rows, planned


def _count_table_scans(
    spark, data_dir: str, table_name: str, model_names: list[str]
) -> float:
    df = read_table(spark, data_dir, table_name)
    scan_count = spark.sparkContext.accumulator(0.0)
    row_weight = 1 / df.count()
    count_row = F.udf(
        lambda: scan_count.add(row_weight) or True, "boolean"
    ).asNondeterministic()
    marts = Marts(spark, data_dir).with_inputs(**{table_name: df.filter(count_row())})
    for result in marts.get(model_names).values():
        result.collect()
    return scan_count.value


def test_clicked_items_match_filtered_impression_items(spark):
    item_lists = [
        "N1-1",
        "N1-1  N1-1 N2-0 ",
        "-1 N3-1-0 N4-0-1 N5--1 N6-11 N7-1\t N8 é-1-",
        "",
        None,
    ]
    raw_df = spark.createDataFrame(
        [("7", "U1", "11/9/2019 1:05:00 PM", "", items, "dev") for items in item_lists],
        ["impression_id", "user_id", "time", "history", "impressions", "split"],
    )
    impressions = news_impressions(raw_df)
    clicks = clicked_items(impressions)
    assert sorted(click.news_id for click in clicks.collect()) == [
        "",
        "N1",
        "N1",
        "N1",
        "N3",
        "é",
    ]
    assert_same_rows(clicks, impression_items(impressions).filter("clicked"))


def test_click_based_models_share_one_scan(spark, example_dir):
    model_names = ["topic_drift", "pre_disengagement_reads"]
    assert _count_table_scans(
        spark, example_dir, "raw_behaviors", model_names
    ) == pytest.approx(3)


def test_placeholders_are_counted_without_numbering_all_events(spark, example_dir):
    assert _count_table_scans(
        spark, example_dir, "shop_events", ["placeholder_share"]
    ) == pytest.approx(3)


def test_impression_timestamp_is_parsed_once(spark, example_dir):
    assert (
        planned(Marts(spark, example_dir)["news_impressions"]).count("gettimestamp")
        == 1
    )


def test_article_metrics_do_not_scan_impression_log(spark, example_dir):
    summary = Marts(spark, example_dir)["news_quality_summary"]
    assert "user_id" in planned(summary)
    assert "user_id" not in planned(summary.select("share_news_missing_abstract"))
