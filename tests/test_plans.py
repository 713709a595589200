"""Physical plan properties that determine whether a model scales."""

from __future__ import annotations

import re

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart import Marts
from sparkmart.plans.catalog import MODELS
from sparkmart.sources.tables import read_table
from tests.compare import get_executed_plan, planned


@pytest.fixture
def plan_of(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return lambda name: get_executed_plan(Marts(spark, odd_dir)[name])


def _extract_read_schemas(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (\S+)", plan))


@pytest.fixture
def written(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written during the test."""
    dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or get_writer(df))
    )
    return dfs


def test_models_avoid_cross_joins_and_row_at_a_time_udfs(spark, odd_dir, written):
    results = Marts(spark, odd_dir).get(MODELS)
    assert written
    for df in [*results.values(), *written]:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", planned(df)
        )


@pytest.mark.parametrize(
    ("name", "shop_passes", "news_passes"),
    [
        ("crm_contacts", 2, 0),
        ("channel_attribution", 2, 0),
        ("stage_totals", 2, 0),
        ("report_kpis", 2, 3),
        ("pre_disengagement_reads", 0, 3),
        ("category_performance", 0, 2),
    ],
)
def test_event_log_scan_counts(spark, example_dir, name, shop_passes, news_passes):
    def read_with_scan_counter(table: str) -> tuple[DataFrame, Accumulator]:
        df = read_table(spark, example_dir, table)
        scans = spark.sparkContext.accumulator(0.0)
        row_weight = 1 / df.count()
        count_row = F.udf(
            lambda: scans.add(row_weight) or True, "boolean"
        ).asNondeterministic()
        return df.filter(count_row()), scans

    (shop, shop_scans), (news, news_scans) = read_with_scan_counter(
        "shop_events"
    ), read_with_scan_counter("raw_behaviors")
    Marts(spark, example_dir).with_inputs(shop_events=shop, raw_behaviors=news)[
        name
    ].collect()
    assert (shop_scans.value, news_scans.value) == pytest.approx(
        (shop_passes, news_passes)
    )


def test_exact_search_aggregates_text_only_for_matched_articles(plan_of):
    aggregate_to_scan_pattern = r"(?s)partial_min\(struct.*?abstract.*?raw_news"
    assert (
        "LeftSemi" in re.search(aggregate_to_scan_pattern, plan_of("article_search"))[0]
    )


def test_model_without_event_ids_skips_window_and_prunes_array_columns(plan_of):
    plan = plan_of("user_acquisition")
    assert "Window" not in plan
    assert not re.search("event_params|items", _extract_read_schemas(plan))


def test_shop_purchases_pushes_down_event_name_and_date_filters(plan_of, written):
    assert "shop_events" not in plan_of("shop_purchases")
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*), ReadSchema", planned(*written)
    )
    assert (
        "EqualTo(event_name,purchase)" in pushed_filters
        and "In(event_date" in pushed_filters
    )


def test_category_models_prune_article_text_columns(plan_of):
    assert not re.search(
        "title|abstract", _extract_read_schemas(plan_of("topic_drift"))
    )


def test_engagement_trend_does_not_scan_raw_news(plan_of):
    assert "raw_news" not in plan_of("reader_engagement_trend")


def test_daily_categories_report_scans_impressions_once(plan_of):
    plan = plan_of("report_daily_categories")
    assert _extract_read_schemas(plan).count("impressions:string") == 1
