"""Tests for full, resumed and partial warehouse builds."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sparkmart import Marts, Params
from sparkmart.plans import queries
from sparkmart.plans.catalog import (
    GROUP_BY_MODEL,
    MODELS,
    build_catalog,
    get_group_model_names,
)
from sparkmart.plans.warehouse import Warehouse
from sparkmart.sources.tables import MissingTableError
from tests.compare import assert_same_rows
from tests.rows import collect_as_dict

_DEPENDENCY_CHAIN = [
    "shop_events_flat",
    "shop_purchases",
    "user_weekly_revenue",
    "user_revenue_trend",
]

# The column or SQL expression summed for each model's control total.
_CONTROL_TOTAL_COLUMNS = {
    "shop": {
        "shop_events_flat": "item_count",
        "shop_purchases": "revenue_usd",
        "shop_funnel_items": "item_revenue_usd",
        "shop_sessions": "events",
        "funnel_daily": "checkout_sessions",
        "channel_performance": "users",
        "channel_attribution": "revenue_usd",
        "user_weekly_revenue": "active_week_number",
        "user_revenue_trend": "last_week_revenue_usd",
        "product_affinity": "transactions_with_both",
        "next_category": "transitions",
        "user_rfm_churn": "days_since_last_seen",
        "cohort_retention": "active_users",
        "placeholder_share": "placeholder_rows",
    },
    "news": {
        "news_articles": "length(title)",
        "news_impressions": "dayofmonth(impression_date)",
        "impression_items": "clicked",
        "reader_history": "recency_rank",
        "reader_daily_engagement": "clicked_categories",
        "reader_engagement_trend": "last_day_clicks",
        "category_performance": "readers_clicked",
        "topic_drift": "drift_score",
        "reader_disengagement": "hours_since_last_impression",
        "pre_disengagement_reads": "read_rank",
        "news_quality_summary": "shown_missing_from_news",
    },
    "crm": {
        "crm_people": "in_sample",
        "crm_accounts": "1",
        "crm_campaigns": "users",
        "crm_contacts": "lifetime_revenue",
        "crm_leads": "sessions",
        "crm_opportunities": "amount",
        "crm_campaign_members": "status = 'Responded'",
    },
    "report": {
        "report_kpis": "value",
        "report_trend_distribution": "people",
        "report_retention_status": "people",
        "report_weekly_channels": "revenue_usd",
        "report_daily_categories": "readers",
    },
}


def _get_file_mtimes(directory: Path) -> set[tuple[str, int]]:
    return {(path.name, path.stat().st_mtime_ns) for path in directory.iterdir()}


def test_stored_models_are_topologically_sorted():
    index_of = list(GROUP_BY_MODEL).index
    for name in GROUP_BY_MODEL:
        stored_inputs = GROUP_BY_MODEL.keys() & MODELS[name].reads
        assert all(index_of(upstream) < index_of(name) for upstream in stored_inputs)


def test_acquisition_reads_from_visits_when_available():
    acquisition = build_catalog(Params(), has_warehouse=True)["user_acquisition"]
    assert acquisition.reads_beside({"shopper_visits"}) == ("shopper_visits",)
    assert acquisition.reads_beside(()) == ("shop_events_flat",)


def test_group_builds_match_reference_sql(spark, sql, any_dir, tmp_path):
    mtimes = {}
    for group, control_exprs in _CONTROL_TOTAL_COLUMNS.items():
        summary = getattr(queries, f"{group}_models_build")(
            spark, any_dir, tmp_path
        ).collect()
        assert sorted(row.model for row in summary) == sorted(control_exprs)
        for row in summary:
            name = "kpi_values" if row.model == "report_kpis" else row.model
            totals = f"count(*), ifnull(sum(({control_exprs[row.model]})::DOUBLE), 0)"
            assert_same_rows(
                [(row.row_count, row.control_total)], sql(any_dir).rows(name, totals)
            )
            stored_df = spark.read.parquet(str(tmp_path / row.model))
            sql(any_dir).assert_matches(
                stored_df.drop("items", "label", "definition"), name
            )
            mtimes[row.model] = _get_file_mtimes(tmp_path / row.model)
    assert mtimes == {name: _get_file_mtimes(tmp_path / name) for name in mtimes}


@pytest.mark.parametrize(
    "build",
    [
        queries.crm_models_build,
        queries.report_models_build,
        queries.selected_models_rebuild,
    ],
)
def test_build_with_warehouse_dir_requires_upstream_tables(
    spark, odd_dir, tmp_path, build
):
    with pytest.raises(MissingTableError, match="is not built"):
        build(spark, odd_dir, tmp_path)
    assert list(tmp_path.iterdir()) == []


def test_build_without_warehouse_dir_includes_upstream_models(spark, example_dir):
    summary = queries.crm_models_build(spark, example_dir)
    assert collect_as_dict(summary, "model", "row_count control_total")[
        "crm_contacts"
    ] == (3, 223)


def test_rebuild_rejects_mismatched_date_range(spark, example_dir, tmp_path):
    Marts(spark, example_dir, warehouse_dir=tmp_path).build(
        ["user_rfm_churn"], with_upstream=True
    )
    mtimes = _get_file_mtimes(tmp_path / "user_rfm_churn")
    shorter_range_marts = Marts(
        spark, example_dir, Params(end_date=date(2020, 12, 31)), tmp_path
    )
    with pytest.raises(ValueError, match="was built for 2020-11-01 to 2021-01-31"):
        shorter_range_marts.build(["user_rfm_churn"])
    assert _get_file_mtimes(tmp_path / "user_rfm_churn") == mtimes
    shorter_range_marts.build(["user_rfm_churn"], with_upstream=True)
    assert (
        collect_as_dict(
            shorter_range_marts["user_rfm_churn"],
            "user_pseudo_id",
            "days_since_last_seen",
        )["kiosk"]
        == 22
    )


def test_rebuild_overwrites_tables(spark, odd_dir, tmp_path):
    first_summary = queries.news_models_build(spark, odd_dir, tmp_path).collect()
    assert_same_rows(queries.news_models_build(spark, odd_dir, tmp_path), first_summary)
    assert not spark.read.parquet(str(tmp_path / "quarantined_impressions")).isEmpty()


@pytest.mark.parametrize("built_before", [False, True])
def test_resume_completes_interrupted_build(
    spark, sql, odd_dir, tmp_path, monkeypatch, built_before
):
    def make_marts() -> Marts:
        return Marts(spark, odd_dir, warehouse_dir=tmp_path)

    original_write = Warehouse.write

    def failing_write(self, name, df, *args):
        if name == "user_weekly_revenue":
            df = df.withColumn("trend", F.raise_error("staged crash").cast("string"))
        original_write(self, name, df, *args)

    if built_before:
        make_marts().build(_DEPENDENCY_CHAIN)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="staged crash"):
        patch.setattr(Warehouse, "write", failing_write)
        make_marts().build(_DEPENDENCY_CHAIN)
    with pytest.raises(MissingTableError):
        make_marts()["user_weekly_revenue"]

    mtimes = _get_file_mtimes(tmp_path / "shop_purchases")
    assert make_marts().build(_DEPENDENCY_CHAIN, resume=True) == _DEPENDENCY_CHAIN[2:]
    assert _get_file_mtimes(tmp_path / "shop_purchases") == mtimes
    sql(odd_dir).assert_matches(
        make_marts()["user_revenue_trend"], "user_revenue_trend"
    )
    assert make_marts().build(_DEPENDENCY_CHAIN, resume=True) == []


def test_resume_rebuilds_models_affected_by_changed_params(spark, odd_dir, tmp_path):
    Marts(spark, odd_dir, warehouse_dir=tmp_path).build(_DEPENDENCY_CHAIN)
    high_threshold_marts = Marts(spark, odd_dir, Params(trend_threshold=0.5), tmp_path)
    assert (
        high_threshold_marts.build(_DEPENDENCY_CHAIN, resume=True)
        == _DEPENDENCY_CHAIN[2:]
    )


def test_resume_rebuilds_stale_downstream_models(spark, odd_dir, tmp_path):
    marts = Marts(spark, odd_dir, warehouse_dir=tmp_path)
    marts.build(_DEPENDENCY_CHAIN)
    marts.build(["user_weekly_revenue"])
    assert marts.build(_DEPENDENCY_CHAIN, resume=True) == ["user_revenue_trend"]


def test_resume_detects_newly_enabled_sampling(spark, empty_dir, tmp_path):
    model_names = ["crm_people", "crm_leads"]
    Marts(spark, empty_dir, warehouse_dir=tmp_path).build(
        model_names, with_upstream=True
    )
    sampled_marts = Marts(spark, empty_dir, Params(sample_only=True), tmp_path)
    assert sampled_marts.build(model_names, resume=True) == ["crm_leads"]


def test_new_params_apply_only_to_selected_models(spark, sql, small_dir, tmp_path):
    summary = queries.selected_models_rebuild(spark, small_dir)
    counts = collect_as_dict(summary, "model label", "row_count")
    conditions = {
        ("user_weekly_revenue", "Contraction"): "revenue_change_pct < -0.25",
        ("user_revenue_trend", "Contraction"): "last_revenue_change_pct < -0.1",
        ("user_rfm_churn", "Churned"): "days_since_last_seen > 14",
    }
    for (model, label), condition in conditions.items():
        assert [(counts[model, label],)] == sql(small_dir).rows(
            model, f"count_if({condition})"
        )


def test_unknown_models_and_missing_tables_fail_before_writing(
    spark, odd_dir, tmp_path
):
    marts = Marts(spark, odd_dir, warehouse_dir=tmp_path)
    with pytest.raises(ValueError, match="no_such_model"):
        marts.build(["news_articles", "no_such_model"])
    with pytest.raises(MissingTableError, match="group 'shop'"):
        marts.build(get_group_model_names("news", "crm"))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("wrong", [{"churn_days": -1}, {"end_date": date(2020, 1, 1)}])
def test_invalid_params_are_rejected(wrong):
    with pytest.raises(ValueError):
        Params(**wrong)
