"""Execution cost of answering questions, using synthetic questions and tables."""

from __future__ import annotations

from sparkmart import Marts
from sparkmart.news.content import category_performance
from sparkmart.questions.answers import answer_questions
from tests.compare import measure_stage_metrics
from tests.rows import to_arrow_table, collect_as_dict


def _collect_answer(spark, monkeypatch, question: str, table: str, df) -> list:
    monkeypatch.setattr(Marts, "get", lambda _, names: {table: df})
    questions = to_arrow_table(
        "analyst_questions", [{"question_id": 1, "question": question}]
    )
    lines = answer_questions(spark.createDataFrame(questions), Marts(spark)).orderBy(
        "line_no"
    )
    return [(line.label, line.value) for line in lines.collect()]


def _make_campaigns_df(names_df):
    metric_cols = ("sessions", "converting_sessions", "transactions", "revenue_usd")
    return names_df.selectExpr("campaign", *[f"3 AS {name}" for name in metric_cols])


def test_question_filter_is_applied_before_aggregation(spark, monkeypatch):
    df = _make_campaigns_df(
        spark.range(50_000).selectExpr("concat('Spring  ', id) AS campaign")
    )
    question = 'How many sessions had the campaign "spring 7"?'
    lines = []

    def run_query() -> None:
        lines.extend(
            _collect_answer(spark, monkeypatch, question, "channel_performance", df)
        )

    assert measure_stage_metrics(spark, run_query)["rows"] < 1_000
    assert lines == [(None, 3.0)]


def test_tied_numeric_labels_sort_numerically(spark, monkeypatch):
    labels = ["(4)", "1.5", "99999999999999999999", "a1", "-3", " 2 ", "+7", "09", "10"]
    df = _make_campaigns_df(
        spark.createDataFrame([(label,) for label in labels], "campaign string")
    )
    question = "How many sessions did each campaign bring?"
    lines = _collect_answer(spark, monkeypatch, question, "channel_performance", df)
    assert lines == [(label, 3.0) for label in labels]


def test_category_totals_avoid_extra_shuffle_for_reader_counts(spark):
    items = spark.range(50_000, numPartitions=2).selectExpr(
        "string(id % 500) AS news_id",
        "nullif(string(id), '0') AS user_id",
        "id < 9 AS clicked",
    )
    articles = spark.range(500).selectExpr(
        "string(id) news_id", "'a' category", "'b' subcategory"
    )
    category_df = category_performance(items, items.limit(9), articles)
    assert (
        measure_stage_metrics(
            spark, category_df.select("times_shown", "clicks").collect
        )["rows"]
        < 55_000
    )
    counts = collect_as_dict(
        category_df, "category", "times_shown readers_shown readers_clicked"
    )
    assert counts == {"a": (50_000, 50_000, 9)}
