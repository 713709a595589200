"""Memory usage of the reports, using synthetic impressions."""

from __future__ import annotations

from sparkmart.reports.series import report_daily_categories
from tests.compare import measure_stage_metrics
from tests.rows import collect_as_dict


def test_memory_does_not_grow_with_collapsed_category_count(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})

    def build_report(num_categories: int):
        items = spark.range(1_000 * num_categories, numPartitions=1).selectExpr(
            "string(id DIV 1000) AS news_id",
            "string(id % 1000) AS user_id",
            "DATE '2019-11-09' AS impression_date",
            "id < 10 AS clicked",
        )
        articles = spark.range(num_categories, numPartitions=1).selectExpr(
            "string(id) AS news_id", "string(id) AS category", "'b' AS subcategory"
        )
        return report_daily_categories(items, articles, top_categories=1)

    base_memory, scaled_memory = (
        measure_stage_metrics(spark, build_report(count).collect)["memory"]
        for count in (10, 1_500)
    )
    assert scaled_memory - base_memory < 16 * 2**20
    assert collect_as_dict(
        build_report(1_500), "category", "times_shown clicks readers"
    ) == {
        "0": (1_000, 10, 1_000),
        "Other": (1_499_000, 0, 1_000),
    }


def test_memory_does_not_grow_with_categories_per_reader(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    articles = spark.range(7, numPartitions=1).selectExpr(
        "string(id) AS news_id", "string(id) AS category", "'b' AS subcategory"
    )

    def build_report(num_categories: int):
        items = spark.range(7 * 200_000, numPartitions=1).selectExpr(
            f"string(id % {num_categories}) AS news_id",
            "string(id DIV 7) AS user_id",
            "DATE '2019-11-09' AS impression_date",
            "id < 6 AS clicked",
        )
        return report_daily_categories(items, articles)

    base_memory, scaled_memory = (
        measure_stage_metrics(spark, build_report(count).collect)["memory"]
        for count in (1, 7)
    )
    assert scaled_memory - base_memory < 16 * 2**20
    assert collect_as_dict(
        build_report(7), "category", "times_shown clicks readers"
    ) == {
        **dict.fromkeys("012345", (200_000, 1, 200_000)),
        "Other": (200_000, 0, 200_000),
    }
