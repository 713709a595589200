"""Tests for joining article categories onto a large DataFrame, using synthetic rows."""

from __future__ import annotations

import pytest

from sparkmart.news.articles import with_category
from tests.compare import get_executed_plan
from tests.rows import collect_as_dict


@pytest.mark.usefixtures("as_if_large")
def test_category_join_avoids_sort_and_handles_skew(spark):
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "string(if(id % 2 = 0, 0, id % 500)) AS news_id", "rand(1) AS payload"
    )
    articles = spark.range(499).selectExpr(
        "string(id) news_id", "'a' category", "'b' subcategory"
    )
    counts = (
        with_category(skewed_df, articles)
        .groupBy("category")
        .agg({"*": "count", "payload": "max"})
    )
    assert "ShuffledHashJoin(skew=true)" in get_executed_plan(counts)
    assert collect_as_dict(counts, "category", "count(1)") == {
        "a": 39_920,
        "(unknown)": 80,
    }
