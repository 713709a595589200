"""Daily reader engagement metrics and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.numbers import totals
from sparkmart.news.impressions import click_through_rate, non_empty_impressions
from sparkmart.operators.joins import lookup
from sparkmart.operators.trends import with_trend
from sparkmart.params import DEFAULT_PARAMS

# The trend labels refer to engagement explicitly because the news data has no revenue.
ENGAGEMENT_EXPANSION = "Engagement expansion"
ENGAGEMENT_CONTRACTION = "Engagement contraction"


def reader_daily_engagement(
    impressions: DataFrame,
    items: DataFrame,
    articles: DataFrame,
    *,
    trend_threshold: float = DEFAULT_PARAMS.trend_threshold,
) -> DataFrame:
    """Aggregate activity per reader and day, with the click trend since the previous active day."""
    group_keys = ["user_id", "impression_date"]
    activity = (
        non_empty_impressions(impressions)
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("impression_key").alias("impressions"),
            *totals("articles_shown", "clicks"),
        )
    )
    # Only clicked items, a small fraction of those shown, need to be joined to the catalogue.
    category_counts = (
        lookup(items.filter("clicked"), articles, ["news_id"], "inner")
        .groupBy(*group_keys)
        .agg(F.count_distinct("category").alias("categories"))
    )
    daily = activity.join(category_counts, group_keys, "left").select(
        *activity.columns,
        click_through_rate("articles_shown"),
        F.zeroifnull("categories").alias("clicked_categories"),
    )
    labels = (ENGAGEMENT_EXPANSION, ENGAGEMENT_CONTRACTION)
    return with_trend(
        daily, *group_keys, "clicks", trend_threshold, *labels
    ).withColumnsRenamed(
        {
            "impression_date": "activity_date",
            "period_number": "active_day_number",
            "active_periods": "active_days",
            "previous_period": "previous_active_date",
            "previous_value": "previous_clicks",
            "change": "clicks_change_pct",
        }
    )


def reader_engagement_trend(daily: DataFrame) -> DataFrame:
    """Return each reader's overall totals and the trend on their latest active day."""
    return daily.groupBy("user_id").agg(
        F.count("*").alias("active_days"),
        F.min("activity_date").alias("first_active_date"),
        F.max("activity_date").alias("last_active_date"),
        *totals("impressions", "articles_shown", "clicks"),
        F.try_divide(F.sum("clicks"), F.sum("articles_shown")).alias(
            "click_through_rate"
        ),
        F.max_by("clicks", "activity_date").alias("last_day_clicks"),
        F.max_by("previous_clicks", "activity_date").alias("previous_clicks"),
        F.max_by("clicks_change_pct", "activity_date").alias("last_clicks_change_pct"),
        F.max_by("trend", "activity_date").alias("latest_trend"),
    )
