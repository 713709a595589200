"""Topic drift between readers' click history and their clicks in the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.news.articles import with_category
from sparkmart.news.impressions import union_reader_clicks
from sparkmart.operators.joins import lookup
from sparkmart.params import DEFAULT_PARAMS

DRIFTING_AWAY = "Drifting away"


def topic_drift(
    items: DataFrame,
    history: DataFrame,
    articles: DataFrame,
    *,
    min_clicks: int = DEFAULT_PARAMS.min_clicks,
    drift_threshold: float = DEFAULT_PARAMS.drift_threshold,
) -> DataFrame:
    """Compare each category's share of a reader's clicks before and during the log period.

    ``drift_score`` is the total variation distance between the two distributions: 0 if identical,
    1 if disjoint. Readers with fewer than ``min_clicks`` in either period are excluded, so that
    small samples are not mistaken for large shifts.
    """
    is_past = F.col("is_past")
    click_counts = (
        with_category(union_reader_clicks(items, history), articles)
        .groupBy("user_id", "category")
        .agg(
            F.count_if(is_past).alias("past_clicks"),
            F.count_if(~is_past).alias("current_clicks"),
        )
    )
    # Each window partition has only one row per category, regardless of the reader's click volume.
    reader_window = Window.partitionBy("user_id")
    reader_totals = {
        "user_past_clicks": F.sum("past_clicks").over(reader_window),
        "user_current_clicks": F.sum("current_clicks").over(reader_window),
    }
    past_share = F.try_divide("past_clicks", "user_past_clicks")
    current_share = F.try_divide("current_clicks", "user_current_clicks")
    share_change = current_share - past_share
    direction = (
        F.when(share_change <= -drift_threshold, DRIFTING_AWAY)
        .when(share_change >= drift_threshold, "Growing interest")
        .otherwise("Stable")
    )
    eligible = click_counts.withColumns(reader_totals).filter(
        F.least(*reader_totals) >= min_clicks
    )
    return eligible.withColumns(
        {
            "past_share": past_share,
            "current_share": current_share,
            "share_change": share_change,
            "drift_score": F.sum(F.abs(share_change)).over(reader_window) / 2,
            "direction": direction,
        }
    )


def drifting_reader_reads(
    drift: DataFrame, history: DataFrame, articles: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return each reader's last history read per declining category, and the top gaining category."""
    gain_window = Window.partitionBy("user_id").orderBy(
        F.desc("share_change"), "category"
    )
    declining = drift.withColumn(
        "gaining_category", F.first("category").over(gain_window)
    ).filter(F.col("direction") == DRIFTING_AWAY)
    last_reads = (
        with_category(history, articles)
        .groupBy("user_id", "category")
        .agg(F.min_by("news_id", "recency_rank").alias("last_news_id"))
    )
    enriched = declining.join(statuses, "user_id").join(
        last_reads, ["user_id", "category"], "left"
    )
    titles = articles.select("news_id", "title").toDF("last_news_id", "last_title")
    return lookup(enriched, titles, ["last_news_id"]).select(
        "user_id",
        "category",
        "share_change",
        "last_news_id",
        "last_title",
        "gaining_category",
        "engagement_status",
    )
