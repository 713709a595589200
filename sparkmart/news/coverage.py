"""Coverage and gaps of the news files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.numbers import total
from sparkmart.news.impressions import shown_and_click_aggregates


def news_quality_summary(
    articles: DataFrame, impressions: DataFrame, items: DataFrame, history: DataFrame
) -> DataFrame:
    """One row that says how complete the articles, page loads, labels and histories are."""
    catalogue = articles.agg(
        F.count("*").alias("news_articles"),
        F.count_if(F.isnull("abstract")).alias("news_missing_abstract"),
        F.count_if(F.isnull("category")).alias("news_missing_category"),
    )
    page_loads = impressions.agg(
        F.count("*").alias("impressions"),
        F.count_distinct("user_id").alias("readers"),
        F.count_if(F.isnull("history")).alias("impressions_without_history"),
        F.min("impression_ts").alias("data_start_ts"),
        F.max("impression_ts").alias("data_end_ts"),
    )
    # As subqueries, the passes over the log run only if one of their figures is read.
    parts = {
        "page_loads": page_loads,
        "article_use": _article_usage_totals(articles, items, history),
    }
    nested = catalogue.withColumns(
        {name: part.select(F.struct("*")).scalar() for name, part in parts.items()}
    )
    return nested.select(
        *catalogue.columns, *[f"{name}.*" for name in parts]
    ).withColumns(
        {
            "overall_click_through_rate": F.try_divide("clicks", "articles_shown"),
            "share_news_missing_abstract": F.try_divide(
                "news_missing_abstract", "news_articles"
            ),
            "share_shown_missing_from_news": F.try_divide(
                "shown_missing_from_news", "articles_shown"
            ),
        }
    )


def _article_usage_totals(
    articles: DataFrame, items: DataFrame, history: DataFrame
) -> DataFrame:
    """Showings and earlier clicks in all, and those of ids that the catalogue lacks."""
    shown = items.groupBy("news_id").agg(
        *shown_and_click_aggregates(),
        F.count_if(F.isnull("clicked")).alias("unlabelled"),
    )
    read_before = history.groupBy("news_id").agg(F.count("*").alias("past_clicks"))
    catalogued = articles.select("news_id", F.lit(True).alias("is_catalogued"))
    is_missing = F.isnull("is_catalogued")
    return (
        shown.join(read_before, "news_id", "full")
        .join(catalogued, "news_id", "left")
        .agg(
            total("times_shown").alias("articles_shown"),
            total("clicks").alias("clicks"),
            total("unlabelled").alias("shown_without_click_label"),
            total(F.when(is_missing, F.col("times_shown"))).alias(
                "shown_missing_from_news"
            ),
            total("past_clicks").alias("history_clicks"),
            total(F.when(is_missing, F.col("past_clicks"))).alias(
                "history_missing_from_news"
            ),
        )
    )
