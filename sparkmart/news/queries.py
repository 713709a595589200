"""Entry points that each compute one news mart from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.plans.marts import Marts
from sparkmart.sources.files import join_path
from sparkmart.sources.scratch import resolve_output_dir
from sparkmart.sources.tables import overwrite_table


def tsv_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines that are empty or have missing or extra fields, before a delivery is loaded."""
    return Marts(spark, data_dir)["tsv_line_validation"]


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per article, deduplicated across both splits."""
    return Marts(spark, data_dir)["news_articles"]


def news_impressions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return impressions with a user id and valid timestamp; quarantine invalid timestamps."""
    marts = Marts(spark, data_dir)
    quarantine_path = join_path(
        resolve_output_dir(spark, out_dir, "impressions"), "quarantined_impressions"
    )
    overwrite_table(marts["quarantined_impressions"], quarantine_path)
    return marts["news_impressions"]


def impression_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per article shown, with whether it was clicked."""
    return Marts(spark, data_dir)["impression_items"]


def reader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's clicks from before the log period, ranked newest first."""
    return Marts(spark, data_dir)["reader_history"]


def reader_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's daily activity and the click trend since their previous active day."""
    return Marts(spark, data_dir)["reader_daily_engagement"]


def reader_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's totals and latest engagement trend."""
    return Marts(spark, data_dir)["reader_engagement_trend"]


def article_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each article was shown and clicked."""
    return Marts(spark, data_dir)["article_engagement"]


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate times shown, clicks and readers by category and subcategory."""
    return Marts(spark, data_dir)["category_performance"]


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readers and articles per category and subcategory."""
    return Marts(spark, data_dir)["approx_category_reach"]


def entity_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement metrics for each named entity mentioned in articles."""
    return Marts(spark, data_dir)["entity_engagement"]


def topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each reader's click share by category."""
    return Marts(spark, data_dir)["topic_drift"]


def drifting_reader_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's last history read per declining category, and the top gaining category."""
    return Marts(spark, data_dir)["drifting_reader_reads"]


def reader_disengagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reader as engaged, passive or disengaged as of the end of the log."""
    return Marts(spark, data_dir)["reader_disengagement"]


def pre_disengagement_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten articles clicked by each disengaged or passive reader."""
    return Marts(spark, data_dir)["pre_disengagement_reads"]


def at_risk_topic_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category lift in at-risk readers' last reads relative to engaged readers' clicks."""
    return Marts(spark, data_dir)["at_risk_topic_lift"]


def reader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reader profile for each request."""
    return Marts(spark, data_dir)["reader_profiles"]


def news_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the news data's coverage and completeness."""
    return Marts(spark, data_dir)["news_quality_summary"]
