"""Entry points that run a streaming job over all available input and return its result.

Calling one again with the same ``state_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.sources.scratch import resolve_output_dir
from sparkmart.streaming.job import StreamJob
from sparkmart.streaming.news import CategoryEngagement, ReaderStatus
from sparkmart.streaming.shop import (
    AbandonedCheckouts,
    DailyRevenue,
    EventIngest,
    Sessions,
)


def _catch_up(
    job: type[StreamJob], spark: SparkSession, data_dir: str, state_dir: str | None
) -> DataFrame:
    return job(
        spark, data_dir, resolve_output_dir(spark, state_dir, job.__name__)
    ).catch_up()


def stream_event_ingest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest flattened events exactly once into a date-partitioned table and summarise it."""
    return _catch_up(EventIngest, spark, data_dir, state_dir)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update the orders table and return daily order counts and revenue."""
    return _catch_up(DailyRevenue, spark, data_dir, state_dir)


def stream_sessions(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update and return each session's channel, funnel stage and revenue."""
    return _catch_up(Sessions, spark, data_dir, state_dir)


def stream_abandoned_checkouts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update and return the checkouts not followed by a purchase within 30 minutes."""
    return _catch_up(AbandonedCheckouts, spark, data_dir, state_dir)


def stream_category_engagement(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update and return hourly article impressions and clicks per news category."""
    return _catch_up(CategoryEngagement, spark, data_dir, state_dir)


def stream_reader_status(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Update and return each reader's engagement status."""
    return _catch_up(ReaderStatus, spark, data_dir, state_dir)
