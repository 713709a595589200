"""Streaming jobs over the news site's impression log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sparkmart.functions.dates import MICROS_PER_HOUR, floor_timestamp
from sparkmart.functions.numbers import totals
from sparkmart.news.articles import news_articles, with_category
from sparkmart.news.impressions import (
    click_through_rate,
    impression_items,
    news_impressions,
    quarantined_impressions,
    shown_and_click_aggregates,
    with_impression_counts,
)
from sparkmart.news.retention import with_engagement_status
from sparkmart.sources.change_table import ChangeTable, weekly_layout
from sparkmart.sources.scratch import cached, materialize
from sparkmart.sources.tables import read_table
from sparkmart.streaming.job import StreamJob, append_to_table


class _NewsJob(StreamJob):
    source = "raw_behaviors"

    def quarantine(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that appends rows with unparseable timestamps to ``quarantine``."""
        return append_to_table(quarantined_impressions(stream), self.path("quarantine"))


class CategoryEngagement(_NewsJob):
    """Maintains hourly article impression and click counts per category.

    Each batch is pre-aggregated by article before the catalogue join, so even a hot article
    contributes only one row per hour to the join.
    """

    _KEYS = ("hour_start", "category")

    @cached_property
    def hours(self) -> ChangeTable:
        """The table of hourly counts per category."""
        layout = weekly_layout("hour_start", units_per_second=1)
        return ChangeTable(self.spark, self.path("category_hours"), self._KEYS, layout)

    @cached_property
    def filing(self) -> DataFrame:
        """The article-to-category lookup table, materialized from the catalogue once per run."""
        articles = news_articles(read_table(self.spark, self.data_dir, "raw_news"))
        return materialize(articles.select("news_id", "category", "subcategory"))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        hour = floor_timestamp("impression_ts", MICROS_PER_HOUR).alias("hour_start")
        items = impression_items(news_impressions(stream)).select(
            hour, "news_id", "clicked"
        )
        return {
            "category_hours": items.writeStream.foreachBatch(self._merge),
            "quarantine": self.quarantine(stream),
        }

    def result(self) -> DataFrame:
        """Return article impressions, clicks and click-through rate per UTC hour and category."""
        return self.hours.read().select("*", click_through_rate())

    def _merge(self, items: DataFrame, version: int) -> None:
        article_counts = items.groupBy("hour_start", "news_id").agg(
            *shown_and_click_aggregates()
        )
        with cached(article_counts):
            counts = with_category(article_counts, self.filing).drop(
                "news_id", "subcategory"
            )
            if self.hours.versions(before=version):
                stored = self.hours.read(
                    version, matching=article_counts.select("hour_start")
                )
                counts = counts.unionByName(stored)
            merged = counts.groupBy(*self._KEYS).agg(*totals("times_shown", "clicks"))
            self.hours.commit(merged, version)


class ReaderStatus(_NewsJob):
    """Tracks each reader's latest impression and click to derive their engagement status.

    Status is computed at read time, as of the latest timestamp in the log, so readers can become
    passive or disengaged without their rows being rewritten.
    """

    @cached_property
    def readers(self) -> ChangeTable:
        """The table of activity per reader."""
        return ChangeTable(self.spark, self.path("readers"), ["user_id"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        impression_ts = F.col("impression_ts")
        has_articles = F.col("articles_shown") > 0
        impressions = with_impression_counts(news_impressions(stream))
        # An empty impression advances the as-of time but does not count as reader activity.
        activity = impressions.groupBy("user_id").agg(
            F.max(impression_ts).alias("last_logged_ts"),
            F.max(F.when(has_articles, impression_ts)).alias("last_impression_ts"),
            F.max(F.when(F.col("clicks") > 0, impression_ts)).alias("last_click_ts"),
            F.collect_set(F.when(has_articles, F.col("impression_date"))).alias(
                "active_dates"
            ),
            F.sum("clicks").alias("clicks"),
        )
        return {
            "readers": activity.writeStream.outputMode("update").foreachBatch(
                self._upsert
            ),
            "quarantine": self.quarantine(stream),
        }

    def result(self) -> DataFrame:
        """Return each reader's activity and status as of the latest timestamp seen."""
        stored = self.readers.read()
        as_of_ts = stored.agg(F.max("last_logged_ts")).scalar()
        readers = stored.withColumn("active_days", F.size("active_dates").cast("long"))
        active_readers = readers.filter(F.col("active_days") > 0)
        return with_engagement_status(
            active_readers, as_of_ts, self.params.disengaged_days
        ).select(
            "user_id",
            "last_impression_ts",
            "last_click_ts",
            "active_days",
            "clicks",
            "engagement_status",
        )

    def _upsert(self, updates: DataFrame, version: int) -> None:
        if version in self.readers.versions():
            # The state store commits only after the batch is fully consumed, even on a replay.
            updates.write.format("noop").mode("append").save()
        else:
            self.readers.commit(updates, version)
