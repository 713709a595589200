"""Reader retention: engagement status and the last reads of at-risk readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import whole_hours_between
from sparkmart.functions.numbers import totals
from sparkmart.news.articles import UNKNOWN, with_category
from sparkmart.news.impressions import union_reader_clicks, with_impression_counts
from sparkmart.operators.dedupe import top_per_key
from sparkmart.operators.joins import lookup
from sparkmart.params import DEFAULT_PARAMS
from sparkmart.sources.scratch import materialize

ENGAGED = "Engaged"
PASSIVE = "Passive"
DISENGAGED = "Disengaged"


def with_engagement_status(
    readers: DataFrame, clock: Column, disengaged_days: int
) -> DataFrame:
    """Add engagement status and hours since the last impression and last click, as of ``clock``.

    ``readers`` must have ``last_impression_ts``, ``last_click_ts`` and ``active_days``. One active
    day cannot distinguish churn from occasional use, so it is labelled 'Insufficient history'.
    """
    threshold_hours = disengaged_days * 24
    hours_since_impression = F.col("hours_since_last_impression")
    hours_since_click = F.col("hours_since_last_click")
    status = (
        F.when(F.col("active_days") < 2, "Insufficient history")
        .when(hours_since_impression > threshold_hours, DISENGAGED)
        .when(hours_since_click <= threshold_hours, ENGAGED)
        .otherwise(PASSIVE)
    )
    recency_columns = {
        "hours_since_last_impression": whole_hours_between("last_impression_ts", clock),
        "hours_since_last_click": whole_hours_between("last_click_ts", clock),
    }
    return readers.withColumns(recency_columns).withColumn("engagement_status", status)


def reader_activity(impressions: DataFrame) -> DataFrame:
    """Aggregate each reader's totals and activity timestamps in a single pass over the log.

    Empty impressions contribute only to ``last_logged_ts``.
    """

    def null_if_empty_impression(column: str) -> Column:
        return F.when(F.col("articles_shown") > 0, F.col(column))

    return (
        with_impression_counts(impressions)
        .groupBy("user_id")
        .agg(
            F.min(null_if_empty_impression("impression_ts")).alias(
                "first_impression_ts"
            ),
            F.max(null_if_empty_impression("impression_ts")).alias(
                "last_impression_ts"
            ),
            F.max(F.when(F.col("clicks") > 0, F.col("impression_ts"))).alias(
                "last_click_ts"
            ),
            F.count_distinct(null_if_empty_impression("impression_date")).alias(
                "active_days"
            ),
            F.count_distinct(null_if_empty_impression("impression_key")).alias(
                "impressions"
            ),
            *totals("clicks", "articles_shown"),
            F.max("impression_ts").alias("last_logged_ts"),
        )
    )


def end_of_log(activity: DataFrame) -> DataFrame:
    """Return the latest timestamp in the impression log as a single-row DataFrame."""
    return activity.agg(F.max("last_logged_ts").alias("end_of_log"))


def reader_disengagement(
    activity: DataFrame,
    clock: DataFrame,
    *,
    disengaged_days: int = DEFAULT_PARAMS.disengaged_days,
) -> DataFrame:
    """Classify each reader as engaged, passive or disengaged as of the end of the log.

    A disengaged reader has stopped visiting; a passive one still visits but has stopped clicking.
    """
    readers = activity.filter(F.col("active_days") > 0).drop(
        "articles_shown", "last_logged_ts"
    )
    return with_engagement_status(readers, clock.scalar(), disengaged_days)


def pre_disengagement_reads(
    statuses: DataFrame,
    items: DataFrame,
    history: DataFrame,
    articles: DataFrame,
    *,
    last_reads: int = DEFAULT_PARAMS.last_reads,
) -> DataFrame:
    """Return the last articles clicked by each disengaged or passive reader, with their text.

    Logged clicks are ranked newest first, followed by the reader's earlier click history.
    """
    at_risk = statuses.filter(F.col("engagement_status").isin(DISENGAGED, PASSIVE))
    newest_first = [F.desc_nulls_last("clicked_at"), "recency_rank", "news_id"]
    at_risk_clicks = lookup(
        union_reader_clicks(items, history), at_risk, ["user_id"], "inner"
    )
    recent_reads = top_per_key(
        at_risk_clicks, ["user_id"], newest_first, last_reads, "read_rank"
    )
    return lookup(recent_reads, articles, ["news_id"]).select(
        "user_id",
        "engagement_status",
        "read_rank",
        "news_id",
        "clicked_at",
        F.when(F.col("is_past"), "history").otherwise("impression_log").alias("source"),
        "category",
        "subcategory",
        "title",
        "abstract",
    )


def at_risk_topic_lift(
    reads: DataFrame, statuses: DataFrame, items: DataFrame, articles: DataFrame
) -> DataFrame:
    """Compute category lift: share of at-risk last reads divided by share of engaged clicks."""
    at_risk = (
        reads.fillna({"category": UNKNOWN})
        .groupBy("engagement_status", "category")
        .agg(
            F.count("*").alias("read_count"),
            F.count_distinct("user_id").alias("readers"),
        )
    )
    engaged = statuses.filter(F.col("engagement_status") == ENGAGED)
    engaged_clicks = lookup(items.filter("clicked"), engaged, ["user_id"], "left_semi")
    baseline = materialize(
        with_category(engaged_clicks, articles).groupBy("category").count()
    )
    reads_per_status = F.sum("read_count").over(Window.partitionBy("engagement_status"))
    read_share = F.col("read_count") / reads_per_status
    engaged_share = F.zeroifnull("count") / baseline.agg(F.sum("count")).scalar()
    return (
        at_risk.join(baseline, "category", "left")
        .select(
            *at_risk.columns,
            read_share.alias("read_share"),
            engaged_share.alias("engaged_share"),
        )
        .withColumn("lift", F.try_divide("read_share", "engaged_share"))
    )
