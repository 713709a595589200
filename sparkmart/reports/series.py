"""Time series for charts, with long-tail channels and categories grouped as 'Other'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.numbers import round_to_cents, totals
from sparkmart.news.articles import with_category
from sparkmart.news.impressions import click_through_rate, shown_and_click_aggregates
from sparkmart.operators.folding import (
    count_distinct_by_top_labels,
    collapse_long_tail,
    top_labels,
)
from sparkmart.params import DEFAULT_PARAMS
from sparkmart.shop.traffic import session_aggregates
from sparkmart.sources.scratch import materialize


def report_weekly_channels(
    sessions: DataFrame, *, top_channels: int = DEFAULT_PARAMS.top_channels
) -> DataFrame:
    """Return weekly performance for the top channels, ranked by revenue over the whole period."""
    keys = [
        F.col("session_week").alias("week_start"),
        F.col("channel_group").alias("channel"),
    ]
    weekly = materialize(sessions.groupBy(*keys).agg(*session_aggregates()))
    rank_by = [round_to_cents(F.sum("revenue_usd")), F.sum("sessions")]
    return (
        collapse_long_tail(weekly, "channel", rank_by, top_channels)
        .groupBy("week_start", "channel")
        .agg(*totals("sessions", "converting_sessions", "transactions", "revenue_usd"))
        .withColumn("conversion_rate", F.try_divide("converting_sessions", "sessions"))
    )


def report_daily_categories(
    items: DataFrame,
    articles: DataFrame,
    *,
    top_categories: int = DEFAULT_PARAMS.top_categories,
) -> DataFrame:
    """Return daily engagement for the top categories by clicks.

    Distinct readers are counted after collapsing the long tail, so a reader of several small
    categories counts once.
    """
    day = "activity_date"
    category = F.col("category")
    clicked = F.col("clicked").eqNullSafe(True)
    # The join spreads each reader's impressions across partitions, so a partial aggregation there
    # would retain nearly every row. Splitting the category by click outcome lets the totals and
    # reader counts read the same columns and reuse one shuffle.
    shown = (
        with_category(items, articles)
        .select(
            F.col("impression_date").alias(day),
            "user_id",
            F.when(clicked, category).alias("chosen"),
            F.when(~clicked, category).alias("passed"),
        )
        .repartition(day, "user_id")
        .withColumns(
            {
                "category": F.coalesce("chosen", "passed"),
                "clicked": F.isnotnull("chosen"),
            }
        )
    )
    keys = [day, "category"]
    daily = shown.groupBy(*keys).agg(*shown_and_click_aggregates())
    rank_by = [F.sum("clicks"), F.sum("times_shown")]
    top = top_labels(daily, "category", rank_by, top_categories)
    readers = count_distinct_by_top_labels(
        shown, [day], "category", top, "user_id", "readers"
    )
    return (
        collapse_long_tail(daily, "category", rank_by, top_categories)
        .unionByName(readers, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*totals("times_shown", "clicks", "readers"))
        .select(*keys, "times_shown", "clicks", click_through_rate(), "readers")
    )
