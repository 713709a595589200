"""Approximate distinct counts and ranks from compact stored sketches and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import week_start
from sparkmart.functions.numbers import totals
from sparkmart.functions.sketches import distinct_sketch, merged_estimate
from sparkmart.shop.customers import SCORE_LEVELS, score_measures

# The relative rank error of each threshold is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def daily_reach_sketches(sessions: DataFrame) -> DataFrame:
    """Compute the session count and a mergeable distinct-user sketch per day and channel."""
    return sessions.groupBy("session_date", "channel_group").agg(
        F.count("*").alias("sessions"),
        distinct_sketch(F.col("user_pseudo_id")).alias("shoppers"),
    )


def channel_reach(sketches: DataFrame) -> DataFrame:
    """Aggregate sessions and approximate users by channel and week; null keys mark cube totals."""
    return (
        sketches.withColumn("week_start", week_start("session_date"))
        .cube("channel_group", "week_start")
        .agg(*totals("sessions"), merged_estimate("shoppers").alias("approx_users"))
        .filter(F.col("sessions") > 0)
    )


def compute_score_thresholds(customers: DataFrame) -> DataFrame:
    """Return one row with the four approximate quintile thresholds for each RFM measure."""
    quantiles = [level / SCORE_LEVELS for level in range(1, SCORE_LEVELS)]
    return customers.agg(
        *[
            F.percentile_approx(measure, quantiles, _RANK_ACCURACY).alias(
                f"{score}_limits"
            )
            for score, measure in score_measures().items()
        ]
    )


def score_by_thresholds(customers: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 by the number of ``thresholds`` they exceed.

    Rows are scored independently, so new customers can be scored against the stored output of
    ``compute_score_thresholds``. Equal values get equal scores.
    """

    def compute_score(score: str, measure: Column) -> Column:
        cutoffs = thresholds.select(f"{score}_limits").scalar()
        exceeded = [
            (measure > cutoffs[i]).cast("long") for i in range(SCORE_LEVELS - 1)
        ]
        return sum(exceeded, F.lit(1)).alias(score)

    return customers.select(
        "user_pseudo_id",
        "days_since_last_purchase",
        "transactions",
        "revenue_usd",
        *[compute_score(score, measure) for score, measure in score_measures().items()],
    )
