"""Customer analytics: revenue trends, RFM segmentation, churn and cohort retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.dates import days_until
from sparkmart.functions.numbers import round_to_cents, totals
from sparkmart.operators.ranking import with_ntiles
from sparkmart.operators.trends import with_trend
from sparkmart.params import DEFAULT_PARAMS
from sparkmart.shop.events import purchase_events
from sparkmart.shop.orders import shop_purchases
from sparkmart.shop.sessions import shopper_visits

SCORE_LEVELS = 5
_HIGH_SCORE = 4


def user_weekly_revenue(
    purchases: DataFrame, *, trend_threshold: float = DEFAULT_PARAMS.trend_threshold
) -> DataFrame:
    """Compute each customer's weekly revenue and its trend versus their previous purchase week."""
    weekly = purchases.groupBy(
        "user_pseudo_id", F.col("purchase_week").alias("week_start")
    ).agg(F.count("*").alias("transactions"), *totals("revenue_usd"))
    trends = with_trend(
        weekly, "user_pseudo_id", "week_start", "revenue_usd", trend_threshold
    )
    return trends.withColumnsRenamed(
        {
            "period_number": "active_week_number",
            "active_periods": "active_weeks",
            "previous_period": "previous_active_week",
            "previous_value": "previous_revenue_usd",
            "change": "revenue_change_pct",
        }
    )


def user_revenue_trend(weekly: DataFrame) -> DataFrame:
    """Return each customer's total revenue and the trend for their latest purchase week."""
    return weekly.groupBy("user_pseudo_id").agg(
        F.count("*").alias("active_weeks"),
        F.min("week_start").alias("first_purchase_week"),
        F.max("week_start").alias("last_purchase_week"),
        *totals("transactions", "revenue_usd"),
        F.max_by("revenue_usd", "week_start").alias("last_week_revenue_usd"),
        F.max_by("previous_revenue_usd", "week_start").alias("previous_revenue_usd"),
        F.max_by("revenue_change_pct", "week_start").alias("last_revenue_change_pct"),
        F.max_by("trend", "week_start").alias("latest_trend"),
    )


def customer_totals(purchases: DataFrame, end_date: date) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics for each customer."""
    return purchases.groupBy("user_pseudo_id").agg(
        F.max("purchase_date").alias("last_purchase_date"),
        days_until(F.max("purchase_date"), end_date).alias("days_since_last_purchase"),
        F.count("*").alias("transactions"),
        *totals("revenue_usd"),
    )


def score_measures() -> dict[str, Column]:
    """Map each RFM score to its ranking expression over ``customer_totals``; higher is better."""
    return {
        "recency_score": -F.col("days_since_last_purchase"),
        "frequency_score": F.col("transactions"),
        "monetary_score": round_to_cents("revenue_usd"),
    }


def shopper_activity(
    visits: DataFrame,
    purchases: DataFrame,
    *,
    end_date: date = DEFAULT_PARAMS.end_date,
    churn_days: int = DEFAULT_PARAMS.churn_days,
) -> DataFrame:
    """Return each user's activity metrics and churn flags without computing RFM scores."""
    return _build_shopper_rfm(
        visits, customer_totals(purchases, end_date), end_date, churn_days
    )


def user_rfm_churn(
    visits: DataFrame,
    purchases: DataFrame,
    *,
    end_date: date = DEFAULT_PARAMS.end_date,
    churn_days: int = DEFAULT_PARAMS.churn_days,
) -> DataFrame:
    """Return each user's activity metrics, RFM scores, segment and churn flags.

    Scores are exact quintiles across customers (5 is best), with ties broken by user ID.
    Users with no purchases have null scores.
    """
    measures = score_measures()
    customers = customer_totals(purchases, end_date)
    scored = with_ntiles(customers, "user_pseudo_id", measures, SCORE_LEVELS)
    users = _build_shopper_rfm(visits, scored, end_date, churn_days, *measures)
    return users.withColumn("rfm_segment", _rfm_segment())


def _build_shopper_rfm(
    visits: DataFrame,
    customers: DataFrame,
    end_date: date,
    churn_days: int,
    *score_columns: str,
) -> DataFrame:
    activity = visits.groupBy("user_pseudo_id").agg(
        F.min("first_date").alias("first_seen_date"),
        F.max("last_date").alias("last_seen_date"),
        F.count("session_key").alias("sessions"),
    )
    days_inactive = days_until("last_seen_date", end_date)
    has_lapsed = F.col("days_since_last_purchase") > churn_days
    return activity.join(customers, "user_pseudo_id", "left").select(
        *activity.columns,
        "last_purchase_date",
        F.zeroifnull("transactions").alias("transactions"),
        F.zeroifnull("revenue_usd").alias("revenue_usd"),
        days_inactive.alias("days_since_last_seen"),
        "days_since_last_purchase",
        *score_columns,
        (days_inactive > churn_days).alias("is_churned"),
        F.coalesce(has_lapsed, F.lit(False)).alias("is_lapsed_purchaser"),
    )


def _rfm_segment() -> Column:
    is_recent = F.col("recency_score") >= _HIGH_SCORE
    is_frequent = F.col("frequency_score") >= _HIGH_SCORE
    is_high_value = F.col("monetary_score") >= _HIGH_SCORE
    return (
        F.when(is_recent.isNull(), "Non-purchaser")
        .when(is_recent & is_frequent, "Champion")
        .when(is_recent, "Recent customer")
        .when(is_frequent | is_high_value, "At-risk high value")
        .otherwise("Lapsing customer")
    )


def previous_month_rfm(
    events: DataFrame,
    *,
    end_date: date = DEFAULT_PARAMS.end_date,
    churn_days: int = DEFAULT_PARAMS.churn_days,
) -> DataFrame:
    """Compute ``user_rfm_churn`` as of the last day of the month preceding ``end_date``'s month."""
    month_end = end_date.replace(day=1) - timedelta(days=1)
    events_as_of = events.filter(F.col("event_date") <= month_end)
    visits = shopper_visits(events_as_of)
    purchases = shop_purchases(purchase_events(events_as_of))
    return user_rfm_churn(visits, purchases, end_date=month_end, churn_days=churn_days)


def rfm_segment_migration(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Count segment transitions, churn and reactivations between ``user_rfm_churn`` snapshots."""
    previous_segments = earlier.select(
        "user_pseudo_id",
        F.col("rfm_segment").alias("from_segment"),
        F.col("is_churned").alias("was_churned"),
    )
    was_churned = F.col("was_churned")
    is_churned = F.col("is_churned")
    return (
        later.join(previous_segments, "user_pseudo_id", "left")
        .fillna({"from_segment": "(new)"})
        .groupBy("from_segment", F.col("rfm_segment").alias("to_segment"))
        .agg(
            F.count("*").alias("shoppers"),
            F.count_if(is_churned & ~was_churned).alias("newly_churned"),
            F.count_if(was_churned & ~is_churned).alias("reactivated"),
        )
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute active users and retention rate by weekly cohort and weeks since first session."""
    # The set size is bounded by the number of calendar weeks, regardless of session count.
    users = sessions.groupBy("user_pseudo_id").agg(
        F.collect_set("session_week").alias("weeks")
    )
    cohort_activity = (
        users.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week",
            F.floor(F.datediff("week", "cohort_week") / 7).alias("week_number"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_number",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention_rate"),
    )
