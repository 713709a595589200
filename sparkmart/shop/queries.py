"""Query entry points, each computing one shop result from a directory of input tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sparkmart.params import DEFAULT_PARAMS
from sparkmart.plans.marts import Marts
from sparkmart.shop import estimates
from sparkmart.shop.customers import customer_totals
from sparkmart.shop.incremental import SessionStore
from sparkmart.sources.files import join_path
from sparkmart.sources.scratch import materialize, resolve_output_dir
from sparkmart.sources.tables import read_table, overwrite_table

FIRST_LOAD_END = datetime(2021, 1, 18, tzinfo=UTC)


def shop_events_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting period's flattened events with deterministic event and session keys."""
    return Marts(spark, data_dir)["shop_events_flat"].drop("items")


def traffic_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel and cleaned campaign for each distinct traffic tag."""
    return Marts(spark, data_dir)["traffic_channels"]


def user_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's first-touch acquisition channel."""
    return Marts(spark, data_dir)["user_acquisition"]


def shopper_identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's resolved identity, linking devices that share signed-in accounts."""
    return Marts(spark, data_dir)["shopper_identity_stitching"]


def shop_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, deduplicating purchases from page reloads and resent events."""
    return Marts(spark, data_dir)["shop_purchases"].drop("items")


def shop_funnel_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of view, add-to-cart, checkout and purchase events."""
    return Marts(spark, data_dir)["shop_funnel_items"]


def shop_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's traffic source, funnel stages and revenue."""
    return Marts(spark, data_dir)["shop_sessions"]


def placeholder_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of missing or obfuscated values in each field that the models use."""
    return Marts(spark, data_dir)["placeholder_share"]


def funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase funnel counts and conversion rates by day, channel and device."""
    return Marts(spark, data_dir)["funnel_daily"]


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, conversion rate, revenue and average order value by channel and campaign."""
    return Marts(spark, data_dir)["channel_performance"]


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-touch, last-touch and linear attribution of orders and revenue by channel."""
    return Marts(spark, data_dir)["channel_attribution"]


def channel_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's role in introducing customers and closing sales."""
    return Marts(spark, data_dir)["channel_roles"]


def last_non_direct_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of attributing direct sessions to the shopper's last non-direct channel."""
    return Marts(spark, data_dir)["last_non_direct_attribution"]


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue attributed to each channel by its Markov chain removal effect."""
    return Marts(spark, data_dir)["markov_attribution"]


def user_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's weekly revenue and its trend since their previous purchase week."""
    return Marts(spark, data_dir)["user_weekly_revenue"]


def user_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total revenue and latest trend."""
    return Marts(spark, data_dir)["user_revenue_trend"]


def user_rfm_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's RFM (recency, frequency, monetary) scores, segment and churn flags."""
    return Marts(spark, data_dir)["user_rfm_churn"]


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shoppers' RFM segment transitions between consecutive month ends."""
    return Marts(spark, data_dir)["rfm_segment_migration"]


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shopper retention by week for each weekly cohort."""
    return Marts(spark, data_dir)["cohort_retention"]


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts, cart abandonment and revenue for each product."""
    return Marts(spark, data_dir)["product_funnel"]


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return support, confidence and lift for co-purchased product pairs."""
    return Marts(spark, data_dir)["product_affinity"]


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products."""
    return Marts(spark, data_dir)["product_bundles"]


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return families of products linked by strong co-purchase affinity."""
    return Marts(spark, data_dir)["product_families"]


def next_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that customers add in their next order, overall and by channel."""
    return Marts(spark, data_dir)["next_category"]


def next_best_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended next category for each customer."""
    return Marts(spark, data_dir)["next_best_category"]


def approx_channel_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily distinct-shopper sketches and use them to estimate reach by channel and week."""
    sketches = estimates.daily_reach_sketches(Marts(spark, data_dir)["shop_sessions"])
    path = join_path(
        resolve_output_dir(spark, out_dir, "channel-reach"), "daily_reach_sketches"
    )
    return estimates.channel_reach(overwrite_table(sketches, path))


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write approximate quintile thresholds and score each customer against them."""
    purchases = Marts(spark, data_dir)["shop_purchases"]
    customers = materialize(customer_totals(purchases, DEFAULT_PARAMS.end_date))
    path = join_path(
        resolve_output_dir(spark, out_dir, "rfm-limits"), "rfm_score_limits"
    )
    thresholds = overwrite_table(estimates.compute_score_thresholds(customers), path)
    return estimates.score_by_thresholds(customers, thresholds)


def sessions_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_end: datetime = FIRST_LOAD_END,
) -> DataFrame:
    """Load sessions as of ``first_load_end``, merge later arrivals and return the changes."""
    raw_events = read_table(spark, data_dir, "shop_events")
    store = SessionStore(spark, resolve_output_dir(spark, out_dir, "sessions"))
    store.refresh(raw_events, first_load_end)
    store.refresh(raw_events)
    return store.changes_since(max(store.sessions.versions()[-1], 1))
