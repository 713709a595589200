"""Shop sessions with their traffic source, funnel stages and revenue.

Session activity is a partial aggregate that can be merged with aggregates of later events, so the
batch model, the incremental refresh and the streaming job share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import week_start
from sparkmart.functions.labels import (
    DIRECT_SOURCE,
    NO_MEDIUM,
    channel_group,
    clean_label,
)
from sparkmart.functions.numbers import total
from sparkmart.operators.summaries import Measure, summarise
from sparkmart.shop.events import ADD_TO_CART, BEGIN_CHECKOUT, PAGE_VIEW, VIEW_ITEM
from sparkmart.shop.traffic import ACQUISITION_ORDER

SESSION_KEY_COLUMNS = ["user_pseudo_id", "session_key"]


def _activity_measures() -> dict[str, Measure]:
    """Map each measure name to its aggregate function and per-event input expression."""
    event_name = F.col("event_name")
    event_details = F.struct(
        "event_ts", "event_name", "event_date", "device_category", "country"
    )
    traffic_tag = F.struct(
        "event_ts", "event_name", "event_source", "event_medium", "event_campaign"
    )
    is_tagged = F.coalesce("event_source", "event_medium").isNotNull()
    return {
        "ga_session_id": (F.min, F.col("ga_session_id")),
        "session_number": (F.max, F.col("ga_session_number")),
        "first_event": (F.min, event_details),
        "first_tag": (F.min, F.when(is_tagged, traffic_tag)),
        "events": (F.sum, F.lit(1).cast("long")),
        "page_views": (F.sum, (event_name == PAGE_VIEW).cast("long")),
        "reached_view_item": (F.bool_or, event_name == VIEW_ITEM),
        "reached_add_to_cart": (F.bool_or, event_name == ADD_TO_CART),
        "reached_checkout": (F.bool_or, event_name == BEGIN_CHECKOUT),
    }


def shopper_visits(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per session, plus one per shopper for events without a session.

    A single scan of the event log provides the inputs for the session, acquisition and churn models.
    """
    measures = _activity_measures() | {
        "first_date": (F.min, F.col("event_date")),
        "last_date": (F.max, F.col("event_date")),
        "earliest": (F.min, F.struct(*ACQUISITION_ORDER)),
    }
    return (
        summarise(events, SESSION_KEY_COLUMNS, measures)
        .select("*", "earliest.*")
        .drop("earliest")
    )


def session_activity(visits: DataFrame) -> DataFrame:
    """Select the mergeable per-session aggregates from the output of ``shopper_visits``."""
    return visits.filter(F.col("session_key").isNotNull()).select(
        *SESSION_KEY_COLUMNS, *_activity_measures()
    )


def merge_activity(partial_aggregates: DataFrame) -> DataFrame:
    """Merge ``session_activity`` rows built from disjoint events into one row per session."""
    measures = [
        agg_func(name).alias(name)
        for name, (agg_func, _) in _activity_measures().items()
    ]
    return partial_aggregates.groupBy(*SESSION_KEY_COLUMNS).agg(*measures)


def build_session_rows(
    activity: DataFrame, purchases: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join session activity with order totals to build session rows, retaining ``extra_columns``."""
    order_totals = (
        purchases.filter(F.col("session_key").isNotNull())
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(
            F.count("*").alias("transactions"),
            total("revenue_usd").alias("revenue_usd"),
        )
    )
    source = F.coalesce("first_tag.event_source", F.lit(DIRECT_SOURCE))
    medium = F.coalesce("first_tag.event_medium", F.lit(NO_MEDIUM))
    return activity.join(order_totals, SESSION_KEY_COLUMNS, "left").select(
        "session_key",
        "user_pseudo_id",
        "ga_session_id",
        "session_number",
        (F.col("session_number") == 1).alias("is_new_user"),
        F.col("first_event.event_ts").alias("session_start_ts"),
        F.col("first_event.event_date").alias("session_date"),
        week_start("first_event.event_date").alias("session_week"),
        clean_label(F.col("first_event.device_category")).alias("device_category"),
        clean_label(F.col("first_event.country")).alias("country"),
        source.alias("source"),
        medium.alias("medium"),
        clean_label(F.col("first_tag.event_campaign")).alias("campaign"),
        "events",
        "page_views",
        "reached_view_item",
        "reached_add_to_cart",
        "reached_checkout",
        F.col("transactions").isNotNull().alias("reached_purchase"),
        F.zeroifnull("transactions").alias("transactions"),
        F.zeroifnull("revenue_usd").alias("revenue_usd"),
        channel_group(source, medium).alias("channel_group"),
        *extra_columns,
    )


def shop_sessions(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build one row per session.

    Start time, device and country come from the earliest event. The traffic tag comes from the
    earliest event with a source or medium and defaults to direct. A session reaches the purchase
    stage only if an order is assigned to it, so reloading a receipt page is not a conversion.
    """
    return build_session_rows(session_activity(visits), purchases)
