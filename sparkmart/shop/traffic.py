"""Shopper acquisition and conversion metrics by traffic source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.labels import channel_group, clean_label
from sparkmart.functions.numbers import totals
from sparkmart.operators.dedupe import first_per_key

_FIRST_TOUCH_COLUMNS = [
    "first_touch_source",
    "first_touch_medium",
    "first_touch_campaign",
]

# A shopper's first event in this sort order determines their acquisition channel.
ACQUISITION_ORDER = ["event_ts", "event_name", *_FIRST_TOUCH_COLUMNS]


def traffic_channels(events: DataFrame) -> DataFrame:
    """List distinct traffic tags with their channel and cleaned campaign to find tagging errors."""
    tag_columns = ["event_source", "event_medium", "event_campaign"]
    return (
        events.groupBy(*tag_columns)
        .agg(F.count("*").alias("events"))
        .select(
            *tag_columns,
            clean_label(F.col("event_campaign")).alias("campaign"),
            channel_group(F.col("event_source"), F.col("event_medium")).alias(
                "channel_group"
            ),
            "events",
        )
    )


def user_acquisition(events: DataFrame) -> DataFrame:
    """Derive each shopper's first-touch acquisition channel from their earliest event.

    Passing the output of ``shopper_visits`` gives the same result as passing the events.
    """
    touchpoints = events.select("user_pseudo_id", *ACQUISITION_ORDER)
    first_touches = first_per_key(touchpoints, ["user_pseudo_id"], ACQUISITION_ORDER)
    channel = channel_group(F.col("first_touch_source"), F.col("first_touch_medium"))
    return first_touches.select(
        "user_pseudo_id",
        F.col("event_ts").alias("first_event_ts"),
        *_FIRST_TOUCH_COLUMNS,
        channel.alias("acquisition_channel"),
    )


def session_aggregates() -> list[Column]:
    """Return aggregate expressions for sessions, converting sessions, transactions and revenue."""
    return [
        F.count("*").alias("sessions"),
        F.count_if("reached_purchase").alias("converting_sessions"),
        *totals("transactions", "revenue_usd"),
    ]


def funnel_daily(sessions: DataFrame) -> DataFrame:
    """Compute sessions per funnel stage and conversion rates by day, channel and device.

    Stages are counted independently, so a rate can exceed 1 when sessions skip a stage. A rate
    is null when its denominator is zero.
    """
    stage_counts = sessions.groupBy(
        "session_date", "channel_group", "device_category"
    ).agg(
        F.count("*").alias("sessions"),
        F.count_if("reached_view_item").alias("view_item_sessions"),
        F.count_if("reached_add_to_cart").alias("add_to_cart_sessions"),
        F.count_if("reached_checkout").alias("checkout_sessions"),
        F.count_if("reached_purchase").alias("purchase_sessions"),
    )
    return stage_counts.withColumns(
        {
            "view_item_rate": F.try_divide("view_item_sessions", "sessions"),
            "view_to_cart_rate": F.try_divide(
                "add_to_cart_sessions", "view_item_sessions"
            ),
            "cart_to_checkout_rate": F.try_divide(
                "checkout_sessions", "add_to_cart_sessions"
            ),
            "checkout_to_purchase_rate": F.try_divide(
                "purchase_sessions", "checkout_sessions"
            ),
            "session_conversion_rate": F.try_divide("purchase_sessions", "sessions"),
        }
    )


def channel_performance(sessions: DataFrame) -> DataFrame:
    """Compute session, conversion and revenue metrics by channel, source, medium and campaign."""
    group_columns = ["channel_group", "source", "medium", "campaign"]
    channel_metrics = sessions.groupBy(*group_columns).agg(
        *session_aggregates(),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if("is_new_user").alias("new_user_sessions"),
    )
    return channel_metrics.select(
        *group_columns,
        "sessions",
        "users",
        "new_user_sessions",
        "converting_sessions",
        "transactions",
        "revenue_usd",
        F.try_divide("converting_sessions", "sessions").alias("conversion_rate"),
        F.try_divide("revenue_usd", "transactions").alias("avg_order_value_usd"),
        F.try_divide("revenue_usd", "sessions").alias("revenue_per_session_usd"),
    )
