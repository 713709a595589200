"""Rule-based attribution of orders and revenue to marketing channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.labels import CHANNELS
from sparkmart.functions.numbers import round_to_cents, total, totals
from sparkmart.operators.reshape import union_all
from sparkmart.operators.sequences import with_previous, with_running_sums
from sparkmart.sources.scratch import materialize

ATTRIBUTION_MODELS = ("first_touch", "last_touch", "linear")

# Sort keys for a user's sessions.
VISIT_ORDER = ("session_start_ts", "session_key")


def channel_attribution(
    purchases: DataFrame, sessions: DataFrame, acquisition: DataFrame
) -> DataFrame:
    """Aggregate conversions and revenue by attribution model and channel.

    First-touch credits the user's acquisition channel, and last-touch the channel of the order's
    session. Linear splits an order equally across all of the user's sessions started by the time
    of purchase. Orders without a session are excluded, so all three models have the same totals.
    """
    orders = purchases.filter(F.col("session_key").isNotNull())
    touchpoints = materialize(
        sessions.select("user_pseudo_id", *VISIT_ORDER, "channel_group")
    )
    acquisition_channels = acquisition.withColumnRenamed(
        "acquisition_channel", "channel_group"
    )
    credits = {
        "first_touch": _single_touch_credit(
            orders, acquisition_channels, "user_pseudo_id"
        ),
        "last_touch": _single_touch_credit(orders, touchpoints, "session_key"),
        "linear": _linear_credit(orders, touchpoints),
    }
    model_dfs = [
        df.withColumn("attribution_model", F.lit(model))
        for model, df in credits.items()
    ]
    return (
        union_all(model_dfs)
        .groupBy("attribution_model", "channel_group")
        .agg(
            F.sum("conversions").alias("conversions"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
    )


def _single_touch_credit(
    orders: DataFrame, channels: DataFrame, join_key: str
) -> DataFrame:
    """Attribute each order entirely to the channel matched on ``join_key``."""
    return (
        orders.groupBy(join_key)
        .agg(
            F.sum(F.lit(1.0)).alias("conversions"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
        .join(channels, join_key)
        .select("channel_group", "conversions", "revenue_usd")
    )


def _linear_credit(orders: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Split each order's credit in proportion to the user's cumulative sessions per channel.

    Unioning orders and sessions into one timeline with a running count per channel scales
    linearly. Joining orders to earlier sessions would be quadratic for highly active users.
    """
    starts = touchpoints.withColumns(
        {"moment": F.col("session_start_ts"), "is_order": F.lit(False)}
    )
    conversions = orders.withColumns(
        {"moment": F.col("purchase_ts"), "is_order": F.lit(True)}
    )
    timeline = starts.unionByName(conversions, allowMissingColumns=True).select(
        "user_pseudo_id", "moment", "is_order", "channel_group", "revenue_usd"
    )
    channel = F.col("channel_group")
    counters = {name: (channel == name).cast("int") for name in CHANNELS}
    counters["all_touches"] = channel.isNotNull().cast("int")
    touch_counts = with_running_sums(
        timeline, ["user_pseudo_id"], ["moment", "is_order"], counters
    )
    share = F.col("touches") / F.col("all_touches")
    return (
        touch_counts.filter("is_order")
        .unpivot(
            ["revenue_usd", "all_touches"], list(CHANNELS), "channel_group", "touches"
        )
        .filter(F.col("touches") > 0)
        .select(
            "channel_group",
            share.alias("conversions"),
            (share * F.col("revenue_usd")).alias("revenue_usd"),
        )
    )


def channel_roles(sessions: DataFrame, attribution: DataFrame) -> DataFrame:
    """Return each channel's revenue per model and its role: Introducer, Closer or Balanced."""

    def sum_model_revenue(model: str) -> Column:
        model_revenue = F.when(
            F.col("attribution_model") == model, F.col("revenue_usd")
        )
        return total(model_revenue).alias(f"{model}_revenue_usd")

    session_counts = sessions.select("channel_group", F.lit(1).alias("sessions"))
    first = F.col("first_touch_revenue_usd")
    last = F.col("last_touch_revenue_usd")
    role = (
        F.when(round_to_cents(first) > round_to_cents(last), "Introducer")
        .when(round_to_cents(first) < round_to_cents(last), "Closer")
        .otherwise("Balanced")
    )
    return (
        session_counts.unionByName(attribution, allowMissingColumns=True)
        .groupBy("channel_group")
        .agg(
            *totals("sessions"),
            *[sum_model_revenue(model) for model in ATTRIBUTION_MODELS],
        )
        .withColumns(
            {"first_to_last_ratio": F.try_divide(first, last), "channel_role": role}
        )
    )


def last_non_direct_attribution(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by original and credited channel under last non-direct attribution."""
    touchpoints = materialize(
        sessions.select(
            "user_pseudo_id",
            *VISIT_ORDER,
            "channel_group",
            "transactions",
            "revenue_usd",
        )
    )
    non_direct = F.nullif("channel_group", F.lit("Direct"))
    return (
        with_previous(
            touchpoints,
            ["user_pseudo_id"],
            VISIT_ORDER,
            {"earlier_channel": non_direct},
        )
        .groupBy(
            "channel_group",
            F.coalesce(non_direct, "earlier_channel", "channel_group").alias(
                "credited_channel"
            ),
        )
        .agg(F.count("*").alias("sessions"), *totals("transactions", "revenue_usd"))
    )
