"""Deduplicated orders and line items for funnel events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import week_start
from sparkmart.functions.labels import is_known
from sparkmart.operators.dedupe import first_per_key
from sparkmart.shop.events import ADD_TO_CART, BEGIN_CHECKOUT, PURCHASE, VIEW_ITEM

# Sort keys for deduplicating an order's purchase events; the first row is kept.
ORDER_PRECEDENCE = ("purchase_ts", "event_id")


def extract_orders(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each purchase event to an order row, passing through ``extra_columns``.

    Duplicates from page reloads and retries are included. A purchase without a known transaction
    ID is treated as a separate order, keyed by its event ID.
    """
    transaction_id = F.col("transaction_id")
    key = F.when(is_known(transaction_id), transaction_id).otherwise(F.col("event_id"))
    return events.filter(F.col("event_name") == PURCHASE).select(
        key.alias("transaction_key"),
        "event_id",
        "user_pseudo_id",
        "session_key",
        F.col("event_ts").alias("purchase_ts"),
        F.col("event_date").alias("purchase_date"),
        week_start("event_date").alias("purchase_week"),
        F.col("purchase_revenue_usd").alias("revenue_usd"),
        "total_item_quantity",
        *extra_columns,
    )


def shop_purchases(events: DataFrame) -> DataFrame:
    """Deduplicate purchase events across all users, keeping the earliest event per order.

    Each order retains that event's ``items``, so basket models do not need to rescan the log.
    """
    return first_per_key(
        extract_orders(events, "items"), ["transaction_key"], ORDER_PRECEDENCE
    )


def shop_funnel_items(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per line item in view, add-to-cart, checkout and purchase events.

    Purchased line items come from deduplicated orders and are the only rows with a
    ``transaction_key``. Missing item revenue falls back to price times quantity.
    """
    event_columns = [
        "event_id",
        "event_name",
        "event_date",
        "event_ts",
        "user_pseudo_id",
        "session_key",
    ]
    browse_events = events.filter(
        F.col("event_name").isin(VIEW_ITEM, ADD_TO_CART, BEGIN_CHECKOUT)
    )
    order_events = purchases.withColumn(
        "event_name", F.lit(PURCHASE)
    ).withColumnsRenamed({"purchase_date": "event_date", "purchase_ts": "event_ts"})
    line_total = F.col("price_in_usd") * F.col("quantity")
    return (
        browse_events.unionByName(order_events, allowMissingColumns=True)
        .select(*event_columns, "transaction_key", F.inline("items"))
        .withColumn("item_revenue_usd", F.coalesce("item_revenue_in_usd", line_total))
        .withColumnRenamed("price_in_usd", "price_usd")
        .drop("item_revenue_in_usd")
    )


def funnel_lines(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return ``shop_funnel_items`` rows without requiring or including ``event_id``."""
    events_without_ids = events.withColumn("event_id", F.lit(None).cast("string"))
    return shop_funnel_items(events_without_ids, purchases).drop("event_id")


def known_item_values(field: str) -> Column:
    """Return a sorted, non-null array of the distinct known values of ``field`` in ``items``."""
    known_values = F.filter(F.col("items")[field], is_known)
    return F.coalesce(F.sort_array(F.array_distinct(known_values)), F.array())
