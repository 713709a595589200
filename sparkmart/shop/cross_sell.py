"""Category transitions between consecutive orders and cross-sell recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.dedupe import last_per_key, top_per_key
from sparkmart.operators.joins import lookup
from sparkmart.operators.sequences import with_previous
from sparkmart.shop.orders import known_item_values
from sparkmart.sources.scratch import materialize

ALL_CUSTOMERS = "All customers"

_ORDER_SORT_KEYS = ("purchase_ts", "transaction_key")


def order_categories(purchases: DataFrame, acquisition: DataFrame) -> DataFrame:
    """Return each order's known ``categories`` (possibly empty) and user acquisition channel."""
    return lookup(purchases, acquisition, ["user_pseudo_id"]).select(
        "user_pseudo_id",
        *_ORDER_SORT_KEYS,
        "acquisition_channel",
        known_item_values("item_category").alias("categories"),
    )


def _explode_segments() -> Column:
    return F.explode(F.array(F.lit(ALL_CUSTOMERS), "acquisition_channel"))


def next_category(orders: DataFrame) -> DataFrame:
    """Compute how often an order with one category is followed by an order that adds another.

    Each pair of a user's consecutive orders counts toward both the all-customers segment and the
    user's acquisition channel. Orders without categories remain in the sequence.
    """
    lag_columns = {"earlier": F.col("categories")}
    order_pairs = (
        with_previous(
            materialize(orders), ["user_pseudo_id"], _ORDER_SORT_KEYS, lag_columns
        )
        .withColumn("added", F.array_except("categories", "earlier"))
        .groupBy("acquisition_channel", "earlier", "added")
        .count()
    )
    # The null to_category row totals all pairs for from_category, even those adding no category.
    transition_counts = (
        order_pairs.withColumn("segment", _explode_segments())
        .withColumn("from_category", F.explode("earlier"))
        .withColumn(
            "to_category",
            F.explode(F.array_append("added", F.lit(None).cast("string"))),
        )
        .groupBy("segment", "from_category", "to_category")
        .agg(F.sum("count").alias("transitions"))
    )
    category_window = Window.partitionBy("segment", "from_category")
    rank = F.row_number().over(
        category_window.orderBy(F.desc("transitions"), "to_category")
    )
    return (
        transition_counts.withColumn(
            "purchase_pairs", F.max("transitions").over(category_window)
        )
        .filter(F.col("to_category").isNotNull())
        .withColumn("probability", F.col("transitions") / F.col("purchase_pairs"))
        .withColumn("rank_in_segment", rank.cast("long"))
    )


def next_best_category(orders: DataFrame, transitions: DataFrame) -> DataFrame:
    """Recommend the category each customer is most likely to add after their latest order.

    Transitions for the customer's acquisition channel take priority over those for all customers.
    Recommendations are computed once per distinct channel and category set, not per customer.
    The join to transitions fans out, so only each combination's best rank per segment is kept.
    """
    basket_keys = ["acquisition_channel", "categories"]
    rank_window = Window.partitionBy("segment").orderBy(
        F.desc("probability"), "to_category", "from_category"
    )
    ranked = materialize(
        transitions.withColumn("place", F.row_number().over(rank_window))
    )
    source_categories = (
        orders.select(*basket_keys)
        .distinct()
        .withColumn("segment", _explode_segments())
        .withColumn("from_category", F.explode("categories"))
    )
    best_ranks = (
        lookup(source_categories, ranked, ["segment", "from_category"], "inner")
        .filter(~F.array_contains("categories", F.col("to_category")))
        .groupBy(*basket_keys, "segment")
        .agg(F.min("place").alias("place"))
    )
    candidates = lookup(best_ranks, ranked, ["segment", "place"], "inner")
    sort_keys = [
        F.col("segment") == ALL_CUSTOMERS,
        F.desc("probability"),
        "to_category",
    ]
    recommendations = top_per_key(candidates, basket_keys, sort_keys, 1, "choice")
    latest_orders = last_per_key(orders, ["user_pseudo_id"], _ORDER_SORT_KEYS)
    return lookup(latest_orders, recommendations, basket_keys).select(
        "user_pseudo_id",
        F.col("transaction_key").alias("last_transaction_key"),
        F.col("to_category").alias("next_best_category"),
        "probability",
        "segment",
    )
