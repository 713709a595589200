"""Product funnel metrics and market basket analysis: affinity, bundles and families."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.labels import is_known
from sparkmart.functions.numbers import total, totals
from sparkmart.operators.components import connected_components
from sparkmart.operators.itemsets import find_frequent_itemsets, pair_counts
from sparkmart.operators.joins import lookup
from sparkmart.shop.events import ADD_TO_CART, BEGIN_CHECKOUT, PURCHASE, VIEW_ITEM
from sparkmart.shop.orders import known_item_values
from sparkmart.sources.scratch import materialize

MAX_BUNDLE_SIZE = 4

_STAGES = {
    "view": VIEW_ITEM,
    "cart": ADD_TO_CART,
    "checkout": BEGIN_CHECKOUT,
    "purchase": PURCHASE,
}


def product_funnel(items: DataFrame) -> DataFrame:
    """Count the sessions that viewed, carted, checked out, purchased and abandoned each product.

    Products are identified by item name, excluding placeholders. Stages are counted independently,
    and a product is abandoned if it was added to the cart but not purchased in that session.
    Orders without a session contribute only to transactions, units and revenue.
    """
    is_purchase = F.col("event_name") == PURCHASE
    # Each order belongs to one session, so distinct order counts are additive across sessions.
    product_sessions = (
        items.filter(is_known(F.col("item_name")))
        .groupBy("item_name", "session_key")
        .agg(
            *[
                F.bool_or(F.col("event_name") == event).alias(stage)
                for stage, event in _STAGES.items()
            ],
            F.count_distinct("transaction_key").alias("transactions"),
            total(F.when(is_purchase, F.col("quantity"))).alias("units"),
            total(F.when(is_purchase, F.col("item_revenue_usd"))).alias("revenue_usd"),
        )
    )
    in_session = F.isnotnull("session_key")
    product_metrics = product_sessions.groupBy("item_name").agg(
        *[
            F.count_if(in_session & F.col(stage)).alias(f"{stage}_sessions")
            for stage in _STAGES
        ],
        F.count_if(in_session & F.col("cart") & ~F.col("purchase")).alias(
            "abandoned_sessions"
        ),
        *totals("transactions", "units", "revenue_usd"),
    )
    return product_metrics.withColumns(
        {
            "view_to_cart_rate": F.try_divide("cart_sessions", "view_sessions"),
            "abandonment_rate": F.try_divide("abandoned_sessions", "cart_sessions"),
        }
    )


def _build_baskets(purchases: DataFrame) -> DataFrame:
    baskets = materialize(
        purchases.select(known_item_values("item_name").alias("items"))
    )
    return baskets.filter(F.size("items") > 0)


def product_affinity(purchases: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each co-purchased product pair, in both directions.

    A basket is the set of known product names in an order. Empty baskets are excluded.
    """
    baskets = _build_baskets(purchases)
    basket_count = baskets.agg(F.count("*")).scalar()
    product_counts = (
        baskets.select(F.explode("items").alias("product")).groupBy("product").count()
    )
    directed_pairs = F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a")
    pairs = pair_counts(baskets).select(
        directed_pairs.alias("product_a", "product_b"),
        F.col("baskets").alias("transactions_with_both"),
    )
    for side in ("a", "b"):
        side_counts = product_counts.toDF(
            f"product_{side}", f"transactions_with_{side}"
        )
        pairs = lookup(pairs, side_counts, [f"product_{side}"], "inner")
    confidence = F.col("transactions_with_both") / F.col("transactions_with_a")
    return pairs.select(
        "product_a",
        "product_b",
        "transactions_with_both",
        "transactions_with_a",
        "transactions_with_b",
        (F.col("transactions_with_both") / basket_count).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("transactions_with_b") / basket_count)).alias("lift"),
    )


def product_bundles(
    purchases: DataFrame, min_orders: int = 3, one_order_in: int = 500
) -> DataFrame:
    """Find frequent itemsets of two to four products.

    An itemset needs at least ``min_orders`` baskets and support of at least ``1 / one_order_in``.
    """
    baskets = _build_baskets(purchases)
    basket_count = baskets.count()
    min_support_count = max(min_orders, math.ceil(basket_count / one_order_in))
    return (
        find_frequent_itemsets(baskets, min_support_count, MAX_BUNDLE_SIZE)
        .filter(F.size("items") > 1)
        .select(
            *[
                F.get("items", i).alias(f"product_{i + 1}")
                for i in range(MAX_BUNDLE_SIZE)
            ],
            F.size("items").cast("long").alias("bundle_size"),
            F.col("baskets").alias("transactions"),
            F.try_divide("baskets", F.lit(basket_count)).alias("support"),
        )
    )


def product_families(
    affinity: DataFrame, min_orders: int = 2, min_confidence: float = 0.2
) -> DataFrame:
    """Group products into families using connected components of the co-purchase graph.

    Two products are linked if they share at least ``min_orders`` orders and meet ``min_confidence``
    in both directions. The family ID is the lexicographically smallest product name in the family.
    """
    pair_count = F.col("transactions_with_both")
    lower_confidence = pair_count / F.greatest(
        "transactions_with_a", "transactions_with_b"
    )
    edges = materialize(
        affinity.filter(
            (pair_count >= min_orders) & (lower_confidence >= min_confidence)
        ).select(F.col("product_a").alias("product"), "product_b")
    )
    components = connected_components(edges, "product", "product_b").toDF(
        "product", "family_id"
    )
    family_sizes = components.groupBy("family_id").agg(
        F.count("*").alias("family_size")
    )
    return (
        lookup(components, family_sizes, ["family_id"])
        .join(edges.groupBy("product").agg(F.count("*").alias("links")), "product")
        .select("product", "family_id", "family_size", "links")
    )
