"""Product recommendations based on category affinity and popularity.

The model assumes a shopper picks a category by affinity, then a product by its popularity in that
category. Affinity is the category distribution of the shopper's interactions, smoothed towards the
global distribution. The prior strength is tuned by predicting later interactions from earlier ones.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.labels import clean_label, is_known
from sparkmart.operators.dedupe import top_per_key
from sparkmart.operators.joins import lookup
from sparkmart.operators.sequences import with_row_number
from sparkmart.sources.scratch import materialize

_SHOPPER_KEY = "user_pseudo_id"
_INTERACTION_KEYS = [_SHOPPER_KEY, "product"]

# Sentinel ``shelf`` for the global ranking. Cleaned categories are never empty, so cannot collide.
_ALL_CATEGORIES = ""

# Candidate prior strengths (pseudo-counts), and the validation window used to select one.
_PRIOR_STRENGTH_GRID = (1, 2, 4, 8, 16, 32, 64)
_TUNING_DAYS = 30


def get_product_interactions(items: DataFrame) -> DataFrame:
    """Return the ``first_day`` each shopper viewed, added to cart or bought each known product.

    ``category`` is the product's category as of that day.
    """
    dated = F.struct(
        "event_date", clean_label(F.col("item_category")).alias("category")
    )
    return (
        items.filter(is_known(F.col("item_name")))
        .groupBy(_SHOPPER_KEY, F.col("item_name").alias("product"))
        .agg(
            F.min("event_date").alias("first_day"),
            F.min(dated)["category"].alias("category"),
        )
    )


def fit_product_model(interactions: DataFrame, cutoff: date) -> DataFrame:
    """Compute each product's most frequent category and its global and in-category popularity.

    Popularity is the share of interactions. ``prior_touches``, the tuned prior strength, is constant.
    """
    product_category_counts = interactions.groupBy("product", "category").count()
    products = product_category_counts.groupBy("product").agg(
        F.min_by("category", F.struct(-F.col("count"), "category")).alias("category"),
        F.sum("count").alias("shoppers"),
    )
    categories = products.groupBy("category").agg(
        F.sum("shoppers").alias("category_touches")
    )
    shopper_count = F.col("shoppers")
    shares = materialize(
        lookup(products, categories, ["category"]).select(
            "product",
            "category",
            (shopper_count / interactions.agg(F.count("*")).scalar()).alias(
                "popularity"
            ),
            (shopper_count / F.col("category_touches")).alias("share_in_category"),
        )
    )
    return shares.withColumn(
        "prior_touches", F.lit(_tune_prior_strength(interactions, shares, cutoff))
    )


def _tune_prior_strength(
    interactions: DataFrame, shares: DataFrame, cutoff: date
) -> int:
    """Select the prior strength that maximizes category log-likelihood in the validation window."""
    is_training = F.col("first_day") <= cutoff - timedelta(days=_TUNING_DAYS)
    category_counts = (
        lookup(interactions.drop("category"), shares, ["product"], "inner")
        .groupBy(_SHOPPER_KEY, "category")
        .agg(
            F.count_if(is_training).alias("early"),
            F.count_if(~is_training).alias("late"),
            F.max(F.col("popularity") / F.col("share_in_category")).alias("usual"),
        )
        .withColumn("all_early", F.sum("early").over(Window.partitionBy(_SHOPPER_KEY)))
    )
    log_likelihood = "sum(late * ln((early + {0} * usual) / (all_early + {0})))"
    scores = category_counts.selectExpr(
        *map(log_likelihood.format, _PRIOR_STRENGTH_GRID)
    ).first()
    return max(zip((round(score or 0, 6) for score in scores), _PRIOR_STRENGTH_GRID))[1]


def recommend(
    interactions: DataFrame, model: DataFrame, count: int, personal: bool = True
) -> DataFrame:
    """Return each shopper's top ``count`` unseen products, by popularity alone if not ``personal``.

    Product order within a category is the same for all shoppers, as is the order across categories
    a shopper has not interacted with. Candidates therefore come from the top of the per-category
    and global rankings. Taking ``count`` plus the shopper's interaction count from each ranking
    gives the exact result without scoring every shopper-product pair.
    """
    ranking_keys = [F.lit(_ALL_CATEGORIES), *(["category"] if personal else [])]
    ranking_key = F.explode(F.array(*ranking_keys)).alias("shelf")
    exploded_products = model.select(
        "*", ranking_key, (-F.col("popularity")).alias("rarity")
    )
    rankings = with_row_number(
        exploded_products, ["shelf"], ["rarity", "product"], "position"
    )
    affinities = (
        lookup(interactions.drop("category"), model, ["product"], "inner")
        .select(_SHOPPER_KEY, ranking_key)
        .groupBy(_SHOPPER_KEY, "shelf")
        .agg(F.count("*").alias("touched"))
        .withColumn(
            "all_touched", F.max("touched").over(Window.partitionBy(_SHOPPER_KEY))
        )
    )
    positions = F.sequence(F.lit(1), F.col("touched") + count)
    candidate_positions = affinities.withColumn("position", F.explode(positions))
    affinity = F.when(
        F.col("shelf") != _ALL_CATEGORIES, F.col("touched") * F.col("share_in_category")
    )
    prior = F.col("prior_touches")
    score = (F.zeroifnull(affinity) + prior * F.col("popularity")) / (
        F.col("all_touched") + prior
    )
    # Past interactions are unioned in with a null score, which flags those products for exclusion.
    candidates = (
        lookup(candidate_positions, rankings, ["shelf", "position"], "inner")
        .select(*_INTERACTION_KEYS, score.alias("score"))
        .unionByName(interactions.select(*_INTERACTION_KEYS), allowMissingColumns=True)
        .groupBy(*_INTERACTION_KEYS)
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.isnotnull("score")).alias("is_new"),
        )
        .filter("is_new")
    )
    top_k = top_per_key(
        candidates, [_SHOPPER_KEY], [F.desc("score"), "product"], count, "result_rank"
    )
    return top_k.select(_SHOPPER_KEY, "result_rank", "product", "score")


def hit_rate(recommendations: DataFrame, holdout: DataFrame) -> float | None:
    """Return the hit rate over shoppers with both recommendations and held-out interactions."""
    recommended = recommendations.groupBy(_SHOPPER_KEY).agg(
        F.collect_list("product").alias("offered")
    )
    shopper_hits = (
        lookup(holdout, recommended, [_SHOPPER_KEY], "inner")
        .groupBy(_SHOPPER_KEY)
        .agg(F.bool_or(F.array_contains("offered", F.col("product"))).alias("hit"))
    )
    return shopper_hits.agg(F.avg(F.col("hit").cast("int"))).first()[0]
