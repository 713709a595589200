"""Semantic drift in readers' clicks, at a finer granularity than category drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.vectors import cosine, is_valid_vector, vector_sum
from sparkmart.news.impressions import union_reader_clicks
from sparkmart.operators.joins import lookup
from sparkmart.params import DEFAULT_PARAMS


def reader_semantic_drift(
    items: DataFrame,
    history: DataFrame,
    embeddings: DataFrame,
    *,
    min_clicks: int = DEFAULT_PARAMS.min_clicks,
    dimensions: int = DEFAULT_PARAMS.dimensions,
) -> DataFrame:
    """Compute the cosine similarity between each reader's past and current clicks.

    Each period is represented by the mean of its unit-length embeddings, so the same mix of
    articles scores 1. Only clicks on articles with a valid vector count.
    """
    vectors = embeddings.filter(is_valid_vector("embedding", dimensions)).select(
        "news_id", "embedding", F.try_divide(F.lit(1.0), "vector_norm").alias("scale")
    )
    # Cosine similarity is scale-invariant, so sums give the same result as means.
    embedding_sum = vector_sum("embedding", dimensions, "scale")
    period_stats = (
        lookup(union_reader_clicks(items, history), vectors, ["news_id"], "inner")
        .groupBy("user_id", "is_past")
        .agg(F.count("*").alias("clicks"), embedding_sum.alias("mix"))
    )

    def get_stats(period_filter: Column) -> Column:
        return F.any_value(F.when(period_filter, F.struct("clicks", "mix")), True)

    return (
        period_stats.filter(F.col("clicks") >= min_clicks)
        .groupBy("user_id")
        .agg(
            get_stats(F.col("is_past")).alias("past"),
            get_stats(~F.col("is_past")).alias("current"),
        )
        .dropna()
        .select(
            "user_id",
            F.col("past.clicks").alias("past_clicks"),
            F.col("current.clicks").alias("current_clicks"),
            cosine("past.mix", "current.mix").alias("similarity"),
        )
    )
