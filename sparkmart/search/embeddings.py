"""The article embeddings table and exact nearest-neighbour search over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.vectors import is_valid_vector, vector_norm
from sparkmart.news.articles import article_text, news_articles
from sparkmart.news.impressions import shown_and_click_aggregates
from sparkmart.operators.joins import lookup
from sparkmart.operators.neighbours import nearest
from sparkmart.params import DEFAULT_PARAMS
from sparkmart.sources.scratch import materialize


def article_embeddings(articles: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each article's text to its embedding, excluding failed model calls."""
    return articles.join(replies.filter(F.size("embedding") > 0), "news_id").select(
        "news_id",
        "category",
        "subcategory",
        "title",
        "abstract",
        article_text().alias("content"),
        "embedding",
        F.size("embedding").cast("long").alias("dimensions"),
        vector_norm("embedding").alias("vector_norm"),
    )


def select_valid_vectors(
    df: DataFrame, key: str, dimensions: int = DEFAULT_PARAMS.dimensions
) -> DataFrame:
    """Return ``id`` and ``vector`` for rows whose embedding is valid for cosine similarity."""
    valid = df.filter(is_valid_vector("embedding", dimensions))
    return valid.select(F.col(key).alias("id"), F.col("embedding").alias("vector"))


def searchable_vectors(
    articles: DataFrame,
    replies: DataFrame,
    *,
    dimensions: int = DEFAULT_PARAMS.dimensions,
) -> DataFrame:
    """Return ``id`` and ``vector`` for searchable articles, without reading their text."""
    return select_valid_vectors(
        replies.join(articles, "news_id", "left_semi"), "news_id", dimensions
    )


def article_search(
    requests: DataFrame,
    raw_news: DataFrame,
    replies: DataFrame,
    items: DataFrame,
    *,
    top_k: int = DEFAULT_PARAMS.top_k,
    dimensions: int = DEFAULT_PARAMS.dimensions,
) -> DataFrame:
    """Return the most similar articles for each request, with impression and click counts.

    A request without a valid vector produces no rows.
    """
    queries = select_valid_vectors(requests, "request_id", dimensions)
    candidates = searchable_vectors(
        news_articles(raw_news), replies, dimensions=dimensions
    )
    hits = nearest(
        queries, candidates, top_k, sizes=(requests.count(), replies.count())
    )
    # Materialize the hits so Spark knows how small they are and can use them to filter the scans.
    hits = materialize(hits.withColumnRenamed("candidate_id", "news_id"))
    articles = news_articles(
        raw_news.join(hits.select("news_id"), "news_id", "left_semi")
    )
    hit_items = lookup(items, hits.select("news_id"), ["news_id"], "left_semi")
    engagement = hit_items.groupBy("news_id").agg(*shown_and_click_aggregates())
    return lookup(lookup(hits, articles, ["news_id"]), engagement, ["news_id"]).select(
        F.col("query_id").alias("request_id"),
        "result_rank",
        "news_id",
        "category",
        "subcategory",
        "title",
        "abstract",
        "distance",
        F.zeroifnull("times_shown").alias("times_shown"),
        F.zeroifnull("clicks").alias("clicks"),
    )
