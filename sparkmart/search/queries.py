"""Entry points for semantic search and article similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.news.articles import article_text
from sparkmart.params import DEFAULT_PARAMS
from sparkmart.plans.marts import Marts
from sparkmart.questions.answers import answer_questions
from sparkmart.search.embedder import embed_texts, fit_word_vectors
from sparkmart.search.embeddings import select_valid_vectors
from sparkmart.search.index import VectorIndex, related_articles
from sparkmart.sources.files import join_path
from sparkmart.sources.scratch import materialize, resolve_output_dir
from sparkmart.sources.tables import read_table, overwrite_table


def article_embeddings_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the article embeddings table, and return it without titles, abstracts or vectors."""
    path = join_path(
        resolve_output_dir(spark, out_dir, "embeddings"), "article_embeddings"
    )
    embeddings = overwrite_table(Marts(spark, data_dir)["article_embeddings"], path)
    return embeddings.drop("title", "abstract", "embedding")


def article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar articles for each search request, with engagement metrics."""
    return Marts(spark, data_dir)["article_search"]


def reader_semantic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the semantic similarity between each reader's current and past clicks."""
    return Marts(spark, data_dir)["reader_semantic_drift"]


def approx_article_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_k: int = DEFAULT_PARAMS.top_k,
) -> DataFrame:
    """Build and save an index of the article vectors, then run the search requests against it."""
    index_dir = resolve_output_dir(spark, out_dir, "article-index")
    requests = select_valid_vectors(
        read_table(spark, data_dir, "search_requests"), "request_id"
    )
    index = VectorIndex.build(Marts(spark, data_dir)["searchable_vectors"], index_dir)
    hits = index.search(requests, top_k)
    return hits.select("query_id", "result_rank", "candidate_id", "distance").toDF(
        "request_id", "result_rank", "news_id", "distance"
    )


def approx_related_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_k: int = DEFAULT_PARAMS.top_k,
) -> DataFrame:
    """Return the ``top_k`` most similar articles for each article, excluding itself."""
    vectors = Marts(spark, data_dir)["searchable_vectors"]
    index_dir = resolve_output_dir(spark, out_dir, "article-index")
    return related_articles(vectors, VectorIndex.build(vectors, index_dir), top_k)


def article_text_embedder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit word vectors on the articles, then write them along with each article's embedding."""
    base_dir = resolve_output_dir(spark, out_dir, "text-embedder")
    articles = Marts(spark, data_dir)["news_articles"]
    texts = materialize(articles.select("news_id", article_text().alias("content")))
    word_vectors = overwrite_table(
        fit_word_vectors(texts), join_path(base_dir, "word_vectors")
    )
    return overwrite_table(
        embed_texts(texts, word_vectors), join_path(base_dir, "article_vectors")
    )


def analyst_question_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every part of each analyst's question from the result tables, profiles or a search."""
    questions = read_table(spark, data_dir, "analyst_questions")
    return answer_questions(questions, Marts(spark, data_dir))
