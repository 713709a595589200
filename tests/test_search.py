"""Exact and approximate search, topics and the text embedder."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from sparkmart import Marts
from sparkmart.operators.neighbours import nearest
from sparkmart.operators.vector_blocks import nearest_in_balls, nearest_in_block
from sparkmart.search import queries
from sparkmart.search.embedder import DIMENSIONS, embed_texts, fit_word_vectors
from sparkmart.search.embeddings import select_valid_vectors
from sparkmart.search.index import VectorIndex, related_articles
from sparkmart.sources.schemas import INPUT_SCHEMAS
from tests.compare import get_executed_plan, get_scan_row_counts, measure_stage_metrics
from tests.rows import collect_as_dict, make_embedding


def _normalize_vectors(rows) -> dict:
    return {key: np.array(vector) / np.linalg.norm(vector) for key, vector in rows}


def _compute_pairwise_distances(vectors: dict) -> dict[str, dict[str, float]]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    return {
        query: {
            candidate: dist
            for candidate, dist in zip(ids, 1 - matrix @ vector)
            if candidate != query
        }
        for query, vector in vectors.items()
    }


def _validate_and_compute_recall(results, distances: dict) -> float:
    """Validate ranks and distances against brute force, and return recall@10."""
    neighbours = defaultdict(list)
    for query, rank, candidate, distance in sorted(results.collect()):
        neighbours[query].append((distance, candidate))
        assert rank == len(neighbours[query])
        assert distance == approx(distances[query][candidate], abs=1e-9)
    hits = []
    for query, exact_distances in distances.items():
        top_k = sorted(exact_distances.values())[:10]
        assert neighbours[query] == sorted(set(neighbours[query])) and len(
            neighbours[query]
        ) == len(top_k)
        hits += [distance <= top_k[-1] + 1e-9 for distance, _ in neighbours[query]]
    return float(np.mean(hits)) if hits else 1.0


def test_approximate_search_meets_recall_threshold(spark, sql, any_dir):
    distances = defaultdict(dict)
    for request, article, distance, _ in sql(any_dir).rows("request_distances"):
        distances[request][article] = distance
    assert (
        _validate_and_compute_recall(
            queries.approx_article_search(spark, any_dir), distances
        )
        >= 0.9
    )


def test_related_articles_meet_recall_threshold(spark, sql, any_dir):
    vectors = _normalize_vectors(
        sql(any_dir).rows("searchable_articles", "news_id, vector")
    )
    related = queries.approx_related_articles(spark, any_dir)
    assert (
        _validate_and_compute_recall(related, _compute_pairwise_distances(vectors))
        >= 0.8
    )


def _make_vector_inputs(spark, points: np.ndarray):
    table = pa.table(
        {"id": [f"N{i}" for i in range(len(points))], "vector": list(points)}
    )
    return spark.createDataFrame(table), _normalize_vectors(
        zip(table["id"].to_pylist(), points)
    )


def test_persisted_index_handles_duplicate_and_unclustered_vectors(spark, tmp_path):
    points = np.random.default_rng(5).normal(size=(1200, 64))
    points[::3] = points[0]
    vectors, by_id = _make_vector_inputs(spark, points)
    VectorIndex.build(vectors, str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    assert index.entries.count() == 801
    assert sorted(row.id for row in index.members.collect()) == sorted(by_id)
    assert (
        _validate_and_compute_recall(
            related_articles(vectors, index, 10), _compute_pairwise_distances(by_id)
        )
        >= 0.9
    )


@pytest.mark.parametrize("crowded", [0, 6_000])
def test_full_recall_on_random_vectors_and_dense_cluster(spark, tmp_path, crowded):
    points = np.random.default_rng(7).normal(size=(10_000, 64))
    points[:crowded] = points[-1] + 0.3 * points[:crowded]
    vectors, by_id = _make_vector_inputs(spark, points)
    related = related_articles(vectors, VectorIndex.build(vectors, str(tmp_path)), 10)
    actual = [
        tuple(row) for row in related.select("news_id", "related_news_id").collect()
    ]

    matrix = np.array(list(by_id.values()))
    expected = set()
    for start in range(0, len(matrix), 1000):
        closest = np.argpartition(matrix[start : start + 1000] @ matrix.T, -11)[:, -11:]
        expected |= {
            (f"N{a}", f"N{b}")
            for a, row in enumerate(closest, start)
            for b in row
            if a != b
        }
    recall = len(expected.intersection(actual)) / len(expected)
    assert (recall, len(actual)) == (1, 100_000)


@pytest.mark.parametrize("size", [5_000, 40_000])
def test_search_scans_bounded_rows_regardless_of_index_size(
    spark, tmp_path, configure, size
):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(size // 50, 16)).repeat(50, axis=0)
    vectors, by_id = _make_vector_inputs(
        spark, points + 0.2 * rng.normal(size=points.shape)
    )
    index = VectorIndex.build(vectors, str(tmp_path), cell_rows=64)
    assert index.cells.agg(F.sum("rows"), F.max("rows") <= 64).first() == (size, True)

    configure({"spark.sql.adaptive.enabled": "false"})
    hits = index.search(vectors.filter("id = 'N7'"), 10, probes=10)
    ranked = hits.select("query_id", "result_rank", "candidate_id", "distance")
    distances = {
        "N7": {
            candidate: 1 - vector @ by_id["N7"] for candidate, vector in by_id.items()
        }
    }
    assert _validate_and_compute_recall(ranked, distances) >= 0.9
    assert all(count <= 2 * 10 * 64 for count in get_scan_row_counts(ranked)) and any(
        get_scan_row_counts(ranked)
    )


def test_query_vector_is_not_shuffled_per_probed_cell(spark, tmp_path):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(20, 64)).repeat(150, axis=0) + 0.4 * rng.normal(
        size=(3000, 64)
    )
    vectors, _ = _make_vector_inputs(spark, points)
    index = VectorIndex.build(vectors, str(tmp_path), cell_rows=8)
    metrics = measure_stage_metrics(
        spark, lambda: related_articles(vectors, index, 1).collect()
    )
    assert metrics["rows"] < 30 * len(points)


def test_near_duplicates_below_float32_precision_are_ranked_exactly():
    points = 1 + 1e-5 * np.random.default_rng(9).normal(size=(600, 64))
    ids = np.arange(len(points))
    table = pa.table(
        {"id": ids, "vector": list(points), "ball": ids % 7, "reach": [2.0] * 600}
    )
    actual = nearest_in_balls(table, table, 5)
    ranked = nearest_in_block(table, table, 600).sort_by(
        [(name, "ascending") for name in ("query_id", "distance", "candidate_id")]
    )
    assert actual == ranked.filter(np.tile(ids < 5, 600))


def test_batch_exact_search_avoids_nested_loop_join(spark, example_dir):
    request_rows = [(i, "", make_embedding(float(i % 2), 1.0)) for i in range(2000)]
    requests = spark.createDataFrame(request_rows, INPUT_SCHEMAS["search_requests"])
    articles = Marts(spark, example_dir)["searchable_vectors"]
    top_hits = nearest(select_valid_vectors(requests, "request_id"), articles, 1)
    assert not re.search("NestedLoop|Cartesian", get_executed_plan(top_hits))
    assert collect_as_dict(top_hits, "query_id", "candidate_id") == dict(
        enumerate(["N80", "N72"] * 1000)
    )


def test_learned_embeddings_cluster_articles_by_category(
    spark, sql, small_dir, tmp_path
):
    rows = queries.article_text_embedder(spark, small_dir, tmp_path).collect()
    category = dict(sql(small_dir).rows("news_articles", "news_id, category"))
    matrix = np.array([row.embedding for row in rows])
    assert all(
        norm == 0 or norm == approx(1) for norm in np.linalg.norm(matrix, axis=1)
    )
    closest = (matrix @ matrix.T - 3 * np.eye(len(rows))).argmax(axis=1)
    pairs = [
        (category[row.news_id], category[rows[i].news_id])
        for row, i in zip(rows, closest)
    ]
    assert (
        np.mean([label == neighbour_label for label, neighbour_label in pairs if label])
        >= 0.6
    )

    query_texts = spark.createDataFrame(
        [(rows[0].content.upper(),), ("zzz?",)], ["content"]
    )
    model = spark.read.parquet(str(tmp_path / "word_vectors"))
    embeddings = collect_as_dict(
        embed_texts(query_texts, model), "content", "embedding"
    )
    assert embeddings[rows[0].content.upper()] == approx(rows[0].embedding, abs=1e-6)
    assert embeddings["zzz?"] == [0] * DIMENSIONS


def test_all_articles_are_embedded_and_identical_texts_share_embeddings(
    spark, sql, any_dir
):
    rows = queries.article_text_embedder(spark, any_dir).collect()
    assert len(rows) == len(sql(any_dir).rows("news_articles"))
    by_text = {row.content.lower(): row.embedding for row in rows}
    assert all(row.embedding == by_text[row.content.lower()] for row in rows)


def test_word_unique_to_one_article_retrieves_that_article(spark, small_dir, tmp_path):
    articles = queries.article_text_embedder(spark, small_dir, tmp_path).collect()
    model = spark.read.parquet(str(tmp_path / "word_vectors"))
    rare_words = embed_texts(
        model.filter("texts = 1").selectExpr("word AS content"), model
    ).collect()
    query_matrix, article_matrix = (
        np.array([row.embedding for row in rows]) for rows in (rare_words, articles)
    )
    closest = (query_matrix @ article_matrix.T).argmax(axis=1)
    hits = [
        word.content in articles[i].content.casefold()
        for word, i in zip(rare_words, closest)
    ]
    assert np.mean(hits) >= 0.9


def test_single_article_corpus_produces_unit_norm_embedding(spark):
    texts = spark.createDataFrame([("Night ferry",)], ["content"])
    (row,) = embed_texts(texts, fit_word_vectors(texts)).collect()
    assert np.linalg.norm(row.embedding) == approx(1)
