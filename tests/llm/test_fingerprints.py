"""Tests comparing bottom-k sketches with exact shingle sets."""

from __future__ import annotations

from random import Random

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from sparkmart.llm import fingerprints
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    PLAIN_TEXT,
    make_documents_df,
    generate_random_text,
    split_words,
)
from tests.rows import collect_as_dict


def _get_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def _estimate_similarity(spark, pairs: list[tuple], size: int) -> list[tuple]:
    sketches = [
        fingerprints.sketch(F.col(name), size=size).alias(name) for name in "ab"
    ]
    a, b = F.col("a"), F.col("b")
    metrics = fingerprints.jaccard_similarity(a, b, size), fingerprints.containment(
        a, b, size
    )
    df = spark.createDataFrame(pairs, "a string, b string").select(*sketches)
    return df.select(*metrics, fingerprints.distinct_shingles(a, size)).collect()


def _compute_exact_similarity(left: str | None, right: str | None) -> tuple:
    a, b = _get_shingles(left), _get_shingles(right)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_similarity_is_exact_for_short_texts(spark):
    texts = [
        None,
        " ",
        "two words",
        PLAIN_TEXT,
        PLAIN_TEXT.upper() + "\tagain and again",
        "a " * 30,
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert _estimate_similarity(spark, pairs, 64) == [
        approx(_compute_exact_similarity(*pair)) for pair in pairs
    ]


def test_long_text_estimates_are_unbiased_and_within_error_bound(spark):
    rng = Random(1)
    prefixes = [generate_random_text(rng, rng.randrange(300, 2000)) for _ in range(60)]
    pairs = [
        (
            f"{text} {generate_random_text(rng, 500)}",
            f"{text} {generate_random_text(rng, 900)}",
        )
        for text in prefixes
    ]
    expected = np.array([_compute_exact_similarity(*pair) for pair in pairs])
    errors = np.array(_estimate_similarity(spark, pairs, 256)) - expected
    errors[:, 2] /= expected[:, 2]
    assert np.abs(errors.mean(axis=0)).max() < 0.025
    assert errors.std(axis=0).max() < 1.3 / 256**0.5


def test_merged_sketches_of_overlapping_chunks_match_full_document_sketch(spark):
    words = split_words(LONG_TEXT)
    chunks = [(1, " ".join(words[i : i + 104])) for i in range(0, len(words) - 4, 100)]
    documents = [(1, LONG_TEXT), (2, None), (None, PLAIN_TEXT)]
    chunk_sketches = fingerprints.fingerprint_documents(
        make_documents_df(spark, [*chunks, *documents[1:] * 2])
    )
    document_sketches = fingerprints.fingerprint_documents(
        make_documents_df(spark, documents)
    )
    expected = collect_as_dict(document_sketches, "doc_id", "sketch")
    assert (
        collect_as_dict(
            fingerprints.merge_sketches(chunk_sketches, ["doc_id"]), "doc_id", "sketch"
        )
        == expected
    )

    partial_sketches = [
        fingerprints.sketch(F.lit(" ".join(chunk)))
        for chunk in (words[:904], words[900:])
    ]
    assert (
        spark.range(1).select(fingerprints.merge(*partial_sketches)).first()[0]
        == expected[1]
    )


def test_handles_edge_cases_and_empty_input(odd, nothing, runs_python):
    result = fingerprints.fingerprint_documents(
        odd.withColumn("sketch", F.lit("stale"))
    )
    assert result.columns == [*odd.columns, "sketch", "distinct_shingles"]
    rows = result.withColumn(
        "hex", fingerprints.sketch_to_hex(F.col("sketch"))
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        assert len(row.sketch) == min(len(_get_shingles(row.text)), 64)
        assert row.distinct_shingles == approx(len(_get_shingles(row.text)), rel=0.4)
        assert row.hex == "".join(f"{value % 2**64:016x}" for value in row.sketch)
    assert fingerprints.fingerprint_documents(nothing).isEmpty()
    assert not runs_python(result)
