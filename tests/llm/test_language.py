"""Tests for CRF inference against brute-force enumeration, and for accuracy on held-out text."""

from __future__ import annotations

import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from sparkmart.llm import crf, language, queries
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, split_words


@pytest.fixture(scope="module")
def tagger(spark, small_dir) -> language.LanguageTagger:
    train_df = queries.read_documents(spark, small_dir).filter("doc_id % 2 = 0")
    return language.fit_language_tagger(train_df, sample_documents=200)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(7)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    scores = 2 * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(scores)), lengths.cumsum()[:-1]):
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        path_scores = [
            scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = crf.forward_backward(scores, transitions, crf.PackedSequences(lengths))
    assert actual == (approx(marginals), approx(transition_counts))


def test_identifies_languages_of_held_out_documents(spark, small_dir, corpus):
    rows = queries.document_languages(spark, small_dir).collect()
    held_out_by_id = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in corpus
    }
    assert sorted(row[:2] for row in rows) == sorted(held_out_by_id.items())
    assert (
        np.mean([r.lang_pred == corpus[r.doc_id]["lang"] for r in rows if r.held_out])
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_transitions_improve_word_accuracy_on_unseen_code_switched_text(
    spark, corpus, tagger
):
    rng = Random(8)
    lines = [
        (max(row["text"].split("\n"), key=len), row["lang"]) for row in corpus.values()
    ][1::2]
    spans = [
        ([w for w in split_words(line) if w.isalpha()][:8], lang)
        for line, lang in lines
    ]
    mixed = [
        rng.sample([span for span in spans if len(span[0]) == 8], 3) for _ in range(200)
    ]
    documents = make_documents_df(
        spark, enumerate(" ".join(w for span, _ in m for w in span) for m in mixed)
    )

    def compute_accuracy(model: language.LanguageTagger) -> float:
        words = language.label_words(documents, model).collect()
        assert len(words) == 200 * 24
        return np.mean(
            [row.language == mixed[row.doc_id][row.position // 8][1] for row in words]
        )

    baseline_tagger = language.LanguageTagger(
        **vars(tagger) | {"transitions": np.zeros((4, 4))}
    )
    assert compute_accuracy(tagger) > max(0.96, compute_accuracy(baseline_tagger))


def test_handles_edge_cases_and_empty_input(odd, nothing, tagger):
    rows = language.identify_languages(
        odd.withColumn("score", F.lit("stale")), tagger
    ).collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in tagger.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert rows[4] == rows[5]

    filtered = language.filter_by_language(odd, tagger, min_score=0)
    assert filtered.dtypes == odd.dtypes
    assert [row[:2] for row in filtered.collect()] == [
        r[:2] for r in rows if r.lang_pred != "und"
    ]
    assert language.filter_by_language(odd, tagger, ["xx"]).isEmpty()
    assert (
        language.label_words(odd.filter("doc_id BETWEEN 1 AND 4"), tagger).count() == 1
    )
    assert language.identify_languages(nothing, tagger).isEmpty()


def test_predicts_undetermined_without_usable_training_labels(spark, odd, nothing):
    invalid_df = make_documents_df(
        spark, [(1, "words", None), (2, None, "en"), (3, "1 2", "fr")], "lang"
    )
    for train_df in (nothing, invalid_df):
        predictions = language.identify_languages(
            odd, language.fit_language_tagger(train_df)
        )
        assert predictions.select("lang_pred", "score").distinct().collect() == [
            ("und", 0)
        ]


def test_fits_on_duplicates_of_a_single_labelled_word(spark):
    train_df = make_documents_df(
        spark, [(1, "語", "zh")] * 5000 + [(2, "anything", None)], "lang"
    )
    tagger = language.fit_language_tagger(train_df, sample_documents=1)
    predictions = language.identify_languages(train_df, tagger)
    assert predictions.select("lang_pred", "score").distinct().collect() == [("zh", 1)]
