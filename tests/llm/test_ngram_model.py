"""Tests for the log-frequency filter and n-gram language model, checked against exact counts."""

from __future__ import annotations

import zlib
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest
from pytest import approx

from sparkmart.llm import queries
from sparkmart.llm.log_frequency_filter import LogFrequencyFilter
from sparkmart.llm.ngram_model import (
    fit_ngram_model,
    score_documents,
    score_unigram_baseline,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_random_text,
    split_words,
)
from tests.rows import collect_as_dict

_END_TOKEN = " "


def _tokenize(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), _END_TOKEN]


def _compute_baseline_score(counts: Counter, text: str | None) -> tuple[int, float]:
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    token_counts = [counts[token] for token in _tokenize(text)]
    return sum(map(bool, token_counts)), sum(
        log10((count + 0.5) / denominator) for count in token_counts
    )


def test_filter_never_underestimates_and_rarely_overestimates():
    random = np.random.default_rng(9)
    layout = LogFrequencyFilter()
    keys, absent_keys = random.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = random.zipf(2.5, len(keys))
    filter_bytes = layout.build(keys, counts)
    quantised = layout.counts(layout.levels(counts))
    assert quantised == approx(counts, rel=layout.base**0.5 - 1)
    extent = np.full(len(keys), 3), np.full(len(keys), len(filter_bytes))
    estimates, absent_estimates = (
        layout.query(b"..." + filter_bytes, *extent, batch)
        for batch in (keys, absent_keys)
    )
    assert (estimates >= quantised).all()
    assert (estimates > quantised).mean() < 0.015 and (
        absent_estimates > 0
    ).mean() < 0.015
    assert len(filter_bytes) < 2 * len(keys)


@pytest.mark.parametrize("max_broadcast_bytes", [2**30, 0])
def test_large_filter_scores_match_quantised_counts(spark, max_broadcast_bytes):
    random = Random(10)
    layout = LogFrequencyFilter(bits_per_entry=64)
    texts = [
        generate_random_text(random, random.randrange(60), vocabulary=25)
        for _ in range(150)
    ] + ["new v1"]
    exact_counts = Counter()
    for text in texts[:100]:
        tokens = [_END_TOKEN, *_tokenize(text)]
        ends = range(2, len(tokens) + 1)
        exact_counts.update(
            tuple(tokens[end - n : end]) for end in ends for n in (1, 2, 3) if n <= end
        )
    counts = Counter(
        dict(
            zip(exact_counts, layout.counts(layout.levels(list(exact_counts.values()))))
        )
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    denominator = round(sum(unigram_counts)) + 0.5 * (len(unigram_counts) + 1)

    def score(text: str) -> float:
        tokens = (_END_TOKEN, *_tokenize(text))
        log_prob = 0
        for end in range(2, len(tokens) + 1):
            prob = (counts[tokens[end - 1 : end]] + 0.5) / denominator
            for ngram in (tokens[end - n : end] for n in (2, 3) if n <= end):
                if context_count := counts[ngram[:-1]]:
                    weight = 0.5 * context_count / (context_count + 20)
                    prob = weight * counts[ngram] / context_count + (1 - weight) * prob
            log_prob += log10(prob)
        return log_prob

    docs_df = make_documents_df(spark, enumerate(texts))
    model = fit_ngram_model(
        docs_df.filter("doc_id < 100"), order=3, layout=layout, shard_bytes=5000
    )
    assert model.shards.count() > 5
    scored_df = score_documents(docs_df, model, max_broadcast_bytes=max_broadcast_bytes)
    assert collect_as_dict(scored_df, "doc_id", "score") == approx(
        dict(enumerate(map(score, texts)))
    )


def test_corpus_baseline_is_exact_and_model_outperforms_it(spark, small_dir, corpus):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in corpus}
    texts = {doc_id: row["text"] for doc_id, row in corpus.items()}
    counts = Counter(
        t for i, text in texts.items() if not held_out[i] for t in _tokenize(text)
    )
    expected = []
    for doc_id, text in texts.items():
        known_tokens, base_score = _compute_baseline_score(counts, text)
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                len(_tokenize(text)),
                known_tokens,
                counts.total(),
                base_score,
            )
        )
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    random = Random(11)
    walks = [np.cumsum(random.choices((1, 2), k=80)) % 50 for _ in range(61)]
    texts = [
        " ".join(map(str, walk))
        for walk in [*walks, random.sample(list(walks[-1]), 80)]
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    scored_df = score_documents(
        docs_df.filter("doc_id >= 60"), fit_ngram_model(docs_df.filter("doc_id < 60"))
    )
    perplexity = collect_as_dict(scored_df, "doc_id", "perplexity")
    assert perplexity[60] < 6 and perplexity[61] > 50


@pytest.mark.parametrize("max_broadcast_bytes", [2**30, -1])
def test_handles_edge_case_rows_and_empty_input(odd, nothing, max_broadcast_bytes):
    options = {"max_broadcast_bytes": max_broadcast_bytes}
    model = fit_ngram_model(odd.filter("doc_id < 6"), shard_bytes=4)
    counts = Counter(
        t
        for i, text in EDGE_CASE_ROWS
        if i is not None and i < 6
        for t in _tokenize(text)
    )
    expected = [
        (doc_id, *_compute_baseline_score(counts, text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(score_unigram_baseline(odd, model, **options), expected)
    assert all(
        row.score < 0 for row in score_documents(odd, model, **options).collect()
    )
    assert score_documents(nothing, model, **options).isEmpty()
    empty_model_scores = [
        (doc_id, len(_tokenize(text)), 0.0, 1.0) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        score_documents(odd, fit_ngram_model(nothing), **options), empty_model_scores
    )
