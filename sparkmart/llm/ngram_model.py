"""Score documents with an n-gram language model stored in a log-frequency Bloom filter.

Text is split on ASCII whitespace, ASCII-lowercased, and terminated with an end token, which also
serves as the context for the first word. N-grams are keyed by 64-bit hashes. Tasks pre-aggregate
counts per chunk of text and shuffle them to shards by hash range. Each shard merges the counts
incrementally and builds its own part of the filter, so no n-gram is pruned and no task holds more
than one shard, even when n-gram frequencies are skewed.

A token's probability starts from its unigram estimate with add-0.5 smoothing. It is then
interpolated with each higher-order estimate, using a weight that grows with the context count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.batches import (
    to_binary_array,
    to_python_list,
    from_binary_array,
    iter_chunks,
    lengths_to_offsets,
    positions_in_segments,
    set_default_arrow_batch_size,
    split_words,
)
from sparkmart.llm.columns import select_id_and_text
from sparkmart.llm.log_frequency_filter import LogFrequencyFilter, mix64
from sparkmart.llm.sharded_lookup import (
    MAX_BROADCAST_BYTES,
    ShardedTable,
    split_by_shard,
    estimate_text_bytes,
)
from sparkmart.sources.scratch import materialize

NGRAM_ORDER = 2
# Input text size per shard for a single n-gram order; roughly one million n-grams.
SHARD_BYTES = 8 * 2**20

# Words never contain spaces, so the hash of a space is safe to use for the end token.
_END_TOKEN_HASH = xxhash.xxh3_64_intdigest(b" ")
# Sentinel for n-grams that would extend past the start of a text.
_NO_NGRAM = 0
_COUNT_BATCH_SIZE = 2**20
_SHARD_SCHEMA = (
    "shard bigint, filter binary, word_counts binary, words bigint, tokens bigint, "
    "quantised_tokens double"
)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram language model fitted on a corpus.

    Attributes:
        shards: Materialized filter shards, each with exact counts for its unigrams.
        shard_count: Number of hash ranges.
        order: Maximum n-gram length in tokens.
        layout: Filter configuration for quantising and storing counts.
        tokens: Total number of tokens in the corpus.
        vocabulary: Number of distinct tokens.
        quantised_tokens: Sum of the quantised unigram counts.
    """

    shards: DataFrame
    shard_count: int
    order: int
    layout: LogFrequencyFilter
    tokens: int
    vocabulary: int
    quantised_tokens: int


def fit_ngram_model(
    documents: DataFrame,
    *,
    order: int = NGRAM_ORDER,
    layout: LogFrequencyFilter = LogFrequencyFilter(),
    shard_bytes: int = SHARD_BYTES,
) -> NgramModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens, without truncating texts.

    Null text is treated as empty and contributes only an end token. Duplicate rows are counted
    each time, and extra columns are ignored. Empty input yields a model that assigns probability 1
    to the unknown token.
    """
    if order < 1:
        raise ValueError(f"order must be positive, got {order}")
    set_default_arrow_batch_size(documents.sparkSession)
    texts = select_id_and_text(documents).select("text")
    shard_count = estimate_text_bytes(texts) * order // shard_bytes + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ngrams, _ = _ngram_keys(chunk["text"], order)
            keys, counts = np.unique(ngrams[ngrams != _NO_NGRAM], return_counts=True)
            shard_ids, offsets = split_by_shard(keys, shard_count)
            packed = to_binary_array(keys, offsets), to_binary_array(
                counts.astype(np.uint32), offsets
            )
            yield pa.record_batch([shard_ids, *packed], ["shard", "keys", "counts"])

    def build_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = sum_counts_by_key(batches)
        is_unigram = keys & 1 == 1
        shard = {
            "shard": group_key[0].as_py(),
            "filter": layout.build(keys, counts),
            "word_counts": np.stack(
                [keys[is_unigram], counts[is_unigram]], axis=1
            ).tobytes(),
            "words": int(is_unigram.sum()),
            "tokens": int(counts[is_unigram].sum()),
            "quantised_tokens": float(
                layout.counts(layout.levels(counts[is_unigram])).sum()
            ),
        }
        yield pa.RecordBatch.from_pylist([shard])

    partial_counts = texts.mapInArrow(
        count_ngrams, "shard bigint, keys binary, counts binary"
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(build_shard, _SHARD_SCHEMA)
    )
    totals = shards.agg(
        F.sum("tokens"), F.sum("words"), F.round(F.sum("quantised_tokens"))
    ).first()
    return NgramModel(
        shards, shard_count, order, layout, *(int(total or 0) for total in totals)
    )


def score_documents(
    documents: DataFrame,
    model: NgramModel,
    *,
    context_weight: float = 0.5,
    context_prior: float = 20.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``score`` (log10 probability) and ``perplexity`` per row.

    A context's interpolation weight approaches ``context_weight`` as its count grows, reaching half
    that value at a count of ``context_prior``. The filter is broadcast if it fits within
    ``max_broadcast_bytes`` and queried with a distributed lookup otherwise; scores are identical.

    Null text is treated as empty, and texts are never truncated. Each input row produces one output
    row, regardless of its id or duplicates. Empty input returns no rows; extra columns are ignored.
    """
    if not 0 <= context_weight < 1 or context_prior <= 0:
        raise ValueError(
            "context_weight must be from 0 to below 1, and context_prior positive"
        )
    denominator = model.quantised_tokens + 0.5 * (model.vocabulary + 1)
    scorer = partial(
        _SmoothedScorer, model.order, denominator, context_weight, context_prior
    )
    shards = model.shards.select("shard", F.col("filter").alias("content"))
    scored = ShardedTable(shards, model.shard_count, model.layout.query).score(
        select_id_and_text(documents),
        scorer,
        "doc_id bigint, n_tokens bigint, score double",
        max_broadcast_bytes,
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def score_unigram_baseline(
    documents: DataFrame,
    model: NgramModel,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_known`` (in-vocabulary token count) and ``base_score`` per row.

    The score is the log10 probability from exact unigram counts with add-0.5 smoothing, a baseline
    for measuring the gain from higher-order n-grams. Input handling matches ``score_documents``.
    """
    shards = model.shards.select("shard", F.col("word_counts").alias("content"))
    return ShardedTable(shards, model.shard_count, _look_up_exact_counts).score(
        select_id_and_text(documents),
        partial(_BaselineScorer, model.tokens + 0.5 * (model.vocabulary + 1)),
        "doc_id bigint, n_known bigint, base_score double",
        max_broadcast_bytes,
    )


def sum_counts_by_key(
    batches: Iterable[pa.RecordBatch], merge_threshold: int = _COUNT_BATCH_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and their total counts, merging every ``merge_threshold`` keys."""

    def merge_runs(
        runs: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        all_keys, counts = map(np.concatenate, zip(*runs))
        keys, inverse = np.unique(all_keys, return_inverse=True)
        return keys, np.bincount(inverse, counts)

    runs, num_pending = [], 0
    for batch in batches:
        if num_pending >= merge_threshold:
            runs, num_pending = [merge_runs(runs)], 0
        keys = from_binary_array(batch["keys"], np.uint64)
        runs.append((keys, from_binary_array(batch["counts"], np.uint32)))
        num_pending += len(keys)
    keys, totals = merge_runs(runs)
    return keys, totals.astype(np.uint64)


class _SmoothedScorer:
    def __init__(
        self,
        order: int,
        denominator: float,
        weight: float,
        prior: float,
        chunk: pa.RecordBatch,
    ) -> None:
        self.denominator = denominator
        self.weight = weight
        self.prior = prior
        self.ids = chunk["doc_id"]
        self.keys, self.lengths = _ngram_keys(chunk["text"], order)

    def finish(self, values: np.ndarray) -> pa.RecordBatch:
        counts = values[0]
        probs = (counts + 0.5) / self.denominator
        for keys, estimated_counts in zip(self.keys[1:], values[1:]):
            context_counts = np.roll(counts, 1) * (keys != _NO_NGRAM)
            # An n-gram's count cannot exceed that of its prefix or suffix. Capping it removes most
            # Bloom filter false positives.
            counts = np.minimum(estimated_counts, np.minimum(counts, context_counts))
            probs += (
                self.weight
                * (counts - context_counts * probs)
                / (context_counts + self.prior)
            )
        scores = _sum_by_text(np.log10(np.minimum(probs, 1.0)), self.lengths)
        return pa.record_batch(
            {"doc_id": self.ids, "n_tokens": self.lengths, "score": scores}
        )


class _BaselineScorer:
    def __init__(self, denominator: float, chunk: pa.RecordBatch) -> None:
        self.denominator = denominator
        self.ids = chunk["doc_id"]
        (self.keys,), self.lengths = _ngram_keys(chunk["text"], 1)

    def finish(self, values: np.ndarray) -> pa.RecordBatch:
        n_known = _sum_by_text((values > 0).astype(np.int64), self.lengths)
        scores = _sum_by_text(np.log10((values + 0.5) / self.denominator), self.lengths)
        return pa.record_batch(
            {"doc_id": self.ids, "n_known": n_known, "base_score": scores}
        )


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys ending at each token (one row per order) and token counts per text.

    Unigram keys are odd; all other keys are even.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = to_python_list(words.distinct.cast(pa.binary()))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
    tokens = np.insert(hashes[words.index], words.counts.cumsum(), _END_TOKEN_HASH) | 1
    lengths = words.counts + 1
    keys = [tokens]
    for n in range(2, order + 1):
        # np.roll wraps around, so every text, including the first, is preceded by an end token.
        ngram_hashes = mix64(mix64(np.roll(keys[-1], 1)) + tokens) << 1
        keys.append(
            np.where(positions_in_segments(lengths) >= n - 2, ngram_hashes, _NO_NGRAM)
        )
    return np.stack(keys), lengths


def _look_up_exact_counts(
    stored: bytes, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's count by binary search over its shard's sorted (hash, count) pairs."""
    pairs = np.frombuffer(stored, [("hash", np.uint64), ("count", np.uint64)])
    indices = starts // pairs.itemsize
    remaining = sizes // pairs.itemsize
    while (half := remaining >> 1).any():
        indices += half * (pairs["hash"][indices + half] <= keys)
        remaining -= half
    return pairs["count"][indices] * (pairs["hash"][indices] == keys)


def _sum_by_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
