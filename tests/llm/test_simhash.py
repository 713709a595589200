"""Tests for SimHash grouping and its Golay blocking keys, checked against all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sparkmart.llm import golay, queries
from sparkmart.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_random_text,
    split_words,
)


def _compute_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _label_connected_components(num_nodes: int, edges) -> list[int]:
    labels, edges = list(range(num_nodes)), list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def _cluster_brute_force(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    edges = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return _label_connected_components(len(values), edges.tolist())


def test_words_within_two_bits_share_a_codeword_and_random_words_rarely_collide(spark):
    def get_indices(word):
        return golay.codeword_indices(word, golay.syndrome(word))

    # The first 2,048 words are sufficient: they cover every syndrome and the code is linear.
    words_df = spark.range(2048).select(F.col("id").bitwiseXOR(0x5A5000).alias("word"))
    flips = F.explode(F.lit(golay.bit_flip_masks(23, 2))).alias("flip")
    pairs_df = words_df.select("word", get_indices(F.col("word")).alias("own"), flips)
    near_indices = get_indices(F.col("word").bitwiseXOR(F.col("flip")))
    random_indices = get_indices(F.pmod(F.xxhash64("word", "flip"), F.lit(2**23)))
    overlap_rates = [
        F.avg(F.arrays_overlap("own", other).cast("int"))
        for other in (near_indices, random_indices)
    ]
    near_rate, random_rate, sizes = pairs_df.agg(
        *overlap_rates, F.collect_set(F.size("own"))
    ).first()
    assert near_rate == 1 and random_rate < 0.01 and sorted(sizes) == [1, 6]


@pytest.mark.parametrize(
    ("distance", "crowded_bucket"),
    [(1, 4), (2, 10**6), (2, 1), (2, 8), (3, 10**6), (3, 8)],
)
def test_connected_components_match_brute_force(spark, distance, crowded_bucket):
    random = Random(distance)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for cluster_size in [150, *[3] * 120]:
        centre = random.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = random.sample(range(64), random.randrange(4))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    node_ids = {_to_signed_int64(value): i for i, value in enumerate(fingerprints)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in node_ids], "fingerprint long"
    )
    edges = (
        build_fingerprint_edges(fingerprints_df, distance, crowded_bucket)
        .distinct()
        .collect()
    )
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    actual = _label_connected_components(
        len(fingerprints), [(node_ids[a], node_ids[b]) for a, b in edges]
    )
    assert actual == _cluster_brute_force(list(fingerprints), distance)


def test_corpus_groups_match_brute_force(spark, small_dir, corpus):
    ids = sorted(corpus)
    fingerprints = [_compute_simhash(corpus[doc_id]["text"]) for doc_id in ids]
    labels = _cluster_brute_force(fingerprints, 2)
    sizes = Counter(labels)
    expected = [
        (i, f"{fp:016x}", ids[label], sizes[label])
        for i, fp, label in zip(ids, fingerprints, labels)
    ]
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_document_per_group_with_many_near_duplicates(spark):
    random = Random(3)
    base_text = generate_random_text(random, 1500)
    texts = [
        (
            generate_random_text(random, 40)
            if i % 3
            else f"{base_text} {generate_random_text(random, 3)}"
        )
        for i in range(450)
    ]
    labels = _cluster_brute_force(list(map(_compute_simhash, texts)), 2)
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(deduplicated_df, [(i, texts[i]) for i in set(labels)])
    assert 300 < len(set(labels)) < 320


def test_handles_edge_case_rows(odd):
    group_ids = [1, 1, 1, 4, 5, 5, 5, 7, 7, None, 5, -(2**63), 2**63 - 1]
    sizes = [3, 3, 3, 1, 4, 4, 4, 1, 1, 1, 4, 1, 1]
    fingerprint_rows = [
        (doc_id, _to_signed_int64(_compute_simhash(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (*row, group_id, size)
        for row, group_id, size in zip(fingerprint_rows, group_ids, sizes)
    ]
    assert_same_rows(find_near_duplicate_groups(odd), expected)
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.dtypes == odd.dtypes
    expected_retained = [
        row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (1, 2, 5, 6, 10)
    ]
    assert_same_rows([row[:2] for row in deduplicated_df.collect()], expected_retained)


def test_empty_input_returns_empty_output(nothing):
    assert (
        find_near_duplicate_groups(nothing).isEmpty()
        and drop_near_duplicates(nothing).isEmpty()
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        build_fingerprint_edges(spark.range(1).toDF("fingerprint"), 4)
