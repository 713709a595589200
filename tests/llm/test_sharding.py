"""Tests for histogram sort, checked against `orderBy`, and the shards it produces."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pytest import approx

from sparkmart.llm import queries
from sparkmart.llm.histogram_sort import histogram_sort
from sparkmart.llm.sharding import shard_documents, write_shards
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_random_text


def _validate_and_measure_shards(rows: list) -> Counter:
    """Assert that slots are contiguous within each shard and return the shard sizes."""
    sizes, next_slot = Counter(), Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
        sizes[row.shard] += row.size
    return sizes


def test_skewed_keys_are_sorted_into_balanced_partitions(spark):
    random = Random(2)
    names = [None, "", "a", "a\x00", "a\x00b", "a\x01", "é", "https://example.org/" * 5]
    numbers = [
        None,
        -(2**63),
        2**63 - 1,
        *[sign * 3**n for n in range(39) for sign in (1, -1)],
    ]
    rows = [
        (name, number, random.randrange(50)) for name in names for number in numbers
    ]
    df = spark.createDataFrame(
        random.sample(rows, len(rows)), "a string, b long, c long"
    )
    sorted_df = histogram_sort(df, ["a", "b"], F.col("c"), parts=3, tolerance=0)
    assert get_executed_plan(sorted_df).count("Exchange") == 1

    actual = sorted_df.collect()
    assert [row.row for row in actual] == df.orderBy("a", "b").collect()
    assert [row.part for row in actual] == sorted(row.part for row in actual)
    for partition in range(3):
        partition_rows = [row for row in actual if row.part == partition]
        *prefix_sums, total = accumulate(
            (row.weight for row in partition_rows), initial=0
        )
        assert [(row.rows_before, row.weight_before) for row in partition_rows] == list(
            enumerate(prefix_sums)
        )
        assert total == approx(sum(row[2] for row in rows) / 3, abs=49)


def test_shards_are_balanced_with_many_duplicates(spark, tmp_path):
    random = Random(4)
    duplicate_text = "copy " * 20
    texts = [
        generate_random_text(random, random.randrange(20)) if i % 3 else duplicate_text
        for i in range(15_000)
    ]
    sharded_df = shard_documents(
        make_documents_df(spark, enumerate(texts)), 5, tolerance=0.002
    )
    sizes = _validate_and_measure_shards(sharded_df.collect())
    assert sizes == approx(dict.fromkeys(range(5), sizes.total() / 5), rel=0.002)
    manifest_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert {row.shard: row.bytes for row in manifest_df.collect()} == sizes


def test_corpus_shards_are_complete_and_balanced(spark, small_dir, corpus):
    rows = queries.document_shards(spark, small_dir).collect()
    texts = {doc_id: row["text"].encode() for doc_id, row in corpus.items()}
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes") for i, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    sizes = _validate_and_measure_shards(rows)
    max_doc_size = max(row.size for row in rows)
    assert sizes == approx(dict.fromkeys(range(8), sizes.total() / 8), abs=max_doc_size)


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    sharded_df = shard_documents(odd.withColumn("shard", F.lit("stale")), 20)
    assert sharded_df.columns == [*odd.columns, "shard", "size", "slot"]
    rows = sharded_df.collect()
    assert_same_rows([row[:2] for row in rows], EDGE_CASE_ROWS)
    assert _validate_and_measure_shards(rows).total() == sum(
        len((text or "").encode()) + 1 for _, text in EDGE_CASE_ROWS
    )
    assert len({row.shard for row in rows if row.doc_id == 5}) == 1
    assert {row.shard for row in rows} <= set(range(20))
    assert shard_documents(nothing, 8).isEmpty()


def test_rejects_key_types_without_byte_ordering(nothing):
    with pytest.raises(TypeError, match="double"):
        shard_documents(nothing, 2, keys=[F.lit(0.5)])
