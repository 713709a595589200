"""Tests for exact deduplication and the Bloom filters that avoid shuffling most rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkmart.llm import queries
from sparkmart.llm.bloom import BloomFilter
from sparkmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from sparkmart.llm.sql_definitions import EXACT_DUPLICATES_SQL
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.rows import collect_as_dict


def test_duplicate_groups_match_reference_sql(spark, small_dir, stated, runs_python):
    groups = queries.exact_duplicates(spark, small_dir)
    assert_same_rows(
        groups, stated(EXACT_DUPLICATES_SQL, queries.read_documents(spark, small_dir))
    )
    assert not runs_python(groups)


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a\t\r\n b",
        "a\x0cb",
        " a b",
        "\n\na b",
        "A b",
        "a\u00a0b",
        "ab",
        None,
        "",
    ]
    groups = find_exact_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert collect_as_dict(groups, "doc_id", "keep_id") == dict(
        enumerate([0, 0, 0, 3, 3, 5, 6, 7, 8, 8])
    )


@pytest.mark.parametrize("max_filter_bytes", [8, 2**20])
def test_deduplicates_edge_cases_regardless_of_filter_size(
    odd, stated, max_filter_bytes
):
    groups = find_exact_duplicate_groups(odd, max_filter_bytes=max_filter_bytes)
    assert_same_rows(groups, stated(EXACT_DUPLICATES_SQL, odd.select("doc_id", "text")))
    deduplicated = drop_exact_duplicates(odd, max_filter_bytes=max_filter_bytes)
    assert deduplicated.dtypes == odd.dtypes
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in (1, 5, 6, 10)]
    assert_same_rows([row[:2] for row in deduplicated.collect()], expected)


def test_handles_empty_input(nothing, runs_python):
    assert find_exact_duplicate_groups(nothing).isEmpty()
    deduplicated = drop_exact_duplicates(nothing)
    assert deduplicated.isEmpty() and not runs_python(deduplicated)


@pytest.mark.usefixtures("as_if_large")
def test_bloom_filter_finds_all_duplicates_with_few_false_positives_under_skew(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id < 20_000, -1)
        .when(row_id < 26_000, F.floor(row_id / 2))
        .otherwise(row_id)
    )
    df = spark.range(60_000).withColumn("key", key)
    candidates, unique_rows = BloomFilter.of_repeats(df, "key").split(df, "key")
    assert unique_rows.agg(F.min("id")).first()[0] >= 26_000
    assert candidates.count() == 60_000 - unique_rows.count() < 26_000 + 340
    assert BloomFilter.of_repeats(df, "key", max_bytes=100).words.count() == 8
