"""Tests for removing boilerplate lines shared across many sites."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkmart.llm import boilerplate, queries
from sparkmart.llm.sql_definitions import TEXTS_WITHOUT_BOILERPLATE_SQL
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, PLAIN_TEXT, make_documents_df
from tests.rows import collect_as_dict


def test_boilerplate_removal_matches_reference_sql(
    spark, small_dir, stated, runs_python
):
    cleaned = queries.texts_without_boilerplate(spark, small_dir)
    expected = stated(
        TEXTS_WITHOUT_BOILERPLATE_SQL, queries.read_documents(spark, small_dir)
    )
    assert_same_rows(cleaned, expected)
    assert any(row[-1] for row in expected) and not runs_python(cleaned)


def test_removes_licence_lines_shared_by_a_few_sources(spark, small_dir):
    licences = [
        "Licensed under CC BY-NC 4.0.",
        "Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 3.",
    ]

    def find_licence_lines(df) -> set[str]:
        lines = df.select(F.explode(F.split("text", "\n")).alias("line"))
        return {
            row.line for row in lines.filter(F.col("line").isin(licences)).collect()
        }

    assert find_licence_lines(queries.read_documents(spark, small_dir)) == set(licences)
    assert not find_licence_lines(queries.texts_without_boilerplate(spark, small_dir))


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "accept cookies\nfirst\n\nour motto\naccept cookies", "a"),
        (2, "our motto\n\ntwo sites\n", "a"),
        (3, "our motto", "a"),
        (4, " accept cookies\r\n\ntwo sites\nAccept cookies", "b"),
        (5, "accept cookies", None),
    ]
    documents = make_documents_df(spark, rows, "host")
    cleaned = boilerplate.remove_boilerplate(documents, site="host", min_sites=3)
    assert collect_as_dict(cleaned, "doc_id", "text removed_lines") == {
        1: ("first\n\nour motto", 2),
        2: ("our motto\n\ntwo sites\n", 0),
        3: ("our motto", 0),
        4: ("\ntwo sites\nAccept cookies", 1),
        5: ("", 1),
    }


@pytest.mark.usefixtures("as_if_large")
def test_merged_low_precision_sketches_find_exact_boilerplate_lines(spark):
    site_counts = [20, *range(980, 1020), 4000]
    lines = spark.range(4000).select(
        F.explode(F.lit(site_counts)).alias("line_hash"), F.col("id").alias("site")
    )
    lines = lines.filter("site < line_hash").withColumn(
        "site_hash", F.xxhash64("site", "line_hash")
    )
    crawls = lines.filter("site < 700"), lines.filter("site > 300")
    crawl_sketches = [
        boilerplate.build_line_site_sketches(crawl, 8) for crawl in crawls
    ]
    sketches = boilerplate.merge_line_site_sketches(*crawl_sketches)
    estimates = dict(
        sketches.select("line_hash", F.hll_sketch_estimate("sites")).collect()
    )
    assert any((estimates[count] >= 1000) != (count >= 1000) for count in site_counts)

    actual = collect_as_dict(
        boilerplate.find_boilerplate_lines(lines, sketches, 1000, 8),
        "line_hash",
        "is_exact",
    )
    assert actual == {count: count < 4000 for count in site_counts if count >= 1000}


def test_handles_edge_cases_and_empty_input(odd, nothing):
    documents = odd.withColumns(
        {"source": F.col("doc_id"), "removed_lines": F.lit("stale")}
    )
    cleaned = boilerplate.remove_boilerplate(documents, min_sites=2)
    assert cleaned.columns == documents.columns
    expected = [
        (i, "", 1) if text == PLAIN_TEXT else (i, text, 0) for i, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(*row[:2], row.removed_lines) for row in cleaned.collect()], expected
    )
    assert boilerplate.remove_boilerplate(nothing).isEmpty()
