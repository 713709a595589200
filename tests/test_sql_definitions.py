"""Check query results against their SQL definitions on typical, edge-case and empty inputs."""

from __future__ import annotations

from collections.abc import Collection

import pytest
from pyspark.sql import DataFrame

from sparkmart.crm import queries as crm
from sparkmart.news import queries as news
from sparkmart.plans.sql_definitions import definitions, build_standalone_sql
from sparkmart.reports import queries as reports
from sparkmart.search import queries as search
from sparkmart.session import map_concurrently
from sparkmart.shop import queries as shop
from sparkmart.streaming import queries as streaming
from tests.compare import assert_same_rows

SQL_DEFINED_QUERIES = {
    name: query
    for module in (shop, news, crm, reports, search, streaming)
    for name, query in vars(module).items()
    if name in definitions()
}

HOT_KEY_QUERIES = [
    "shop_events_flat",
    "shop_funnel_items",
    "channel_attribution",
    "last_non_direct_attribution",
    "next_category",
    "crm_people",
    "crm_opportunities",
    "category_performance",
    "pre_disengagement_reads",
]

TIMESTAMP_QUERIES = [
    "shop_sessions",
    "news_impressions",
    "reader_disengagement",
    "stream_category_engagement",
]


@pytest.fixture
def compare(spark, sql, subtests):
    """Return a helper that runs queries concurrently and checks each against SQL in a subtest."""

    def assert_queries_match_sql(names: Collection[str], data_dir: str) -> None:
        def run_query(name: str) -> DataFrame:
            result_df = SQL_DEFINED_QUERIES[name](spark, data_dir)
            result_df.collect()
            return result_df

        for name, result_df in zip(names, map_concurrently(spark, run_query, names)):
            with subtests.test(name):
                sql(data_dir).assert_matches(result_df, name)

    return assert_queries_match_sql


def test_queries_match_sql_definitions(compare, any_dir):
    compare(SQL_DEFINED_QUERIES, any_dir)


def test_kpis_match_sql_definition(spark, sql, any_dir):
    kpis_df = reports.report_kpis(spark, any_dir)
    sql(any_dir).assert_matches(kpis_df.drop("label", "definition"), "kpi_values")


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_splitting_preserves_results(compare, odd_dir):
    compare(HOT_KEY_QUERIES, odd_dir)


def test_results_are_independent_of_session_time_zone(compare, odd_dir, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Marquesas"})
    compare(TIMESTAMP_QUERIES, odd_dir)


def test_standalone_sql_depends_only_on_input_tables(sql, odd_dir):
    sql_reference = sql(odd_dir)
    standalone_rows = sql_reference.database.sql(
        build_standalone_sql("crm_contacts")
    ).fetchall()
    assert_same_rows(standalone_rows, sql_reference.rows("crm_contacts"))
