"""Shared corpus fixtures for the LLM tests."""

from __future__ import annotations

import re

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.compare import planned
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_colliding_columns


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    return with_colliding_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return make_documents_df(spark, [], "lang", "source")


@pytest.fixture(scope="session")
def corpus(small_dir) -> dict[int, dict]:
    """Return the documents in the small dataset, keyed by ``doc_id``."""
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def stated():
    """Return a function that runs reference SQL in DuckDB against a documents DataFrame."""

    def run_sql(statement: str, df: DataFrame) -> list[tuple]:
        return (
            duckdb.connect()
            .register("documents", df.toArrow())
            .sql(statement)
            .fetchall()
        )

    return run_sql


@pytest.fixture
def runs_python(spark, monkeypatch):
    """Return a check for Python operators in the plan of a result or any intermediate write."""
    written, df_class = [], type(spark.range(0))
    getter = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written.append(df) or getter(df))
    )
    python_node_re = re.compile("Python|Pandas|Arrow")
    return lambda result: any(
        python_node_re.search(planned(df)) for df in [result, *written]
    )
