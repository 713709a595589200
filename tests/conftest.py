"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sparkmart import build_session
from tests.compare import SqlResults
from tests.odd_data import write_edge_case_tables
from tests.rows import write_tables
from tests.worked_example import write_example_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Use UTC because collected timestamps are converted to the local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-data code paths on small data: hot-key splitting, shuffle and skew joins."""
    configure(
        {
            "spark.sparkmart.hotGroupRows": "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example_dir(spark: SparkSession, tmp_path_factory) -> str:
    return write_example_tables(tmp_path_factory.mktemp("example"))


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sql() -> Callable[[str], SqlResults]:
    """Return a factory for SQL reference results, cached per data directory."""
    return cache(SqlResults)
