"""Helpers for order-insensitive result comparison, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession

from sparkmart.plans.sql_definitions import definitions, resolve_dependency_order
from sparkmart.sources.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>"}


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that two results contain the same rows, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


class SqlResults:
    """Runs the SQL definitions in DuckDB against one data directory and caches the results."""

    def __init__(self, data_dir: str) -> None:
        self.database = duckdb.connect()
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                self.database.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )

    def rows(self, name: str, select: str = "*") -> list[tuple]:
        """Return the rows of a SQL definition, with an optional projection."""
        for table in resolve_dependency_order(name):
            self.database.execute(
                f"CREATE TABLE IF NOT EXISTS {table} AS {definitions()[table]}"
            )
        return self.database.sql(f"SELECT {select} FROM {name}").fetchall()

    def assert_matches(self, actual: DataFrame, name: str) -> None:
        """Assert that a DataFrame matches the schema and rows of a SQL definition."""
        expected = self.rows(name)
        schema = self.database.sql(f"DESCRIBE {name}").fetchall()
        dtypes = [
            (column, _SPARK_TYPES.get(dtype, dtype.lower()))
            for column, dtype, *_ in schema
        ]
        assert actual.dtypes == dtypes, f"{actual.dtypes} != {dtypes}"
        assert_same_rows(actual, expected)


def planned(rows: DataFrame) -> str:
    """Return the physical plan of a query."""
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue()


def get_executed_plan(rows: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    rows.collect()
    return planned(rows).split("== Initial Plan ==")[0]


def get_scan_row_counts(rows: DataFrame) -> list[int]:
    """Return each scan's output row count. The query must have been collected with AQE disabled."""
    scans = rows._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [
        scans.apply(i).metrics().get("numOutputRows") for i in range(scans.size())
    ]
    return [metric.get().value() for metric in metrics if metric.isDefined()]


def measure_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> dict[str, int]:
    """Run ``action`` and return shuffle write ``rows`` and ``bytes`` and peak stage ``memory``."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Long-running sessions evict skipped stages immediately; they do not affect the metrics.
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    stages = list(map(store.lastStageAttempt, stage_ids))
    return {
        "rows": sum(stage.shuffleWriteRecords() for stage in stages),
        "bytes": sum(stage.shuffleWriteBytes() for stage in stages),
        "memory": max(stage.peakExecutionMemory() for stage in stages),
    }
