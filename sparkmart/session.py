"""Spark session setup and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 6

# Static configs that must be set before the application starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A full build compiles far more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied unless already set by the cluster or the caller.
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Event logs compress so well that even a few megabytes of Parquet justify several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming state is kept indefinitely to handle late data, so store it on disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession tuned for these jobs; ``settings`` override the library defaults.

    Leave ``master`` unset under ``spark-submit``. The models also run in any other session.
    """
    builder = SparkSession.builder.appName("sparkmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key in _PREFERRED_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, _PREFERRED_SETTINGS[key])
    return spark


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the independent Spark jobs ``job(item)`` concurrently and return results in input order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_dependency_order(
    spark: SparkSession,
    job: Callable[[str], None],
    upstream: Mapping[str, Iterable[str]],
) -> None:
    """Run ``job(name)`` for each key of ``upstream`` once its dependencies have completed.

    After a failure, no new jobs start, but running jobs are allowed to finish.
    """
    sorter = TopologicalSorter(
        {name: upstream.keys() & deps for name, deps in upstream.items()}
    )
    sorter.prepare()
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    running = {}
    try:
        while sorter.is_active():
            for name in sorter.get_ready():
                running[pool.submit(inheritable_thread_target(spark)(job), name)] = name
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                future.result()
                sorter.done(running.pop(future))
    finally:
        pool.shutdown(cancel_futures=True)
