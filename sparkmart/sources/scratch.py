"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sparkmart.sources.files import ManagedDirectory, join_path

log = logging.getLogger(__name__)

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, ManagedDirectory] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    local_dir = ManagedDirectory(
        spark, tempfile.gettempdir(), "sparkmart-", temporary=True
    )
    sc.setCheckpointDir(local_dir.path)
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession) -> ManagedDirectory:
    """Create a shared temporary directory, deleted on application exit unless removed earlier."""
    return ManagedDirectory(
        spark, join_path(get_shared_dir(spark), "sparkmart-scratch"), temporary=True
    )


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if set, otherwise a unique path for the job under the shared directory."""
    if out_dir is not None:
        return str(out_dir)
    default_dir = join_path(
        get_shared_dir(spark), "sparkmart-output", f"{job_name}-{uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, default_dir)
    return default_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame backed by it.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics.
    """
    temp_dir = create_temp_dir(rows.sparkSession)
    path = join_path(temp_dir.path, "rows")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_DIRS[materialized_df] = temp_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _MATERIALIZED_DIRS.pop(df).remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
