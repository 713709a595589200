"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

import pytest

from sparkmart.session import build_session, map_concurrently, run_in_dependency_order


def test_build_session_preserves_existing_config(spark, configure):
    configure({"spark.sql.files.openCostInBytes": "7m"})
    session = build_session()
    assert session.conf.get("spark.sql.files.openCostInBytes") == "7m"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_concurrent_jobs_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        assert map_concurrently(spark, sc.getLocalProperty, ["owner"]) == ["nightly"]
    finally:
        sc.setLocalProperty("owner", None)


def test_downstream_jobs_are_skipped_after_failure(spark):
    started = []

    def run_job(name: str) -> None:
        started.append(name)
        if name == "middle":
            raise RuntimeError("staged crash")

    with pytest.raises(RuntimeError, match="staged crash"):
        run_in_dependency_order(
            spark,
            run_job,
            {"last": ["middle"], "middle": ["first"], "first": ["input"]},
        )
    assert started == ["first", "middle"]
