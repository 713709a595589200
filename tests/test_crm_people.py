"""Tests for building contact and lead profiles, using synthetic shoppers."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkmart.crm.people import crm_people
from tests.compare import measure_stage_metrics


def test_profile_build_uses_less_memory_than_joining_two_inputs(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    shoppers = spark.range(200_000, numPartitions=2).selectExpr(
        "string(id) user_pseudo_id", "id"
    )
    rfm, acquisition, trends = (
        shoppers.filter(F.col("id") >= min_id)
        .groupBy("user_pseudo_id")
        .agg(F.max("id").alias(name))
        for min_id, name in enumerate(
            ["sessions", "acquisition_channel", "latest_trend"]
        )
    )
    leads = shoppers.filter("id < 3").selectExpr("user_pseudo_id", "'Lead' AS crm_type")
    people = crm_people(leads, rfm, acquisition, trends)
    rows = []

    baseline_memory = measure_stage_metrics(
        spark, rfm.join(acquisition, "user_pseudo_id").collect
    )["memory"]
    assert (
        measure_stage_metrics(spark, lambda: rows.extend(people.collect()))["memory"]
        < baseline_memory
    )
    assert sorted(person[:5] for person in rows) == [
        ("0", 0, None, None, "Lead"),
        ("1", 1, 1, None, "Lead"),
        ("2", 2, 2, 2, "Lead"),
    ]
