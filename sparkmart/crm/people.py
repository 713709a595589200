"""Classify shoppers as CRM contacts or leads and sample them deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.joins import lookup, merge_lookup
from sparkmart.operators.ranking import with_hash_rank
from sparkmart.params import DEFAULT_PARAMS


def classified_shoppers(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Classify buyers as 'Contact' and others who reached the cart or checkout as 'Lead'."""
    buyers = purchases.select("user_pseudo_id", F.lit(True).alias("has_bought"))
    funnel_sessions = sessions.filter(
        F.col("reached_add_to_cart") | F.col("reached_checkout")
    ).select("user_pseudo_id", "reached_add_to_cart", "reached_checkout")
    crm_type = F.when(F.bool_or("has_bought"), "Contact").otherwise("Lead")
    highest_stage = F.when(F.bool_or("reached_checkout"), "Checkout").when(
        F.bool_or("reached_add_to_cart"), "Add to cart"
    )
    return (
        buyers.unionByName(funnel_sessions, allowMissingColumns=True)
        .groupBy("user_pseudo_id")
        .agg(crm_type.alias("crm_type"), highest_stage.alias("highest_funnel_stage"))
    )


def crm_people(
    classified: DataFrame,
    rfm: DataFrame,
    acquisition: DataFrame,
    trends: DataFrame,
    *,
    max_contacts: int = DEFAULT_PARAMS.max_contacts,
    max_leads: int = DEFAULT_PARAMS.max_leads,
) -> DataFrame:
    """Build a profile for every contact and lead, with their sample rank for a size-limited CRM.

    People are ranked by the MD5 hash of their id, so the sample is unbiased and deterministic.
    Sampling drops no rows here; ``in_sample`` flags the top-ranked people of each type.
    """
    hashed = classified.withColumn("sample_hash", F.md5("user_pseudo_id"))
    ranked = with_hash_rank(
        hashed, "crm_type", "sample_hash", "user_pseudo_id", "sample_rank"
    )
    channels = acquisition.select("user_pseudo_id", "acquisition_channel")
    latest_trends = trends.select(
        "user_pseudo_id", F.col("latest_trend").alias("revenue_trend")
    )
    sample_size = F.when(F.col("crm_type") == "Contact", max_contacts).otherwise(
        max_leads
    )
    # Plain joins on one key would share a stage, so each task would buffer and sort all four tables.
    join_keys = ["user_pseudo_id"]
    people = merge_lookup(rfm, ranked, join_keys, "inner")
    return merge_lookup(
        merge_lookup(people, channels, join_keys), latest_trends, join_keys
    ).select(
        *join_keys,
        *rfm.drop(*join_keys).columns,
        "acquisition_channel",
        "revenue_trend",
        *ranked.drop(*join_keys).columns,
        (F.col("sample_rank") <= sample_size).alias("in_sample"),
    )


def filter_to_sampled_people(
    records: DataFrame, people: DataFrame, person_columns: Sequence[str]
) -> DataFrame:
    """Filter records to sampled people, joining on the first non-null of ``person_columns``."""
    sampled_ids = people.filter("in_sample").select(
        F.col("user_pseudo_id").alias("_person")
    )
    keyed_records = records.withColumn("_person", F.coalesce(*person_columns))
    return lookup(keyed_records, sampled_ids, ["_person"], "left_semi").select(
        *records.columns
    )
