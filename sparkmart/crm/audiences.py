"""Marketing reports on CRM records: audiences, funnel abandonment and campaign performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.numbers import total, totals


def contact_audiences(contacts: DataFrame) -> DataFrame:
    """Summarize win-back (lapsed customers by segment) and cross-sell (by category) audiences."""
    lapsed_segment = F.when(F.col("is_lapsed_purchaser"), F.col("rfm_segment"))
    audiences = {"win_back": lapsed_segment, "cross_sell": F.col("next_best_category")}
    id_columns = ["acquisition_channel", "is_churned", "lifetime_revenue"]
    by_channel = (
        contacts.withColumns(audiences)
        .unpivot(id_columns, list(audiences), "audience_type", "audience")
        .filter(F.col("audience").isNotNull())
        .groupBy("audience_type", "audience", "acquisition_channel")
        .agg(
            F.count("*").alias("contacts"),
            F.count_if("is_churned").alias("churned_contacts"),
            *totals("lifetime_revenue"),
        )
    )
    most_contacts_first = F.struct(-F.col("contacts"), "acquisition_channel")
    return by_channel.groupBy("audience_type", "audience").agg(
        *totals("contacts", "churned_contacts", "lifetime_revenue"),
        F.min_by("acquisition_channel", most_contacts_first).alias("top_channel"),
    )


def lead_abandonment(people: DataFrame) -> DataFrame:
    """Compute the share of shoppers who never purchased, by channel and highest funnel stage."""
    is_lead = F.col("crm_type") == "Lead"
    return (
        people.filter(F.col("highest_funnel_stage").isNotNull())
        .groupBy("acquisition_channel", "highest_funnel_stage")
        .agg(
            F.count("*").alias("people"),
            F.count_if(is_lead).alias("leads"),
            F.count_if(is_lead & ~F.col("is_churned")).alias("reachable_leads"),
        )
        .withColumn("abandonment_rate", F.try_divide("leads", "people"))
    )


def campaign_scorecard(
    campaigns: DataFrame, members: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """Summarize reach, member responses and won opportunities per campaign."""
    responded_count = F.count_if(F.col("status") == "Responded")
    response_metrics = members.groupBy("campaign_key").agg(
        F.count("contact_key").alias("contact_members"),
        F.count("lead_key").alias("lead_members"),
        responded_count.alias("responded"),
        (responded_count / F.count("*")).alias("response_rate"),
    )
    opportunity_metrics = opportunities.groupBy("campaign_key").agg(
        F.count("*").alias("opportunities"), total("amount").alias("won_amount")
    )
    return (
        campaigns.select("campaign_key", "campaign_type", "sessions")
        .join(response_metrics, "campaign_key", "left")
        .join(opportunity_metrics, "campaign_key", "left")
        .fillna(
            0,
            [
                "contact_members",
                "lead_members",
                "responded",
                "opportunities",
                "won_amount",
            ],
        )
    )
