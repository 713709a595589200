"""Build the outgoing records for each CRM object.

The event log is pseudonymous, so names are derived from a hash of the user id and no personal data
is fabricated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.crm.objects import CAMPAIGN, CAMPAIGN_MEMBER, OPPORTUNITY
from sparkmart.crm.people import filter_to_sampled_people
from sparkmart.functions.numbers import percentage, round_to_cents
from sparkmart.operators.joins import merge_lookup
from sparkmart.shop.traffic import session_aggregates
from sparkmart.sources.scratch import materialize

# The single house account that all online customers belong to.
HOUSE_ACCOUNT = {
    "account_key": "ga4-online-store",
    "name": "Online Customers",
    "type": "Customer",
    "industry": "Retail",
}

# Maps channels to CRM campaign types; unmapped channels default to 'Other'.
CAMPAIGN_TYPES = {
    "Email": "Email",
    "Paid Search": "Advertisement",
    "Display": "Banner Ads",
    "Referral": "Referral Program",
    "Affiliates": "Partners",
}

# Record name prefixes and the CRM's name length limits, in code points.
_CONTACT_PREFIX = "GA4 Customer "
_LEAD_PREFIX = "GA4 Visitor "
_ORDER_PREFIX = "GA4 order "
_CAMPAIGN_NAME_LENGTH = 80
_ORDER_NAME_LENGTH = 120


def _campaign_key() -> Column:
    return F.concat("channel_group", F.lit("|"), "campaign").alias("campaign_key")


def _account_key() -> Column:
    return F.lit(HOUSE_ACCOUNT["account_key"]).alias("account_key")


def _pseudonym(prefix: str) -> Column:
    return F.concat(F.lit(prefix), F.substring("sample_hash", 1, 8)).alias("last_name")


def crm_accounts(*, spark: SparkSession) -> DataFrame:
    """Return the house account as a single-row DataFrame."""
    columns = [F.lit(value).alias(name) for name, value in HOUSE_ACCOUNT.items()]
    return spark.range(1, numPartitions=1).select(*columns)


def crm_campaigns(sessions: DataFrame) -> DataFrame:
    """Build one campaign per channel and campaign label, with metrics across all sessions."""
    campaigns = sessions.groupBy("channel_group", "campaign").agg(
        *session_aggregates(),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.min("session_date").alias("start_date"),
        F.max("session_date").alias("end_date"),
    )
    channel = F.col("channel_group")
    type_cases = [
        F.when(channel == name, type_name) for name, type_name in CAMPAIGN_TYPES.items()
    ]
    return campaigns.select(
        _campaign_key(),
        F.concat_ws(" - ", channel, "campaign")
        .substr(1, _CAMPAIGN_NAME_LENGTH)
        .alias("name"),
        F.coalesce(*type_cases, F.lit("Other")).alias("campaign_type"),
        F.lit("Completed").alias("status"),
        F.lit(False).alias("is_active"),
        "start_date",
        "end_date",
        "channel_group",
        "campaign",
        "sessions",
        "users",
        "transactions",
        round_to_cents("revenue_usd").alias("revenue_usd"),
        percentage(F.try_divide("converting_sessions", "sessions")).alias(
            "conversion_rate_pct"
        ),
    )


def crm_contacts(people: DataFrame, offers: DataFrame) -> DataFrame:
    """Build one contact per customer with RFM scores, trend, churn flags and next best category."""
    customers = people.filter(F.col("crm_type") == "Contact")
    return customers.join(offers, "user_pseudo_id", "left").select(
        "user_pseudo_id",
        _account_key(),
        _pseudonym(_CONTACT_PREFIX),
        F.lit("Web").alias("lead_source"),
        "acquisition_channel",
        "first_seen_date",
        "last_seen_date",
        "last_purchase_date",
        "sessions",
        "transactions",
        round_to_cents("revenue_usd").alias("lifetime_revenue"),
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_segment",
        "revenue_trend",
        "is_churned",
        "is_lapsed_purchaser",
        "next_best_category",
        percentage(F.col("probability")).alias("next_best_category_probability"),
    )


def crm_leads(people: DataFrame) -> DataFrame:
    """Build one lead per shopper who reached the cart or checkout but never purchased."""
    return people.filter(F.col("crm_type") == "Lead").select(
        "user_pseudo_id",
        _pseudonym(_LEAD_PREFIX),
        F.lit("Individual").alias("company"),
        F.lit("Web").alias("lead_source"),
        F.lit("Open - Not Contacted").alias("status"),
        "acquisition_channel",
        "highest_funnel_stage",
        "first_seen_date",
        "last_seen_date",
        "sessions",
        "is_churned",
    )


def crm_opportunities(
    purchases: DataFrame, sessions: DataFrame, acquisition: DataFrame
) -> DataFrame:
    """Build one closed-won opportunity per order, linked to its contact and last-touch campaign."""
    session_campaigns = sessions.select("session_key", "channel_group", _campaign_key())
    attributed_purchases = merge_lookup(purchases, session_campaigns, ["session_key"])
    orders = merge_lookup(attributed_purchases, acquisition, ["user_pseudo_id"])
    name = F.concat(F.lit(_ORDER_PREFIX), "transaction_key").substr(
        1, _ORDER_NAME_LENGTH
    )
    return orders.select(
        "transaction_key",
        _account_key(),
        F.col("user_pseudo_id").alias("contact_key"),
        "campaign_key",
        name.alias("name"),
        F.lit("Closed Won").alias("stage_name"),
        F.col("purchase_date").alias("close_date"),
        round_to_cents(F.zeroifnull("revenue_usd")).alias("amount"),
        F.col("acquisition_channel").alias("first_touch_channel"),
        F.col("channel_group").alias("last_touch_channel"),
        F.col("total_item_quantity").alias("item_quantity"),
    )


def crm_campaign_members(sessions: DataFrame, classified: DataFrame) -> DataFrame:
    """Link people to their referring campaigns; an add-to-cart or purchase counts as a response."""
    has_responded = F.bool_or(F.col("reached_add_to_cart") | F.col("reached_purchase"))
    memberships = sessions.groupBy("user_pseudo_id", _campaign_key()).agg(
        F.when(has_responded, "Responded").otherwise("Sent").alias("status")
    )
    user_id = F.col("user_pseudo_id")
    crm_type = F.col("crm_type")
    return merge_lookup(memberships, classified, ["user_pseudo_id"], "inner").select(
        "campaign_key",
        F.when(crm_type == "Contact", user_id).alias("contact_key"),
        F.when(crm_type == "Lead", user_id).alias("lead_key"),
        "status",
    )


def crm_sample_records(
    people: DataFrame,
    campaigns: DataFrame,
    opportunities: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Return the keys to send to a size-limited CRM: all campaigns and sampled people's records."""
    id_column = "user_pseudo_id"
    sample = materialize(
        people.filter("in_sample").select(id_column, "crm_type", "in_sample")
    )
    person_key = F.coalesce(*CAMPAIGN_MEMBER.person_columns)
    child_records = (
        opportunities.select(F.lit(OPPORTUNITY.name), "transaction_key", "contact_key")
        .union(members.select(F.lit(CAMPAIGN_MEMBER.name), "campaign_key", person_key))
        .toDF("object_name", "record_key", "person_key")
    )
    dfs = [
        filter_to_sampled_people(child_records, sample, ("person_key",)),
        sample.select("crm_type", id_column, id_column),
        campaigns.select(F.lit(CAMPAIGN.name), "campaign_key", F.lit(None)),
    ]
    return reduce(DataFrame.union, dfs)
