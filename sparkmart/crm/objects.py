"""What the CRM accepts: its objects in load order, with their fields, keys and parents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class CrmObject:
    """One kind of CRM record.

    Attributes:
        name: The object's name in the CRM.
        model: The model that holds its outgoing records.
        keys: The columns that identify a record. The CRM compares them ignoring case.
        fields: The declared columns and their types.
        parent_columns: The columns that name a record of another object; see ``PARENTS``.
        person_columns: The columns that name the contact or lead whom a record belongs to.
    """

    name: str
    model: str
    keys: tuple[str, ...]
    fields: str
    parent_columns: tuple[str, ...] = ()
    person_columns: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The declared fields as a schema."""
        return StructType.fromDDL(self.fields)

    @property
    def load_order(self) -> int:
        """The object's place in a load, from 1. Parents come before their children."""
        return OBJECTS.index(self) + 1

    def match_key(self) -> Column:
        """The key as the CRM sees it: lower-cased, with nulls equal to each other."""
        return F.array(*[F.lower(key) for key in self.keys])


ACCOUNT = CrmObject(
    name="Account",
    model="crm_accounts",
    keys=("account_key",),
    fields="account_key string, name string, type string, industry string",
)
CAMPAIGN = CrmObject(
    name="Campaign",
    model="crm_campaigns",
    keys=("campaign_key",),
    fields="""
        campaign_key string, name string, campaign_type string, status string, is_active boolean,
        start_date date, end_date date, channel_group string, campaign string, sessions bigint,
        users bigint, transactions bigint, revenue_usd double, conversion_rate_pct double
    """,
)
CONTACT = CrmObject(
    name="Contact",
    model="crm_contacts",
    keys=("user_pseudo_id",),
    fields="""
        user_pseudo_id string, account_key string, last_name string, lead_source string,
        acquisition_channel string, first_seen_date date, last_seen_date date,
        last_purchase_date date, sessions bigint, transactions bigint, lifetime_revenue double,
        recency_score bigint, frequency_score bigint, monetary_score bigint, rfm_segment string,
        revenue_trend string, is_churned boolean, is_lapsed_purchaser boolean,
        next_best_category string, next_best_category_probability double
    """,
    parent_columns=("account_key",),
    person_columns=("user_pseudo_id",),
)
LEAD = CrmObject(
    name="Lead",
    model="crm_leads",
    keys=("user_pseudo_id",),
    fields="""
        user_pseudo_id string, last_name string, company string, lead_source string, status string,
        acquisition_channel string, highest_funnel_stage string, first_seen_date date,
        last_seen_date date, sessions bigint, is_churned boolean
    """,
    person_columns=("user_pseudo_id",),
)
OPPORTUNITY = CrmObject(
    name="Opportunity",
    model="crm_opportunities",
    keys=("transaction_key",),
    fields="""
        transaction_key string, account_key string, contact_key string, campaign_key string,
        name string, stage_name string, close_date date, amount double,
        first_touch_channel string, last_touch_channel string, item_quantity bigint
    """,
    parent_columns=("account_key", "contact_key", "campaign_key"),
    person_columns=("contact_key",),
)
CAMPAIGN_MEMBER = CrmObject(
    name="CampaignMember",
    model="crm_campaign_members",
    keys=("campaign_key", "contact_key", "lead_key"),
    fields="campaign_key string, contact_key string, lead_key string, status string",
    parent_columns=("campaign_key", "contact_key", "lead_key"),
    person_columns=("contact_key", "lead_key"),
)

OBJECTS = (ACCOUNT, CAMPAIGN, CONTACT, LEAD, OPPORTUNITY, CAMPAIGN_MEMBER)

# The object whose key a parent column holds.
PARENTS = {
    "account_key": ACCOUNT,
    "campaign_key": CAMPAIGN,
    "contact_key": CONTACT,
    "lead_key": LEAD,
}

# The most code points that the CRM stores in the fields whose text comes straight from the log.
MAX_LENGTHS = {
    "campaign_key": 255,
    "campaign": 255,
    "transaction_key": 255,
    "user_pseudo_id": 100,
    "contact_key": 100,
    "lead_key": 100,
    "next_best_category": 100,
}
