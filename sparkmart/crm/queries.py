"""Entry points that build, validate, export or load CRM records from an input data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkmart.crm.export import export_records, read_export
from sparkmart.crm.integrity import build_integrity_report
from sparkmart.crm.objects import (
    CAMPAIGN_MEMBER,
    CONTACT,
    LEAD,
    OBJECTS,
    OPPORTUNITY,
    CrmObject,
)
from sparkmart.crm.org import CrmOrg
from sparkmart.plans.marts import Marts
from sparkmart.sources.scratch import resolve_output_dir


def get_outgoing_records(
    marts: Marts, crm_objects: Sequence[CrmObject] = OBJECTS, reused: bool = True
) -> dict[CrmObject, DataFrame]:
    """Return each object's records, prepared for repeated reads unless ``reused`` is false."""
    models = marts.get([obj.model for obj in crm_objects], reused)
    return {obj: models[obj.model] for obj in crm_objects}


def crm_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contact and lead with their profile and sample rank."""
    return Marts(spark, data_dir)["crm_people"]


def crm_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one campaign record per channel and campaign, with performance metrics."""
    return Marts(spark, data_dir)["crm_campaigns"]


def crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one contact record per customer."""
    return Marts(spark, data_dir)["crm_contacts"]


def crm_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lead record per shopper who reached the cart or checkout but never purchased."""
    return Marts(spark, data_dir)["crm_leads"]


def crm_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one closed-won opportunity per order."""
    return Marts(spark, data_dir)["crm_opportunities"]


def crm_campaign_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one membership per person and referring campaign, with its response status."""
    return Marts(spark, data_dir)["crm_campaign_members"]


def crm_sample_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record keys in the deterministic sample for a size-limited CRM."""
    return Marts(spark, data_dir)["crm_sample_records"]


def contact_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of the win-back and cross-sell audiences."""
    return Marts(spark, data_dir)["contact_audiences"]


def lead_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart and checkout abandonment rates by acquisition channel."""
    return Marts(spark, data_dir)["lead_abandonment"]


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach, member responses and won opportunities per campaign."""
    return Marts(spark, data_dir)["campaign_scorecard"]


def crm_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outgoing records with duplicate keys, overlong values or missing parents."""
    return build_integrity_report(get_outgoing_records(Marts(spark, data_dir)))


def crm_record_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all records as JSON Lines for a bulk loader, then read back and return the export."""
    export_dir = resolve_output_dir(spark, out_dir, "crm-export")
    export_records(
        spark, get_outgoing_records(Marts(spark, data_dir), reused=False), export_dir
    )
    return read_export(spark, export_dir)


def crm_org_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all objects into a stored copy of the CRM, and return outcome counts per object."""
    org = CrmOrg(spark, resolve_output_dir(spark, out_dir, "crm-org"))
    org.copy_extracts(data_dir)
    return org.load(get_outgoing_records(Marts(spark, data_dir)))


def crm_people_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert contacts and leads into a copy of the CRM's people table, and return that table."""
    return _load_into_crm(spark, data_dir, out_dir, [CONTACT, LEAD])


def crm_opportunity_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert all orders into a copy of the CRM's opportunities table, and return that table."""
    return _load_into_crm(spark, data_dir, out_dir, [OPPORTUNITY])


def crm_member_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new memberships into a copy of the CRM's members table, and return that table."""
    return _load_into_crm(spark, data_dir, out_dir, [CAMPAIGN_MEMBER])


def _load_into_crm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    crm_objects: list[CrmObject],
) -> DataFrame:
    org = CrmOrg(spark, resolve_output_dir(spark, out_dir, "crm-org"))
    org.copy_extracts(data_dir, crm_objects)
    for crm_object, records in get_outgoing_records(
        Marts(spark, data_dir), crm_objects
    ).items():
        org.send(crm_object, records)
    return org.read(crm_objects[0])
