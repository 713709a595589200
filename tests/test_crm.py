"""Tests for validating, exporting and loading CRM records."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from sparkmart import Marts
from sparkmart.crm import objects
from sparkmart.crm.export import export_records, read_export
from sparkmart.crm.integrity import FieldMismatchError, build_integrity_report
from sparkmart.crm.objects import (
    CAMPAIGN,
    CAMPAIGN_MEMBER,
    CONTACT,
    LEAD,
    OBJECTS,
    OPPORTUNITY,
)
from sparkmart.crm.org import CrmOrg
from sparkmart.crm.queries import get_outgoing_records
from tests.compare import assert_same_rows
from tests.faults import crash_before_commit
from tests.rows import collect_as_dict


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return get_outgoing_records(Marts(spark, odd_dir))


@pytest.fixture
def open_org(spark, odd_dir, tmp_path):
    def _open_org(name: str = "org") -> CrmOrg:
        org = CrmOrg(spark, str(tmp_path / name))
        org.copy_extracts(odd_dir)
        return org

    return _open_org


def _to_export_record(crm_object: objects.CrmObject, row: dict) -> dict:
    foreign_keys = {
        "account_key": ("Account", "account_key"),
        "campaign_key": ("Campaign", "campaign_key"),
        "contact_key": ("Contact", "user_pseudo_id"),
        "lead_key": ("Lead", "user_pseudo_id"),
    }
    record = {name: value for name, value in row.items() if value is not None}
    for column, (parent, key) in foreign_keys.items():
        if column in record and parent != crm_object.name:
            record[parent] = {key: record.pop(column)}
    return json.loads(json.dumps(record, default=date.isoformat))


def test_export_round_trips_records(spark, records, tmp_path):
    export_records(spark, records, str(tmp_path))
    export_records(spark, records, str(tmp_path), records_per_file=20)
    exported = collect_as_dict(
        read_export(spark, str(tmp_path)),
        "object_name record_key",
        "record field_names",
    )
    for crm_object in OBJECTS:
        for row in records[crm_object].collect():
            key = "|".join(
                row[name] for name in crm_object.keys if row[name] is not None
            )
            record_json, field_names = exported.pop((crm_object.name, key))
            assert json.loads(record_json) == _to_export_record(
                crm_object, row.asDict()
            )
            assert field_names == ",".join(sorted(json.loads(record_json)))
    assert not exported
    assert sorted(path.name for path in tmp_path.iterdir())[:2] == [
        "1_Account",
        "2_Campaign",
    ]
    assert max(path.read_text().count("\n") for path in tmp_path.glob("*/part-*")) == 20


def test_missing_parents_and_ambiguous_members_are_reported(spark, records):
    campaign_key = records[CAMPAIGN].first().campaign_key
    contact_key, lead_key = (
        records[obj].first().user_pseudo_id for obj in (CONTACT, LEAD)
    )
    member_keys = [
        (campaign_key.upper(), contact_key, None),
        ("No|such", "nobody", None),
        (campaign_key, None, "nobody"),
        (campaign_key, contact_key, lead_key),
        (campaign_key, None, None),
    ]
    members = spark.createDataFrame(
        [(*keys, "Sent") for keys in member_keys], CAMPAIGN_MEMBER.schema
    )
    invalid_records = records | {CAMPAIGN_MEMBER: members}
    report = collect_as_dict(
        build_integrity_report(invalid_records),
        "object_name check_name",
        "checked_rows failing_rows",
    )
    assert report["CampaignMember", "broken_reference"] == (5, 4)


def test_undeclared_fields_are_rejected(records):
    with pytest.raises(FieldMismatchError, match="email"):
        build_integrity_report(
            records | {LEAD: records[LEAD].withColumn("email", F.lit(""))}
        )


def test_load_skips_remaining_objects_after_failed_record(records, open_org):
    org = open_org()
    report = collect_as_dict(org.load(records), "object_name", "attempted failed")
    assert (report["Opportunity"], report["CampaignMember"]) == ((True, 1), (False, 0))
    assert org.rejected(OPPORTUNITY).first().reason == "too_long: transaction_key"
    assert not org.read(OPPORTUNITY).filter("action = 'inserted'").isEmpty()
    assert org.read(CAMPAIGN_MEMBER).filter("action <> 'kept'").isEmpty()


def test_reload_after_crash_is_idempotent(records, open_org):
    valid_records = records | {
        OPPORTUNITY: records[OPPORTUNITY].filter("length(transaction_key) <= 255")
    }
    baseline_org = open_org("unbroken")
    baseline_org.load(valid_records)
    with crash_before_commit("org_opportunities", 1):
        open_org().load(valid_records)
    open_org().load(valid_records)
    reloaded_org = open_org()
    report = collect_as_dict(
        reloaded_org.load(valid_records), "object_name", "attempted inserted"
    )
    assert set(report.values()) == {(True, 0)}
    for obj in OBJECTS:
        assert_same_rows(
            reloaded_org.read(obj).drop("action"), baseline_org.read(obj).drop("action")
        )
