"""Tests that CRM jobs do not broadcast tables that grow with the number of shoppers."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from sparkmart import Marts
from sparkmart.crm.integrity import build_integrity_report
from sparkmart.crm.objects import CAMPAIGN_MEMBER, CONTACT, OPPORTUNITY
from sparkmart.crm.org import CrmOrg
from sparkmart.crm.queries import get_outgoing_records
from tests.compare import get_executed_plan, planned


def _find_broadcast_join_keys(plan: str) -> list[str]:
    return re.findall(r"BroadcastHashJoin \[(\w+)#\d+, _key_hash", plan)


@pytest.fixture(scope="module")
def records(spark, example_dir):
    return get_outgoing_records(Marts(spark, example_dir))


def test_referential_integrity_checks_do_not_broadcast_people(records):
    # Opportunities and campaign members each broadcast the small campaign lookup table.
    assert len(_find_broadcast_join_keys(planned(build_integrity_report(records)))) == 2


@pytest.mark.parametrize("crm_object", [CONTACT, OPPORTUNITY, CAMPAIGN_MEMBER])
def test_load_does_not_broadcast_source_or_target_records(
    spark, example_dir, tmp_path, monkeypatch, records, crm_object
):
    org = CrmOrg(spark, str(tmp_path))
    org.copy_extracts(example_dir, [crm_object])
    written_dfs: list[DataFrame] = []
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    org.send(crm_object, records[crm_object])
    join_strategies = re.findall(
        r"(\w+Join) \[match_key", "".join(map(planned, written_dfs))
    )
    assert set(join_strategies) == {"SortMergeJoin"}


def test_profile_joins_do_not_broadcast_inputs(spark, example_dir):
    assert (
        _find_broadcast_join_keys(
            get_executed_plan(Marts(spark, example_dir)["crm_people"])
        )
        == []
    )


@pytest.mark.parametrize("name", ["crm_opportunities", "crm_campaign_members"])
def test_crm_models_do_not_broadcast_shoppers_or_sessions(spark, example_dir, name):
    assert (
        _find_broadcast_join_keys(get_executed_plan(Marts(spark, example_dir)[name]))
        == []
    )
