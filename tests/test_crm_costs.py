"""Tests for how the CRM jobs scan the event log."""

from __future__ import annotations

import pytest

from sparkmart.crm import queries
from tests.compare import planned

JOBS = [
    queries.contact_audiences,
    queries.crm_integrity_report,
    queries.crm_org_load,
    queries.crm_people_upsert,
    queries.crm_record_export,
]


@pytest.mark.parametrize("job", JOBS)
def test_event_scan_stage_has_no_sort(spark, empty_dir, monkeypatch, job):
    written_dfs, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    result = job(spark, empty_dir)
    event_scan_plans = [
        plan for plan in map(planned, [*written_dfs, result]) if "event_params" in plan
    ]
    assert len(event_scan_plans) == 2
    for plan in event_scan_plans:
        assert "Sort" not in plan.split("Exchange")[-1]
