"""Check that streams and incremental merges match batch models despite failures and late data."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sparkmart.shop.incremental import SessionStore
from sparkmart.shop.queries import sessions_incremental_merge
from sparkmart.sources.change_table import ChangeTable
from sparkmart.sources.tables import read_table
from sparkmart.streaming.news import CategoryEngagement, ReaderStatus
from sparkmart.streaming.shop import (
    AbandonedCheckouts,
    DailyRevenue,
    EventIngest,
    Sessions,
)
from tests.compare import assert_same_rows
from tests.faults import crash_before_commit
from tests.rows import (
    to_arrow_table,
    make_event,
    collect_as_dict,
    to_epoch_micros,
    make_impression,
    make_purchase,
    write_tables,
)

JOBS = [
    (EventIngest, "stream_event_ingest", None),
    (DailyRevenue, "stream_daily_revenue", "orders"),
    (Sessions, "stream_sessions", "sessions"),
    (AbandonedCheckouts, "stream_abandoned_checkouts", "abandoned_checkouts"),
    (CategoryEngagement, "stream_category_engagement", "category_hours"),
    (ReaderStatus, "stream_reader_status", "readers"),
]


class _StreamHarness:
    """Append files to a source table and process them with a new job instance on each run."""

    def __init__(self, spark, job_cls, data_dir: Path) -> None:
        self.state = data_dir / "state"
        self.table = data_dir / f"{job_cls.source}.parquet"
        self.table.mkdir()
        self.job = lambda: job_cls(spark, str(data_dir), str(self.state))

    def add(self, *rows: dict) -> _StreamHarness:
        filename = f"part-{len(list(self.table.iterdir()))}.parquet"
        # Spark ignores dot-prefixed files, so a running job never reads a partially written file.
        temp_path = self.table / f".{filename}"
        pq.write_table(to_arrow_table(self.table.stem, list(rows)), temp_path)
        temp_path.rename(self.table / filename)
        return self

    def catch_up(self):
        return self.job().catch_up(files_per_batch=1)


@pytest.mark.parametrize(("job", "name", "table"), JOBS)
def test_stream_matches_sql_across_micro_batches_crashes_and_replays(
    spark, sql, odd_dir, tmp_path, job, name, table
):
    rows = pq.read_table(f"{odd_dir}/{job.source}.parquet").to_pylist()
    (tmp_path / "raw_news.parquet").write_bytes(
        Path(odd_dir, "raw_news.parquet").read_bytes()
    )
    harness = _StreamHarness(spark, job, tmp_path).add(*rows[0::4]).add(*rows[1::4])
    if table:
        with crash_before_commit(table, 1):
            harness.catch_up()
    harness.add(*rows[2::4]).catch_up()
    # Delete the last batch's commit file to force a replay after its output has been written.
    for commit_file in harness.state.glob("_checkpoints/*/commits/*2*"):
        commit_file.unlink()
    sql(odd_dir).assert_matches(harness.add(*rows[3::4]).catch_up(), name)


def test_rows_with_invalid_or_out_of_period_dates_are_quarantined(spark, tmp_path):
    early_event = make_event("a", "2020-10-31T10:00:00")
    valid_event = make_event("b", "2020-11-01T10:00:00")
    harness = _StreamHarness(spark, EventIngest, tmp_path).add(
        early_event, valid_event, valid_event | {"event_date": "20201131"}
    )
    assert collect_as_dict(harness.catch_up(), "event_name", "events") == {
        "page_view": 1
    }
    assert (harness.state / "events/event_date=2020-11-01").is_dir()
    quarantined_df = spark.read.parquet(str(harness.state / "set_aside"))
    reasons = collect_as_dict(quarantined_df, "user_pseudo_id", "reason")
    assert reasons == {"a": "outside_period", "b": "invalid_date"}


def test_stream_reads_date_partitioned_source(spark, tmp_path):
    rows = [
        make_purchase("a", f"2020-11-0{day}T10:00:00", f"t{day}", 5.0) for day in (2, 3)
    ]
    events_df = spark.createDataFrame(to_arrow_table("shop_events", rows))
    events_df.write.partitionBy("event_date").parquet(
        str(tmp_path / "shop_events.parquet")
    )
    daily_revenue_df = DailyRevenue(
        spark, str(tmp_path), str(tmp_path / "state")
    ).catch_up()
    assert [row.revenue_usd for row in daily_revenue_df.collect()] == [5, 5]


def test_running_job_processes_new_files_and_deletes_superseded_data(spark, tmp_path):
    harness = _StreamHarness(spark, ReaderStatus, tmp_path)
    queries = harness.job().start(every="1 millisecond", files_per_batch=1)
    try:
        for _ in range(22):
            harness.add(make_impression("U1", "11/9/2019 1:00:00 PM", "N1-1"))
        for query in queries:
            query.processAllAvailable()
        assert collect_as_dict(harness.job().result(), "user_id", "clicks") == {
            "U1": 22
        }
    finally:
        for query in queries:
            query.stop()
    assert len(list(harness.state.glob("readers/data/*"))) == 2 + 6


@pytest.mark.parametrize(("job", "name", "table"), JOBS[1:4])
def test_small_late_batch_skips_most_state_files(
    spark, sql, tmp_path, monkeypatch, job, name, table
):
    def make_session(day: int, transaction_id: str) -> list[dict]:
        start_time = f"{date(2020, 11, 1) + timedelta(day)}T10:00:00"
        session_id = to_epoch_micros(start_time) // 10**6
        purchase_time = start_time.replace("T10", "T12")
        checkout = make_event(f"s{day}", start_time, "begin_checkout", session_id)
        return [
            checkout,
            make_purchase(
                f"s{day}", purchase_time, transaction_id, 5.0, session=session_id
            ),
        ]

    history = [row for day in range(90) for row in make_session(day, f"t{day}")]
    late_events = make_session(10, "t40")
    harness = _StreamHarness(spark, job, tmp_path).add(*history)
    harness.catch_up()
    state_files = {f"file://{path}" for path in harness.state.rglob("*.parquet")}
    scanned_files = []
    original_scan = ChangeTable._scan

    def spy_on_scan(*args):
        scanned_files.extend((df := original_scan(*args)).inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(ChangeTable, "_scan", spy_on_scan)
        for query in harness.add(*late_events).job().start():
            query.awaitTermination()
    assert 0 < len(state_files.intersection(scanned_files)) < len(state_files) / 5
    order_files = [path for path in scanned_files if "/orders/" in path]
    assert len(order_files) == len(set(order_files))
    all_events_dir = write_tables(tmp_path / "whole", shop_events=history + late_events)
    sql(all_events_dir).assert_matches(harness.job().result(), name)


def test_article_catalog_is_read_once_across_batches(spark, example_dir, tmp_path):
    catalog_path = tmp_path / "raw_news.parquet"
    catalog_path.write_bytes(Path(example_dir, "raw_news.parquet").read_bytes())
    impression = make_impression("U1", "11/9/2019 1:00:00 PM", "N71-1")
    harness = _StreamHarness(spark, CategoryEngagement, tmp_path).add(impression)
    job = harness.job()
    job.catch_up()
    catalog_path.write_bytes(b"made up, and no longer Parquet")
    harness.add(impression)
    assert collect_as_dict(job.catch_up(), "category", "clicks") == {"harbour": 2}


def test_duplicate_purchase_with_earlier_timestamp_reassigns_order_session(
    spark, tmp_path
):
    harness = _StreamHarness(spark, Sessions, tmp_path).add(
        make_purchase("a", "2020-11-05T10:00:00", "t", 5.0)
    )
    assert collect_as_dict(harness.catch_up(), "session_key", "revenue_usd") == {
        "a.1": 5
    }
    harness.add(make_purchase("b", "2020-11-02T10:00:00", "t", 7.0))
    assert collect_as_dict(harness.catch_up(), "session_key", "revenue_usd") == {
        "a.1": 0,
        "b.1": 7,
    }


def test_order_without_id_is_retained_when_fallback_key_changes(spark, tmp_path):
    event_time = "2020-11-05T10:00:00"
    harness = _StreamHarness(spark, DailyRevenue, tmp_path).add(
        make_purchase("a", event_time, None, 9.0)
    )
    harness.catch_up()
    (row,) = harness.add(make_purchase("a", event_time, "t", 1.0)).catch_up().collect()
    assert (row.transactions, row.revenue_usd, row.unidentified_orders) == (2, 10, 1)


def test_late_purchase_retracts_abandoned_checkouts_in_preceding_30_minutes(
    spark, tmp_path
):
    times = ["10:19:59", "10:20:00", "10:50:00", "10:50:01"]
    checkouts = [
        make_event("a", f"2020-11-05T{time}", "begin_checkout") for time in times
    ]
    harness = _StreamHarness(spark, AbandonedCheckouts, tmp_path).add(*checkouts)
    assert harness.catch_up().count() == 4
    harness.add(make_purchase("a", "2020-11-05T10:50:00", "t", 1.0)).catch_up()
    abandoned_rows = harness.add(checkouts[1]).catch_up().collect()
    assert sorted(str(row.checkout_ts.time()) for row in abandoned_rows) == [
        times[0],
        times[3],
    ]


def test_reader_becomes_disengaged_when_other_readers_advance_event_time(
    spark, tmp_path
):
    impressions = [
        make_impression("U1", f"11/{day}/2019 1:00:00 PM", "N1-1") for day in (9, 10)
    ]
    harness = _StreamHarness(spark, ReaderStatus, tmp_path).add(
        *impressions, make_impression("U2", "11/12/2019 1:59:59 PM", "")
    )
    assert collect_as_dict(harness.catch_up(), "user_id", "engagement_status") == {
        "U1": "Engaged"
    }
    harness.add(make_impression("U2", "11/12/2019 2:00:00 PM", ""))
    assert collect_as_dict(harness.catch_up(), "user_id", "engagement_status") == {
        "U1": "Disengaged"
    }


def test_incremental_merge_reports_action_per_session(spark, sql, any_dir, tmp_path):
    cutoff_filter = [("received_timestamp", "<", to_epoch_micros("2021-01-18"))]
    initial_rows = pq.read_table(
        f"{any_dir}/shop_events.parquet", filters=cutoff_filter
    ).to_pylist()
    initial_dir = write_tables(tmp_path, shop_events=initial_rows)
    initial_sessions = {row[0]: row for row in sql(initial_dir).rows("stream_sessions")}

    def get_expected_action(row: tuple) -> str:
        return {None: "inserted", row: "unchanged"}.get(
            initial_sessions.get(row[0]), "updated"
        )

    expected = [
        (*row, get_expected_action(row)) for row in sql(any_dir).rows("stream_sessions")
    ]
    assert_same_rows(sessions_incremental_merge(spark, any_dir), expected)


def test_refresh_is_idempotent_after_crash(spark, sql, odd_dir, tmp_path):
    def open_store() -> SessionStore:
        return SessionStore(spark, str(tmp_path))

    events_df = read_table(spark, odd_dir, "shop_events")
    open_store().refresh(events_df, datetime(2020, 12, 1, tzinfo=UTC))
    with crash_before_commit("sessions", 1):
        open_store().refresh(events_df, datetime(2021, 2, 1, tzinfo=UTC))
    for _ in range(2):
        open_store().refresh(events_df)
    assert open_store().sessions.versions() == [0, 1, 2]
    sql(odd_dir).assert_matches(open_store().overview(), "stream_sessions")
