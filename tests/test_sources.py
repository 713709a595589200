"""Tests for source readers, raw file ingestion and table storage."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from sparkmart.news.delivery import TooManyFieldsError, load_delivery
from sparkmart.news.queries import news_impressions
from sparkmart.shop.events import period_events
from sparkmart.sources import change_table
from sparkmart.sources.change_table import ChangeTable, PartitionLayout
from sparkmart.sources.csv_files import read_csv_file, write_csv_file
from sparkmart.sources.scratch import materialize, get_shared_dir
from sparkmart.sources.tables import MissingTableError, read_table
from tests.compare import assert_same_rows
from tests.faults import crash_before_commit
from tests.rows import collect_as_dict, make_impression, write_tables


def _write_source_files(source_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / name).write_bytes(text.encode())
    return str(source_dir)


# Synthetic lines with quotes, a backslash, carriage returns, missing fields and an extra field.
_NEWS = 'N1\tsports\t\t"Open \\ quote\r\n\r\n\nN2\t é \tin\rside\nN2\t é \tin\rside'
_BEHAVIORS = "1\tU1\tnoon\t\tN1-1\n"
_EXTRA_FIELD_LINE = "2\tU2\tnoon\t\tN1-0\t\n"


def test_load_pads_missing_fields_and_quarantines_lines_with_extra_fields(
    spark, tmp_path
):
    files = {
        "train/news.tsv": _NEWS,
        "dev/behaviors.tsv": _BEHAVIORS + _EXTRA_FIELD_LINE,
    }
    source_dir = _write_source_files(tmp_path / "in", files)
    data_dir = str(tmp_path / "data")
    for _ in range(2):
        assert load_delivery(spark, source_dir, data_dir).count() == 4
    duplicate_row = ("N2", " é ", "in\rside", "", "", "", "", "", "train")
    expected = [
        ("N1", "sports", "", '"Open \\ quote', "", "", "", "", "train"),
        duplicate_row,
        duplicate_row,
    ]
    assert_same_rows(read_table(spark, data_dir, "raw_news"), expected)
    quarantined_df = spark.read.parquet(f"{data_dir}/quarantine/raw_behaviors")
    assert_same_rows(
        quarantined_df, [("dev", "behaviors.tsv", 6, 5, _EXTRA_FIELD_LINE.rstrip("\n"))]
    )


def test_failed_strict_load_leaves_tables_unchanged(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    valid_dir = _write_source_files(
        tmp_path / "good", {"train/news.tsv": _NEWS, "train/behaviors.tsv": _BEHAVIORS}
    )
    invalid_dir = _write_source_files(
        tmp_path / "bad",
        {"train/news.tsv": "", "train/behaviors.tsv": _EXTRA_FIELD_LINE},
    )
    load_delivery(spark, valid_dir, data_dir, strict=True)
    with pytest.raises(TooManyFieldsError, match="6 fields, expected 5"):
        load_delivery(spark, invalid_dir, data_dir, strict=True)
    assert read_table(spark, data_dir, "raw_news").count() == 3
    assert read_table(spark, data_dir, "raw_behaviors").count() == 1


def test_load_raises_when_file_is_missing_from_both_splits(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="behaviors.tsv"):
        load_delivery(
            spark,
            _write_source_files(tmp_path / "in", {"dev/news.tsv": _NEWS}),
            tmp_path / "data",
        )
    assert not (tmp_path / "data").exists()


def test_unparseable_timestamps_are_quarantined(spark, tmp_path):
    rows = [
        make_impression("U1", "11/9/2019 1:05:00 PM", "N1-1"),
        make_impression("U2", "noon", "N1-1"),
    ]
    data_dir = write_tables(tmp_path / "data", raw_behaviors=rows)
    assert news_impressions(spark, data_dir, tmp_path / "out").count() == 1
    quarantined_df = spark.read.parquet(str(tmp_path / "out/quarantined_impressions"))
    assert collect_as_dict(quarantined_df, "user_id", "time reason") == {
        "U2": ("noon", "invalid_time")
    }


def test_period_filter_prunes_partitions(spark, small_dir, tmp_path):
    events_df = read_table(spark, small_dir, "shop_events").filter(
        "event_date < '20201106'"
    )
    events_df.write.partitionBy("event_date").parquet(
        str(tmp_path / "shop_events.parquet")
    )
    # Corrupt a partition outside the period so the read fails unless it is pruned.
    (tmp_path / "shop_events.parquet/event_date=20201105/part-9.parquet").write_text(
        "not Parquet"
    )
    period = {"start_date": date(2020, 11, 2), "end_date": date(2020, 11, 4)}
    pruned_df = period_events(read_table(spark, tmp_path, "shop_events"), **period)
    assert_same_rows(pruned_df, period_events(events_df, **period))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (1, ' a,"b"\\\n é ', 0.1 + 0.2, date(2020, 1, 2), True),
        (2, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "n long, text string, x double, day date, flag boolean"
    )
    path = tmp_path / "table.csv"
    write_csv_file(df, str(path), ("n",))
    assert path.read_text().endswith('é ",0.30000000000000004,2020-01-02,true\n2,,,,\n')
    assert_same_rows(read_csv_file(spark, str(path), df.schema), rows)
    write_csv_file(df.limit(0), str(path), ("n",))
    assert path.read_text() == ""
    assert read_csv_file(spark, str(path), df.schema).isEmpty()


# Synthetic values with characters that CSV writers and readers often mishandle.
@pytest.mark.parametrize(
    "text", ["a\rb", "a\r\nb\r", "#a", '"', '""', "\\", " ", "\t", "a\0b"]
)
def test_special_characters_round_trip_with_stdlib_and_spark_csv_readers(
    spark, tmp_path, text
):
    df = spark.range(1).select(F.lit(text).alias("first"), F.lit(text).alias("last"))
    path = tmp_path / "table.csv"
    write_csv_file(df, str(path), ("first",))
    with open(path, newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["first", "last"], [text, text]]
    assert_same_rows(read_csv_file(spark, str(path), df.schema), [(text, text)])


def test_materialize_writes_to_configured_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert all(
        str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)


class TestChangeTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(change_table, "MERGED_AT_ONCE", 2)
        layout = PartitionLayout(F.floor(F.col("key") / 10), "key")
        return lambda: ChangeTable(spark, str(tmp_path / "stock"), ["key"], layout)

    @pytest.fixture
    def table(self, open_table) -> ChangeTable:
        return open_table()

    @pytest.fixture
    def rows(self, spark):
        schema = "key int, value string, is_deleted boolean"
        return lambda *rows: spark.createDataFrame(rows, schema).coalesce(1)

    def test_read_returns_latest_value_per_key_across_compactions(
        self, spark, table, rows
    ):
        rng, snapshots = Random(2), [{}]
        for version in range(9):
            keys = rng.sample(range(15), 4)
            changes = [(key, f"v{version}", rng.random() < 0.3) for key in keys]
            table.commit(rows(*changes), version)
            table.commit(rows((9, "repeated version", False)), version)
            snapshot = snapshots[-1] | {
                key: None if is_deleted else value for key, value, is_deleted in changes
            }
            snapshots.append({key: value for key, value in snapshot.items() if value})
            assert_same_rows(table.read(), snapshots[-1].items())
        assert_same_rows(table.changes(8), [change[:2] for change in changes])
        assert_same_rows(table.read(before=8), snapshots[8].items())
        odd_keys_df = spark.range(1, 40, 2).selectExpr("int(id) AS key")
        assert_same_rows(
            table.read(matching=odd_keys_df),
            [r for r in snapshots[-1].items() if r[0] % 2],
        )
        with pytest.raises(MissingTableError):
            table.read(before=3)

    def test_compaction_rewrites_only_changed_partitions_and_deletes_only_own_dirs(
        self, open_table, rows, tmp_path
    ):
        open_table().commit(rows((1, "old", False), (50, "cold", False)), 0)
        open_table().commit(rows((1, "from an earlier run", False)), 1)
        existing_dirs = set(tmp_path.glob("stock/data/*"))
        cold_files = list(tmp_path.glob("**/part=5/*"))
        table = open_table()
        for version in range(2, 12):
            table.commit(rows((1, f"v{version}", False)), version)
        assert_same_rows(table.read(), [(1, "v11"), (50, "cold")])
        assert list(tmp_path.glob("**/part=5/*")) == cold_files
        assert (
            set(map(Path, table.unused_folders()))
            < existing_dirs
            < set(tmp_path.glob("stock/data/*"))
        )

    def test_uncommitted_version_is_not_visible(self, table, rows):
        with crash_before_commit("stock", 0):
            table.commit(rows((1, "lost", False)), 0)
        with pytest.raises(MissingTableError):
            table.read()
        table.commit(rows((2, "kept", False)), table.next_version())
        assert_same_rows(table.read(), [(2, "kept")])
