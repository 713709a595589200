"""Incremental loads into the stored news tables, using synthetic deliveries."""

from __future__ import annotations

import pytest

from sparkmart import Marts
from sparkmart.plans.news_refresh import NewsStore
from sparkmart.plans.queries import news_delivery_refresh
from sparkmart.sources.tables import MissingTableError
from tests.compare import assert_same_rows
from tests.rows import collect_as_dict

_BEHAVIORS = [
    "12\tU300\t3/17/2022 9:00:00 AM\t\tN404-1",
    "12\tU300\t3/17/2022 9:00:00 AM\t\tN404-1",
    "13\tU6\t3/17/2022 8:00:00 AM\t\tN71-0",
    "14\tU6\tat dawn\t\tN71-1",
    "15\tU6\t3/16/2022 8:00:00 AM\t\tN71-1\tone field too many",
]


def test_refresh_is_idempotent_after_failure(spark, example_dir, tmp_path, monkeypatch):
    (tmp_path / "in/train").mkdir(parents=True)
    (tmp_path / "in/train/news.tsv").write_text("N404\tweather\n")
    (tmp_path / "in/train/behaviors.tsv").write_text("\n".join(_BEHAVIORS))
    root = tmp_path / "store"

    def refresh():
        return news_delivery_refresh(spark, example_dir, "week2", tmp_path / "in", root)

    def snapshot_raw_files() -> set:
        return {
            (path, path.stat().st_mtime_ns) for path in root.glob("raw/*/raw_*/part-*")
        }

    def crash(*_):
        raise RuntimeError("staged crash")

    store = NewsStore(spark, root)
    store.start(example_dir)
    initial_files = snapshot_raw_files()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="staged crash"
    ):
        patch.setattr(Marts, "build", crash)
        refresh()
    transitions = refresh()
    all_files = snapshot_raw_files()
    assert collect_as_dict(
        transitions, "user_id", "previous_status engagement_status impressions clicks"
    ) == {
        "U20": ("Engaged", "Disengaged", 2, 4),
        "U300": ("Passive", "Engaged", 3, 4),
        "U4000": ("Disengaged", "Disengaged", 2, 0),
        "U5": ("Insufficient history", "Insufficient history", 1, 1),
        "U6": (None, "Insufficient history", 1, 0),
    }
    assert_same_rows(transitions.collect(), refresh())
    assert initial_files < all_files == snapshot_raw_files()
    assert store.deliveries() == ["first_load", "week2"]

    marts = store.marts()
    history_clicks = collect_as_dict(
        marts["category_performance"], "category subcategory", "history_clicks"
    )
    assert history_clicks["weather", "(unknown)"] == 1
    quarantined = collect_as_dict(
        marts["quarantined_impressions"], "impression_id", "time"
    )
    assert set(quarantined) == {"18", "week2-14"}
    assert (
        spark.read.parquet(str(root / "raw/week2/quarantine/raw_behaviors")).count()
        == 1
    )


def test_add_rejects_invalid_names_and_missing_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="letters, digits"):
        NewsStore(spark, tmp_path).add("../elsewhere", tmp_path)
    with pytest.raises(MissingTableError):
        NewsStore(spark, tmp_path).add("week2", tmp_path)
