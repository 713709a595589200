"""Fault injection for simulating a job crash during a specific write."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from sparkmart.sources import change_table
from sparkmart.sources.files import write_text


@contextmanager
def crash_before_commit(table: str, version: int) -> Iterator[None]:
    """Inject and expect a crash that leaves a table version with a truncated commit record."""
    original_write_json = change_table.write_json

    def failing_write_json(spark, path: str, record: dict) -> None:
        if f"/{table}/_committed/" in path and record["version"] == version:
            write_text(spark, path, json.dumps(record)[:20])
            raise RuntimeError("staged crash")
        original_write_json(spark, path, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(change_table, "write_json", failing_write_json)
        yield
