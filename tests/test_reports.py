"""Report CSV export and reconciliation checks."""

from __future__ import annotations

import csv
from datetime import date

from pyspark.sql import functions as F

from sparkmart import Marts
from sparkmart.reports.export import REPORT_KEYS
from sparkmart.reports.queries import report_csv_export
from sparkmart.reports.reconciliation import find_rule_violations
from sparkmart.sources.scratch import materialize
from tests.compare import assert_same_rows


def test_csv_export_round_trips_every_cell(spark, sql, any_dir, tmp_path):
    cells = report_csv_export(spark, any_dir, tmp_path)
    expected = []
    for report, keys in REPORT_KEYS.items():
        table = "kpi_values" if report == "report_kpis" else report
        rows = [row for (row,) in sql(any_dir).rows(table, table)]
        with open(tmp_path / f"{report}.csv", newline="", encoding="utf-8") as file:
            assert len(list(csv.DictReader(file))) == len(rows)
        for row in rows:
            row_key = "|".join(str(row[key]) for key in keys)
            for column, value in row.items():
                text = str(value) if isinstance(value, str | date) else None
                number = float(value) if isinstance(value, int | float) else None
                expected.append((report, row_key, column, text, number))
    assert_same_rows(cells, expected)


def test_reconciliation_flags_only_stage_with_revenue_mismatch(spark, odd_dir):
    totals = materialize(Marts(spark, odd_dir)["stage_totals"])
    assert find_rule_violations(totals) == []
    shortfall = F.when(F.col("stage") == "linear", 0.01).otherwise(0)
    (violation,) = find_rule_violations(
        totals.withColumn("revenue_usd", F.col("revenue_usd") - shortfall)
    )
    assert violation.startswith("linear has revenue_usd")
