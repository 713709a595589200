"""Entry points that compute or export the reports from a directory of input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.plans.marts import Marts
from sparkmart.reports.export import REPORT_KEYS, export_reports
from sparkmart.reports.reconciliation import SESSIONLESS_STAGE, find_rule_violations
from sparkmart.sources.scratch import materialize, resolve_output_dir

log = logging.getLogger(__name__)


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for the shop and the news site, one row per metric."""
    return Marts(spark, data_dir)["report_kpis"]


def report_trend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and readers by latest trend: expanding, flat or contracting."""
    return Marts(spark, data_dir)["report_trend_distribution"]


def report_retention_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shoppers, customers and readers by retention status."""
    return Marts(spark, data_dir)["report_retention_status"]


def report_weekly_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly performance for the top five channels by revenue, plus an 'Other' bucket."""
    return Marts(spark, data_dir)["report_weekly_channels"]


def report_daily_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily engagement for the top six categories by clicks, plus an 'Other' bucket."""
    return Marts(spark, data_dir)["report_daily_categories"]


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plain-text summary of the KPIs and trends, for use outside the dashboards."""
    return Marts(spark, data_dir)["report_summary"]


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue per stage, logging a warning for each reconciliation failure."""
    totals = materialize(Marts(spark, data_dir)["stage_totals"])
    for violation in find_rule_violations(totals):
        log.warning("revenue does not reconcile: %s", violation)
    return totals.filter(F.col("stage") != SESSIONLESS_STAGE)


def report_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each report as a CSV file, and return the cell values read back from the files."""
    reports = Marts(spark, data_dir).get(REPORT_KEYS, reused=True)
    return export_reports(
        spark, reports, resolve_output_dir(spark, out_dir, "report-export")
    )
