"""Export the reporting tables as CSV files for dashboard tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from sparkmart.operators.reshape import RowValues, expand_rows, union_all
from sparkmart.session import map_concurrently
from sparkmart.sources.csv_files import read_csv_file, write_csv_file
from sparkmart.sources.files import join_path

# Key columns of each report. A report has at most a few rows per day, regardless of log volume.
REPORT_KEYS = {
    "report_kpis": ("source", "metric"),
    "report_trend_distribution": ("source", "trend_label"),
    "report_retention_status": ("source", "population", "status"),
    "report_weekly_channels": ("week_start", "channel"),
    "report_daily_categories": ("activity_date", "category"),
}

_CAPTION_COLUMNS = ("label", "definition")


def export_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], out_dir: str
) -> DataFrame:
    """Write each report to ``out_dir/<report>.csv``, then read it back and return it unpivoted.

    The result has one row per cell, excluding caption columns, for reconciling the export with its
    source tables.
    """

    def export_report(name: str) -> DataFrame:
        path = join_path(out_dir, f"{name}.csv")
        write_csv_file(reports[name], path, REPORT_KEYS[name])
        return _unpivot_report(name, read_csv_file(spark, path, reports[name].schema))

    return union_all(map_concurrently(spark, export_report, reports))


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    def build_cell_row(field: StructField) -> RowValues:
        value = F.col(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        return {
            "report": name,
            "row_key": F.concat_ws("|", *REPORT_KEYS[name]),
            "column_name": field.name,
            "text_value": None if is_numeric else value.cast("string"),
            "number_value": value.cast("double") if is_numeric else None,
        }

    return expand_rows(
        report,
        [
            build_cell_row(field)
            for field in report.schema
            if field.name not in _CAPTION_COLUMNS
        ],
    )
