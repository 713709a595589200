"""Lossless single-file CSV export and import of small tables, for use with dashboard tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkmart.sources.files import join_path, copy_file, list_directory, write_text
from sparkmart.sources.scratch import create_temp_dir

# RFC 4180 quoting, nulls as empty fields, ISO dates, and no whitespace trimming.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv_file(df: DataFrame, path: str, sort_columns: tuple[str, ...]) -> None:
    """Overwrite ``path`` with a single sorted CSV file. Empty input writes a zero-byte file.

    A single task writes the file, so use this only for aggregated reports.
    """
    spark = df.sparkSession
    if df.isEmpty():
        write_text(spark, path, "")
        return
    staging_dir = join_path(create_temp_dir(spark).path, "csv")
    df.repartition(1).sortWithinPartitions(*sort_columns).write.options(
        **_CSV_OPTIONS
    ).csv(staging_dir)
    (part_file,) = [
        name for name in list_directory(spark, staging_dir) if name.startswith("part-")
    ]
    copy_file(spark, join_path(staging_dir, part_file), path)


def read_csv_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file written by ``write_csv_file``, failing on a header mismatch or malformed value."""
    strict_options = {"multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)
