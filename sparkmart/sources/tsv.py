"""Strict parsing of headerless TSV files, treating quotes as literal characters.

Spark's CSV reader cannot pad rows with too few fields while rejecting rows with too many, so the
files are read as text and split here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory of part files into a ``line`` column, splitting only on LF."""
    return spark.read.schema("line string").text(path, lineSep="\n")


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def count_fields(line: Column) -> Column:
    """Count the fields in a line, including trailing empty fields. Return 0 for an empty line."""
    tab_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit("\t")))
    return F.when(line.isin("", "\r"), 0).otherwise(tab_count + 1).cast("long")


def split_lines(
    lines: DataFrame, fields: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Split lines into the string columns named by ``fields``, retaining ``extra_columns``.

    Empty lines and lines with too many fields are dropped. Missing fields are padded with ''.
    """
    line = F.col("line")
    split_df = (
        lines.filter(count_fields(line).between(1, len(fields)))
        .withColumn(
            "padded", F.concat(_strip_carriage_return(line), F.lit("\t" * len(fields)))
        )
        .select(F.split("padded", "\t").alias("values"), *extra_columns)
    )
    return split_df.select(
        *[F.get("values", i).alias(name) for i, name in enumerate(fields)],
        *extra_columns,
    )
