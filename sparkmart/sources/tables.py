"""Parquet table I/O. Each input table is a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.sources.files import join_path, is_file
from sparkmart.sources.schemas import INPUT_SCHEMAS

# Cap the micro-batch size so that little work is lost if a stream stops during a backlog.
_BYTES_PER_BATCH = 256 * 2**30


class MissingTableError(LookupError):
    """Raised when a required table is missing or only partially written."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    The event log may be partitioned into ``event_date=yyyyMMdd`` directories, which enables
    partition pruning when filtering to a reporting period.
    """
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    pattern = f"{{{name}}}" if is_file(spark, get_table_path(data_dir, name)) else name
    return reader.parquet(get_table_path(data_dir, pattern))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame backed by it.

    Defaults to Zstandard unless the session sets a codec, as it compresses IDs and text much better.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    df.write.mode("overwrite").parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)
