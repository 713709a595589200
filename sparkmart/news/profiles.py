"""On-demand profiles of individual readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.joins import lookup
from sparkmart.operators.reshape import union_all

READER_ID_PATTERN = "U[0-9]{1,12}"

_DETAIL_COLUMNS = (
    "active_days",
    "impressions",
    "clicks",
    "click_through_rate",
    "latest_trend",
    "engagement_status",
    "hours_since_last_click",
    "category",
    "share_change",
    "direction",
    "drift_score",
    "title",
    "source",
)


def reader_profiles(
    requests: DataFrame,
    trends: DataFrame,
    statuses: DataFrame,
    drift: DataFrame,
    reads: DataFrame,
) -> DataFrame:
    """Return the reader's engagement, status, topic drift and recent reads for each request.

    A malformed id is never looked up and yields a single 'invalid_id' row. A valid id that is
    missing from the log yields a single 'unknown_reader' row.
    """
    drift_window = Window.partitionBy("user_id").orderBy("share_change", "category")
    sections = [
        _build_section("engagement", trends),
        _build_section("status", statuses),
        _build_section(
            "topic_drift", drift.withColumn("row_no", F.row_number().over(drift_window))
        ),
        _build_section("recent_reads", reads.withColumnRenamed("read_rank", "row_no")),
    ]
    profiles = union_all(sections, fill_missing=True)
    reader_id = F.col("reader_id")
    is_valid = reader_id.rlike(rf"\A{READER_ID_PATTERN}\z")
    validated_requests = requests.withColumn("user_id", F.when(is_valid, reader_id))
    error_section = F.when(is_valid, "unknown_reader").otherwise("invalid_id")
    return lookup(validated_requests, profiles, ["user_id"]).select(
        "request_id",
        "reader_id",
        F.coalesce("section", error_section).alias("section"),
        F.coalesce("row_no", F.lit(1)).alias("row_no"),
        *_DETAIL_COLUMNS,
    )


def _build_section(name: str, df: DataFrame) -> DataFrame:
    columns = [
        column
        for column in df.columns
        if column in ("user_id", "row_no", *_DETAIL_COLUMNS)
    ]
    return df.select(F.lit(name).alias("section"), *columns)
