"""Validate and load a delivery of news files: ``<folder>/<split>/{news,behaviors}.tsv``."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.reshape import union_all
from sparkmart.session import map_concurrently
from sparkmart.sources.files import join_path, exists
from sparkmart.sources.schemas import BEHAVIOR_FIELDS, NEWS_FIELDS
from sparkmart.sources.tables import read_table, get_table_path
from sparkmart.sources.tsv import count_fields, read_lines, split_lines

log = logging.getLogger(__name__)


class DeliveryFileSpec(NamedTuple):
    """A file type in a delivery and its target raw table."""

    kind: str
    name: str
    table: str
    fields: tuple[str, ...]


SPLITS = ("train", "dev")
FILES = (
    DeliveryFileSpec("news", "news.tsv", "raw_news", NEWS_FIELDS),
    DeliveryFileSpec("behaviors", "behaviors.tsv", "raw_behaviors", BEHAVIOR_FIELDS),
)


class TooManyFieldsError(ValueError):
    """Raised in strict mode when a line has more fields than the file's schema."""


def tsv_line_validation(lines: DataFrame) -> DataFrame:
    """Report the location and field count of lines that are empty or have missing or extra fields.

    Only extra fields are an error: the loader skips empty lines and pads short ones.
    """
    actual = F.col("fields")
    expected = F.col("expected_fields")
    expected_counts = [
        F.when(F.col("file_name") == spec.name, len(spec.fields)) for spec in FILES
    ]
    problem = (
        F.when(actual == 0, "empty")
        .when(actual < expected, "short")
        .otherwise("too_many")
    )
    return (
        lines.filter(F.col("split").isin(*SPLITS))
        .select(
            "split",
            "file_name",
            "line_no",
            count_fields(F.col("line")).alias("fields"),
            F.coalesce(*expected_counts).cast("long").alias("expected_fields"),
        )
        .filter(actual != expected)
        .withColumns({"problem": problem, "is_error": actual > expected})
    )


def load_delivery(
    spark: SparkSession,
    delivery_dir: str,
    data_dir: str,
    strict: bool = False,
    id_prefix: str = "",
) -> DataFrame:
    """Overwrite ``raw_news`` and ``raw_behaviors`` in ``data_dir`` and return their union.

    A missing split is tolerated, but a file missing from both splits is an error. Lines with extra
    fields are written to ``data_dir/quarantine/<table>``. With ``strict``, any such line aborts the
    load before either table is modified. ``id_prefix`` is prepended to every impression id.
    """
    lines = {spec: _read_delivery_lines(spark, delivery_dir, spec) for spec in FILES}

    def quarantine_invalid_lines(spec: DeliveryFileSpec) -> None:
        path = join_path(data_dir, "quarantine", spec.table)
        _find_lines_with_extra_fields(lines[spec], spec).write.mode(
            "overwrite"
        ).parquet(path)
        invalid_row = spark.read.parquet(path).drop("line").first() if strict else None
        if invalid_row:
            raise TooManyFieldsError(
                f"{invalid_row.split}/{spec.name}: a line has {invalid_row.fields} fields, "
                f"expected {invalid_row.expected_fields}; all such lines are in {path}"
            )

    def write_raw_table(spec: DeliveryFileSpec) -> DataFrame:
        df = split_lines(lines[spec], spec.fields, "split")
        if "impression_id" in spec.fields:
            df = df.withColumn(
                "impression_id", F.concat(F.lit(id_prefix), "impression_id")
            )
        df.write.mode("overwrite").parquet(get_table_path(data_dir, spec.table))
        stored = read_table(spark, data_dir, spec.table)
        return stored.select(F.lit(spec.kind).alias("raw_table"), "split", *spec.fields)

    map_concurrently(spark, quarantine_invalid_lines, FILES)
    news, behaviors = map_concurrently(spark, write_raw_table, FILES)
    return news.unionByName(behaviors, allowMissingColumns=True)


def _read_delivery_lines(
    spark: SparkSession, delivery_dir: str, spec: DeliveryFileSpec
) -> DataFrame:
    split_dfs = []
    for split in SPLITS:
        path = join_path(delivery_dir, split, spec.name)
        if exists(spark, path):
            split_dfs.append(read_lines(spark, path).withColumn("split", F.lit(split)))
        else:
            log.warning("%s is missing", path)
    if not split_dfs:
        raise FileNotFoundError(
            f"{delivery_dir} has no {spec.name} in {' or '.join(SPLITS)}"
        )
    return union_all(split_dfs)


def _find_lines_with_extra_fields(
    lines: DataFrame, spec: DeliveryFileSpec
) -> DataFrame:
    return lines.select(
        "split",
        F.lit(spec.name).alias("file_name"),
        count_fields(F.col("line")).alias("fields"),
        F.lit(len(spec.fields)).cast("long").alias("expected_fields"),
        "line",
    ).filter(F.col("fields") > F.col("expected_fields"))
