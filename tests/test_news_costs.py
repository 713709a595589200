"""Shuffle volume and storage compression of the news models, using synthetic impressions."""

from __future__ import annotations

from sparkmart.news.content import category_performance
from sparkmart.operators.joins import lookup
from sparkmart.sources.tables import overwrite_table
from tests.compare import measure_stage_metrics


def test_lookup_shuffle_size_is_close_to_plain_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100_000)
    lookup_df = spark.range(10)
    join_metrics = measure_stage_metrics(spark, df.join(lookup_df, "id").collect)
    lookup_metrics = measure_stage_metrics(
        spark, lookup(df, lookup_df, ["id"], "inner").collect
    )
    assert lookup_metrics["bytes"] < 1.4 * join_metrics["bytes"]


def test_category_performance_shuffles_impressions_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = spark.range(50_000, numPartitions=2).selectExpr(
        "string(id % 500) AS news_id",
        "string(id DIV 500) AS user_id",
        "id % 7 = 0 AS clicked",
    )
    articles = spark.range(500).selectExpr(
        "string(id) news_id", "'a' category", "'b' subcategory"
    )
    metrics = measure_stage_metrics(
        spark, category_performance(items, items.limit(9), articles).collect
    )
    assert metrics["rows"] < 55_000


def test_compression_defaults_to_zstd_unless_configured(spark, tmp_path, configure):
    overwrite_table(spark.range(1), str(tmp_path / "usual"))
    configure({"spark.sql.parquet.compression.codec": "gzip"})
    overwrite_table(spark.range(1), str(tmp_path / "chosen"))
    assert list(tmp_path.glob("usual/*.zstd.parquet"))
    assert list(tmp_path.glob("chosen/*.gz.parquet"))
