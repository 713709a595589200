"""Trend and retention distributions for shoppers, customers and readers, with shared labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.news.engagement import ENGAGEMENT_CONTRACTION, ENGAGEMENT_EXPANSION
from sparkmart.operators.trends import CONTRACTION, EXPANSION, FLAT
from sparkmart.reports.kpis import NEWS, SHOP


def _count_people(populations: list[DataFrame], *columns: str) -> DataFrame:
    """Count people grouped by ``columns``, and add each group's share of its population."""
    people = reduce(DataFrame.union, populations).toDF(*columns)
    counts = people.groupBy(*columns).agg(F.count("*").alias("people"))
    population_window = Window.partitionBy("source", "population")
    return counts.withColumn(
        "share", F.col("people") / F.sum("people").over(population_window)
    )


def _select_with_labels(
    df: DataFrame, labels: tuple[str, ...], value: Column | str
) -> DataFrame:
    return df.select(*map(F.lit, labels), value)


def report_trend_distribution(
    customer_trends: DataFrame, reader_trends: DataFrame
) -> DataFrame:
    """Count customers and readers by latest trend: expanding, flat or contracting."""
    populations = [
        _select_with_labels(
            customer_trends,
            (SHOP, "Customers", "Revenue, week over week"),
            "latest_trend",
        ),
        _select_with_labels(
            reader_trends, (NEWS, "Readers", "Clicks, day over day"), "latest_trend"
        ),
    ]
    label = F.col("trend_label")
    trend = (
        F.when(label == ENGAGEMENT_EXPANSION, EXPANSION)
        .when(label == ENGAGEMENT_CONTRACTION, CONTRACTION)
        .otherwise(label)
    )
    sort_order = (
        F.when(trend == EXPANSION, 1)
        .when(trend == FLAT, 2)
        .when(trend == CONTRACTION, 3)
    )
    group_cols = ("source", "population", "measure")
    return _count_people(populations, *group_cols, "trend_label").select(
        *group_cols,
        trend.alias("trend"),
        "trend_label",
        "people",
        sort_order.otherwise(4).cast("long").alias("trend_order"),
        "share",
    )


def report_retention_status(activity: DataFrame, statuses: DataFrame) -> DataFrame:
    """Count shoppers, customers and readers by retention status. Shoppers include customers."""
    shopper_status = F.when(F.col("is_churned"), "Churned").otherwise("Active")
    customer_status = F.when(F.col("is_lapsed_purchaser"), "Lapsed").otherwise(
        "Buying recently"
    )
    shoppers = (
        activity.select(
            F.lit(SHOP).alias("source"),
            shopper_status.alias("Shoppers"),
            F.when(F.col("transactions") > 0, customer_status).alias("Customers"),
        )
        .unpivot("source", ["Shoppers", "Customers"], "population", "status")
        .filter(F.col("status").isNotNull())
    )
    readers = _select_with_labels(statuses, (NEWS, "Readers"), "engagement_status")
    return _count_people([shoppers, readers], "source", "population", "status")
