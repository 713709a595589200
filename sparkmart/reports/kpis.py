"""Headline KPIs for the shop and the news site."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.news.drift import DRIFTING_AWAY
from sparkmart.news.retention import DISENGAGED, PASSIVE
from sparkmart.operators.reshape import RowValues, aggregate_rows, union_all

# Source labels that dashboards use for the shop and news event logs.
SHOP = "GA4"
NEWS = "MIND"


class _Metric(NamedTuple):
    source: str
    sort_order: int
    label: str
    definition: str


_METRICS = {
    "sessions": _Metric(SHOP, 1, "Shop sessions", "Sessions in the reporting period."),
    "users": _Metric(SHOP, 2, "Shoppers", "Devices that had at least one session."),
    "transactions": _Metric(
        SHOP, 3, "Orders", "Orders placed in a session, each counted once."
    ),
    "revenue_usd": _Metric(
        SHOP, 4, "Revenue", "What those orders brought in, in US dollars."
    ),
    "conversion_rate": _Metric(
        SHOP, 5, "Conversion", "The part of all sessions that ordered."
    ),
    "avg_order_value_usd": _Metric(
        SHOP, 6, "Order value", "The revenue of an average order."
    ),
    "customers": _Metric(SHOP, 7, "Customers", "Shoppers who ordered in the period."),
    "churned_share": _Metric(
        SHOP, 8, "Churned", "Shoppers not seen within the churn window."
    ),
    "lapsed_customer_share": _Metric(
        SHOP, 9, "Lapsed", "Customers who did not order within the churn window."
    ),
    "readers": _Metric(
        NEWS, 11, "Readers", "Readers who were shown at least one article."
    ),
    "impressions": _Metric(
        NEWS, 12, "Page loads", "Lists of articles put before a reader."
    ),
    "clicks": _Metric(NEWS, 13, "Clicks", "Shown articles that the reader opened."),
    "click_through_rate": _Metric(
        NEWS, 14, "Click-through", "The part of all shown articles that was opened."
    ),
    "disengaged_share": _Metric(
        NEWS, 15, "Disengaged", "Readers who have stopped coming."
    ),
    "passive_share": _Metric(
        NEWS, 16, "Passive", "Readers who come but have stopped clicking."
    ),
    "drifting_readers": _Metric(
        NEWS, 17, "Drifting readers", "Readers who are turning away from some category."
    ),
}


def report_kpis(
    sessions: DataFrame,
    shoppers: DataFrame,
    statuses: DataFrame,
    readers: DataFrame,
    drift: DataFrame,
) -> DataFrame:
    """Return one row per KPI, with its label, unit and definition.

    Each input is aggregated once, and the result is unpivoted to one row per metric.
    """
    row_count = F.count("*")
    customer_count = F.count_if(F.col("transactions") > 0)
    status = F.col("engagement_status")
    metric_dfs = [
        _metric_rows(
            sessions,
            sessions=row_count,
            users=F.count_distinct("user_pseudo_id"),
            transactions=F.sum("transactions"),
            revenue_usd=F.sum("revenue_usd"),
            conversion_rate=F.try_divide(F.count_if("reached_purchase"), row_count),
            avg_order_value_usd=F.try_divide(
                F.sum("revenue_usd"), F.sum("transactions")
            ),
        ),
        _metric_rows(
            shoppers,
            customers=customer_count,
            churned_share=F.try_divide(F.count_if("is_churned"), row_count),
            lapsed_customer_share=F.try_divide(
                F.count_if("is_lapsed_purchaser"), customer_count
            ),
        ),
        _metric_rows(
            statuses,
            readers=row_count,
            impressions=F.sum("impressions"),
            clicks=F.sum("clicks"),
            disengaged_share=F.try_divide(F.count_if(status == DISENGAGED), row_count),
            passive_share=F.try_divide(F.count_if(status == PASSIVE), row_count),
        ),
        _metric_rows(
            readers,
            click_through_rate=F.try_divide(F.sum("clicks"), F.sum("articles_shown")),
        ),
        _metric_rows(
            drift.filter(F.col("direction") == DRIFTING_AWAY),
            drifting_readers=F.count_distinct("user_id"),
        ),
    ]
    return union_all(metric_dfs)


def _metric_rows(df: DataFrame, /, **aggregates: Column) -> DataFrame:
    def build_row(name: str) -> RowValues:
        metric = _METRICS[name]
        return {
            "source": metric.source,
            "sort_order": metric.sort_order,
            "metric": name,
            "label": metric.label,
            "value": aggregates[name].cast("double"),
            "unit": _infer_unit(name),
            "definition": metric.definition,
        }

    return aggregate_rows(df, map(build_row, aggregates))


def _infer_unit(metric: str) -> str:
    if metric.endswith("_usd"):
        return "usd"
    return "ratio" if metric.endswith(("_rate", "_share")) else "count"
