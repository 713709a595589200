"""Data quality metrics for missing and obfuscated values in the shop data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.labels import is_known, is_obfuscated
from sparkmart.operators.reshape import RowValues, aggregate_rows
from sparkmart.shop.events import PURCHASE


class _QualityCheck(NamedTuple):
    grain: str
    field: str
    column: str
    applies: Column

    def counts(self) -> RowValues:
        """Return the labels and aggregate expressions for this check's output row."""
        value = F.col(self.column)
        return {
            "grain": self.grain,
            "field": self.field,
            "total_rows": F.count_if(self.applies),
            "placeholder_rows": F.count_if(self.applies & ~is_known(value)),
            "obfuscated_rows": F.count_if(self.applies & is_obfuscated(value)),
        }


def placeholder_share(events: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the share of placeholder values in each field that the models depend on.

    Traffic tags are sent only on some events, so they are checked only where non-null. Review this
    table before reporting metrics by channel or product.
    """
    all_rows = F.lit(True)
    is_purchase = F.col("event_name") == PURCHASE
    event_checks = [
        _QualityCheck(
            "events", "event_params.source", "event_source", F.isnotnull("event_source")
        ),
        _QualityCheck(
            "events", "event_params.medium", "event_medium", F.isnotnull("event_medium")
        ),
        _QualityCheck(
            "events",
            "event_params.campaign",
            "event_campaign",
            F.isnotnull("event_campaign"),
        ),
        _QualityCheck(
            "events", "traffic_source.source", "first_touch_source", all_rows
        ),
        _QualityCheck(
            "events", "traffic_source.medium", "first_touch_medium", all_rows
        ),
        _QualityCheck(
            "purchases", "ecommerce.transaction_id", "transaction_id", is_purchase
        ),
    ]
    item_checks = [
        _QualityCheck("items", "items.item_name", "item_name", all_rows),
        _QualityCheck("items", "items.item_category", "item_category", all_rows),
    ]
    return (
        aggregate_rows(events, [check.counts() for check in event_checks])
        .unionByName(aggregate_rows(items, [check.counts() for check in item_checks]))
        .filter(F.col("total_rows") > 0)
        .withColumn("placeholder_share", F.try_divide("placeholder_rows", "total_rows"))
    )
