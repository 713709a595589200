"""Reconciliation of orders and revenue from the event log through to the CRM and dashboards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.numbers import total
from sparkmart.operators.reshape import aggregate_rows, union_all
from sparkmart.shop.attribution import ATTRIBUTION_MODELS

# Orders missing from session-based models. This is a reconciling item, not a pipeline stage.
SESSIONLESS_STAGE = "orders_without_session"

# Each stage on the left must equal the sum of those on the right.
RECONCILIATION_RULES = {
    "weekly": ("purchases",),
    "rfm": ("purchases",),
    "opportunities": ("purchases",),
    "purchases": ("sessions", SESSIONLESS_STAGE),
    "report": ("sessions",),
    **dict.fromkeys(ATTRIBUTION_MODELS, ("sessions",)),
}


def stage_totals(
    purchase_events: DataFrame,
    purchases: DataFrame,
    opportunities: DataFrame,
    weekly: DataFrame,
    rfm: DataFrame,
    sessions: DataFrame,
    report: DataFrame,
    attribution: DataFrame,
) -> DataFrame:
    """Compute each stage's order and revenue totals from its own model."""
    one, revenue = F.lit(1), F.col("revenue_usd")
    rollups = {"weekly": weekly, "rfm": rfm, "sessions": sessions, "report": report}
    model_filters = {
        name: F.col("attribution_model") == name for name in ATTRIBUTION_MODELS
    }
    purchase_filters = {
        "purchases": F.lit(True),
        SESSIONLESS_STAGE: F.isnull("session_key"),
    }
    stage_dfs = [
        _aggregate_stage(
            purchase_events, "purchase_events", one, F.col("purchase_revenue_usd")
        ),
        _aggregate_stages(purchases, purchase_filters, one, revenue),
        _aggregate_stage(opportunities, "opportunities", one, F.col("amount")),
        *[
            _aggregate_stage(df, name, F.col("transactions"), revenue)
            for name, df in rollups.items()
        ],
        _aggregate_stages(attribution, model_filters, F.col("conversions"), revenue),
    ]
    return union_all(stage_dfs)


def _aggregate_stage(
    df: DataFrame, stage: str, orders: Column, revenue: Column
) -> DataFrame:
    return _aggregate_stages(df, {stage: F.lit(True)}, orders, revenue)


def _aggregate_stages(
    df: DataFrame, stage_filters: dict[str, Column], orders: Column, revenue: Column
) -> DataFrame:
    """Sum the rows matching each stage's filter in a single pass, returning one row per stage."""
    stage_aggregates = [
        {
            "stage": stage,
            "orders": total(F.when(condition, orders)).cast("double"),
            "revenue_usd": total(F.when(condition, revenue)),
        }
        for stage, condition in stage_filters.items()
    ]
    return aggregate_rows(df, stage_aggregates)


def find_rule_violations(totals: DataFrame) -> list[str]:
    """Collect the small ``stage_totals`` result and return a message for each rule violation."""
    stages = {row.stage: row for row in totals.collect()}
    violations = []
    for stage, components in RECONCILIATION_RULES.items():
        for measure in ("orders", "revenue_usd"):
            actual = stages[stage][measure]
            expected = sum(stages[component][measure] for component in components)
            # Every opportunity's amount is rounded to the cent.
            is_rounded = (stage, measure) == ("opportunities", "revenue_usd")
            tolerance = 1e-6 + (0.005 * stages[stage].orders if is_rounded else 0)
            if not math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance):
                violations.append(
                    f"{stage} has {measure} {actual}, but {' + '.join(components)} has {expected}"
                )
    return violations
