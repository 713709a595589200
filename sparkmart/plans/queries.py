"""Entry points that build models into a warehouse and summarise the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.operators.reshape import union_all
from sparkmart.params import DEFAULT_PARAMS, Params
from sparkmart.plans.catalog import GROUPS, get_group_model_names, resolve_stored_models
from sparkmart.plans.marts import Marts
from sparkmart.plans.news_refresh import NewsStore
from sparkmart.sources.scratch import resolve_output_dir

# Stricter customer classification: a wider band for flat trends and a shorter churn window.
STRICT_PARAMS = replace(DEFAULT_PARAMS, trend_threshold=0.25, churn_days=14)


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
    groups: Sequence[str] = tuple(GROUPS),
    resume: bool = False,
) -> DataFrame:
    """Build ``groups`` and their upstream models, and return a summary of the requested groups.

    With ``resume``, tables completed by an earlier run are skipped.
    """
    marts = Marts(
        spark, data_dir, params, resolve_output_dir(spark, out_dir, "warehouse")
    )
    marts.build(get_group_model_names(*groups), with_upstream=True, resume=resume)
    return marts.warehouse.summary(get_group_model_names(*groups))


def _build_group(
    group: str,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    params: Params,
    with_upstream: bool = False,
) -> DataFrame:
    marts = Marts(
        spark, data_dir, params, resolve_output_dir(spark, out_dir, "warehouse")
    )
    marts.build(
        get_group_model_names(group), with_upstream=with_upstream or out_dir is None
    )
    return marts.warehouse.summary(get_group_model_names(group)).select(
        "model", "row_count", "control_total"
    )


def shop_models_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Build the shop models and return each model's row count and control total."""
    return _build_group("shop", spark, data_dir, out_dir, params)


def news_models_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Build the news models and return each model's row count and control total."""
    return _build_group("news", spark, data_dir, out_dir, params)


def crm_models_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
    with_upstream: bool = False,
) -> DataFrame:
    """Build the CRM models from the shop models in ``out_dir`` and return a summary.

    Upstream shop models are built first only if ``with_upstream`` is set or ``out_dir`` is omitted.
    Otherwise, a missing shop model raises an error.
    """
    return _build_group("crm", spark, data_dir, out_dir, params, with_upstream)


def report_models_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
    with_upstream: bool = False,
) -> DataFrame:
    """Build the reports from the shop and news models in ``out_dir`` and return a summary.

    Upstream models are built first only if ``with_upstream`` is set or ``out_dir`` is omitted.
    Otherwise, a missing model raises an error.
    """
    return _build_group("report", spark, data_dir, out_dir, params, with_upstream)


def selected_models_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] = ("user_weekly_revenue", "user_rfm_churn"),
    params: Params = STRICT_PARAMS,
) -> DataFrame:
    """Rebuild only ``names`` in ``out_dir`` with ``params`` and count rows by trend or churn label.

    If ``out_dir`` is omitted, the customer models are first built in a new directory with the
    default parameters.
    """
    label_exprs = {
        "user_weekly_revenue": F.col("trend"),
        "user_revenue_trend": F.col("latest_trend"),
        "user_rfm_churn": F.when(F.col("is_churned"), "Churned").otherwise("Active"),
    }
    warehouse_dir = resolve_output_dir(spark, out_dir, "warehouse")
    selected = resolve_stored_models(names)
    if out_dir is None:
        Marts(spark, data_dir, DEFAULT_PARAMS, warehouse_dir).build(
            label_exprs, with_upstream=True
        )
    marts = Marts(spark, data_dir, params, warehouse_dir)
    marts.build(selected)
    label_dfs = [
        marts[name].select(F.lit(name).alias("model"), label.alias("label"))
        for name, label in label_exprs.items()
    ]
    return (
        union_all(label_dfs)
        .groupBy("model", "label")
        .agg(F.count("*").alias("row_count"))
    )


def news_delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    name: str,
    delivery_dir: str,
    out_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Ingest a delivery, refresh the news models and return each reader's status transition.

    An empty ``out_dir`` is first initialized from the raw tables in ``data_dir``.
    """
    store = NewsStore(spark, resolve_output_dir(spark, out_dir, "news"), params)
    store.start(data_dir)
    return store.add(name, delivery_dir)
