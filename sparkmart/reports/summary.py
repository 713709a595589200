"""Plain-text summary of the reports."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import utc_date
from sparkmart.operators.reshape import expand_rows
from sparkmart.reports.kpis import NEWS, SHOP

# Placeholders name a metric, a source's date range, or a population and trend (Customers_Flat).
_SUMMARY_TEMPLATES = (
    (
        SHOP,
        "From {shop_period}, the shop had {sessions} sessions from {users} shoppers; "
        "{conversion_rate} ordered.",
    ),
    (
        SHOP,
        "{transactions} orders brought in {revenue_usd}, or {avg_order_value_usd} each.",
    ),
    (SHOP, "{churned_share} of all shoppers have churned."),
    (SHOP, "Of {customers} customers, {lapsed_customer_share} have stopped ordering."),
    (
        SHOP,
        "Against their previous buying week, {Customers_Expansion} customers spent more, "
        "{Customers_Contraction} less and {Customers_Flat} about the same; "
        "{Customers_Insufficient history} have too little history to tell.",
    ),
    (
        NEWS,
        "From {news_period}, {readers} readers made {impressions} page loads and opened "
        "{clicks} articles, {click_through_rate} of those shown.",
    ),
    (
        NEWS,
        "Against their previous active day, {Readers_Expansion} readers clicked more, "
        "{Readers_Contraction} less and {Readers_Flat} about as much; "
        "{Readers_Insufficient history} have too little history to tell.",
    ),
    (
        NEWS,
        "{disengaged_share} of readers have stopped coming, {passive_share} come without "
        "clicking, and {drifting_readers} are turning away from a category.",
    ),
    (
        None,
        "Shoppers and readers are different people, and the news figures involve no money.",
    ),
)


def report_summary(
    kpis: DataFrame, trends: DataFrame, sessions: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Render the summary templates, one row per sentence.

    A sentence is omitted if its source is empty or any of its metrics is null.
    """
    value, unit = F.col("value"), F.col("unit")
    formatted_value = (
        F.when(unit == "usd", F.concat(F.lit("$"), F.format_number(value, 2)))
        .when(unit == "ratio", F.concat(F.format_number(value * 100, 1), F.lit("%")))
        .otherwise(F.format_number(value, 0))
    )
    shop_period = _format_period(F.col("session_date"), F.col("session_date"))
    news_period = _format_period(
        utc_date("first_impression_ts"), utc_date("last_impression_ts")
    )
    template_values = (
        kpis.select("metric", formatted_value)
        .union(
            trends.select(
                F.concat_ws("_", "population", "trend"), F.format_number("people", 0)
            )
        )
        .union(sessions.agg(F.lit("shop_period"), shop_period))
        .union(statuses.agg(F.lit("news_period"), news_period))
        .agg(F.map_from_entries(F.collect_list(F.struct("*"))).alias("figures"))
    )
    has_shop, has_news = (
        F.isnotnull(f"figures.{prefix}_period") for prefix in ("shop", "news")
    )
    has_data = {SHOP: has_shop, NEWS: has_news, None: has_shop & has_news}
    lines = [
        {
            "line_no": line_no,
            "source": source,
            "sentence": F.when(has_data[source], _render_template(text)),
        }
        for line_no, (source, text) in enumerate(_SUMMARY_TEMPLATES, start=1)
    ]
    return expand_rows(template_values, lines).filter(F.col("sentence").isNotNull())


def _format_period(first_day: Column, last_day: Column) -> Column:
    return F.concat(
        F.min(first_day).cast("string"), F.lit(" to "), F.max(last_day).cast("string")
    )


def _render_template(template: str) -> Column:
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if name:
            # Trends with a zero count are missing from the map, so default to "0".
            has_key = F.map_contains_key("figures", name)
            parts.append(F.when(has_key, F.col("figures")[name]).otherwise("0"))
    return F.concat(*parts)
