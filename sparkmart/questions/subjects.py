"""Semantic layer: the queryable tables, their measures and dimensions, and their keyword patterns.

Patterns are regular expressions matched against the lowercased question with quoted values emptied.
The first matching subject and measure are used, provided that the subject has every dimension
the question groups or filters by. Specific patterns must therefore precede general ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from sparkmart.functions.labels import CHANNELS


class Dimension(NamedTuple):
    """An attribute to group or filter by.

    Attributes:
        noun: Pattern matching the dimension's name. A quoted value right after it is a filter.
        bare_value: Pattern capturing an unquoted filter value.
    """

    noun: str
    bare_value: str | None = None


class Measure(NamedTuple):
    """A metric, its keyword pattern, and the SQL aggregate that computes it at any grain."""

    name: str
    pattern: str
    aggregate: str
    lowest_first: bool = False


class Subject(NamedTuple):
    """A table that questions are allowed to query.

    Attributes:
        table: The model to read.
        about: Pattern that a question must match for the table to be considered.
        dimensions: The SQL expression for each supported dimension.
        measures: The supported measures.
        caveat: A caveat attached to every answer from this subject.
        quoted: The default dimension for a quoted value with no dimension name.
        apart: Dimensions that cannot be rolled up, and so are grouped by unless they are filtered.
        condition: SQL predicate applied before aggregation.
    """

    table: str
    about: str
    dimensions: Mapping[str, str]
    measures: tuple[Measure, ...]
    caveat: str
    quoted: str | None = None
    apart: tuple[str, ...] = ()
    condition: str = "true"


_CHANNEL_PATTERN = "|".join(name.lower() for name in CHANNELS if name != "Obfuscated")
_ATTRIBUTION_MODEL_PATTERN = "(?:first|last)[- _]touch|linear"

DIMENSIONS = {
    "channel": Dimension(
        "channels?", rf"(?:from|in|for|of|did|does|through) ({_CHANNEL_PATTERN})"
    ),
    "source": Dimension("sources?"),
    "medium": Dimension("mediums?"),
    "campaign": Dimension("campaigns?(?: names?)?"),
    "device": Dimension("devices?", "(desktop|mobile|tablet)"),
    "country": Dimension("countr(?:y|ies)"),
    "model": Dimension("(?:attribution )?models?", f"({_ATTRIBUTION_MODEL_PATTERN})"),
    "day": Dimension("days?|dates?", r"on (\d{4}-\d\d-\d\d)"),
    "cohort": Dimension("(?:weekly )?cohorts?"),
    "week_number": Dimension("week numbers?", r"week (?:number )?(\d+)"),
    "week": Dimension("weeks?"),
    "customer": Dimension("customers?|shoppers?|purchasers?"),
    "segment": Dimension("(?:rfm |value )?segments?"),
    "trend": Dimension(
        "(?:latest )?(?:spending |engagement )?trends?", "(expand|contract)ing"
    ),
    "product": Dimension("products?"),
    "next_category": Dimension("next categor(?:y|ies)"),
    "category": Dimension(
        "(?:news )?categor(?:y|ies)", r"(?:away from|towards) ([a-z]+)(?=\W*$)"
    ),
    "subcategory": Dimension("(?:news )?subcategor(?:y|ies)"),
    "article": Dimension("articles?(?: ids?)?"),
    "reader": Dimension("readers?"),
    "status": Dimension(
        "(?:engagement )?status(?:es)?", "(passive|disengaged|engaged) readers"
    ),
    "field": Dimension("(?:shop )?fields?"),
}

# Regex replacements that normalize unquoted values to their stored form.
VALUE_NORMALIZATION_RULES = {
    "(first|last)[- ]touch": "$1_touch",
    "^expand$": "expansion",
    "^contract$": "contraction",
}

MONEY_PATTERN = r"revenue|earn\w*|spen[dt]\w*|dollars?|usd|sales|order value"

_CLICK_RATE_PATTERN = "ctr|click[- ]through"
_CLICKS_PATTERN = r"click\w*"
_CONVERSION_PATTERN = r"conver(?:t\w*|sion)"
_COUNT_PATTERN = "(?:many|most|fewest|number of)"
_ORDER_VALUE_PATTERN = "order value|aov|revenue per order"
_ORDERS_PATTERN = "orders|transactions|conversions"
_SHARE_PATTERN = "(?:share|percent(?:age)?|fraction|proportion|rate)"
_CO_PURCHASE_PATTERN = (
    r"products?\b.*\b(?:together|with|lift|confidence)|bought (?:together|with)|lift"
)

_SESSIONS_ONLY_CAVEAT = (
    "Orders outside any session are left out, and withheld tags count as Obfuscated."
)
_ENGAGEMENT_ONLY_CAVEAT = "This measures engagement in the news log, not money."
_CHURN_WINDOW_CAVEAT = "Churned and lapsed mean inactive for longer than the churn window at the period's end."
_BASKET_CAVEAT = (
    "Only orders with known product names count; lift is noisy where orders are few."
)


def _ratio(numerator: str, denominator: str) -> str:
    return f"try_divide(sum({numerator}), sum({denominator}))"


def _session_measures(sessions_expr: str, conversions_expr: str) -> tuple[Measure, ...]:
    return (
        Measure(
            "conversion_rate",
            _CONVERSION_PATTERN,
            _ratio(conversions_expr, sessions_expr),
        ),
        Measure(
            "avg_order_value_usd",
            _ORDER_VALUE_PATTERN,
            _ratio("revenue_usd", "transactions"),
        ),
        Measure(
            "revenue_per_session_usd",
            "revenue per session",
            _ratio("revenue_usd", sessions_expr),
        ),
        Measure("revenue_usd", MONEY_PATTERN, "sum(revenue_usd)"),
        Measure("transactions", _ORDERS_PATTERN, "sum(transactions)"),
        Measure("sessions", "sessions|visits|traffic", f"sum({sessions_expr})"),
    )


def _reading_measures(impressions_column: str) -> tuple[Measure, ...]:
    return (
        Measure(
            "click_through_rate",
            _CLICK_RATE_PATTERN,
            _ratio("clicks", impressions_column),
        ),
        Measure("clicks", _CLICKS_PATTERN, "sum(clicks)"),
        Measure("times_shown", "shown|showings", f"sum({impressions_column})"),
    )


def _funnel_step_rate(from_stage: str, to_stage: str) -> Measure:
    column_prefixes = {"view": "view_item", "cart": "add_to_cart"}
    stage_columns = [
        f"{column_prefixes.get(stage, stage)}_sessions"
        for stage in (to_stage, from_stage)
    ]
    return Measure(
        f"{from_stage}_to_{to_stage}_rate",
        f"{from_stage}[- ]to[- ]{to_stage}",
        _ratio(*stage_columns),
    )


def _share_and_count_measures(
    name: str, pattern: str, condition: str, among: str = "true"
) -> list[Measure]:
    """Build share, indicator and count measures for the rows that match ``condition``."""
    share_pattern = (
        rf"{_SHARE_PATTERN}\b.*\b(?:{pattern})|(?:{pattern}) {_SHARE_PATTERN}"
    )
    share_expr = f"try_divide(count_if({condition}), count_if({among}))"
    list_pattern = (
        rf"^which (?:\w+ )?(?:customers|shoppers|purchasers|readers)\b.*\b(?:{pattern})"
    )
    return [
        Measure(f"{name}_share", share_pattern, share_expr),
        Measure(f"is_{name}", list_pattern, f"nullif(count_if({condition}), 0)"),
        Measure(name, pattern, f"count_if({condition})"),
    ]


def _reader_status_measures(status: str) -> list[Measure]:
    """Build measures for a status. A status followed by 'readers' is a filter, not a measure."""
    name = status.lower()
    return _share_and_count_measures(
        name, f"{name}(?! readers)", f"engagement_status = '{status}'"
    )


_PAIR_MEASURES = (
    Measure("lift", "lift", "max(lift)"),
    Measure("confidence", "confidence", "max(confidence)"),
    Measure("shared_orders", "", "max(transactions_with_both)"),
)
_TRAFFIC_DIMENSIONS = {
    "channel": "channel_group",
    "source": "source",
    "medium": "medium",
    "campaign": "campaign",
}
_SESSION_DIMENSIONS = {
    "day": "session_date",
    "week": "trunc(session_date, 'week')",
    "device": "device_category",
}

SUBJECTS = (
    Subject(
        "report_kpis",
        "kpis?|overview|headline",
        {"metric": "metric"},
        (Measure("value", "", "max(value)"),),
        "Shoppers and readers are different people.",
        apart=("metric",),
    ),
    Subject(
        "pre_disengagement_reads",
        "last reads?|read (?:last|before)",
        {"article": "news_id", "category": "category", "status": "engagement_status"},
        (Measure("last_reads", "", "count(*)"),),
        "These are the last reads before readers went quiet, which need not be the cause.",
    ),
    Subject(
        "topic_drift",
        r"drift\w*",
        {"reader": "user_id", "category": "category"},
        (
            Measure("drift_score", "drift scores?|drift the most", "max(drift_score)"),
            Measure(
                "share_gain",
                r"(?:which (?:\w+ )?readers)\b.*\btowards",
                "max(if(direction = 'Growing interest', share_change, NULL))",
            ),
            Measure(
                "share_change",
                r"which (?:\w+ )?readers",
                "min(if(direction = 'Drifting away', share_change, NULL))",
                lowest_first=True,
            ),
            Measure(
                "readers_drifting_towards",
                "towards",
                "count(DISTINCT if(direction = 'Growing interest', user_id, NULL))",
            ),
            Measure(
                "readers_drifting_away",
                "",
                "count(DISTINCT if(direction = 'Drifting away', user_id, NULL))",
            ),
        ),
        "Only readers with enough clicks both before and during the log are measured.",
        quoted="category",
    ),
    Subject(
        "channel_attribution",
        rf"attribut\w+|{_ATTRIBUTION_MODEL_PATTERN}",
        {"channel": "channel_group", "model": "attribution_model"},
        (
            Measure("conversions", _ORDERS_PATTERN, "sum(conversions)"),
            Measure("revenue_usd", "", "sum(revenue_usd)"),
        ),
        "Attribution shares out credit by a rule and does not show what caused an order.",
        quoted="channel",
        apart=("model", "channel"),
    ),
    Subject(
        "next_category",
        "next categor(?:y|ies)",
        {
            "segment": "segment",
            "category": "from_category",
            "next_category": "to_category",
        },
        (
            Measure("transitions", "transitions", "sum(transitions)"),
            Measure("probability", "", "max(probability)"),
        ),
        "Only categories that are new in a customer's next order count.",
        quoted="category",
        apart=("segment", "category", "next_category"),
    ),
    Subject(
        "product_affinity",
        rf'(?=.*"")(?:{_CO_PURCHASE_PATTERN})',
        {"product": "product_b", "partner": "product_a"},
        _PAIR_MEASURES,
        _BASKET_CAVEAT,
        quoted="partner",
        apart=("partner", "product"),
    ),
    Subject(
        "product_affinity",
        _CO_PURCHASE_PATTERN,
        {"product": "concat(product_a, ' + ', product_b)"},
        _PAIR_MEASURES,
        _BASKET_CAVEAT,
        apart=("product",),
        condition="product_a < product_b",
    ),
    Subject(
        "product_funnel",
        "products?",
        {"product": "item_name"},
        (
            Measure(
                "view_to_cart_rate",
                "view.to.cart",
                _ratio("cart_sessions", "view_sessions"),
            ),
            Measure(
                "abandonment_rate",
                "abandonment",
                _ratio("abandoned_sessions", "cart_sessions"),
            ),
            Measure("abandoned_sessions", "abandoned", "sum(abandoned_sessions)"),
            Measure("view_sessions", "viewed|views", "sum(view_sessions)"),
            Measure("revenue_usd", MONEY_PATTERN, "sum(revenue_usd)"),
            Measure("units", "sold|sells?|units|bought", "sum(units)"),
        ),
        "Lines without a known product name are left out.",
    ),
    Subject(
        "cohort_retention",
        "retention|retained|c[ao]me back",
        {"cohort": "cohort_week", "week_number": "week_number"},
        (Measure("retention_rate", "", _ratio("active_users", "cohort_users")),),
        "Late cohorts have had fewer weeks, and a week in which nobody came back has no row.",
        apart=("cohort", "week_number"),
    ),
    Subject(
        "cohort_retention",
        "cohorts?",
        {"cohort": "cohort_week"},
        (
            Measure(
                "cohort_users",
                "shoppers|users|size|largest|smallest",
                "sum(cohort_users)",
            ),
        ),
        "A cohort is the week of a shopper's first session in the period.",
        condition="week_number = 0",
    ),
    Subject(
        "placeholder_share",
        "placeholders?|obfuscated (?:rows|values)|data quality",
        {"field": "field"},
        (
            Measure("obfuscated_rows", "obfuscated", "sum(obfuscated_rows)"),
            Measure(
                "placeholder_rows", "how many|placeholder rows", "sum(placeholder_rows)"
            ),
            Measure("placeholder_share", "", "max(placeholder_share)"),
        ),
        "Traffic tags are checked only on the events that have them.",
        apart=("field",),
    ),
    Subject(
        "news_quality_summary",
        r"articles\b.*\b(?:no|without|lack|missing|there)",
        {},
        (
            Measure(
                "missing_abstract_share",
                rf"{_SHARE_PATTERN}\b.*\babstracts?",
                "max(share_news_missing_abstract)",
            ),
            Measure(
                "news_missing_abstract", "abstracts?", "max(news_missing_abstract)"
            ),
            Measure("news_missing_category", "category", "max(news_missing_category)"),
            Measure("news_articles", "are there", "max(news_articles)"),
        ),
        "An article that is in both splits counts once.",
    ),
    Subject(
        "reader_engagement_trend",
        r"^(?=.*\b(?:readers?|engagement)\b).*\b(?:trends?|expanding|contracting)",
        {
            "trend": "initcap(replace(latest_trend, 'Engagement ', ''))",
            "reader": "user_id",
        },
        (Measure("readers", "", "count(*)"),),
        "The trend compares the clicks of a reader's last two active days.",
        quoted="trend",
        apart=("trend",),
    ),
    Subject(
        "user_revenue_trend",
        r"^(?=.*\b(?:customers?|spending)\b).*\b(?:trends?|expanding|contracting)",
        {"trend": "latest_trend", "customer": "user_pseudo_id"},
        (Measure("customers", "", "count(*)"),),
        "The trend compares a customer's last two buying weeks.",
        quoted="trend",
        apart=("trend",),
    ),
    Subject(
        "category_performance",
        "",
        {"category": "category", "subcategory": "subcategory"},
        _reading_measures("times_shown"),
        _ENGAGEMENT_ONLY_CAVEAT,
        quoted="category",
    ),
    Subject(
        "article_engagement",
        "",
        {"article": "news_id", "category": "category"},
        _reading_measures("times_shown"),
        _ENGAGEMENT_ONLY_CAVEAT,
        quoted="category",
    ),
    Subject(
        "reader_disengagement",
        rf"^(?!.*\b(?:{_CLICKS_PATTERN}|ctr|shown)\b).*\breaders",
        {"status": "engagement_status", "reader": "user_id"},
        (
            *_reader_status_measures("Disengaged"),
            *_reader_status_measures("Passive"),
            *_reader_status_measures("Engaged"),
            Measure("readers", rf"{_COUNT_PATTERN} (?:\w+ )?readers", "count(*)"),
        ),
        "The status holds at the end of the log; readers with one active day get no verdict.",
        quoted="status",
    ),
    Subject(
        "reader_daily_engagement",
        "",
        {"day": "activity_date", "reader": "user_id"},
        (
            *_reading_measures("articles_shown"),
            Measure(
                "active_readers",
                f"(?:active|{_COUNT_PATTERN}) readers",
                "count(DISTINCT user_id)",
            ),
        ),
        _ENGAGEMENT_ONLY_CAVEAT,
    ),
    Subject(
        "user_rfm_churn",
        r"customers?|shoppers?|purchasers?|segments?|churn\w*",
        {"segment": "rfm_segment", "customer": "user_pseudo_id"},
        (
            *_share_and_count_measures("churned", r"churn\w*", "is_churned"),
            *_share_and_count_measures(
                "lapsed", "lapsed", "is_lapsed_purchaser", among="transactions > 0"
            ),
            Measure(
                "avg_order_value_usd",
                _ORDER_VALUE_PATTERN,
                _ratio("revenue_usd", "transactions"),
            ),
            Measure(
                "revenue_usd",
                MONEY_PATTERN,
                "sum(if(transactions > 0, revenue_usd, NULL))",
            ),
            Measure("transactions", _ORDERS_PATTERN, "sum(nullif(transactions, 0))"),
            Measure(
                "customers",
                f"{_COUNT_PATTERN} (?:custom|purchas)ers",
                "count_if(transactions > 0)",
            ),
            Measure("shoppers", f"{_COUNT_PATTERN} shoppers", "count(*)"),
        ),
        f"A shopper is a device, and kiosks share one. {_CHURN_WINDOW_CAVEAT}",
        quoted="segment",
    ),
    Subject(
        "user_weekly_revenue",
        "customers?",
        {"week": "week_start", "customer": "user_pseudo_id"},
        (
            Measure("revenue_usd", MONEY_PATTERN, "sum(revenue_usd)"),
            Measure("transactions", _ORDERS_PATTERN, "sum(transactions)"),
        ),
        "Weeks start on Monday, and the first and last may be cut by the period.",
    ),
    Subject(
        "funnel_daily",
        "carts?|checkouts?|viewed",
        {"channel": "channel_group", **_SESSION_DIMENSIONS},
        (
            _funnel_step_rate("view", "cart"),
            _funnel_step_rate("cart", "checkout"),
            _funnel_step_rate("checkout", "purchase"),
            Measure(
                "checkout_sessions", r"sessions\b.*\bcheckout", "sum(checkout_sessions)"
            ),
            Measure(
                "add_to_cart_sessions",
                r"sessions\b.*\bcart",
                "sum(add_to_cart_sessions)",
            ),
            Measure(
                "view_item_sessions", r"sessions\b.*\bviewed", "sum(view_item_sessions)"
            ),
        ),
        "Stages are counted on their own, so a rate can exceed 100% where sessions skip one.",
        quoted="channel",
    ),
    Subject(
        "channel_performance",
        "",
        _TRAFFIC_DIMENSIONS,
        _session_measures("sessions", "converting_sessions"),
        _SESSIONS_ONLY_CAVEAT,
        quoted="channel",
    ),
    Subject(
        "shop_sessions",
        "",
        {**_TRAFFIC_DIMENSIONS, **_SESSION_DIMENSIONS, "country": "country"},
        _session_measures("1", "int(reached_purchase)"),
        _SESSIONS_ONLY_CAVEAT,
        quoted="channel",
    ),
)
