"""The catalog of models, their dependencies and their warehouse groups."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Container, Iterable
from dataclasses import dataclass, replace
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparkmart.crm import audiences, people, records
from sparkmart.crm.objects import OBJECTS, CrmObject
from sparkmart.news import (
    articles,
    content,
    coverage,
    delivery,
    drift,
    engagement,
    impressions,
    profiles,
    retention,
)
from sparkmart.params import Params
from sparkmart.reports import kpis, populations, reconciliation, series, summary
from sparkmart.search import embeddings, semantic_drift
from sparkmart.shop import (
    attribution,
    cross_sell,
    customers,
    events,
    identity,
    markov,
    orders,
    products,
    quality,
    sessions,
    traffic,
)


@dataclass(frozen=True)
class Model:
    """A DataFrame transformation, identified by its function's name.

    Attributes:
        function: Takes the DataFrames in ``reads`` positionally and its ``Params`` as keywords.
        reads: Names of the upstream models and input tables.
        control: SQL expression summed as the control total in the build summary. A stored model
            without one is an unreported supporting table, kept for other models or for repair.
        inline: Whether recomputing is cheaper than materializing, because each consumer reads
            only a few columns.
        part_of: A stored superset of this model that is more expensive to compute. When a
            warehouse is configured, downstream models read that table instead.
        shortcut: A (dependency, substitute) pair. The substitute model replaces that entry of
            ``reads`` whenever it has to be computed anyway.
    """

    function: Callable[..., DataFrame]
    reads: tuple[str, ...]
    control: str | None = None
    inline: bool = False
    part_of: str | None = None
    shortcut: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        """The name of the model and of its table."""
        return self.function.__name__

    def reads_beside(self, planned_models: Container[str]) -> tuple[str, ...]:
        """Return the dependencies, using ``shortcut`` if its substitute is in ``planned_models``."""
        if self.shortcut is None or self.shortcut[1] not in planned_models:
            return self.reads
        original, substitute = self.shortcut
        return tuple(substitute if name == original else name for name in self.reads)

    def settings(self, params: Params) -> dict[str, Any]:
        """Return the parameters that this model depends on directly."""
        return {
            name: value
            for name, value in vars(params).items()
            if name in self._arguments
        }

    def apply(
        self, spark: SparkSession, params: Params, *inputs: DataFrame
    ) -> DataFrame:
        """Apply the transformation to its input DataFrames."""
        spark_kwargs = {"spark": spark} if "spark" in self._arguments else {}
        return self.function(*inputs, **self.settings(params), **spark_kwargs)

    @property
    def _arguments(self) -> list[str]:
        return inspect.getfullargspec(self.function).kwonlyargs


_FLAT_EVENTS = "shop_events_flat"
_EVENTS = "period_events"
_VISITS = "shopper_visits"
_PURCHASES = "shop_purchases"
_SESSIONS = "shop_sessions"
_ACQUISITION = "user_acquisition"
_ACTIVITY = "shopper_activity"
_RFM = "user_rfm_churn"
_ARTICLES = "news_articles"
_IMPRESSIONS = "news_impressions"
_IMPRESSION_ITEMS = "impression_items"
_CLICKED_ITEMS = "clicked_items"
_HISTORY = "reader_history"
_READS = "pre_disengagement_reads"
_READERS = "reader_activity"
_READER_TRENDS = "reader_engagement_trend"
_STATUS = "reader_disengagement"

# Models stored in the warehouse, in dependency order.
GROUPS: dict[str, tuple[Model, ...]] = {
    "shop": (
        Model(events.shop_events_flat, ("shop_events",), "item_count", inline=True),
        Model(orders.shop_purchases, ("purchase_events",), "revenue_usd"),
        Model(
            orders.shop_funnel_items,
            (_FLAT_EVENTS, _PURCHASES),
            "item_revenue_usd",
            inline=True,
        ),
        Model(sessions.shop_sessions, (_VISITS, _PURCHASES), "events"),
        Model(traffic.user_acquisition, (_EVENTS,), shortcut=(_EVENTS, _VISITS)),
        Model(traffic.funnel_daily, (_SESSIONS,), "checkout_sessions"),
        Model(traffic.channel_performance, (_SESSIONS,), "users"),
        Model(
            attribution.channel_attribution,
            (_PURCHASES, _SESSIONS, _ACQUISITION),
            "revenue_usd",
        ),
        Model(customers.user_weekly_revenue, (_PURCHASES,), "active_week_number"),
        Model(
            customers.user_revenue_trend,
            ("user_weekly_revenue",),
            "last_week_revenue_usd",
        ),
        Model(products.product_affinity, (_PURCHASES,), "transactions_with_both"),
        Model(cross_sell.order_categories, (_PURCHASES, _ACQUISITION)),
        Model(cross_sell.next_category, ("order_categories",), "transitions"),
        Model(customers.user_rfm_churn, (_VISITS, _PURCHASES), "days_since_last_seen"),
        Model(customers.cohort_retention, (_SESSIONS,), "active_users"),
        Model(quality.placeholder_share, (_EVENTS, "funnel_lines"), "placeholder_rows"),
    ),
    "news": (
        Model(articles.news_articles, ("raw_news",), "length(title)", inline=True),
        Model(
            impressions.news_impressions,
            ("raw_behaviors",),
            "day(impression_date)",
            inline=True,
        ),
        Model(impressions.quarantined_impressions, ("raw_behaviors",)),
        Model(impressions.impression_items, (_IMPRESSIONS,), "clicked", inline=True),
        Model(impressions.reader_history, (_IMPRESSIONS,), "recency_rank"),
        Model(
            engagement.reader_daily_engagement,
            (_IMPRESSIONS, _CLICKED_ITEMS, _ARTICLES),
            "clicked_categories",
        ),
        Model(
            engagement.reader_engagement_trend,
            ("reader_daily_engagement",),
            "last_day_clicks",
        ),
        Model(
            content.category_performance,
            (_IMPRESSION_ITEMS, _HISTORY, _ARTICLES),
            "readers_clicked",
        ),
        Model(drift.topic_drift, (_CLICKED_ITEMS, _HISTORY, _ARTICLES), "drift_score"),
        Model(
            retention.reader_disengagement,
            (_READERS, "end_of_log"),
            "hours_since_last_impression",
        ),
        Model(
            retention.pre_disengagement_reads,
            (_STATUS, _CLICKED_ITEMS, _HISTORY, _ARTICLES),
            "read_rank",
        ),
        Model(
            coverage.news_quality_summary,
            (_ARTICLES, _IMPRESSIONS, _IMPRESSION_ITEMS, _HISTORY),
            "shown_missing_from_news",
        ),
    ),
    "crm": (
        Model(
            people.crm_people,
            ("classified_shoppers", _RFM, _ACQUISITION, "user_revenue_trend"),
            "in_sample",
        ),
        Model(records.crm_accounts, (), "1", inline=True),
        Model(records.crm_campaigns, (_SESSIONS,), "users"),
        Model(
            records.crm_contacts,
            ("crm_people", "next_best_category"),
            "lifetime_revenue",
        ),
        Model(records.crm_leads, ("crm_people",), "sessions"),
        Model(
            records.crm_opportunities, (_PURCHASES, _SESSIONS, _ACQUISITION), "amount"
        ),
        Model(
            records.crm_campaign_members,
            (_SESSIONS, "classified_shoppers"),
            "status = 'Responded'",
        ),
    ),
    "report": (
        Model(
            kpis.report_kpis,
            (_SESSIONS, _ACTIVITY, _STATUS, _READER_TRENDS, "topic_drift"),
            "value",
            shortcut=(_READER_TRENDS, _READERS),
        ),
        Model(
            populations.report_trend_distribution,
            ("user_revenue_trend", _READER_TRENDS),
            "people",
        ),
        Model(populations.report_retention_status, (_ACTIVITY, _STATUS), "people"),
        Model(series.report_weekly_channels, (_SESSIONS,), "revenue_usd"),
        Model(
            series.report_daily_categories, (_IMPRESSION_ITEMS, _ARTICLES), "readers"
        ),
    ),
}

# Models computed on demand from stored models or input tables.
_ANALYSES = (
    Model(events.period_events, ("shop_events",), inline=True, part_of=_FLAT_EVENTS),
    Model(events.purchase_events, (_EVENTS,), inline=True, part_of=_FLAT_EVENTS),
    Model(sessions.shopper_visits, (_EVENTS,)),
    Model(customers.shopper_activity, (_VISITS, _PURCHASES), part_of=_RFM),
    Model(traffic.traffic_channels, (_EVENTS,)),
    Model(attribution.channel_roles, (_SESSIONS, "channel_attribution")),
    Model(attribution.last_non_direct_attribution, (_SESSIONS,)),
    Model(markov.markov_attribution, (_SESSIONS,)),
    Model(cross_sell.next_best_category, ("order_categories", "next_category")),
    Model(customers.previous_month_rfm, (_EVENTS,)),
    Model(customers.rfm_segment_migration, ("previous_month_rfm", _RFM)),
    Model(
        orders.funnel_lines,
        (_EVENTS, _PURCHASES),
        inline=True,
        part_of="shop_funnel_items",
    ),
    Model(products.product_funnel, ("funnel_lines",)),
    Model(products.product_bundles, (_PURCHASES,)),
    Model(products.product_families, ("product_affinity",)),
    Model(identity.shopper_identity_stitching, (_EVENTS,)),
    Model(delivery.tsv_line_validation, ("tsv_lines",)),
    Model(impressions.clicked_items, (_IMPRESSIONS,), part_of=_IMPRESSION_ITEMS),
    Model(retention.reader_activity, (_IMPRESSIONS,)),
    Model(retention.end_of_log, (_READERS,), inline=True),
    Model(content.article_engagement, (_ARTICLES, _IMPRESSION_ITEMS)),
    Model(content.entity_engagement, (_ARTICLES, _IMPRESSION_ITEMS)),
    Model(content.approx_category_reach, (_IMPRESSION_ITEMS, _ARTICLES)),
    Model(drift.drifting_reader_reads, ("topic_drift", _HISTORY, _ARTICLES, _STATUS)),
    Model(
        retention.at_risk_topic_lift, (_READS, _STATUS, _IMPRESSION_ITEMS, _ARTICLES)
    ),
    Model(
        profiles.reader_profiles,
        ("profile_requests", _READER_TRENDS, _STATUS, "topic_drift", _READS),
    ),
    Model(embeddings.article_embeddings, (_ARTICLES, "article_vectors"), inline=True),
    Model(embeddings.searchable_vectors, (_ARTICLES, "article_vectors"), inline=True),
    Model(
        embeddings.article_search,
        ("search_requests", "raw_news", "article_vectors", _IMPRESSION_ITEMS),
    ),
    Model(
        semantic_drift.reader_semantic_drift,
        (_IMPRESSION_ITEMS, _HISTORY, "article_embeddings"),
    ),
    Model(people.classified_shoppers, (_SESSIONS, _PURCHASES)),
    Model(
        records.crm_sample_records,
        ("crm_people", "crm_campaigns", "crm_opportunities", "crm_campaign_members"),
    ),
    Model(audiences.contact_audiences, ("crm_contacts",)),
    Model(audiences.lead_abandonment, ("crm_people",)),
    Model(
        audiences.campaign_scorecard,
        ("crm_campaigns", "crm_campaign_members", "crm_opportunities"),
    ),
    Model(
        summary.report_summary,
        ("report_kpis", "report_trend_distribution", _SESSIONS, _STATUS),
    ),
    Model(
        reconciliation.stage_totals,
        (
            "purchase_events",
            _PURCHASES,
            "crm_opportunities",
            "user_weekly_revenue",
            _RFM,
            _SESSIONS,
            "report_weekly_channels",
            "channel_attribution",
        ),
    ),
)

GROUP_BY_MODEL = {
    model.name: group for group, models in GROUPS.items() for model in models
}
MODELS = {
    model.name: model for models in (*GROUPS.values(), _ANALYSES) for model in models
}


def get_group_model_names(*groups: str) -> list[str]:
    """Return the names of the stored models in the given groups, in build order."""
    unknown = sorted(set(groups) - set(GROUPS))
    if unknown:
        raise ValueError(f"Unknown groups {unknown}; the groups are {list(GROUPS)}")
    return [name for name, group in GROUP_BY_MODEL.items() if group in groups]


def resolve_stored_models(names: Iterable[str]) -> list[str]:
    """Return the deduplicated names in build order, raising if any is not a stored model."""
    requested = set(names)
    if not requested <= GROUP_BY_MODEL.keys():
        raise ValueError(
            f"Unknown stored models: {sorted(requested - GROUP_BY_MODEL.keys())}"
        )
    return [name for name in GROUP_BY_MODEL if name in requested]


def covers_period(name: str) -> bool:
    """Return whether a model depends on ``shop_events``, which scopes it to a reporting period."""
    return (
        name == "shop_events"
        or name in MODELS
        and any(map(covers_period, MODELS[name].reads))
    )


def build_catalog(params: Params, has_warehouse: bool) -> dict[str, Model]:
    """Build the catalog for a configuration, filtering CRM records if ``sample_only`` is set."""
    models = dict(MODELS)
    if params.sample_only:
        models |= {
            obj.model: _with_sample_filter(obj) for obj in OBJECTS if obj.person_columns
        }
    if has_warehouse:
        models = {name: _with_stored_inputs(model) for name, model in models.items()}
    return models


def _with_stored_inputs(model: Model) -> Model:
    supersets = {
        name: subset.part_of for name, subset in MODELS.items() if subset.part_of
    }

    def to_stored_names(names: tuple[str, ...]) -> tuple[str, ...]:
        return tuple(supersets.get(name, name) for name in names)

    shortcut = model.shortcut and to_stored_names(model.shortcut)
    return replace(model, reads=to_stored_names(model.reads), shortcut=shortcut)


def _with_sample_filter(crm_object: CrmObject) -> Model:
    model = MODELS[crm_object.model]

    @wraps(model.function)
    def filter_to_sample(
        crm_people: DataFrame, *inputs: DataFrame, sample_only: bool
    ) -> DataFrame:
        # Declaring sample_only adds it to the table's metadata, so a resumed build detects changes.
        return people.filter_to_sampled_people(
            model.function(*inputs), crm_people, crm_object.person_columns
        )

    return replace(model, function=filter_to_sample, reads=("crm_people", *model.reads))
