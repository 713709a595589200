"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

NEWS_FIELDS = (
    "news_id",
    "category",
    "subcategory",
    "title",
    "abstract",
    "url",
    "title_entities",
    "abstract_entities",
)
BEHAVIOR_FIELDS = ("impression_id", "user_id", "time", "history", "impressions")


def _build_string_schema(*column_names: str) -> str:
    return ", ".join(f"`{name}` string" for name in column_names)


INPUT_SCHEMAS = {
    "shop_events": """
        user_pseudo_id string,
        event_date string,
        event_timestamp bigint,
        event_name string,
        event_params array<struct<
            key: string,
            value: struct<
                string_value: string, int_value: bigint, float_value: double, double_value: double
            >
        >>,
        user_id string,
        device struct<category: string, operating_system: string>,
        geo struct<country: string>,
        traffic_source struct<name: string, medium: string, source: string>,
        ecommerce struct<
            transaction_id: string, purchase_revenue_in_usd: double, total_item_quantity: bigint
        >,
        items array<struct<
            item_id: string, item_name: string, item_category: string,
            price_in_usd: double, quantity: bigint, item_revenue_in_usd: double
        >>,
        received_timestamp bigint
    """,
    "raw_news": _build_string_schema(*NEWS_FIELDS, "split"),
    "raw_behaviors": _build_string_schema(*BEHAVIOR_FIELDS, "split"),
    "tsv_lines": "line_no bigint, split string, file_name string, line string",
    "article_vectors": "news_id string, embedding array<float>",
    "search_requests": "request_id bigint, question string, embedding array<float>",
    "analyst_questions": "question_id bigint, question string, embedding array<float>",
    "profile_requests": "request_id bigint, reader_id string",
    "org_campaigns": """
        record_id bigint, campaign_key string, campaign_name string, owner_team string
    """,
    "org_people": """
        record_id bigint, object_name string, user_pseudo_id string, last_name string,
        last_seen_date date, sessions bigint, lifetime_revenue double, rfm_segment string,
        next_best_category string, owner_team string
    """,
    "org_opportunities": """
        record_id bigint, transaction_key string, contact_key string, campaign_key string,
        stage_name string, close_date date, amount double, item_quantity bigint, owner_team string
    """,
    "org_members": """
        record_id bigint, campaign_key string, contact_key string, lead_key string, status string
    """,
}
