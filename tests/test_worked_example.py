"""Check the models against hand-calculated values for the bicycle shop and newspaper example."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import pytest
from pytest import approx

from sparkmart import Marts, Params
from sparkmart.crm import queries as crm
from sparkmart.plans.catalog import MODELS
from tests.rows import collect_as_dict, to_epoch_micros

_FALLBACK_TRANSACTION_KEY = f"phone-{to_epoch_micros('2021-01-12T22:15:00')}-purchase-1"


@pytest.fixture(scope="module")
def figures(spark, example_dir) -> Callable[[str, str, str], dict]:
    """Return a helper that collects a model as a dict (two sampled contacts, one top category)."""
    params = Params(max_contacts=2, max_leads=0, top_categories=1, top_channels=1)
    models = Marts(spark, example_dir, params).get(MODELS)
    return lambda name, key_cols, value_cols: collect_as_dict(
        models[name], key_cols, value_cols
    )


def test_orders_are_deduplicated_by_earliest_event(figures):
    orders = figures(
        "shop_purchases", "transaction_key", "user_pseudo_id session_key revenue_usd"
    )
    assert orders == {
        "R-7": ("kiosk", "kiosk.2", 80),
        "r-7": ("Kiosk", "Kiosk.1", 33),
        "R-8": ("kiosk", "kiosk.3", 88),
        "R-9": ("kiosk", "kiosk.4", 22),
        _FALLBACK_TRANSACTION_KEY: ("phone", None, None),
    }
    stages = figures("stage_totals", "stage", "orders revenue_usd")
    assert (stages["purchase_events"], stages["sessions"]) == ((7, 803), (4, 223))


def test_session_channel_and_funnel_metrics(figures):
    assert figures(
        "shop_sessions", "session_key", "channel_group campaign events revenue_usd"
    ) == {
        "kiosk.1": ("Display", "Thaw", 1, 0),
        "kiosk.2": ("Direct", "(not set)", 4, 80),
        "kiosk.3": ("Affiliates", "(not set)", 1, 88),
        "kiosk.4": ("Direct", "(not set)", 1, 22),
        "Kiosk.1": ("Social", "thaw", 3, 33),
        "laptop.6": ("Display", "Thaw", 2, 0),
        "tablet.1": ("Social", "thaw", 1, 0),
    }
    metric_cols = "sessions users new_user_sessions conversion_rate avg_order_value_usd"
    assert figures("channel_performance", "channel_group", metric_cols) == {
        "Display": (2, 2, 1, 0, None),
        "Direct": (2, 1, 0, 1, 51),
        "Affiliates": (1, 1, 0, 1, 88),
        "Social": (2, 2, 2, 0.5, 33),
    }
    rate_cols = "cart_to_checkout_rate checkout_to_purchase_rate"
    funnel = figures("funnel_daily", "session_date channel_group", rate_cols)
    assert funnel[date(2020, 11, 4), "Social"] == (0, None)
    assert funnel[date(2020, 12, 9), "Display"] == (None, 0)


def test_attribution_credits_only_orders_with_a_session(figures):
    # Linear attribution splits R-7 across two sessions, R-8 across three and R-9 across four
    # (two of them direct).
    attributed_revenue = figures(
        "channel_attribution", "attribution_model channel_group", "revenue_usd"
    )
    assert attributed_revenue == approx(
        {
            ("first_touch", "Display"): 190,
            ("first_touch", "Social"): 33,
            ("last_touch", "Direct"): 102,
            ("last_touch", "Affiliates"): 88,
            ("last_touch", "Social"): 33,
            ("linear", "Display"): 80 / 2 + 88 / 3 + 22 / 4,
            ("linear", "Direct"): 80 / 2 + 88 / 3 + 22 / 2,
            ("linear", "Affiliates"): 88 / 3 + 22 / 4,
            ("linear", "Social"): 33,
        }
    )
    key_cols = "channel_group credited_channel"
    assert figures(
        "last_non_direct_attribution", key_cols, "sessions transactions revenue_usd"
    ) == {
        ("Direct", "Display"): (1, 1, 80),
        ("Direct", "Affiliates"): (1, 1, 22),
        ("Display", "Display"): (2, 0, 0),
        ("Affiliates", "Affiliates"): (1, 1, 88),
        ("Social", "Social"): (2, 1, 33),
    }


def test_revenue_trend_treats_ten_percent_growth_as_flat_and_skips_weeks_without_orders(
    figures,
):
    assert figures(
        "user_weekly_revenue", "user_pseudo_id week_start", "revenue_usd trend"
    ) == {
        ("kiosk", date(2020, 11, 2)): (80, "Baseline"),
        ("kiosk", date(2020, 12, 7)): (88, "Flat"),
        ("kiosk", date(2021, 1, 25)): (22, "Contraction"),
        ("Kiosk", date(2020, 11, 2)): (33, "Insufficient history"),
        ("phone", date(2021, 1, 11)): (0, "Insufficient history"),
    }
    trends = figures(
        "user_revenue_trend", "user_pseudo_id", "revenue_usd last_revenue_change_pct"
    )
    assert trends == {"kiosk": (190, -0.75), "Kiosk": (33, None), "phone": (0, None)}


def test_rfm_scores_churn_and_cohort_retention(figures):
    rfm_cols = "sessions days_since_last_seen is_churned recency_score frequency_score monetary_score"
    assert figures("user_rfm_churn", "user_pseudo_id", rfm_cols) == {
        "kiosk": (4, 4, False, 3, 3, 3),
        "Kiosk": (1, 88, True, 1, 1, 2),
        "phone": (0, 19, False, 2, 2, 1),
        "laptop": (1, 53, True, None, None, None),
        "tablet": (1, 30, False, None, None, None),
    }
    migration_cols = "shoppers newly_churned reactivated"
    assert figures(
        "rfm_segment_migration", "from_segment to_segment", migration_cols
    ) == {
        ("Lapsing customer", "Lapsing customer"): (2, 0, 0),
        ("Non-purchaser", "Lapsing customer"): (1, 0, 1),
        ("Non-purchaser", "Non-purchaser"): (1, 1, 0),
        ("(new)", "Non-purchaser"): (1, 0, 0),
    }
    assert figures("cohort_retention", "cohort_week week_number", "retention_rate") == {
        **{(date(2020, 11, 2), week): 0.5 for week in (5, 12)},
        **{
            (date(2020, *month_day), 0): 1 for month_day in ((11, 2), (12, 7), (12, 28))
        },
    }


def test_identity_stitching_ignores_placeholder_accounts_and_is_case_sensitive(figures):
    identity_cols = "identity_id devices accounts"
    assert figures("shopper_identity_stitching", "user_pseudo_id", identity_cols) == {
        **dict.fromkeys(["Kiosk", "kiosk", "laptop"], ("Kiosk", 3, 2)),
        "phone": ("phone", 1, 0),
        "tablet": ("tablet", 1, 1),
    }


def test_product_metrics(figures):
    pairs = figures(
        "product_affinity", "product_a product_b", "support confidence lift"
    )
    assert len(pairs) == 6
    assert pairs["Chain", "Pump"] == approx((3 / 5, 1, 5 / 3))
    assert pairs["Lamp", "Chain"] == approx((1 / 5, 1 / 2, 5 / 6))
    bundles = figures(
        "product_bundles", "product_1 product_2 product_3", "transactions support"
    )
    assert bundles == {("Chain", "Pump", None): (3, 0.6)}
    families = figures("product_families", "product", "family_id family_size links")
    assert families == {"Chain": ("Chain", 2, 1), "Pump": ("Chain", 2, 1)}
    stage_cols = "view_sessions cart_sessions purchase_sessions transactions"
    assert figures(
        "product_funnel", "item_name", f"{stage_cols} revenue_usd abandonment_rate"
    ) == {
        "Chain": (2, 1, 3, 3, 36, 0),
        "Pump": (0, 0, 3, 3, 27, None),
        "Lamp": (0, 0, 1, 2, 28, None),
        "Helmet": (0, 0, 1, 1, 88, None),
        "Saddle": (0, 2, 0, 0, 0, 1),
    }
    counts_by_field = figures(
        "placeholder_share", "field", "total_rows placeholder_rows obfuscated_rows"
    )
    assert counts_by_field["ecommerce.transaction_id"] == (7, 1, 1)
    assert counts_by_field["items.item_category"] == (15, 1, 0)


def test_next_category_recommendations(figures):
    transition_ranks = {("Parts", "Safety"): 1, ("Tools", "Safety"): 1}
    transition_ranks |= {("Safety", "Parts"): 1, ("Safety", "Tools"): 2}
    assert figures(
        "next_category", "segment from_category to_category", "rank_in_segment"
    ) == {
        (segment, *transition): rank
        for segment in ("All customers", "Display")
        for transition, rank in transition_ranks.items()
    }
    assert figures(
        "next_best_category", "user_pseudo_id", "next_best_category segment"
    ) == {
        "kiosk": ("Safety", "Display"),
        "phone": ("Parts", "All customers"),
        "Kiosk": (None, None),
    }


def test_crm_audiences_and_scorecard(figures):
    audience_cols = "contacts churned_contacts lifetime_revenue top_channel"
    assert figures("contact_audiences", "audience_type audience", audience_cols) == {
        ("win_back", "Lapsing customer"): (1, 1, 33, "Social"),
        ("cross_sell", "Safety"): (1, 0, 190, "Display"),
        ("cross_sell", "Parts"): (1, 0, 0, "Affiliates"),
    }
    key_cols = "acquisition_channel highest_funnel_stage"
    count_cols = "people leads reachable_leads"
    assert figures("lead_abandonment", key_cols, f"{count_cols} abandonment_rate") == {
        ("Display", "Checkout"): (2, 1, 0, 0.5),
        ("Social", "Add to cart"): (2, 1, 1, 0.5),
    }
    scorecard_cols = (
        "sessions contact_members lead_members response_rate opportunities won_amount"
    )
    assert figures("campaign_scorecard", "campaign_key", scorecard_cols) == {
        "Display|Thaw": (2, 1, 1, 0, 0, 0),
        "Direct|(not set)": (2, 1, 0, 1, 2, 102),
        "Affiliates|(not set)": (1, 1, 0, 1, 1, 88),
        "Social|thaw": (2, 1, 1, 1, 1, 33),
    }


def test_crm_sample_includes_related_records_and_all_campaigns(figures):
    # The MD5 digests of the contacts begin with 4b for 'kiosk', 6a for 'Kiosk' and f7 for 'phone'.
    campaigns = [
        "Display|Thaw",
        "Direct|(not set)",
        "Affiliates|(not set)",
        "Social|thaw",
    ]
    assert figures("crm_sample_records", "object_name record_key", "person_key") == {
        **{("Campaign", key): None for key in campaigns},
        ("Contact", "kiosk"): "kiosk",
        ("Contact", "Kiosk"): "Kiosk",
        **{("Opportunity", key): "kiosk" for key in ("R-7", "R-8", "R-9")},
        ("Opportunity", "r-7"): "Kiosk",
        **{("CampaignMember", key): "kiosk" for key in campaigns[:3]},
        ("CampaignMember", "Social|thaw"): "Kiosk",
    }


def test_people_upsert_is_case_insensitive(spark, example_dir):
    result_df = crm.crm_people_upsert(spark, example_dir)
    value_cols = "action record_id sessions next_best_category owner_team"
    assert collect_as_dict(result_df, "object_name user_pseudo_id", value_cols) == {
        ("Contact", "PHONE"): ("updated", 1, 0, "Parts", "north"),
        ("Contact", "Kiosk"): ("inserted", None, 1, None, None),
        ("Lead", "kiosk"): ("kept", 2, None, None, None),
        ("Lead", "laptop"): ("inserted", None, 1, None, None),
        ("Lead", "tablet"): ("inserted", None, 1, None, None),
    }


def test_opportunity_upsert_is_case_insensitive(spark, example_dir):
    result_df = crm.crm_opportunity_upsert(spark, example_dir)
    assert collect_as_dict(
        result_df, "transaction_key", "action amount campaign_key owner_team"
    ) == {
        "r-8": ("updated", 88, "Affiliates|(not set)", "south"),
        None: ("kept", 5, None, "south"),
        "R-7": ("inserted", 80, "Direct|(not set)", None),
        "R-9": ("inserted", 22, "Direct|(not set)", None),
        _FALLBACK_TRANSACTION_KEY: ("inserted", 0, None, None),
    }


def test_member_insert_leaves_existing_memberships_unchanged(spark, example_dir):
    # An add-to-cart or an order counts as a response; the checkout by 'laptop' alone does not.
    result_df = crm.crm_member_insert(spark, example_dir)
    assert collect_as_dict(
        result_df, "campaign_key contact_key lead_key", "action status"
    ) == {
        ("social|THAW", None, "Tablet"): ("already_member", "Sent"),
        ("Display|Thaw", None, "kiosk"): ("kept", "Sent"),
        ("Display|Thaw", "kiosk", None): ("inserted", "Sent"),
        ("Display|Thaw", None, "laptop"): ("inserted", "Sent"),
        ("Direct|(not set)", "kiosk", None): ("inserted", "Responded"),
        ("Affiliates|(not set)", "kiosk", None): ("inserted", "Responded"),
        ("Social|thaw", "Kiosk", None): ("inserted", "Responded"),
    }


def test_impression_and_click_metrics(figures):
    assert figures(
        "article_engagement", "news_id", "category times_shown click_through_rate"
    ) == {
        "N71": ("harbour", 4, 0.75),
        "N72": ("harbour", 2, 0.5),
        "N80": ("council", 4, 0.5),
        "N90": ("Council", 1, 1),
        "N99": (None, 0, None),
    }
    reach_cols = (
        "articles_shown_distinct clicks readers_shown readers_clicked history_clicks"
    )
    assert figures("category_performance", "category subcategory", reach_cols) == {
        ("harbour", "ferries"): (1, 3, 4, 3, 2),
        ("harbour", "fishing"): (1, 1, 2, 1, 1),
        ("council", "budget"): (1, 2, 2, 1, 2),
        ("Council", "(unknown)"): (1, 1, 1, 1, 1),
        ("(unknown)", "(unknown)"): (1, 0, 1, 0, 1),
    }
    volume_cols = "times_shown clicks readers"
    daily_counts = figures(
        "report_daily_categories", "activity_date category", volume_cols
    )
    assert {
        (day.day, category): counts for (day, category), counts in daily_counts.items()
    } == {
        (10, "harbour"): (3, 3, 2),
        (10, "Other"): (1, 0, 1),
        (11, "harbour"): (1, 0, 1),
        (12, "harbour"): (1, 1, 1),
        (12, "Other"): (1, 0, 1),
        (13, "Other"): (1, 0, 1),
        (14, "harbour"): (1, 0, 1),
        (14, "Other"): (3, 3, 1),
    }
    quality_cols = "news_missing_abstract impressions shown_without_click_label history_missing_from_news"
    assert figures("news_quality_summary", "news_articles", quality_cols) == {
        5: (4, 8, 1, 1)
    }


def test_reader_engagement_trends_and_statuses(figures):
    assert figures(
        "reader_engagement_trend", "user_id", "impressions clicks latest_trend"
    ) == {
        "U20": (2, 4, "Engagement expansion"),
        "U300": (2, 2, "Engagement contraction"),
        "U4000": (2, 0, "Flat"),
        "U5": (1, 1, "Insufficient history"),
    }
    recency_cols = (
        "hours_since_last_impression hours_since_last_click engagement_status"
    )
    assert figures("reader_disengagement", "user_id", recency_cols) == {
        "U20": (18, 18, "Engaged"),
        "U300": (21, 107, "Passive"),
        "U4000": (49, None, "Disengaged"),
        "U5": (49, 49, "Insufficient history"),
    }


def test_pre_disengagement_reads_rank_impression_log_before_history(figures):
    assert figures(
        "pre_disengagement_reads", "user_id read_rank", "news_id source"
    ) == {
        ("U300", 1): ("N71", "impression_log"),
        ("U300", 2): ("N72", "impression_log"),
        ("U300", 3): ("N80", "history"),
        ("U300", 4): ("N404", "history"),
        ("U4000", 1): ("N90", "history"),
    }
    metric_cols = "read_count readers read_share engaged_share lift"
    assert figures("at_risk_topic_lift", "engagement_status category", metric_cols) == {
        ("Passive", "harbour"): (2, 1, 0.5, 0.25, 2),
        ("Passive", "council"): (1, 1, 0.25, 0.5, 0.5),
        ("Passive", "(unknown)"): (1, 1, 0.25, 0, None),
        ("Disengaged", "Council"): (1, 1, 1, 0.25, 4),
    }


def test_topic_and_semantic_drift(figures):
    assert figures(
        "topic_drift", "user_id category", "share_change drift_score direction"
    ) == {
        ("U20", "harbour"): (-0.5, 0.5, "Drifting away"),
        ("U20", "council"): (0.25, 0.5, "Growing interest"),
        ("U20", "Council"): (0.25, 0.5, "Growing interest"),
    }
    # The unit vectors sum to (2.6, 1.8) for the click history and (1, 2) for the impression log.
    drift = figures(
        "reader_semantic_drift", "user_id", "past_clicks current_clicks similarity"
    )
    assert drift == {"U20": (4, 3, approx(6.2 / 50**0.5))}


def test_article_search_ranks_by_distance(figures):
    assert figures(
        "article_search", "result_rank", "news_id distance times_shown clicks"
    ) == {
        1: ("N71", approx(0), 4, 3),
        2: ("N72", approx(0.4), 2, 1),
        3: ("N80", approx(1), 4, 2),
    }


def test_reports(figures):
    assert figures("report_retention_status", "population status", "people share") == {
        ("Shoppers", "Active"): (3, 0.6),
        ("Shoppers", "Churned"): (2, 0.4),
        ("Customers", "Buying recently"): (2, 2 / 3),
        ("Customers", "Lapsed"): (1, 1 / 3),
        **{
            ("Readers", status): (1, 0.25)
            for status in ("Engaged", "Passive", "Disengaged")
        },
        ("Readers", "Insufficient history"): (1, 0.25),
    }
    weekly_metrics = figures(
        "report_weekly_channels", "week_start channel", "sessions revenue_usd"
    )
    assert weekly_metrics[date(2020, 11, 2), "Direct"] == (1, 80)
    assert weekly_metrics[date(2020, 11, 2), "Other"] == (2, 33)
    summary = figures("report_summary", "line_no", "sentence")
    assert [summary[line_no] for line_no in sorted(summary)] == [
        "From 2020-11-03 to 2021-01-27, the shop had 7 sessions from 4 shoppers; 57.1% ordered.",
        "4 orders brought in $223.00, or $55.75 each.",
        "40.0% of all shoppers have churned.",
        "Of 3 customers, 33.3% have stopped ordering.",
        "Against their previous buying week, 0 customers spent more, 1 less and 0 about the same; "
        "2 have too little history to tell.",
        "From 2022-03-10 to 2022-03-14, 4 readers made 7 page loads and opened 7 articles, "
        "58.3% of those shown.",
        "Against their previous active day, 1 readers clicked more, 1 less and 1 about as much; "
        "1 have too little history to tell.",
        "25.0% of readers have stopped coming, 25.0% come without clicking, and 1 are turning away "
        "from a category.",
        "Shoppers and readers are different people, and the news figures involve no money.",
    ]


def test_report_summary_is_empty_for_empty_input(spark, empty_dir):
    assert Marts(spark, empty_dir)["report_summary"].isEmpty()
