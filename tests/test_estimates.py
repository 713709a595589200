"""Tests for approximation error bounds and for Markov attribution against an iterative solver."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product

from pytest import approx

from sparkmart.news.queries import approx_category_reach
from sparkmart.shop import queries
from tests.compare import assert_same_rows
from tests.rows import make_event, collect_as_dict, write_tables


def test_channel_reach_is_within_five_percent(spark, sql, any_dir):
    users_by_group = defaultdict(list)
    columns = "channel_group, session_week, user_pseudo_id"
    for channel, week, user_id in sql(any_dir).rows("shop_sessions", columns):
        for group_key in product((channel, None), (week, None)):
            users_by_group[group_key].append(user_id)
    reach = queries.approx_channel_reach(spark, any_dir)
    assert collect_as_dict(
        reach, "channel_group week_start", "sessions approx_users"
    ) == {
        group_key: (len(user_ids), approx(len(set(user_ids)), rel=0.05, abs=2))
        for group_key, user_ids in users_by_group.items()
    }


def test_category_reach_is_within_five_percent(spark, sql, any_dir):
    columns = """
        category, subcategory, times_shown, clicks, readers_shown, readers_clicked,
        articles_shown_distinct
    """
    exact = [
        row for row in sql(any_dir).rows("category_performance", columns) if row[2]
    ]
    estimated = {
        row[:4]: row[4:] for row in approx_category_reach(spark, any_dir).collect()
    }
    assert estimated == {row[:4]: approx(row[4:], rel=0.05) for row in exact}


def test_approx_rfm_scores_fall_in_correct_quintile(spark, sql, any_dir):
    scored_rows = queries.approx_rfm_scores(spark, any_dir).collect()
    columns = "user_pseudo_id, days_since_last_purchase, transactions, revenue_usd"
    customers = [row for row in sql(any_dir).rows("user_rfm_churn", columns) if row[2]]
    assert_same_rows([row[:4] for row in scored_rows], customers)
    for index, sign in ((1, -1), (2, 1), (3, 1)):
        values = sorted(sign * row[index] for row in scored_rows)
        for row in scored_rows:
            value = sign * row[index]
            score = row[index + 3]
            tolerance = 0.01 + 1 / len(values)
            assert bisect_left(values, value) / len(values) - tolerance <= score / 5
            assert (
                bisect_right(values, value) / len(values) + tolerance >= (score - 1) / 5
            )


def _compute_purchase_probability(
    transitions: Counter, removed_channel: str | None
) -> float:
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    probs = {}
    for _ in range(2000):
        prev_probs = probs
        probs = defaultdict(float, Purchase=1.0)
        for (source, target), count in transitions.items():
            if target != removed_channel:
                probs[source] += (
                    count / outgoing_counts[source] * prev_probs.get(target, 0)
                )
    return probs["Start"]


def test_markov_attribution_matches_iterative_solver(spark, sql, any_dir):
    columns = (
        "user_pseudo_id, session_start_ts, session_key, channel_group, reached_purchase"
    )
    sessions = sorted(sql(any_dir).rows("shop_sessions", columns))
    transitions = Counter()
    for _, user_sessions in groupby(sessions, key=lambda session: session[0]):
        journey = []
        for *_, channel, converted in user_sessions:
            journey.append(channel)
            if converted:
                transitions.update(pairwise(["Start", *journey, "Purchase"]))
                journey = []
        if journey:
            transitions.update(pairwise(["Start", *journey, "Exit"]))
    visits = Counter(session[3] for session in sessions)
    baseline_prob = _compute_purchase_probability(transitions, None)
    removal_effects = {
        name: 1 - _compute_purchase_probability(transitions, name) / baseline_prob
        for name in visits
    }
    [(revenue,)] = sql(any_dir).rows("shop_sessions", "sum(revenue_usd)")
    shares = {
        name: effect / sum(removal_effects.values())
        for name, effect in removal_effects.items()
    }
    expected = [
        (n, visits[n], removal_effects[n], shares[n], shares[n] * revenue)
        for n in visits
    ]
    assert_same_rows(queries.markov_attribution(spark, any_dir), expected)


def test_markov_attribution_is_null_without_purchases(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, shop_events=[make_event("a", "2020-11-02T10:00:00")]
    )
    assert_same_rows(
        queries.markov_attribution(spark, data_dir), [("Direct", 1, None, None, None)]
    )
