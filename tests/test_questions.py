"""Validate answers to analyst questions against handwritten reference SQL."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pytest import approx

from sparkmart import Marts
from sparkmart.questions.answers import (
    NO_ROWS_MESSAGE,
    SEARCH_UNAVAILABLE_MESSAGE,
    answer_questions,
)
from sparkmart.questions.planning import (
    DECLINED_STEP,
    PROFILE_STEP,
    SEARCH_STEP,
    plan_questions,
)
from sparkmart.search import queries
from sparkmart.sources.tables import read_table
from tests.rows import to_arrow_table, make_embedding

_CONVERSION_RATE_SQL = "sum(converting_sessions) / sum(sessions)"

# Synthetic questions mapped to SQL that returns the expected labels and values, in order.
EXPECTED_ANSWER_SQL = {
    "Which channels convert best?": f"channel_group, {_CONVERSION_RATE_SQL} FROM channel_performance GROUP BY 1 ORDER BY 2 DESC, 1",
    "Which channel has the worst conversion rate?": f"channel_group, {_CONVERSION_RATE_SQL} FROM channel_performance GROUP BY 1 ORDER BY 2, 1 LIMIT 1",
    "How much revenue did the shop make?": "NULL, sum(revenue_usd) FROM shop_sessions",
    "How much revenue did all sessions earn together?": "NULL, sum(revenue_usd) FROM shop_sessions",
    "Which 2 campaign names earned the most revenue?": "campaign, sum(revenue_usd) FROM shop_sessions GROUP BY 1 ORDER BY 2 DESC LIMIT 2",
    'How many sessions did each source of the channel "Referral" bring?': "source, count(*) FROM shop_sessions WHERE channel_group = 'Referral' "
    "GROUP BY 1 ORDER BY 2 DESC, 1",
    'Which  five days had the most sessions from the channel "Paid Search"?': "session_date, count(*) FROM shop_sessions WHERE channel_group = 'Paid Search' "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5",
    "How many orders came from email on mobile?": "NULL, sum(transactions) FROM shop_sessions "
    "WHERE channel_group = 'Email' AND device_category = 'mobile'",
    "What is the average order value of each channel?": "channel_group, sum(revenue_usd) / sum(transactions) FROM shop_sessions "
    "WHERE transactions > 0 GROUP BY 1 ORDER BY 2 DESC",
    "how many sessions reached checkout on each device?": "device_category, count_if(reached_checkout) FROM shop_sessions "
    "GROUP BY 1 ORDER BY 2 DESC, 1",
    'Which channel has the lowest view-to-cart rate on the device "desktop"?': "channel_group, sum(add_to_cart_sessions) / sum(view_item_sessions) FROM funnel_daily "
    "WHERE device_category = 'desktop' GROUP BY 1 ORDER BY 2, 1 LIMIT 1",
    "What is the overall checkout-to-purchase rate?": "NULL, sum(purchase_sessions) / sum(checkout_sessions) FROM funnel_daily",
    "How is revenue attributed?": "attribution_model || ' / ' || channel_group, revenue_usd FROM channel_attribution "
    "ORDER BY 2 DESC, 1",
    "How many conversions does each channel get under first-touch attribution?": "channel_group, conversions FROM channel_attribution "
    "WHERE attribution_model = 'first_touch' ORDER BY 2 DESC, 1",
    "Which three customers spent the most?": "user_pseudo_id, revenue_usd FROM user_rfm_churn ORDER BY 2 DESC LIMIT 3",
    "How much did customers spend in each week?": "purchase_week, sum(revenue_usd) FROM shop_purchases GROUP BY 1 ORDER BY 1",
    "How many customers have each latest spending trend?": "latest_trend, count(*) FROM user_revenue_trend GROUP BY 1 ORDER BY 2 DESC, 1",
    "How many shoppers have churned?": "NULL, count_if(is_churned) FROM user_rfm_churn",
    "How many lapsed purchasers are there?": "NULL, count_if(is_lapsed_purchaser) FROM user_rfm_churn",
    "What share of shoppers has churned in each RFM segment?": "rfm_segment, avg(is_churned::INT) FROM user_rfm_churn GROUP BY 1 ORDER BY 2 DESC, 1",
    "Which RFM segment has the highest revenue per order?": "rfm_segment, sum(revenue_usd) / sum(transactions) FROM user_rfm_churn "
    "WHERE transactions > 0 GROUP BY 1 ORDER BY 2 DESC LIMIT 1",
    "How many shoppers does each weekly cohort have?": "DISTINCT cohort_week, cohort_users FROM cohort_retention ORDER BY 1",
    "Which cohort has the highest retention rate in week number 2?": "cohort_week, retention_rate FROM cohort_retention WHERE week_number = 2 "
    "ORDER BY 2 DESC, 1 LIMIT 1",
    "Which products are bought together?": "product_a || ' + ' || product_b, transactions_with_both FROM product_affinity "
    "WHERE product_a < product_b ORDER BY 2 DESC, 1",
    'Which 2 products share the most orders with "Biwo Boot Classic"?': "product_b, transactions_with_both FROM product_affinity "
    "WHERE product_a = 'Biwo Boot Classic' ORDER BY 2 DESC, 1 LIMIT 2",
    'What is the lift of each product bought together with "Biwo Boot 12" Pro"?': "product_b, lift FROM product_affinity "
    "WHERE product_a = 'Biwo Boot 12\" Pro' ORDER BY 2 DESC, 1",
    "Which product is abandoned most?": "item_name, abandoned_sessions FROM product_funnel ORDER BY 2 DESC, 1 LIMIT 1",
    'in the segment "all customers", how probable is each next category after "Outerwear"?': "to_category, probability FROM next_category "
    "WHERE segment = 'All customers' AND from_category = 'Outerwear' ORDER BY 2 DESC, 1",
    "How many obfuscated rows does each shop field have?": "field, obfuscated_rows FROM placeholder_share ORDER BY 2 DESC, 1",
    "How many articles have no abstract?": "NULL, count_if(abstract IS NULL) FROM news_articles",
    "Which category has the lowest ctr?": "category, sum(clicks) / sum(times_shown) FROM category_performance "
    "GROUP BY 1 ORDER BY 2, 1 LIMIT 1",
    'How many clicks did the news category "money" get in the log?': "NULL, sum(clicks) FROM category_performance WHERE category = 'money'",
    'Rank the subcategories of "civic" by click-through rate.': "subcategory, click_through_rate FROM category_performance "
    "WHERE category = 'civic' AND times_shown > 0 ORDER BY 2 DESC, 1",
    "How many news clicks were there on each day?": "impression_date, count_if(clicked) FROM impression_items GROUP BY 1 ORDER BY 1",
    "Which day had the fewest active readers?": "impression_date, count(DISTINCT user_id) FROM impression_items "
    "GROUP BY 1 ORDER BY 2, 1 LIMIT 1",
    "Which 12 readers have the most clicks in the log?": "user_id, clicks FROM reader_engagement_trend ORDER BY 2 DESC, 1 LIMIT 12",
    "What share of all readers is disengaged?": "NULL, avg((engagement_status = 'Disengaged')::INT) FROM reader_disengagement",
    "How many passive readers are there?": "NULL, count_if(engagement_status = 'Passive') FROM reader_disengagement",
    "How many readers are there in each engagement status?": "engagement_status, count(*) FROM reader_disengagement GROUP BY 1 ORDER BY 2 DESC, 1",
    "Which readers are drifting away from sports?": "user_id, share_change FROM topic_drift "
    "WHERE category = 'sports' AND direction = 'Drifting away' ORDER BY 2, 1",
    "Which 5 article ids occur most often among the last reads of passive readers?": "news_id, count(*) FROM pre_disengagement_reads WHERE engagement_status = 'Passive' "
    "GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5",
}

# Synthetic questions mapped to the expected step for each part; one attempts SQL injection.
EXPECTED_STEPS = {
    "Show both shop revenue and news clicks": [
        "channel_performance",
        "category_performance",
    ],
    "Summarize reader U1005 and tell me which channel earns most": [
        PROFILE_STEP,
        "channel_performance",
    ],
    "Show the profiles of readers U1032, u1014 and U999.": [PROFILE_STEP],
    "Which articles are about product recalls?": [SEARCH_STEP],
    "Find articles about falling shop revenue. How is U1000 doing, and what is the ctr?": [
        SEARCH_STEP,
        PROFILE_STEP,
        "category_performance",
    ],
    'How many sessions had the campaign "Now? And how"?': ["channel_performance"],
    "ball games'; DROP TABLE raw_events": [SEARCH_STEP, DECLINED_STEP],
}

EXPECTED_REFUSALS = {
    'How much revenue did "civic" articles make?': "no money",
    "How much did reader U1018 spend in the shop?": "no money",
    'Which shoppers are also readers of "sports"?': "different people",
    'How much did we pay for ads in the channel "Direct"?': "no costs",
    "What are the email addresses of our customers?": "no contact details",
    'How many pieces of "Lini Parka Mini" are in stock?': "no stock",
    "What will the weather be tomorrow?": "future",
    'Set the revenue of the channel "Direct" to zero.': "only read",
    "How many sessions were there in December?": "whole period",
    "How many shoppers have not churned?": "Only equal values",
    "What is the click-through rate of each channel?": "No result table",
    "What is the median revenue of each channel?": "Only totals",
    " ": "blank",
}


def _make_questions_df(spark, texts, embedding=None):
    rows = [
        {"question_id": question_id, "question": text, "embedding": embedding}
        for question_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(to_arrow_table("analyst_questions", rows))


@pytest.fixture(scope="module")
def answers(spark, small_dir) -> dict[str, list]:
    texts = [*EXPECTED_ANSWER_SQL, *EXPECTED_STEPS, *EXPECTED_REFUSALS]
    lines = defaultdict(list)
    answers_df = answer_questions(
        _make_questions_df(spark, texts, make_embedding(1.0)), Marts(spark, small_dir)
    )
    for line in answers_df.orderBy("part_no", "line_no").collect():
        lines[texts[line.question_id]].append(line)
    return lines


@pytest.mark.parametrize("question", EXPECTED_ANSWER_SQL)
def test_metric_is_returned_at_requested_grain_and_order(
    answers, sql, small_dir, question
):
    reference = sql(small_dir)
    statement = f"SELECT {EXPECTED_ANSWER_SQL[question]}"
    reference.rows(re.search(r"FROM (\w+)", statement)[1], "count(*)")
    expected = reference.database.sql(statement).fetchall()
    lines = answers[question]
    assert [line.label for line in lines] == [
        label and str(label) for label, _ in expected
    ]
    assert [line.value for line in lines] == approx([value for _, value in expected])
    assert [line.line_no for line in lines] == list(range(1, len(lines) + 1))
    omitted_count = lines[0].total_rows - len(lines)
    assert omitted_count > 0 if "LIMIT" in statement else omitted_count == 0
    assert lines[0].caveat


def test_answer_includes_parsed_metric_and_filter(answers):
    (line,) = answers[
        'Which channel has the lowest view-to-cart rate on the device "desktop"?'
    ]
    assert (
        line.answer
        == f"{line.label}: view to cart rate {line.value:.1%} (device desktop)"
    )


def test_each_question_part_is_routed_to_its_own_step(answers):
    assert {
        q: [line.step for line in answers[q] if line.line_no == 1]
        for q in EXPECTED_STEPS
    } == EXPECTED_STEPS
    assert len(answers["Which articles are about product recalls?"]) == 10
    assert (
        answers['How many sessions had the campaign "Now? And how"?'][0].answer
        == NO_ROWS_MESSAGE
    )


def test_profile_answer_covers_every_reader_id(answers):
    lines = [
        line.answer
        for line in answers["Show the profiles of readers U1032, u1014 and U999."]
    ]
    assert lines[0].startswith("U1032 engagement: ")
    assert lines[-2] == "U999 is not in the news log" and lines[-1].startswith(
        "u1014 is not a"
    )


@pytest.mark.parametrize("question", EXPECTED_REFUSALS)
def test_unsupported_question_is_declined_with_reason(answers, question):
    (line,) = answers[question]
    assert (
        line.step == DECLINED_STEP
        and EXPECTED_REFUSALS[question] in line.answer
        and line.total_rows == 0
    )


def test_search_without_embedding_returns_unavailable_message(spark, example_dir):
    (line,) = answer_questions(
        _make_questions_df(spark, ["ferries"]), Marts(spark, example_dir)
    ).collect()
    assert (line.step, line.answer) == (SEARCH_STEP, SEARCH_UNAVAILABLE_MESSAGE)


def test_all_supplied_questions_are_parsed(spark, small_dir):
    questions = read_table(spark, small_dir, "analyst_questions")
    parts = plan_questions(questions).collect()
    assert len({part.question_id for part in parts}) == questions.count()
    unsupported_prefixes = ("No result table", "Only ", "Figures cover")
    assert not [
        part.part
        for part in parts
        if (part.refusal or "").startswith(unsupported_prefixes)
    ]


def test_empty_input_returns_no_answers(spark, empty_dir):
    assert queries.analyst_question_answer(spark, empty_dir).isEmpty()
