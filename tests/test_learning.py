"""Tests that the ML models are accurate on held-out data and free of label leakage."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from sparkmart import Marts
from sparkmart.learning import forecasts, queries
from sparkmart.learning.categories import with_predicted_category
from sparkmart.learning.clicks import ClickModel
from sparkmart.learning.scoring import ProbabilityModel
from tests.compare import assert_same_rows
from tests.rows import make_article, collect_as_dict, write_tables

LOG_BASED_JOBS = [
    queries.shopper_churn_prediction,
    queries.purchase_propensity,
    queries.reader_dropoff_prediction,
    queries.click_prediction,
    queries.product_recommendations,
]


def _compute_roc_auc(positives: list[float], negatives: list[float]) -> float:
    sorted_negatives = np.sort(negatives)
    ranks = [
        np.searchsorted(sorted_negatives, positives, side) for side in ("left", "right")
    ]
    return float(np.mean(ranks)) / len(negatives)


def _read_metrics(output_dir: Path) -> dict:
    return json.loads((output_dir / "metrics.json").read_text())


@pytest.mark.parametrize(
    ("query", "floor"),
    [
        (queries.shopper_churn_prediction, 0.85),
        (queries.purchase_propensity, 0.8),
        (queries.reader_dropoff_prediction, 0.63),
    ],
)
def test_forecasts_meet_auc_and_calibration_thresholds(
    spark, large_dir, tmp_path, query, floor
):
    *_, labels, probs = map(np.array, zip(*query(spark, large_dir, tmp_path).collect()))
    auc = _compute_roc_auc(probs[labels], probs[~labels])
    assert auc >= floor
    assert probs.mean() == approx(labels.mean(), abs=0.15)
    assert _read_metrics(tmp_path)["area_under_roc"] == approx(auc, abs=0.01)


def test_shopper_labels_match_event_log(spark, sql, odd_dir):
    event_ages = defaultdict(list)
    purchase_by_cutoff_flags = defaultdict(list)
    columns = "user_pseudo_id, DATE '2020-12-31' - event_date, event_name = 'purchase'"
    for user, age, is_purchase in sql(odd_dir).rows("shop_events_flat", columns):
        event_ages[user].append(age)
        purchase_by_cutoff_flags[user] += [age >= 0] * is_purchase
    known_users = [user for user in event_ages if max(event_ages[user]) >= 0]
    days_inactive = {
        user: min(age for age in event_ages[user] if age >= 0) for user in known_users
    }
    assert_same_rows(
        queries.shopper_churn_prediction(spark, odd_dir).drop("churn_probability"),
        [
            (user, days_inactive[user], min(event_ages[user]) >= 0)
            for user in known_users
        ],
    )
    assert_same_rows(
        queries.purchase_propensity(spark, odd_dir).drop("purchase_probability"),
        [
            (
                user,
                True in purchase_by_cutoff_flags[user],
                False in purchase_by_cutoff_flags[user],
            )
            for user in known_users
        ],
    )


def test_reader_labels_match_log_and_saved_model_reproduces_scores(
    spark, sql, odd_dir, tmp_path
):
    clicks_before, clicks_after = Counter(), Counter()
    columns = "user_id, impression_date - DATE '2019-11-13', clicked IS true"
    for reader, day_offset, clicked in sql(odd_dir).rows("impression_items", columns):
        (clicks_before if day_offset <= 0 else clicks_after)[reader] += (
            clicked and day_offset <= 2
        )
    scores = queries.reader_dropoff_prediction(spark, odd_dir, tmp_path)
    expected = [
        (reader, clicks, clicks_after[reader] == 0)
        for reader, clicks in clicks_before.items()
    ]
    assert_same_rows(scores.drop("dropoff_probability"), expected)

    daily_activity = forecasts.aggregate_daily_reader_activity(
        Marts(spark, odd_dir)["news_impressions"]
    )
    model = ProbabilityModel.load(str(tmp_path / "model"))
    rescored_df = forecasts.READER_DROPOFF.score(
        daily_activity, queries.NEWS_CUTOFF, model
    )
    assert_same_rows(
        rescored_df["user_id", "probability"], scores["user_id", "dropoff_probability"]
    )


def test_click_prediction_is_accurate_on_dev_split(spark, sql, large_dir, tmp_path):
    pairs = queries.click_prediction(spark, large_dir, tmp_path).collect()
    impressions = [
        (pair, i < pair.clicks) for pair in pairs for i in range(pair.times_shown)
    ]
    items = sql(large_dir).rows(
        "impression_items", "impression_key, user_id, news_id, clicked"
    )
    assert Counter(
        (pair.user_id, pair.news_id, clicked) for pair, clicked in impressions
    ) == Counter(
        row[1:] for row in items if row[0].startswith("dev-") and row[3] is not None
    )
    probs = np.array([pair.click_probability for pair, _ in impressions])
    clicked = np.array([clicked for _, clicked in impressions])
    auc = _compute_roc_auc(probs[clicked], probs[~clicked])
    assert auc >= 0.63
    assert probs.mean() == approx(clicked.mean(), abs=0.05)
    assert _read_metrics(tmp_path)["area_under_roc"] == approx(auc, abs=0.01)


def test_category_prediction_is_accurate_on_held_out_articles(
    spark, large_dir, tmp_path
):
    rows = queries.article_category_prediction(spark, large_dir, tmp_path).collect()
    is_correct = [
        row.category == row.predicted_category
        for row in rows
        if row.article_set == "held_out"
    ]
    assert _read_metrics(tmp_path)["held_out_accuracy"] == approx(np.mean(is_correct))
    assert np.mean(is_correct) >= 0.75
    unlabeled_df = Marts(spark, large_dir)["news_articles"].filter("category IS NULL")
    rescored_df = with_predicted_category(
        unlabeled_df, PipelineModel.load(str(tmp_path / "model"))
    )
    expected = {
        row.news_id: row.predicted_category
        for row in rows
        if row.article_set == "unfiled"
    }
    assert collect_as_dict(rescored_df, "news_id", "predicted_category") == expected


@pytest.mark.parametrize(
    ("training", "proposed"), [([], None), ([make_article("N1")], "sports")]
)
def test_category_prediction_with_minimal_training_data(
    spark, tmp_path, training, proposed
):
    data_dir = write_tables(tmp_path, raw_news=[*training, make_article("N2", "")])
    predictions = queries.article_category_prediction(spark, data_dir)
    assert_same_rows(predictions, [("N2", "unfiled", None, proposed)])


def test_recommendations_outperform_popularity_baseline(
    spark, sql, large_dir, tmp_path
):
    recommendations = defaultdict(set)
    for row in queries.product_recommendations(spark, large_dir, tmp_path).collect():
        recommendations[row.user_pseudo_id].add(row.product)
    train, held_out = _split_interactions(sql(large_dir))
    user_counts = Counter(
        product for seen_products in train.values() for product in seen_products
    )
    ranked_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    targets = {
        user: held_out[user] - train[user]
        for user in train
        if held_out[user] - train[user]
    }
    hit_rate = np.mean(
        [bool(relevant & recommendations[user]) for user, relevant in targets.items()]
    )
    most_popular = {
        user: [name for name in ranked_products if name not in train[user]][:10]
        for user in targets
    }
    baseline = np.mean(
        [not targets[user].isdisjoint(most_popular[user]) for user in targets]
    )
    assert hit_rate > baseline
    assert _read_metrics(tmp_path) == approx(
        {"hit_rate": hit_rate, "popularity_hit_rate": baseline}
    )


def _split_interactions(sql_results) -> tuple[dict[str, set], dict[str, set]]:
    train = defaultdict(set)
    held_out = defaultdict(set)
    columns = "user_pseudo_id, item_name, event_date <= DATE '2020-12-31'"
    for user, product, is_train in sql_results.rows("shop_funnel_items", columns):
        if product not in (None, "", "(not set)", "<Other>", "(data deleted)"):
            (train if is_train else held_out)[user].add(product)
    return train, held_out


def test_recommendations_match_brute_force_scoring(spark, sql, any_dir, tmp_path):
    recommendations = queries.product_recommendations(spark, any_dir, tmp_path)
    model = {
        row.product: row
        for row in spark.read.parquet(str(tmp_path / "model")).collect()
    }
    expected = []
    for user, seen_products in _split_interactions(sql(any_dir))[0].items():
        category_counts = Counter(model[product].category for product in seen_products)
        scores = [
            (category_counts[category] * share + prior * popularity)
            / (len(seen_products) + prior)
            for product, category, popularity, share, prior in model.values()
            if product not in seen_products
        ]
        expected += [
            (user, *ranked_score)
            for ranked_score in enumerate(sorted(scores)[:-11:-1], start=1)
        ]
    assert_same_rows(recommendations.drop("product"), expected)


@pytest.fixture(scope="module")
def other_future_dir(odd_dir, tmp_path_factory) -> str:
    """Write a copy of the ``odd_dir`` tables with every held-out label changed."""
    table_names = ("shop_events", "raw_behaviors", "raw_news")
    events, impressions, news = (
        pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist() for name in table_names
    )
    for row in impressions:
        if row["time"].startswith("11/15/"):
            row["impressions"] = row["impressions"].replace("-0", "-1")
    return write_tables(
        tmp_path_factory.mktemp("future"),
        shop_events=[row for row in events if row["event_date"] <= "20201231"],
        raw_behaviors=impressions,
        raw_news=news,
    )


@pytest.mark.parametrize("query", LOG_BASED_JOBS)
def test_held_out_labels_do_not_leak_into_scores(
    spark, odd_dir, other_future_dir, query
):
    def collect_scores(data_dir: str) -> list[tuple]:
        return [(row[0], round(row[-1], 5)) for row in query(spark, data_dir).collect()]

    assert_same_rows(collect_scores(other_future_dir), collect_scores(odd_dir))


def test_held_out_categories_do_not_leak_into_training(spark, tmp_path):
    news = [
        make_article("N1", "sports", title="ball"),
        make_article("N5", "money", title="coin"),
    ]
    predictions = queries.article_category_prediction(
        spark, write_tables(tmp_path, raw_news=news)
    )
    assert_same_rows(predictions, [("N5", "held_out", "money", "sports")])


@pytest.mark.parametrize(
    "query", [*LOG_BASED_JOBS, queries.article_category_prediction]
)
def test_empty_input_returns_no_scores(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_saved_click_model_scores_new_pairs_without_reading_log(
    spark, example_dir, tmp_path
):
    scores = queries.click_prediction(spark, example_dir, tmp_path)
    original_probs = collect_as_dict(scores, "user_id news_id", "click_probability")
    new_pairs = [("U300", "N90"), ("U4000", "N90"), ("U404", "N0")]
    pairs = spark.createDataFrame([*original_probs, *new_pairs], ["user_id", "news_id"])
    scored_df = ClickModel.load(spark, tmp_path).score(pairs)
    assert all(str(tmp_path) in path for path in scored_df.inputFiles())
    probs = collect_as_dict(scored_df, "user_id news_id", "click_probability")
    assert {pair: probs[pair] for pair in original_probs} == approx(original_probs)
    assert len({probs[pair] for pair in new_pairs}) == 3 and all(
        0 < p < 1 for p in probs.values()
    )
