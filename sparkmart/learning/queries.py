"""Entry points that fit and save a model, generate scores and evaluate on held-out data.

Each writes ``model``, ``scores`` and ``metrics.json`` to its output directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.learning import categories, clicks, forecasts, recommendations
from sparkmart.learning.scoring import area_under_roc, report_metrics
from sparkmart.plans.marts import Marts
from sparkmart.session import map_concurrently
from sparkmart.sources.files import join_path
from sparkmart.sources.scratch import materialize, resolve_output_dir
from sparkmart.sources.tables import overwrite_table

# Inclusive training cutoffs, set one horizon before the end of each log.
SHOP_CUTOFF = date(2020, 12, 31)
NEWS_CUTOFF = date(2019, 11, 13)


def _run_forecast(
    forecast: forecasts.Forecast, activity: DataFrame, cutoff: date, path: str
) -> DataFrame:
    activity = materialize(activity)
    model = forecast.fit(activity, cutoff)
    model.write().overwrite().save(join_path(path, "model"))
    scores = overwrite_table(
        forecast.score(activity, cutoff, model), join_path(path, "scores")
    )
    auc = area_under_roc(scores, "outcome", "probability", F.lit(1.0))
    report_metrics(activity.sparkSession, path, area_under_roc=auc)
    return scores


def _load_daily_shopper_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.aggregate_daily_shopper_activity(
        Marts(spark, data_dir)["period_events"]
    )


def shopper_churn_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = SHOP_CUTOFF,
) -> DataFrame:
    """Predict each shopper's probability of not returning in the month after the cutoff."""
    path = resolve_output_dir(spark, out_dir, "shopper-churn")
    scores = _run_forecast(
        forecasts.SHOPPER_CHURN,
        _load_daily_shopper_activity(spark, data_dir),
        cutoff,
        path,
    )
    return scores.select(
        "user_pseudo_id",
        F.col("days_unseen").alias("days_since_last_seen"),
        F.col("outcome").alias("churned"),
        F.col("probability").alias("churn_probability"),
    )


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = SHOP_CUTOFF,
) -> DataFrame:
    """Predict each shopper's probability of purchasing in the month after the cutoff."""
    path = resolve_output_dir(spark, out_dir, "purchase-propensity")
    activity = _load_daily_shopper_activity(spark, data_dir)
    return _run_forecast(forecasts.PURCHASE_PROPENSITY, activity, cutoff, path).select(
        "user_pseudo_id",
        (F.col("target_before") > 0).alias("bought_before"),
        F.col("outcome").alias("bought_after"),
        F.col("probability").alias("purchase_probability"),
    )


def reader_dropoff_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = NEWS_CUTOFF,
) -> DataFrame:
    """Predict each reader's probability of having no clicks in the two days after the cutoff."""
    path = resolve_output_dir(spark, out_dir, "reader-dropoff")
    activity = forecasts.aggregate_daily_reader_activity(
        Marts(spark, data_dir)["news_impressions"]
    )
    return _run_forecast(forecasts.READER_DROPOFF, activity, cutoff, path).select(
        "user_id",
        F.col("target_before").alias("clicks_before"),
        F.col("outcome").alias("dropped_off"),
        F.col("probability").alias("dropoff_probability"),
    )


def click_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a click model on the train split and score each reader-article pair in the dev split."""
    path = resolve_output_dir(spark, out_dir, "click-model")
    marts = Marts(spark, data_dir)
    split = F.col("split")
    inputs = [
        clicks.build_labelled_pairs(marts["news_impressions"]),
        marts["reader_history"],
    ]
    pairs, history = map_concurrently(spark, materialize, inputs)
    training = pairs.filter(split == clicks.TRAIN)
    dev = pairs.filter(split == clicks.DEV)
    model = clicks.ClickModel.fit(training, history, marts["news_articles"], path)
    scores = overwrite_table(model.score(dev.drop("split")), join_path(path, "scores"))
    examples = clicks.to_weighted_examples(scores)
    auc = area_under_roc(examples, "label", "click_probability", F.col("weight"))
    report_metrics(spark, path, area_under_roc=auc)
    return scores


def article_category_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict categories for unlabelled articles, and for held-out articles to measure accuracy."""
    path = resolve_output_dir(spark, out_dir, "category-model")
    columns = ["news_id", categories.article_set(), "category", "title", "abstract"]
    articles = materialize(Marts(spark, data_dir)["news_articles"].select(*columns))
    is_training = F.col("article_set") == categories.TRAINING
    model = categories.fit_category_model(articles.filter(is_training))
    if model is not None:
        model.write().overwrite().save(join_path(path, "model"))
    predictions = categories.with_predicted_category(
        articles.filter(~is_training), model
    )
    scores = overwrite_table(
        predictions.drop("title", "abstract"), join_path(path, "scores")
    )
    report_metrics(spark, path, held_out_accuracy=categories.held_out_accuracy(scores))
    return scores


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = SHOP_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Recommend ``count`` products per shopper and evaluate against a popularity baseline."""
    path = resolve_output_dir(spark, out_dir, "recommendations")
    items = Marts(spark, data_dir)["funnel_lines"]
    interactions = materialize(recommendations.get_product_interactions(items))
    training = interactions.filter(F.col("first_day") <= cutoff)
    holdout = interactions.filter(F.col("first_day") > cutoff)
    model = overwrite_table(
        recommendations.fit_product_model(training, cutoff), join_path(path, "model")
    )
    scores = overwrite_table(
        recommendations.recommend(training, model, count), join_path(path, "scores")
    )
    most_popular = recommendations.recommend(training, model, count, personal=False)
    model_hit_rate, baseline_hit_rate = map_concurrently(
        spark, lambda df: recommendations.hit_rate(df, holdout), [scores, most_popular]
    )
    report_metrics(
        spark, path, hit_rate=model_hit_rate, popularity_hit_rate=baseline_hit_rate
    )
    return scores
