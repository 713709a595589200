"""Training, scoring and evaluation helpers for binary classifiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.sources.files import join_path, write_json
from sparkmart.sources.scratch import cached

log = logging.getLogger(__name__)

ProbabilityModel = GeneralizedLinearRegressionModel

# L2 regularization strength in pseudo-examples. Keeps coefficients stable on small datasets.
PRIOR_EXAMPLES = 50
MIN_PENALTY = 0.01


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric columns into a ``features`` vector, replacing nulls with 0."""
    values = F.array(*[F.zeroifnull(feature) for feature in features]).cast(
        "array<double>"
    )
    return array_to_vector(values).alias("features")


def fit_probability_model(
    examples: DataFrame,
    num_features: int,
    prior_examples: float = PRIOR_EXAMPLES,
    min_penalty: float = MIN_PENALTY,
) -> ProbabilityModel:
    """Fit a logistic regression on a ``features`` vector, a boolean ``label`` and a ``weight``.

    With so few features, iteratively reweighted least squares (IRLS) needs a tenth of the passes of
    a gradient method. One all-zero example per class is added so that fitting succeeds even if a
    class is missing. The L2 penalty is ``prior_examples`` divided by the row count, with a floor of
    ``min_penalty``; if ``prior_examples`` is 0, it is independent of dataset size.
    """
    dummies = examples.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), num_features)), "id", F.lit(0.5)
    )
    training = examples.select(
        "features", F.col("label").cast("double"), "weight"
    ).union(dummies)
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", tol=1e-4
    )
    with cached(training):
        penalty = max(min_penalty, prior_examples / training.count())
        return regression.setRegParam(penalty).fit(training)


def with_probability(
    df: DataFrame, model: ProbabilityModel, output_col: str
) -> DataFrame:
    """Replace ``features`` with the predicted probability of the positive class."""
    return (
        model.transform(df).withColumnRenamed("prediction", output_col).drop("features")
    )


def area_under_roc(
    scores: DataFrame, label_col: str, score_col: str, weight: Column
) -> float:
    """Compute the weighted area under the ROC curve (AUC)."""
    predictions = scores.select(
        F.col(label_col).cast("double"), score_col, weight.alias("weight")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, weightCol="weight"
    )
    return evaluator.evaluate(predictions)


def report_metrics(spark: SparkSession, path: str, **metrics: float | None) -> None:
    """Log a model's evaluation metrics and write them to ``metrics.json`` under ``path``."""
    log.info("%s: %s", path, metrics)
    write_json(spark, join_path(path, "metrics.json"), metrics)
