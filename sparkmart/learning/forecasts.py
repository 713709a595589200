"""Forecasts of user behaviour after a cutoff date, based on activity up to that date.

Training uses a point-in-time feature snapshot from one horizon before the cutoff, labelled with the
outcomes between then and the cutoff. No post-cutoff data leaks into the model or its features.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.dates import days_until
from sparkmart.functions.text import split_on_spaces
from sparkmart.learning.scoring import (
    ProbabilityModel,
    feature_vector,
    fit_probability_model,
    with_probability,
)
from sparkmart.news.impressions import non_empty_impressions
from sparkmart.shop.events import ADD_TO_CART, BEGIN_CHECKOUT, PURCHASE, VIEW_ITEM


def aggregate_daily_shopper_activity(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per shopper and active ``day``."""
    event_name = F.col("event_name")
    return events.groupBy("user_pseudo_id", F.col("event_date").alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(event_name == VIEW_ITEM).alias("views"),
        F.count_if(event_name.isin(ADD_TO_CART, BEGIN_CHECKOUT)).alias("carts"),
        F.count_if(event_name == PURCHASE).alias("purchases"),
        F.max("ga_session_number").alias("experience"),
    )


def aggregate_daily_reader_activity(impressions: DataFrame) -> DataFrame:
    """Aggregate non-empty impressions to one row per reader and ``day``."""
    return (
        non_empty_impressions(impressions)
        .groupBy("user_id", F.col("impression_date").alias("day"))
        .agg(
            F.count("*").alias("page_loads"),
            F.sum("articles_shown").alias("shown"),
            F.sum("clicks").alias("clicks"),
            F.max(F.array_size(split_on_spaces("history"))).alias("experience"),
        )
    )


@dataclass(frozen=True)
class Forecast:
    """A forecast of whether a user performs a target action within a horizon.

    The input has one row per user and ``day``, with the ``measures`` and an ``experience`` column
    that captures activity from before the log starts.

    Attributes:
        person: Name of the user id column.
        measures: Daily count columns used to build features.
        target: The measure whose occurrence is predicted.
        of_absence: Whether the outcome is true when the target does not occur.
        horizon_days: Length of the prediction window after the cutoff.
        lookback_days: Lengths of the lookback windows over which the measures are summed.
    """

    person: str
    measures: tuple[str, ...]
    target: str
    of_absence: bool
    horizon_days: int
    lookback_days: tuple[int, ...]

    def fit(self, activity: DataFrame, cutoff: date) -> ProbabilityModel:
        """Fit a model using labels from the last horizon before ``cutoff``."""
        examples = self._snapshot(activity, cutoff - timedelta(days=self.horizon_days))
        labelled = examples.withColumns(
            {"label": F.col("outcome"), "weight": F.lit(1.0)}
        )
        return fit_probability_model(labelled, len(self._features()))

    def score(
        self, activity: DataFrame, cutoff: date, model: ProbabilityModel
    ) -> DataFrame:
        """Predict the outcome ``probability`` for every user active on or before ``cutoff``.

        Also returns ``days_unseen``, ``target_before`` and the actual ``outcome`` for evaluation.
        """
        return with_probability(self._snapshot(activity, cutoff), model, "probability")

    def _snapshot(self, activity: DataFrame, cutoff: date) -> DataFrame:
        age, target = F.col("age"), F.col(self.target)
        target_occurs = F.count_if((age < 0) & (target > 0)) > 0
        return (
            activity.withColumn("age", days_until("day", cutoff))
            .filter(age >= -self.horizon_days)
            .groupBy(self.person)
            .agg(
                F.min(F.when(age >= 0, age)).alias("days_unseen"),
                F.sum(F.when(age >= 0, target)).alias("target_before"),
                (target_occurs != self.of_absence).alias("outcome"),
                feature_vector(self._features()),
            )
            .filter(F.col("days_unseen").isNotNull())
        )

    def _features(self) -> list[Column]:
        age = F.col("age")
        features = [
            F.min(F.when(age >= 0, age)),
            F.max(F.when(age >= 0, F.greatest("experience", F.lit(0)))),
        ]
        for window_days in self.lookback_days:
            in_window = age.between(0, window_days - 1)
            features.append(F.count_if(in_window))
            features.extend(
                F.sum(F.when(in_window, F.col(measure))) for measure in self.measures
            )
        return [F.log1p(feature) for feature in features]


SHOPPER_CHURN = Forecast(
    person="user_pseudo_id",
    measures=("events", "views", "carts", "purchases"),
    target="events",
    of_absence=True,
    horizon_days=31,
    lookback_days=(10, 30),
)
PURCHASE_PROPENSITY = replace(SHOPPER_CHURN, target="purchases", of_absence=False)
READER_DROPOFF = Forecast(
    person="user_id",
    measures=("page_loads", "shown", "clicks"),
    target="clicks",
    of_absence=True,
    horizon_days=2,
    lookback_days=(1, 3),
)
