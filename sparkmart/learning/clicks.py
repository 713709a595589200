"""Click-through rate (CTR) prediction for article impressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions.numbers import total, totals
from sparkmart.learning.scoring import (
    ProbabilityModel,
    feature_vector,
    fit_probability_model,
    with_probability,
)
from sparkmart.news.articles import UNKNOWN, with_category
from sparkmart.news.impressions import impression_items, shown_and_click_aggregates
from sparkmart.operators.joins import lookup
from sparkmart.sources.files import join_path, read_json, write_json
from sparkmart.sources.scratch import materialize
from sparkmart.sources.tables import MissingTableError, overwrite_table

TRAIN = "train"
DEV = "dev"

# Grouping keys for historical reader features, used alongside the article-level features.
_READER_CONTEXT_KEYS = {
    "reader": ["user_id"],
    "reader_category": ["user_id", "category"],
    "reader_subcategory": ["user_id", "category", "subcategory"],
}
_CONTEXTS = ("article", *_READER_CONTEXT_KEYS)
_FEATURES_PER_CONTEXT = 2

# Impressions and clicks from the train split, and reads from the reader histories.
_COUNT_COLUMNS = ("seen", "opened", "reads")

# Number of pseudo-impressions used to smooth each group's CTR towards the global CTR.
_PRIOR_IMPRESSIONS = 20

# Written last, so it also serves as the completion marker for a saved model.
_SUMMARY_FILE = "summary.json"


def build_labelled_pairs(impressions: DataFrame) -> DataFrame:
    """Count labelled ``times_shown`` and ``clicks`` per split, reader and article."""
    labelled = impression_items(impressions, "split").filter(
        F.col("clicked").isNotNull()
    )
    return labelled.groupBy("split", "user_id", "news_id").agg(
        *shown_and_click_aggregates()
    )


@dataclass(frozen=True)
class ClickCounts:
    """Historical article and reader aggregates from which all features are derived.

    Attributes:
        overall_rate: Global CTR across all training impressions.
        articles: Category, subcategory and counts per article.
        readers: Counts per reader and observed subcategory.
    """

    overall_rate: float
    articles: DataFrame
    readers: DataFrame

    def with_features(self, pairs: DataFrame, are_counted: bool = False) -> DataFrame:
        """Add ``features`` for each ``user_id`` and ``news_id`` pair, including unseen ids.

        Each context contributes its CTR and historical read count. Set ``are_counted`` if the
        pairs are already included in the counts: their own labels are then excluded from the rates
        (leave-one-out) to prevent target leakage.
        """
        keys = _READER_CONTEXT_KEYS["reader_subcategory"]
        categorized = lookup(pairs, self.articles, ["news_id"]).fillna(
            UNKNOWN, keys[1:]
        )
        facts = self.readers.unionByName(
            categorized.select(*keys), allowMissingColumns=True
        )
        excluded = (
            _pair_count_columns()
            if are_counted
            else {"seen": F.lit(0), "opened": F.lit(0)}
        )
        enriched = lookup(
            categorized, _aggregate_reader_counts(facts), keys
        ).withColumns(excluded)
        rates = [_log_click_rate(context, self.overall_rate) for context in _CONTEXTS]
        reads = [F.log1p(f"{context}.reads") for context in _CONTEXTS]
        return enriched.select(*pairs.columns, feature_vector(rates + reads))


@dataclass(frozen=True)
class ClickModel:
    """A logistic regression bundled with its feature counts, so scoring does not need the log."""

    counts: ClickCounts
    regression: ProbabilityModel

    @classmethod
    def fit(
        cls, training: DataFrame, history: DataFrame, articles: DataFrame, path: str
    ) -> ClickModel:
        """Fit on ``build_labelled_pairs`` output and reader history, and save to ``path``."""
        spark = training.sparkSession
        write_json(spark, join_path(path, _SUMMARY_FILE), {})
        past_reads = history.select("user_id", "news_id", F.lit(1).alias("reads"))
        facts = training.withColumns(_pair_count_columns()).unionByName(
            past_reads, True
        )
        by_article = facts.groupBy("news_id").agg(
            F.struct(*totals(*_COUNT_COLUMNS)).alias("article")
        )
        categories = materialize(articles.select("news_id", "category", "subcategory"))
        by_reader = with_category(facts, categories).groupBy(
            *_READER_CONTEXT_KEYS["reader_subcategory"]
        )
        counts = ClickCounts(
            training.agg((total("clicks") + 1) / (total("times_shown") + 2)).first()[0],
            overwrite_table(
                categories.join(by_article, "news_id", "full"),
                join_path(path, "articles"),
            ),
            overwrite_table(
                by_reader.agg(*totals(*_COUNT_COLUMNS)), join_path(path, "readers")
            ),
        )
        examples = to_weighted_examples(
            counts.with_features(training, are_counted=True)
        )
        regression = fit_probability_model(
            examples, len(_CONTEXTS) * _FEATURES_PER_CONTEXT
        )
        regression.write().overwrite().save(join_path(path, "model"))
        write_json(
            spark, join_path(path, _SUMMARY_FILE), {"overall_rate": counts.overall_rate}
        )
        return cls(counts, regression)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClickModel:
        """Load a saved model from ``path``."""
        summary = read_json(spark, join_path(path, _SUMMARY_FILE))
        if not summary:
            raise MissingTableError(f"{path} holds no complete click model")
        tables = [
            spark.read.parquet(join_path(path, name))
            for name in ("articles", "readers")
        ]
        counts = ClickCounts(summary["overall_rate"], *tables)
        return cls(counts, ProbabilityModel.load(join_path(path, "model")))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``click_probability`` for each ``user_id`` and ``news_id``, including unseen ids."""
        featurized = self.counts.with_features(pairs)
        return with_probability(featurized, self.regression, "click_probability")


def _pair_count_columns() -> dict[str, Column]:
    return {"seen": F.col("times_shown"), "opened": F.col("clicks")}


def _aggregate_reader_counts(facts: DataFrame) -> DataFrame:
    """Aggregate all reader contexts at the finest grain, so only one join is needed."""
    grain = _READER_CONTEXT_KEYS["reader_subcategory"]

    def sum_counts_over(keys: list[str]) -> Column:
        window = Window.partitionBy(*keys)
        return F.struct(
            *[F.sum(column).over(window).alias(column) for column in _COUNT_COLUMNS]
        )

    contexts = [
        sum_counts_over(keys).alias(name) for name, keys in _READER_CONTEXT_KEYS.items()
    ]
    return facts.groupBy(*grain).agg(*totals(*_COUNT_COLUMNS)).select(*grain, *contexts)


def _log_click_rate(context: str, overall_rate: float) -> Column:
    """Return the log ratio of a context's smoothed CTR to the global CTR."""
    clicks = F.col(f"{context}.opened") - F.col("opened")
    impressions = F.col(f"{context}.seen") - F.col("seen")
    return F.log(
        (clicks / overall_rate + _PRIOR_IMPRESSIONS)
        / (impressions + _PRIOR_IMPRESSIONS)
    )


def to_weighted_examples(pairs: DataFrame) -> DataFrame:
    """Unpivot each pair into positive and negative ``label`` rows, with counts as ``weight``."""
    non_clicks = F.col("times_shown") - F.col("clicks")
    outcomes = F.stack(F.lit(2), F.lit(True), "clicks", F.lit(False), non_clicks)
    return pairs.select("*", outcomes.alias("label", "weight")).filter(
        F.col("weight") > 0
    )
