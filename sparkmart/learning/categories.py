"""Naive Bayes text classification for uncategorized articles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.text import words
from sparkmart.news.articles import article_text

TRAINING = "training"
HELD_OUT = "held_out"
UNLABELLED = "unfiled"

# Number of feature hashing buckets. Bounds the model size regardless of vocabulary size.
WORD_BUCKETS = 2**15


def article_set() -> Column:
    """Assign a split: 'unfiled' if uncategorized, 'held_out' if the id ends in 0 or 5."""
    is_holdout = F.right("news_id", F.lit(1)).isin("0", "5")
    split = (
        F.when(F.isnull("category"), UNLABELLED)
        .when(is_holdout, HELD_OUT)
        .otherwise(TRAINING)
    )
    return split.alias("article_set")


def _with_words(articles: DataFrame) -> DataFrame:
    return articles.withColumn("words", words(article_text()))


def fit_category_model(
    articles: DataFrame, num_features: int = WORD_BUCKETS
) -> PipelineModel | None:
    """Fit a ``category`` classifier on the title and abstract. Return None for empty input."""
    if articles.isEmpty():
        return None
    # Binary term frequencies keep one very long article from dominating its category.
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(articles)
    examples = indexer_model.transform(hashing_tf.transform(_with_words(articles)))
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=indexer_model.labels,
    )
    # Complement naive Bayes estimates each class from all the others, mitigating class imbalance.
    classifier = NaiveBayes(modelType="complement").fit(examples)
    return PipelineModel([hashing_tf, classifier, label_decoder])


def with_predicted_category(
    articles: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add a ``predicted_category`` column, which is null if ``model`` is None."""
    if model is None:
        return articles.withColumn("predicted_category", F.lit(None).cast("string"))
    return model.transform(_with_words(articles)).select(
        *articles.columns, "predicted_category"
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the classification accuracy on the held-out articles."""
    is_correct = F.col("predicted_category").eqNullSafe(F.col("category"))
    holdout = predictions.filter(F.col("article_set") == HELD_OUT)
    return holdout.agg(F.avg(is_correct.cast("int"))).first()[0]
