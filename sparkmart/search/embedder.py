"""Text embeddings trained on the article corpus, for search without an external model.

An embedding concatenates two equal-sized components. Let X be the TF-IDF matrix of the documents,
and R and S be random sign matrices for the words and the documents:

- The topic component is latent semantic analysis by one step of randomised power iteration. A
  word's vector is X'XR, so words that occur in similar documents have similar directions.
- The source component encodes which documents contain a word. Its vector is the mean of S over
  those documents, so a rare name directly matches the articles that contain it.

The model is a table with one row per word, so it scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.text import casefold, words
from sparkmart.functions.vectors import is_valid_vector, unit_vector, vector_sum
from sparkmart.operators.joins import lookup
from sparkmart.sources.scratch import materialize

# Each component has one dimension per bit of the hash that supplies the random signs.
_HALF_DIMENSIONS = 64
DIMENSIONS = 2 * _HALF_DIMENSIONS

# Weight of the topic component relative to the source component, for a text with frequent words.
_TOPIC_WEIGHT = 2.0
# The topic weight is halved when a text's words have this total frequency in other documents.
_MIN_DOCUMENT_FREQUENCY = 20


def _signed_sums(bits: str, weight: str) -> Column:
    """Build an aggregate that sums each hash bit as +1 or -1, scaled by a SQL ``weight`` term."""
    sums = ", ".join(
        f"sum({weight} * (2 * getbit({bits}, {i}) - 1))"
        for i in range(_HALF_DIMENSIONS)
    )
    return F.expr(f"array({sums})")


def _unit_or_zero(vector: str, dimensions: int) -> Column:
    zero = F.array_repeat(F.lit(0.0), dimensions)
    return F.when(is_valid_vector(vector, dimensions), unit_vector(vector)).otherwise(
        zero
    )


def _text_key() -> Column:
    return F.unhex(F.md5(casefold("content"))).alias("text_key")


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each word in each distinct text."""
    distinct_texts = texts.select(_text_key(), "content").dropDuplicates(["text_key"])
    return (
        distinct_texts.select("text_key", F.explode(words("content")).alias("word"))
        .groupBy("text_key", "word")
        .agg((1 + F.log(F.count("*"))).alias("tf"))
    )


def fit_word_vectors(texts: DataFrame) -> DataFrame:
    """Fit on ``content``, returning ``texts``, ``idf``, ``topic`` and ``source`` per ``word``."""
    terms = materialize(_term_frequencies(texts))
    num_docs = terms.agg(F.count_distinct("text_key")).scalar()
    mean_signs = F.transform("source", lambda sign: sign / F.col("texts")).cast(
        "array<float>"
    )
    vocabulary = materialize(
        terms.withColumn("bits", F.xxhash64("text_key"))
        .groupBy("word")
        .agg(F.count("*").alias("texts"), _signed_sums("bits", "1").alias("source"))
        .withColumns(
            {"idf": F.log((num_docs + 1) / F.col("texts")), "source": mean_signs}
        )
    )
    # Each row collects only one text's distinct words, so its size is bounded by that text.
    sketches = (
        lookup(terms, vocabulary, ["word"], "inner")
        .withColumns({"weight": F.col("tf") * F.col("idf"), "bits": F.xxhash64("word")})
        .groupBy("text_key")
        .agg(
            _signed_sums("bits", "weight").alias("sketch"),
            F.sum(F.pow("weight", 2)).alias("energy"),
            F.collect_list(F.struct("word", "weight")).alias("terms"),
        )
    )
    topics = (
        sketches.select("sketch", "energy", F.inline("terms"))
        .withColumn("share", F.col("weight") / F.col("energy"))
        .groupBy("word")
        .agg(
            vector_sum("sketch", _HALF_DIMENSIONS, "share")
            .cast("array<float>")
            .alias("topic")
        )
    )
    return vocabulary.join(topics, "word")


def embed_texts(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Add the unit-length ``embedding`` of ``content``, or zeros if no word is in the vocabulary.

    Texts that differ only in case are embedded once, so they get identical vectors.
    """
    components = ("topic", "source")
    support = F.sum(F.col("texts") - 1)
    sums = (
        lookup(_term_frequencies(texts), word_vectors, ["word"], "inner")
        .withColumn("weight", F.col("tf") * F.col("idf"))
        .groupBy("text_key")
        .agg(
            *[
                vector_sum(name, _HALF_DIMENSIONS, "weight").alias(name)
                for name in components
            ],
            (_TOPIC_WEIGHT * support / (support + _MIN_DOCUMENT_FREQUENCY)).alias(
                "trust"
            ),
        )
        .withColumns(
            {name: _unit_or_zero(name, _HALF_DIMENSIONS) for name in components}
        )
    )
    concatenated = F.concat(
        F.transform("topic", lambda value: value * F.col("trust")), "source"
    )
    text_vectors = sums.select("text_key", concatenated.alias("total"))
    return lookup(texts.select("*", _text_key()), text_vectors, ["text_key"]).select(
        *texts.columns,
        _unit_or_zero("total", DIMENSIONS).cast("array<float>").alias("embedding"),
    )
