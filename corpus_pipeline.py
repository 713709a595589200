"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, and packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last only filter ``docs``, preserving its schema and values. Empty input gives empty output.
See each operator for how it handles nulls, very long texts, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.llm.exact_dedup import drop_exact_duplicates
from sparkmart.llm.language import fit_language_tagger, filter_by_language
from sparkmart.llm.packing import pack_documents
from sparkmart.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, read_documents
from sparkmart.llm.simhash import drop_near_duplicates
from sparkmart.llm.tokens import tokenizer_path
from sparkmart.sources.scratch import materialize, release_materialized


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose dominant language is one of the corpus's labelled languages.

    Drops null texts and texts with no letters. If no document is labelled, all rows are dropped.
    """
    return filter_by_language(docs, fit_language_tagger(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks that fill training sequences, grouping related documents."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release_materialized(previous_docs)
    return docs
