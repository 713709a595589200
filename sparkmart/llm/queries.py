"""Queries that run the corpus operators on the ``documents`` table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.boilerplate import remove_boilerplate
from sparkmart.llm.columns import text_or_empty
from sparkmart.llm.exact_dedup import find_exact_duplicate_groups
from sparkmart.llm.language import fit_language_tagger, identify_languages
from sparkmart.llm.ngram_model import (
    fit_ngram_model,
    score_documents,
    score_unigram_baseline,
)
from sparkmart.llm.packing import pack_documents
from sparkmart.llm.pieces import encode_pieces
from sparkmart.llm.sharding import shard_documents
from sparkmart.llm.simhash import find_near_duplicate_groups
from sparkmart.llm.tokens import tokenizer_path
from sparkmart.sources.tables import get_table_path

NUM_SHARDS = 8
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in four or more sources from each document's text."""
    documents = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return remove_boilerplate(documents)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in eight size-balanced shards, with a checksum of its text.

    The sharding strategy (``law``) is ``bytes``. Adding a shard shifts the boundaries, so
    ``grown_shard`` cannot be determined in advance and is null.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return shard_documents(documents, NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    documents = read_documents(spark, data_dir)
    held_out = _is_in_fold(2, folds=4)
    predictions = identify_languages(
        documents, fit_language_tagger(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    return find_exact_duplicate_groups(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, with one of five folds ``held_out`` from training.

    ``base_score`` is the baseline log10 probability from exact unigram counts.
    """
    documents = read_documents(spark, data_dir)
    held_out = _is_in_fold(1, folds=5)
    model = fit_ngram_model(documents.filter(~held_out))
    baseline = score_unigram_baseline(documents, model).dropDuplicates(["doc_id"])
    return (
        score_documents(documents, model)
        .join(baseline, "doc_id", "left")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "perplexity",
        )
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's top four SentencePiece segmentations and whether they round-trip."""
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(read_documents(spark, data_dir), model_file)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_file, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` maps to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
