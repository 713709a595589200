"""Exact deduplication by two-pass Bloom filtering.

The first pass inserts all text digests into a Bloom filter and keeps the bits that were set twice.
The second pass probes that filter. Only candidate duplicates are shuffled and grouped by their
full digest; all other rows skip the shuffle. Everything runs in the JVM.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is
treated as empty, and long texts are not truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from sparkmart.llm.columns import (
    WHITE_SPACE,
    document_join_key,
    pack_row_struct,
    unpack_row_struct,
    text_or_empty,
)
from sparkmart.operators.joins import lookup
from sparkmart.sources.scratch import materialize

# Skip single spaces, which are by far the most common case and are already normalised.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the SHA-256 hex digest of a document's whitespace-normalised text."""
    return F.sha2(
        F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
    )


def find_exact_duplicate_groups(
    documents: DataFrame, *, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    In each group of equal texts, the smallest id is marked as kept, with null ids ordered last.
    Identical rows are each returned and counted, with the same ``kept`` flag. Empty input gives
    empty output, and other columns are ignored. ``max_filter_bytes`` caps the broadcast size and
    does not affect the result.
    """
    digests = materialize(
        documents.select("doc_id", text_digest().alias("text_sha256"))
    )
    duplicate_filter = BloomFilter.of_repeats(digests, "text_sha256", max_filter_bytes)
    candidates, unique_rows = duplicate_filter.split(digests, "text_sha256")
    groups = candidates.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singleton_groups = unique_rows.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    combined = lookup(candidates, groups, ["text_sha256"]).unionByName(singleton_groups)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return combined.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(
    documents: DataFrame, *, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last) unchanged.

    Identical rows are also reduced to one. All columns are preserved regardless of name or type,
    and empty input gives empty output. ``documents`` is scanned more than once, so it should be
    materialised first.
    """
    packed = pack_row_struct(
        documents, digest=text_digest(), identity=document_join_key()
    )
    duplicate_filter = BloomFilter.of_repeats(packed, "digest", max_filter_bytes)
    candidates, unique_rows = duplicate_filter.split(packed, "digest")
    deduplicated = candidates.groupBy("digest").agg(
        F.min_by("row", "identity").alias("row")
    )
    return unpack_row_struct(
        unique_rows.select("row").union(deduplicated.select("row"))
    )
