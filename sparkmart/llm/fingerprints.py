"""Document fingerprints: bottom-k sketches of word shingle hashes.

A sketch is the ascending list of the ``size`` smallest distinct shingle hashes of a text (Broder,
"On the resemblance and containment of documents", 1997). It is a uniform sample of the shingles,
drawn consistently across texts, so sketches can be compared and merged without the original text.
Estimates are exact for texts with fewer than ``size`` shingles; otherwise their standard error is
about ``1 / sqrt(size)``. Sketches must be built with the same settings to be compared or merged.

Everything here is a column expression or an aggregate and runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.columns import WHITE_SPACE, bind_once
from sparkmart.operators.dedupe import top_per_key

SHINGLE_WORDS = 5
SKETCH_SIZE = 64

_MAX_HASH = 2**63 - 1


def fingerprint_documents(
    documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE
) -> DataFrame:
    """Add each document's ``sketch`` and its estimated number of ``distinct_shingles``.

    Returns one row per input row, regardless of ids or duplicates, so empty input gives empty
    output. Long texts are not truncated; null and blank texts get an empty sketch. Existing columns
    with either output name are overwritten, and all others are preserved.
    """
    sketched = documents.withColumn(
        "sketch", sketch(F.col("text"), shingle_words, size)
    )
    return sketched.withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), size)
    )


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SKETCH_SIZE
) -> Column:
    """Compute the bottom-k sketch of a text, ignoring case and spacing.

    A non-blank text with fewer than ``shingle_words`` words is treated as one shingle.
    """
    if shingle_words < 1 or size < 2:
        raise ValueError(
            "A shingle needs at least one word, and a sketch at least two hashes"
        )

    def build_sketch(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                *[F.get(words, start + offset) for offset in range(shingle_words)]
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        smallest_hashes = _bottom_k(F.transform(starts, hash_shingle), size)
        return F.when(F.size(words) > 0, smallest_hashes).otherwise(F.array())

    return bind_once(
        F.array_remove(F.split(F.lower(text), f"[{WHITE_SPACE}]+"), ""), build_sketch
    )


def merge(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of their union. A null sketch is treated as empty."""
    return _bottom_k(F.flatten(F.array_compact(F.array(left, right))), size)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], size: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge each group's sketches into one ``sketch``.

    Use this to fingerprint a site from its pages or a book from its chapters. Parts that overlap by
    one word less than a shingle merge into exactly the sketch of the full text. Null keys form a
    group and null sketches contribute no hashes. Groups can be any size: their hashes are
    distributed across the cluster, and each task emits only the ``size`` smallest per key.
    """
    hashes = df.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    smallest = top_per_key(
        hashes.distinct(), ["key"], [F.asc_nulls_last("hash")], size, "place"
    )
    merged = smallest.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def distinct_shingles(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the distinct shingle count from the fraction of the hash range a sketch spans."""
    range_fraction = F.get(hashes, size - 1) / 2.0**64 + 0.5
    return F.coalesce(F.try_divide(F.lit(size - 1), range_fraction), F.size(hashes))


def jaccard_similarity(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right, size)
        + _count_comparable_hashes(right, left, size)
        - intersection_size
    )
    return F.when(union_size == 0, 1.0).otherwise(
        F.try_divide(intersection_size, union_size)
    )


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``part`` that also occur in ``whole``.

    Returns 1 if ``part`` is empty, and null if ``whole`` is so much longer that no hash of ``part``
    falls within its sketch's range.
    """
    fraction = F.try_divide(
        F.size(F.array_intersect(part, whole)),
        _count_comparable_hashes(part, whole, size),
    )
    return F.when(F.size(part) == 0, 1.0).otherwise(fraction)


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def _bottom_k(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def _count_comparable_hashes(hashes: Column, other: Column, size: int) -> Column:
    """Count the ``hashes`` within the range that the ``other`` sketch covers completely."""
    threshold = F.coalesce(F.get(other, size - 1), F.lit(_MAX_HASH))
    return F.size(F.filter(hashes, lambda x: x <= threshold))
