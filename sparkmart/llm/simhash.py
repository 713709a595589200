"""Near-duplicate detection with SimHash fingerprints and Golay-code keys.

Two documents share an edge if their 64-bit fingerprints are within Hamming distance
``max_distance``. Groups are the connected components. The search has no false negatives:

1. Deduplicate by fingerprint, so each set of exact duplicates is a single row in later steps.
2. Split each fingerprint into three segments. Two differing bits leave one segment unchanged and
   the next with at most two errors, which its Golay fuzzy hash tolerates. Pairing each segment with
   each codeword index of the next gives up to 18 bucket keys; near duplicates share at least one.
3. Self-join on the bucket keys and verify the distance of each candidate pair.
4. Near duplicates skew the buckets. For skewed buckets, replace the self-join with a
   meet-in-the-middle search, which has a fixed cost per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.llm import golay
from sparkmart.llm.batches import (
    to_python_list,
    iter_chunks,
    set_default_arrow_batch_size,
)
from sparkmart.llm.bloom import BloomFilter
from sparkmart.llm.columns import (
    constant_array,
    document_join_key,
    pack_row_struct,
    unpack_row_struct,
    text_or_empty,
)
from sparkmart.operators.components import connected_components
from sparkmart.operators.joins import lookup
from sparkmart.sources.scratch import materialize, release_materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SKEW_THRESHOLD = 32

_BITS = 64
_SEED = 42
# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size`` for every row.

    ``component_id`` is the smallest id in the row's group, or null if all its ids are null. Texts
    are never truncated. Null and blank texts have fingerprint 0 and are matched like any other.
    Duplicate rows are each returned and counted. Empty input returns no rows, and other columns
    are ignored. ``max_distance`` must be between 0 and 3.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    clustered = lookup(
        fingerprints, _cluster_fingerprints(fingerprints, max_distance), ["fingerprint"]
    )
    return clustered.select(
        "identity.doc_id",
        "fingerprint",
        F.coalesce("first", "identity")["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Null ids sort last, and duplicate rows are reduced to one. All columns are returned unchanged,
    regardless of name or type. Documents with no near duplicates are not shuffled. ``documents``
    is scanned more than once, so it should be materialized.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    clustered = lookup(
        fingerprints,
        _cluster_fingerprints(fingerprints, max_distance),
        ["fingerprint"],
        "inner",
    )
    members = materialize(
        clustered.select("identity", F.expr("identity != first").alias("is_later"))
    )
    rows = pack_row_struct(documents, identity=document_join_key())
    candidates, unique_rows = BloomFilter.of_keys(members, "identity").split(
        rows, "identity"
    )
    duplicate_keys = members.filter("is_later").select("identity").distinct()
    deduplicated = candidates.dropDuplicates(["identity"]).join(
        duplicate_keys, "identity", "left_anti"
    )
    return unpack_row_struct(
        unique_rows.select("row").union(deduplicated.select("row"))
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    skew_threshold: int = BUCKET_SKEW_THRESHOLD,
) -> DataFrame:
    """Build ``(fingerprint, other)`` edges within ``max_distance`` that connect all such pairs.

    The fingerprints must be distinct. Buckets larger than ``skew_threshold`` use meet-in-the-middle
    instead of a self-join; the threshold does not affect the connected components.
    """
    if not 0 <= max_distance <= len(_SEGMENTS):
        raise ValueError(
            f"max_distance must be 0 to {len(_SEGMENTS)}, got {max_distance}"
        )
    entries = _explode_bucket_keys(fingerprints, max_distance)
    buckets = entries.groupBy("key").count().filter(F.col("count") > 1)
    collisions = materialize(lookup(entries, buckets, ["key"], "inner"))
    is_skewed = F.col("count") > skew_threshold

    unskewed = collisions.filter(~is_skewed).select("key", "fingerprint")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    candidates = unskewed.join(unskewed.toDF("key", "other"), "key").filter(
        "fingerprint < other"
    )
    verified = candidates.filter(distance <= max_distance).drop("key")
    skewed = collisions.filter(is_skewed).select("fingerprint").distinct()
    return verified.unionByName(_meet_in_the_middle_edges(skewed, max_distance))


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the text's XXH64 shingle hashes as a signed long (ties are 0).

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_votes = np.zeros(_BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0), signed=True)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and materialize the ``identity`` and ``fingerprint`` of every row."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be positive, got {shingle_words}")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            values = [
                simhash(text, shingle_words) for text in to_python_list(chunk["text"])
            ]
            yield chunk.select(["identity"]).append_column(
                "fingerprint", pa.array(values)
            )

    set_default_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        document_join_key().alias("identity"),
        text_or_empty().cast("binary").alias("text"),
    )
    schema = f"identity {dict(texts.dtypes)['identity']}, fingerprint bigint"
    return materialize(texts.mapInArrow(fingerprint_batches, schema))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the ``first`` identity and ``group_size``."""
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct_fingerprints = materialize(
        by_fingerprint.agg(F.min("identity").alias("own"), F.count("*").alias("rows"))
    )
    edges = build_fingerprint_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    roots = connected_components(edges, "fingerprint", "other").toDF(
        "fingerprint", "root"
    )
    clustered = distinct_fingerprints.join(roots, "fingerprint", "left").filter(
        "root IS NOT NULL OR rows > 1"
    )
    members = materialize(
        clustered.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    release_materialized(distinct_fingerprints)
    group_stats = members.groupBy("root").agg(
        F.min("own").alias("first"), F.sum("rows").alias("group_size")
    )
    return lookup(members, group_stats, ["root"]).select(
        "fingerprint", "first", "group_size"
    )


def _explode_bucket_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each ``fingerprint`` into one row per bucket ``key``."""
    segments = [
        F.shiftright("fingerprint", offset).bitwiseAND(2**width - 1)
        for offset, width in _SEGMENTS
    ]
    indices = [
        golay.codeword_indices(segment, golay.syndrome(segment)) for segment in segments
    ]
    decoded = fingerprints.select("fingerprint", F.array(*indices).alias("indices"))

    def build_keys(family: int, prefix: Column) -> Column:
        high_bits = F.shiftleft(prefix + (family << golay.WORD_BITS), golay.INDEX_BITS)
        return F.transform(
            F.col("indices")[(family + 1) % len(segments)],
            lambda low_bits: high_bits + low_bits,
        )

    key_families = [
        build_keys(family, segment) for family, segment in enumerate(segments)
    ]
    if max_distance == len(segments):
        # Only at this distance can every segment differ, so add keys made of two fuzzy hashes.
        fuzzy_pair_keys = F.transform(
            F.col("indices")[0], lambda index: build_keys(len(segments), index)
        )
        key_families.append(F.flatten(fuzzy_pair_keys))
    return decoded.select(
        "fingerprint", F.explode(F.concat(*key_families)).alias("key")
    )


def _meet_in_the_middle_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link each fingerprint to the smallest one sharing each midpoint within half the distance.

    An odd distance is split into a long and a short radius, and the smallest fingerprint must be
    within the short one. The number of bit-flip masks bounds the size of each window partition.
    """
    short_radius = max_distance // 2
    masks = np.array(
        golay.bit_flip_masks(_BITS, max_distance - short_radius), np.uint64
    )
    masks_col = constant_array(masks.view(np.int64).tolist(), "long")
    exploded = fingerprints.select("fingerprint", F.explode(masks_col).alias("way"))
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("way")))
    smallest = F.min(
        F.when(F.bit_count("way") <= short_radius, F.col("fingerprint"))
    ).over(midpoint_window)
    return exploded.select("fingerprint", smallest.alias("other")).filter(
        "fingerprint != other"
    )
