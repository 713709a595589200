"""Collapse the long tail of a label column into one 'Other' value to keep charts readable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "Other"

_WORD_BITS = 64


def top_labels(
    df: DataFrame, label_col: str, metrics: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the ``top_n`` highest-ranked values of ``label_col``.

    ``metrics`` are per-label aggregates, used as descending sort keys in the order given. Ties are
    broken by ascending label.
    """
    return (
        df.groupBy(label_col)
        .agg(F.struct(*metrics).alias("merit"))
        .orderBy(F.desc("merit"), label_col)
        .limit(top_n)
        .select(label_col)
    )


def collapse_long_tail(
    df: DataFrame, label_col: str, metrics: Sequence[Column], top_n: int
) -> DataFrame:
    """Keep the ``top_labels`` of ``label_col`` and replace all others with 'Other'.

    All rows are preserved, and only ``top_n`` rows are broadcast.
    """
    top_labels_df = top_labels(df, label_col, metrics, top_n).toDF("_leader")
    return (
        df.join(
            F.broadcast(top_labels_df),
            F.col(label_col).eqNullSafe(F.col("_leader")),
            "left",
        )
        .withColumn(label_col, F.coalesce("_leader", F.lit(OTHER)))
        .drop("_leader")
    )


def count_distinct_by_top_labels(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    top_labels_df: DataFrame,
    value_col: str,
    name: str,
) -> DataFrame:
    """Compute the exact distinct count of ``value_col`` per ``keys`` and label, as ``name``.

    Labels missing from ``top_labels_df`` are grouped as 'Other'. A plain distinct count stores a
    value once per label; this stores it once per 64 labels, using a bitmask with one bit per label.
    """
    labels = F.array_union(
        F.array(F.lit(OTHER)), F.sort_array(F.collect_list(label_col))
    )
    word_index = F.floor(F.col("_place") / _WORD_BITS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("_place") % _WORD_BITS
    )
    label_bits = F.broadcast(
        top_labels_df.agg(labels.alias("_labels"))
        .select(F.posexplode("_labels").alias("_place", label_col))
        .select(label_col, word_index.alias("_word"), bit_mask.alias("_bit"))
    )
    other_label_bit = {"_word": 0, "_bit": 1}
    return (
        df.join(label_bits, label_col, "left")
        .fillna(other_label_bit)
        .groupBy(*keys, value_col, "_word")
        .agg(F.bit_or("_bit").alias("_bits"))
        .join(label_bits, "_word")
        .filter(F.col("_bits").bitwiseAND(F.col("_bit")) != 0)
        .groupBy(*keys, label_col)
        .agg(F.count(value_col).alias(name))
    )
