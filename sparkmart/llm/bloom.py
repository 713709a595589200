"""Bloom filters built by aggregation and probed with a broadcast join, entirely in the JVM.

Each key sets four bits of one 64-bit word, one per 16-bit lane, so a probe is a single lookup.
A filter starts oversized, which costs nothing because only non-zero words are stored as rows. It is
then folded down to fit its contents, capped at ``max_bytes``. An undersized filter has a higher
false positive rate, but never produces false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.sources.scratch import materialize, materialized

MAX_FILTER_BYTES = 32 * 2**20

_WORD_BITS = 64
_BITS_SET_PER_KEY = 4
# Sized so that only 1 key in 500 shares its word with two others.
_INITIAL_WORDS_PER_ROW = 16
# Folding leaves at most about two keys per word, for a false positive rate of 1 in 500.
_KEYS_PER_WORD = 2


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that allows false positives. ``words`` holds its non-zero words."""

    words: DataFrame
    size: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter of all values in the ``key`` column."""
        size = _max_words_for_bytes(max_bytes)
        return cls._folded(_build_filter_entries(df, key, size), size)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter of the duplicate values in the ``key`` column.

        All values go into an initial filter, and the bits that may have been set twice form the
        result. Each word tracks the count, OR and XOR of its entries, which all merge across tasks.
        These identify those bits exactly for up to two entries; with more, all set bits are kept.
        """
        size = _next_power_of_two(df.count() * _INITIAL_WORDS_PER_ROW)
        set_bits = F.bit_or("bits")
        duplicate_bits = F.when(F.count("*") > 2, set_bits).otherwise(
            set_bits.bitwiseXOR(F.bit_xor("bits"))
        )
        words = (
            _build_filter_entries(df, key, size)
            .groupBy("word")
            .agg(duplicate_bits.alias("bits"))
        )
        return cls._folded(
            words.filter(F.col("bits") != 0), min(size, _max_words_for_bytes(max_bytes))
        )

    @classmethod
    def _folded(cls, words: DataFrame, max_size: int) -> BloomFilter:
        with materialized(words) as materialized_words:
            size = min(
                _next_power_of_two(materialized_words.count() // _KEYS_PER_WORD),
                max_size,
            )
            folded = materialized_words.groupBy((F.col("word") % size).alias("word"))
            return cls(materialize(folded.agg(F.bit_or("bits").alias("bits"))), size)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches on ``key`` and definite misses, without a shuffle."""
        words = F.broadcast(self.words.toDF("_word", "_bits"))
        probed = df.join(words, _word_index(key, self.size) == F.col("_word"), "left")
        may_match = _bit_mask(key).bitwiseAND(F.bitwise_not(F.zeroifnull("_bits"))) == 0
        return tuple(
            probed.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )


def _build_filter_entries(df: DataFrame, key: str, size: int) -> DataFrame:
    return df.select(_word_index(key, size).alias("word"), _bit_mask(key).alias("bits"))


def _word_index(key: str, size: int) -> Column:
    return F.xxhash64(key).bitwiseAND(size - 1)


def _bit_mask(key: str) -> Column:
    """Set one bit per lane using the top 16 hash bits; the word index uses the low bits."""
    lane_width = _WORD_BITS // _BITS_SET_PER_KEY
    mask = F.lit(0)
    for lane in range(_BITS_SET_PER_KEY):
        nibble = F.shiftright(F.xxhash64(key), 48 + 4 * lane).bitwiseAND(lane_width - 1)
        bit_index = nibble.cast("int") + lane * lane_width
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    return mask


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _max_words_for_bytes(max_bytes: int) -> int:
    return 1 << max((max_bytes * 8 // _WORD_BITS).bit_length() - 1, 0)
