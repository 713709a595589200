"""Column functions for tokenizing, normalizing and sorting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = "0123456789ABCDEF"


def split_on_spaces(text: Column | str) -> Column:
    """Split a space-delimited string, dropping empty tokens."""
    return F.array_remove(F.split(text, " "), "")


def casefold(text: Column | str) -> Column:
    """Case-fold text. Uppercasing first also normalizes the sharp s and final sigma."""
    return F.lower(F.upper(text))


def words(text: Column | str) -> Column:
    """Tokenize text into case-folded words: runs of Unicode letters, marks and digits."""
    return F.regexp_extract_all(casefold(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def descending_sort_key(text: Column | str) -> Column:
    """Return a sort key that reverses the byte order of ``text``, for use in ``min(struct())``."""
    inverted_hex = F.translate(F.hex(text), _HEX_DIGITS, _HEX_DIGITS[::-1])
    # The terminator sorts after every hex digit, so a prefix sorts after the longer string.
    return F.concat(inverted_hex, F.lit("G"))
