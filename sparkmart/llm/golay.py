"""Fuzzy hashing with the binary Golay code.

The code has 4,096 codewords of 23 bits and is perfect: every 23-bit word is within Hamming distance
three of exactly one codeword. The fuzzy hash of a word is the set of codewords that the word and
its 23 neighbours decode to, which always has one or six elements. Two words that differ in at most
two bits are neighbours or share a neighbour, so their sets intersect (Berkovich and El-Qawasmeh,
"Reversing the error-correction scheme for a fault-tolerant indexing", 2000).
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.llm.columns import constant_array

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
_CORRECTABLE_BITS = 3
_MAX_INDICES = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def bit_flip_masks(bits: int, max_flips: int) -> list[int]:
    """Return all masks of width ``bits`` with at most ``max_flips`` bits set."""
    position_sets = (
        combo
        for flips in range(max_flips + 1)
        for combo in combinations(range(bits), flips)
    )
    return [sum(1 << bit for bit in positions) for positions in position_sets]


def syndrome(word: Column) -> Column:
    """Compute a word modulo the generator polynomial, which depends only on its error pattern."""
    terms = [
        F.bit_get(word, F.lit(bit)) * _remainder(1 << bit) for bit in range(WORD_BITS)
    ]
    return reduce(lambda left, right: left.bitwiseXOR(right), terms)


def codeword_indices(word: Column, word_syndrome: Column) -> Column:
    """Return the 12-bit indices of the one or six codewords near a word."""
    corrections = constant_array(_build_index_correction_table(), "long")
    masks = F.slice(corrections, word_syndrome * _MAX_INDICES + 1, _MAX_INDICES)
    uncorrected = F.shiftright(word, _CHECK_BITS)
    return F.transform(
        F.array_distinct(masks), lambda mask: uncorrected.bitwiseXOR(mask)
    )


def _remainder(word: int) -> int:
    while word.bit_length() > _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (
            word.bit_length() - _GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


@cache
def _build_index_correction_table() -> list[int]:
    """Build a flat table of six XOR masks per syndrome, mapping top bits to codeword indices."""
    error_by_syndrome = {
        _remainder(error): error
        for error in bit_flip_masks(WORD_BITS, _CORRECTABLE_BITS)
    }
    syndrome_by_flip = {flip: _remainder(flip) for flip in bit_flip_masks(WORD_BITS, 1)}
    table = []
    for word_syndrome in range(2**_CHECK_BITS):
        masks = {
            (flip ^ error_by_syndrome[word_syndrome ^ delta]) >> _CHECK_BITS
            for flip, delta in syndrome_by_flip.items()
        }
        table += sorted(masks) * (_MAX_INDICES // len(masks))
    return table
