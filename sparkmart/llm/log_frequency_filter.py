"""A log-frequency Bloom filter, which stores approximate counts in about ten bits per key.

Each count is quantised to a level on a logarithmic scale. The key is inserted into a Bloom filter
once for each level up to its own, and a query probes successive levels until one is absent. Since
most n-grams occur once, most keys need only one entry. Levels are never underestimated, and the
probability of an overestimate decays geometrically with the size of the error (Talbot and Osborne,
"Smoothed Bloom filter language models", 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def mix64(keys: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit keys using the SplitMix64 constants."""
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Filter parameters. The bit array is held separately as bytes Spark can store and transfer.

    Attributes:
        base: Approximate ratio between the counts of consecutive levels.
        bits_per_entry: Bits allocated per entry. Ten gives a false positive rate of about 1%.
    """

    base: float = 1.5
    bits_per_entry: int = 10

    def __post_init__(self) -> None:
        if self.base <= 1 or self.bits_per_entry < 2:
            raise ValueError("base must be above 1, and bits_per_entry at least 2")

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantise counts to levels: 0 and 1 map to themselves, and higher counts to a log scale."""
        return np.searchsorted(self._lowest_counts(), counts, side="right") - 1

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Dequantise each level to the geometric mean of its lowest and highest count."""
        lower_bounds = self._lowest_counts()
        return np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1)).take(
            levels, mode="clip"
        )

    def build(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build the packed bit array from distinct keys and their counts."""
        levels = self.levels(counts)
        bits = np.zeros(8 * (int(levels.sum()) * self.bits_per_entry // 8 + 8), bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for positions in self._places(keys, level, len(bits)):
                bits[positions] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def query(
        self, buffer: bytes, offsets: np.ndarray, sizes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Estimate each key's count by probing successive levels for membership.

        ``buffer`` may contain multiple filters; ``offsets`` and ``sizes`` give the byte range of
        each key's filter.
        """
        filter_bytes = np.frombuffer(buffer, np.uint8)
        levels = np.zeros(len(keys), np.int64)
        active = np.arange(len(keys))
        level = 0
        while len(active):
            levels[active] = level
            level += 1
            present = np.ones(len(active), np.uint8)
            active_offsets = offsets[active]
            for positions in self._places(keys[active], level, 8 * sizes[active]):
                present &= filter_bytes[active_offsets + (positions >> 3)] >> (
                    positions & 7
                ).astype(np.uint8)
            active = active[present.view(bool)]
        return self.counts(levels)

    def _places(
        self, keys: np.ndarray, level: int, num_bits: np.ndarray | int
    ) -> Iterator[np.ndarray]:
        """Yield each key's bit positions for the given level, using double hashing."""
        hashes = mix64(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        probe = hashes.astype(np.uint32)
        stride = (hashes >> 32).astype(np.uint32)
        for _ in range(self.bits_per_entry // 2):
            yield (probe * np.uint64(num_bits) >> 32).view(np.int64)
            probe = probe + stride

    def _lowest_counts(self) -> np.ndarray:
        powers = self.base ** np.arange(math.ceil(math.log(2**63, self.base)) + 1.0)
        return np.unique(np.ceil(np.append(powers, 0)))
