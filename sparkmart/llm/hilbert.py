"""Hilbert curve indexing, in which consecutive indices always map to adjacent grid cells."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``bits``-bit coordinates, up to 63 bits in total.

    This is the transform from Skilling, "Programming the Hilbert curve" (2004), vectorised.
    """
    axes = [column.astype(np.int64) for column in coordinates.T]
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Within a quadrant, invert the first axis's low bits or swap them with this axis's.
            is_upper = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_upper)
            axes[0] ^= low_mask * is_upper | swap_mask
            axis ^= swap_mask

    keys, parity = np.zeros((2, len(coordinates)), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= (axis >> level) & 1
            keys = keys << 1 | parity
    return keys
