"""Hilbert curve indexing, in which consecutive indices map to adjacent grid cells."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of ``points``. Coordinates must be below ``2 ** bits``.

    Based on Skilling, "Programming the Hilbert curve" (2004): undo the reflections and axis swaps
    at each level, interleave the bits, and decode the result as a Gray code.
    """
    if points.shape[1] * bits > 63:
        raise ValueError("a key has room for 63 bits")
    axes = points.T.astype(np.int64)
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit = (axis >> level) & 1
            keys = (keys << 1) | bit
            swap_mask = np.where(bit, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(bit, low_mask, swap_mask)
            axis ^= swap_mask
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
