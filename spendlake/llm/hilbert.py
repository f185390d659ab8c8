"""Hilbert curve indices in any number of dimensions (Skilling, "Programming the Hilbert curve", 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int = 8) -> np.ndarray:
    """Return each row's Hilbert index as big-endian bytes. Coordinates must be below ``2 ** bits`` (at most 256)."""
    axes = coordinates.T.astype(np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        # If this level's bit is set, invert the first axis's lower bits; otherwise swap them with the current axis's.
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=0), axis=0).T
