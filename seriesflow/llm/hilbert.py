"""Hilbert curve indexing using Skilling's transpose algorithm (2004)."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates. Consecutive indices are adjacent cells."""
    if coords.shape[1] * bits > 63:
        raise ValueError("a key has room for 63 bits")
    axes = coords.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]

    for level in levels:
        for axis in axes:
            is_reflected = (axis & level) != 0
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_reflected, level - 1, swap_mask)
            axis ^= swap_mask

    gray_code = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(coords), np.int64)
    for level in levels:
        flip_mask ^= np.where(gray_code[-1] & level, level - 1, 0)
    gray_code ^= flip_mask

    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in gray_code:
            keys = keys << 1 | axis >> bit & 1
    return keys
