"""Vectorized computation of Hilbert curve indices."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point, given one row of integer `coordinates` per point.

    Each coordinate has `bits` bits, with at most 63 bits per point in total. Uses the algorithm
    from J. Skilling, "Programming the Hilbert curve" (2004): undo the rotations and reflections at
    each level, then decode the interleaved bits as a Gray code.
    """
    axes = coordinates.T.astype(np.int64, order="C")
    if bits * len(axes) > 63:
        raise ValueError("A key has room for 63 bits.")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
