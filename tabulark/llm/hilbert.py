"""Hilbert curve indexing using the transpose method of Skilling (2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates in the range ``[0, 2**bits)``.

    Consecutive indices map to adjacent cells. The number of dimensions times ``bits`` must not exceed 63.
    """
    axes = coordinates.T.astype(np.int64, order="C")
    if len(axes) * bits > 63:
        raise ValueError("A Hilbert key has at most 63 bits.")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are a Gray code, so each is XORed with the previous decoded bit.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys
