"""Hilbert curve indexing using the algorithm of Skilling (2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index (at most 63 bits) of each row of coordinates below ``2 ** bits``."""
    axes = np.array(coordinates.T, np.int64, order="C")
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for bit_mask in bit_masks:
        for axis in axes:
            is_set = (axis & bit_mask) != 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (bit_mask - 1))
            axes[0] ^= np.where(is_set, bit_mask - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(coordinates), np.int64)
    for bit_mask in bit_masks:
        flip_mask ^= np.where(axes[-1] & bit_mask, bit_mask - 1, 0)
    axes ^= flip_mask
    keys = np.zeros(len(coordinates), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys
