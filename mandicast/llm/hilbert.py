"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return a binary Hilbert sort key for each row of grid coordinates below ``2 ** bits`` (at most 256).

    Consecutive cells on the curve differ by one step along one axis, so any key range covers a compact region.
    """
    axes = np.array(cells.T, np.uint8, order="C")
    level_masks = [np.uint8(1 << bit) for bit in range(bits - 1, -1, -1)]
    # Starting from the most significant bit, undo each sub-cube's reflection or axis swap.
    for mask in level_masks[:-1]:
        for axis in axes:
            is_bit_set = axis & mask > 0
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_bits)
            axis ^= swap_bits
    # Interleaving the bits level by level gives the Gray-coded Hilbert index.
    gray_code = np.concatenate([axes & mask > 0 for mask in level_masks])
    return np.packbits(np.logical_xor.accumulate(gray_code).T, axis=1)
