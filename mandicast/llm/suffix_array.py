"""Suffix, longest-common-prefix (LCP) and longest-previous-factor (LPF) arrays for a block of text."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARE_BLOCK_SIZE = 2**12


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``prefix_length`` bytes. Each must be at least that long.

    Returns the suffix array, as indices into ``starts``, and the LCP array: the length of each suffix's
    common prefix with its predecessor, capped at ``prefix_length``.
    """
    prefixes = sliding_window_view(data, prefix_length)[starts]
    order = np.argsort(prefixes.view(f"S{prefix_length}").ravel(), kind="stable")
    lcp = np.zeros(len(order), np.int32)
    for block_start in range(0, len(order) - 1, _COMPARE_BLOCK_SIZE):
        block = prefixes[order[block_start : block_start + _COMPARE_BLOCK_SIZE + 1]]
        mismatches = np.ones((len(block) - 1, prefix_length + 1), bool)
        np.not_equal(block[1:], block[:-1], out=mismatches[:, :prefix_length])
        lcp[block_start + 1 : block_start + len(block)] = mismatches.argmax(axis=1)
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's longest match starting at an earlier position, in suffix array order.

    The match is with the nearest suffix on either side that has a smaller position (Crochemore and Ilie,
    2008). Returns the match lengths and source ranks, with 0 and -1 for matches shorter than ``least``.
    """
    left_lcp, left_ranks = _match_with_previous_smaller(positions, lcp, least)
    right_lcp, right_ranks = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp[::-1], 1), least
    )
    right_lcp = right_lcp[::-1]
    right_ranks = len(positions) - 1 - right_ranks[::-1]
    lengths = np.maximum(left_lcp, right_lcp)
    source_ranks = np.where(left_lcp >= right_lcp, left_ranks, right_ranks)
    return np.where(lengths >= least, lengths, 0), np.where(
        lengths >= least, source_ranks, -1
    )


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's previous smaller position by vectorized pointer jumping, tracking the minimum LCP."""
    min_lcp = lcp.copy()
    pointers = np.arange(len(positions)) - 1
    active = np.flatnonzero(min_lcp >= least)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        min_lcp[active], pointers[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            pointers[skipped],
        )
        active = active[min_lcp[active] >= least]
    return min_lcp, pointers
