"""T-occurrence search over inverted lists with DivideSkip (Li, Lu and Lu, 2008).

To find the texts in at least ``T`` of a query's posting lists, the ``L`` longest lists are handled separately. A match
must then appear in at least ``T - L`` short lists, which are merged with a heap, skipping texts that can't reach that
threshold. Only the remaining candidates are looked up in the long lists, by binary search.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

from mandicast.llm.arrays import find_run_offsets
from mandicast.llm.shingling import Shingles

# Cost of a probe relative to a merge step, as measured by the DivideSkip authors.
_PROBE_COST = 0.0085


class InvertedLists:
    """Inverted index from each shingle to the sorted indices of the texts that contain it."""

    def __init__(self, shingles: Shingles) -> None:
        order = np.argsort(shingles.hashes, kind="stable")
        list_offsets = find_run_offsets(shingles.hashes[order])
        postings = shingles.owners[order]
        lengths = np.diff(list_offsets)
        self._bounds = shingles.bounds
        starts = np.repeat(list_offsets[:-1], lengths)
        self._postings = memoryview(postings)
        # Prefixing each posting with its list's offset gives one sorted key array, so many lists can be probed at once.
        self._keys = starts << 32 | postings
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        self._starts = starts[self._places]
        self.shared = np.bincount(
            postings[np.repeat(lengths > 1, lengths)], minlength=len(shingles.sizes)
        )

    def search(
        self, text: int, least: int, candidates: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(index, overlap)`` for each earlier text that shares ``least`` or more shingles with ``text``.

        Only texts in the sorted list ``candidates`` are considered. The caller may shrink the list between results.
        """
        query_slice = slice(self._bounds[text], self._bounds[text + 1])
        starts = self._starts[query_slice]
        ends = self._places[query_slice]
        by_length = np.argsort(starts - ends)[: np.count_nonzero(ends - starts)]
        if len(by_length) < least:
            return
        starts, ends = starts[by_length], ends[by_length]
        n_long = min(
            int(least / (_PROBE_COST * math.log2(ends[0] - starts[0]) + 1)), least - 1
        )
        long_lists = np.sort(starts[:n_long]) << 32
        short_lists = zip(starts[n_long:].tolist(), ends[n_long:].tolist())
        for candidate, overlap in merge_skip(
            self._postings, short_lists, least - n_long, candidates
        ):
            probes = long_lists | candidate
            overlap += int(
                np.count_nonzero(
                    self._keys[np.searchsorted(self._keys, probes)] == probes
                )
            )
            if overlap >= least:
                yield candidate, overlap


def merge_skip(
    postings: Sequence[int],
    list_bounds: Iterable[tuple[int, int]],
    least: int,
    candidates: list[int],
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value in ``candidates`` that appears in ``least`` or more posting lists.

    Each pair in ``list_bounds`` delimits a sorted range of ``postings``. No value below the ``least``-th smallest list
    head can reach the threshold, so all lists with smaller heads skip directly to it.
    """
    heap = []
    to_advance = [(None, *bounds) for bounds in list_bounds]
    target = 0
    while (candidate_idx := bisect_left(candidates, target)) < len(candidates):
        target = candidates[candidate_idx]
        while heap and heap[0][0] < target:
            to_advance.append(heappop(heap))
        for _, position, end in to_advance:
            if (position := bisect_left(postings, target, position, end)) < end:
                heappush(heap, (postings[position], position, end))
        if len(heap) < least:
            return
        to_advance = [heappop(heap) for _ in range(least - 1)]
        if heap[0][0] > target:
            target = heap[0][0]
            continue
        while heap and heap[0][0] == target:
            to_advance.append(heappop(heap))
        yield target, len(to_advance)
        target += 1
