"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mandicast.llm.arrays import (
    sizes_to_offsets,
    hash_to_exponential,
    splitmix64,
    concat_ranges,
    split_words,
)
from mandicast.llm.shingling import Shingles, build_shingle_sets

# Target number of arrivals per iteration. When few shingles are still active, each generates several at once.
_ARRIVAL_BLOCK_SIZE = 2**15
_BITMAP_BITS = 2**11


def shingles(texts: pa.Array, size: int) -> Shingles:
    """Build shingles of ``size`` consecutive words, ignoring case and punctuation. A shorter text is one shingle."""
    return build_shingle_sets(split_words(pc.utf8_lower(texts)), size)


def compute_signatures(sets: Shingles, num_registers: int) -> np.ndarray:
    """Compute a signature of ``num_registers`` shingle hashes per text.

    The probability that two texts agree in a register equals their similarity.

    Each shingle generates a Poisson process of arrivals, seeded by its hash and with its weight as the rate. Each
    arrival goes to a random register, which keeps the shingle with the earliest one. A shingle stops once its time
    exceeds that of every register of its text, so the cost is shingles plus registers, not their product.
    """
    min_times = np.full((len(sets.bounds) - 1, num_registers), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    text_idx = sets.owners
    hashes = sets.hashes
    inv_weights = 1 / sets.counts
    last_times = np.zeros(len(text_idx))
    num_draws = 0
    while len(hashes):
        steps = min(max(_ARRIVAL_BLOCK_SIZE // len(hashes), 1), num_registers)
        draws = splitmix64(
            hashes
            ^ splitmix64(np.arange(num_draws, num_draws + steps, dtype=np.uint64))[
                :, None
            ]
        )
        times = hash_to_exponential(draws) * inv_weights
        for step_times in times:
            last_times = np.add(step_times, last_times, out=step_times)
        register_idx = (
            text_idx * num_registers
            + ((draws.view(np.int64) & 0xFFFFFF) * num_registers >> 24)
        ).ravel()
        np.minimum.at(min_times.ravel(), register_idx, times.ravel())
        earliest_idx = np.flatnonzero(min_times.ravel()[register_idx] == times.ravel())
        signatures.ravel()[register_idx[earliest_idx]] = hashes[
            earliest_idx % len(hashes)
        ]
        active = np.flatnonzero(last_times < min_times.max(axis=1)[text_idx])
        hashes = hashes[active]
        inv_weights = inv_weights[active]
        last_times = last_times[active]
        text_idx = text_idx[active]
        num_draws = num_draws + steps
    return signatures


def probability_jaccard(sets: Shingles, text: int, others: np.ndarray) -> np.ndarray:
    """Compute the exact similarity between ``text``, which must have shingles, and each of ``others``.

    It is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``, which is the plain Jaccard
    index if all counts are 1. With shingles sorted by ``x / y``, the inner sum uses ``y`` up to ``i`` and ``x`` after it.
    """
    query = sets.part(text, text + 1)
    sizes = sets.bounds[others + 1] - sets.bounds[others]
    shingle_idx = concat_ranges(sets.bounds[others], sizes)
    pair_idx = np.repeat(np.arange(len(others)), sizes)
    hashes = sets.hashes[shingle_idx]
    counts = sets.counts[shingle_idx]
    positions = np.searchsorted(query.hashes[:-1], hashes)
    is_shared = query.hashes[positions] == hashes
    unshared_weights = np.bincount(
        pair_idx[~is_shared], counts[~is_shared], len(others)
    )

    x, y, pair_idx = (
        query.counts[positions[is_shared]],
        counts[is_shared],
        pair_idx[is_shared],
    )
    order = np.lexsort((x / y, pair_idx))
    x, y, pair_starts = (
        x[order],
        y[order],
        np.searchsorted(pair_idx, np.arange(len(others)))[pair_idx],
    )
    cum_x, cum_y = (
        sums[1:] - sums[pair_starts]
        for sums in (sizes_to_offsets(x), sizes_to_offsets(y))
    )
    return np.bincount(
        pair_idx,
        1
        / ((query.counts.sum() - cum_x) / x + (unshared_weights[pair_idx] + cum_y) / y),
        len(others),
    )


class SimilarityBounds:
    """Upper bounds on the pairwise similarity of a set of texts, at a small fixed cost per pair.

    A shingle that occurs in only one text cannot be shared. Every other shingle flips a bit in its text's bitmap,
    so each bit in which two bitmaps differ implies one more unshared shingle. If ``a`` and ``b`` are the fractions of
    their weight that two texts have in common, their similarity is at most ``1 / (1 / a + 1 / b - 1)``.
    """

    def __init__(self, sets: Shingles) -> None:
        num_texts, text_idx = len(sets.sizes), sets.owners
        _, inverse, doc_freqs = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        is_common = doc_freqs[inverse] > 1
        bit_idx = (
            text_idx[is_common] * _BITMAP_BITS
            + np.cumsum(doc_freqs > 1)[inverse[is_common]] % _BITMAP_BITS
        )
        parity = np.bincount(bit_idx, minlength=num_texts * _BITMAP_BITS) % 2 == 1
        self._bitmaps = np.packbits(parity).view(np.uint64).reshape(num_texts, -1)
        self._common = np.bincount(text_idx, is_common, num_texts)
        self._repeats = np.bincount(text_idx, is_common * (sets.counts - 1), num_texts)
        self._weights = np.bincount(text_idx, sets.counts, num_texts)

    def between(self, text: int, others: np.ndarray) -> np.ndarray:
        """Return the similarity upper bound between ``text`` and each of ``others``. All must have shingles."""
        hamming_distance = np.bitwise_count(
            self._bitmaps[others] ^ self._bitmaps[text]
        ).sum(axis=1)
        query_count = self._common[text]
        other_counts = self._common[others]
        max_shared = np.maximum(
            np.minimum(
                (query_count + other_counts - hamming_distance) / 2,
                np.minimum(query_count, other_counts),
            ),
            1e-9,
        )
        return 1 / (
            sum(
                self._weights[idx] / (max_shared + self._repeats[idx])
                for idx in (text, others)
            )
            - 1
        )
