"""Represent texts as sets of word shingles, each identified by a 64-bit hash."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from mandicast.llm.arrays import (
    Words,
    sizes_to_offsets,
    splitmix64,
    concat_ranges,
    find_run_offsets,
)


class Shingles(NamedTuple):
    """Distinct shingles for a batch of texts, stored per text as sorted hashes with occurrence counts."""

    hashes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each shingle's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def part(self, start: int, stop: int) -> Shingles:
        """Return the shingles of the texts in the index range ``[start, stop)``."""
        shingle_slice = slice(self.bounds[start], self.bounds[stop])
        return Shingles(
            self.hashes[shingle_slice],
            self.counts[shingle_slice],
            self.bounds[start : stop + 1] - shingle_slice.start,
        )

    def take(self, text_indices: np.ndarray) -> Shingles:
        """Return the shingles of the texts at ``text_indices``, in the given order."""
        sizes = self.sizes[text_indices]
        shingle_indices = concat_ranges(self.bounds[text_indices], sizes)
        return Shingles(
            self.hashes[shingle_indices],
            self.counts[shingle_indices],
            sizes_to_offsets(sizes),
        )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across tasks."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array([*map(xxhash.xxh3_64_intdigest, byte_strings)], np.uint64)


def build_shingle_sets(words: Words, size: int) -> Shingles:
    """Build each text's set of ``size``-word shingles. A shorter text yields one shingle, or none if it has no words."""
    encoded = words.values.dictionary_encode()
    lengths = np.diff(words.bounds)

    # Zero-pad each text so that shingles never cross text boundaries.
    starts = words.bounds[:-1] + np.arange(len(lengths)) * (size - 1)
    padded = np.zeros(len(encoded) + (len(lengths) + 1) * (size - 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = hash_strings(encoded.dictionary)[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for offset, multiplier in enumerate(
        splitmix64(np.arange(size, dtype=np.uint64)) | np.uint64(1)
    ):
        hashes += padded[offset : offset + len(hashes)] * multiplier

    shingle_counts = np.maximum(lengths - size + 1, lengths > 0)
    hashes = hashes[concat_ranges(starts, shingle_counts)]
    bounds = sizes_to_offsets(shingle_counts)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    run_offsets = find_run_offsets(
        hashes, np.repeat(np.arange(len(lengths)), shingle_counts)
    )
    return Shingles(
        hashes[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, bounds),
    )
