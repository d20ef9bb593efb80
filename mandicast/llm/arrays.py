"""NumPy helpers for vectorised processing of a batch of texts as a single array."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in blocks of this size.
BLOCK_BYTES = 2**20
_RELEASE_BYTES = 2**22

# Translation table that keeps digits, letters and non-ASCII bytes, lowercases A-Z, and maps all other bytes to spaces.
WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class Words(NamedTuple):
    """Flattened words of a batch of texts. The words of text ``i`` are ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray
    byte_starts: np.ndarray


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. This is the inverse of ``to_utf8_buffer``."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padding or truncating each to ``width``."""
    vectors = pc.list_slice(vectors, 0, width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def select_exact_dtype(max_value: float) -> type:
    """Return the fastest dtype with exact integer addition and multiplication for results up to ``max_value``."""
    return (
        np.float64 if max_value < 2**52 else np.int64 if max_value < 2**62 else object
    )


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def blocks(bounds: np.ndarray, size: int) -> list[slice]:
    """Group whole items into consecutive slices, each exceeding ``size`` by at most its last item."""
    return [
        slice(*endpoints)
        for endpoints in pairwise(find_run_offsets(bounds[:-1] // size).tolist())
    ]


def iter_text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``size`` bytes, releasing memory before the first and then periodically."""
    for block_idx, block in enumerate(blocks(to_utf8_buffer(texts)[1], size)):
        if block_idx * size % _RELEASE_BYTES < size:
            release_memory()
        yield block


def release_memory() -> None:
    """Release freed memory to the operating system.

    Python workers are reused across stages, and the Arrow and C allocators would otherwise retain their peak usage.
    """
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError):
        ctypes.pythonapi.malloc_trim(0)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def split_ranges(
    starts: np.ndarray, sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into parts of at most ``max_size``. Return each part's source range index, start and size."""
    counts = -(-sizes // max_size)
    range_indices = np.repeat(np.arange(len(counts)), counts)
    offsets = concat_ranges(0, counts) * max_size
    return (
        range_indices,
        starts[range_indices] + offsets,
        np.minimum(sizes[range_indices] - offsets, max_size),
    )


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return the sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 generator."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_to_exponential(hashes: np.ndarray) -> np.ndarray:
    """Map the upper bits of each hash to a sample from the standard exponential distribution."""
    return -np.log(((hashes >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)


def build_word_byte_table(separators: bytes) -> bytes:
    """Build a translation table like ``WORD_BYTE_TABLE`` that replaces only ``separators`` with spaces."""
    return bytes(32 if byte in separators else byte for byte in range(256)).lower()


def split_words(texts: pa.Array, byte_table: bytes = WORD_BYTE_TABLE) -> Words:
    """Normalise the texts with the translation table ``byte_table`` and split them into words on spaces."""
    data, bounds = to_utf8_buffer(texts)
    normalised = np.frombuffer(data.tobytes().translate(byte_table), np.uint8)
    in_word = normalised != 32
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    last_indices = np.flatnonzero(in_word & ~continues_word[1:])
    return Words(
        from_utf8_buffer(
            normalised[in_word], sizes_to_offsets(last_indices + 1 - starts)
        ),
        np.searchsorted(starts, bounds),
        starts,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the integer column ``key``."""
    pending = []
    for batch in filter(len, batches):
        if last_group_start := int(find_run_offsets(batch[key].to_numpy())[-2]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
