"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends where the hash is a strict local minimum within
``min_bytes`` on either side. Boundaries depend only on nearby bytes, so insertions don't affect distant boundaries
and duplicate passages produce the same chunks at any offset. The first occurrence of each digest is found with a
plain aggregate, so partial aggregation reduces even the most frequent chunk to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from mandicast.llm.arrays import (
    splitmix64,
    sliding_min,
    split_ranges,
    iter_text_blocks,
    to_utf8_buffer,
)
from mandicast.llm.frames import (
    deduplicate_by_id,
    make_text_udf,
    with_joined_struct_fields,
)
from mandicast.llm.spans import SPANS_FIELD, remove_spans
from mandicast.session import repartition_if_small

# Chunks average twice the minimum size, so a fifty-word passage spans several chunks.
MIN_BYTES = 20
MAX_BYTES = 256
# Shorter runs of duplicate chunks are common phrases or line fragments, and removing them would only break sentences.
MIN_RUN_BYTES = 100

GEAR_TABLE = splitmix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)
# Each step shifts the 16-bit hash by one bit, so it depends only on this many trailing bytes.
GEAR_WINDOW = 16

_HASH_BLOCK_SIZE = 2**16
_MAX_HASH = np.iinfo(np.uint16).max


def remove_repeated_chunks(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bytes: int = MAX_BYTES,
    min_run_bytes: int = MIN_RUN_BYTES,
) -> DataFrame:
    """Add ``spans`` (runs of previously seen chunks), ``kept`` (the text with those removed) and ``n_shared``.

    A chunk's first occurrence has the lowest ``doc_id`` and offset. ``n_shared`` counts the bytes in runs of duplicated
    chunks, including first occurrences. Runs under ``min_run_bytes`` are ignored, and chunks never split a character.

    Short, empty and null texts are unchanged. Long texts are never truncated, and empty input gives empty output.
    Ids are resolved by ``deduplicate_by_id``. Other columns pass through unless an added column has the same name.
    """
    docs = deduplicate_by_id(docs)
    by_digest = chunks(docs, min_bytes, max_bytes).groupBy("digest_high", "digest_low")
    first_chunks = by_digest.agg(
        F.min(struct("doc_id", "start", "size")).alias("first"),
        (count("*") > 1).alias("copied"),
    )
    first_chunks = first_chunks.groupBy("first.doc_id").agg(
        collect_list(struct("first.start", "first.size", "copied")).alias("firsts")
    )
    dedup_udf = make_text_udf(
        partial(_keep_first_occurrences, least=max(min_run_bytes, 1)),
        f"{SPANS_FIELD}, kept string, n_shared long",
    )
    return with_joined_struct_fields(docs, first_chunks, dedup_udf("text", "firsts"))


def chunks(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``start`` and ``size`` in bytes, and both halves of its 128-bit digest."""
    if not 4 <= min_bytes <= max_bytes // 3:
        raise ValueError("min_bytes must lie between 4 and a third of max_bytes")
    texts = repartition_if_small(docs.select(col("doc_id").cast("long"), "text"))
    schema = "doc_id long, start int, size int, digest_high long, digest_low long"
    return texts.mapInArrow(
        partial(_hash_chunks, min_bytes=min_bytes, max_bytes=max_bytes), schema
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = (h << 1) + GEAR_TABLE[byte]`` after each byte, vectorised over all positions."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << np.uint16(window_size)
        window_size *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, min_bytes: int, max_bytes: int
) -> np.ndarray:
    """Return the chunk boundaries of one text, splitting any chunk that would exceed ``max_bytes``."""
    radius, boundaries = min_bytes - 1, [[0]]
    for start in range(min_bytes, len(data) - radius, _HASH_BLOCK_SIZE):
        context_start = max(0, start - radius - GEAR_WINDOW)
        block = data[context_start : start + _HASH_BLOCK_SIZE + radius]
        hashes = np.where(block >> 6 == 2, _MAX_HASH, compute_gear_hashes(block))[
            start - radius - context_start :
        ]
        minima = sliding_min(hashes, radius)
        boundaries.append(
            start
            + np.flatnonzero(
                hashes[radius:-radius]
                < np.minimum(minima[: -radius - 1], minima[radius + 1 :])
            )
        )
    boundaries = np.concatenate([*boundaries, [len(data)]])
    if (sizes := np.diff(boundaries)).max() <= max_bytes:
        return boundaries
    _, starts, _ = split_ranges(
        boundaries[:-1],
        np.where(sizes > max_bytes, sizes - radius, 1),
        max_bytes - radius - 3,
    )
    for _ in range(3):
        starts -= data[starts] >> 6 == 2
    return np.append(np.unique(starts), len(data))


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], min_bytes: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    ):
        data, bounds = to_utf8_buffer(docs["text"])
        starts_by_doc = [
            find_chunk_boundaries(text, min_bytes, max_bytes)[:-1]
            for text in np.split(data, bounds[1:-1])
        ]
        doc_indices = np.repeat(np.arange(len(docs)), [len(x) for x in starts_by_doc])
        starts = np.concatenate(starts_by_doc)
        offsets, content = (
            np.append(bounds[doc_indices] + starts, len(data)).tolist(),
            data.tobytes(),
        )
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(content[start:end])
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        sizes = np.diff(offsets).astype(np.int32)
        columns = {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts.astype(np.int32),
            "size": sizes,
        }
        yield pa.record_batch(
            {**columns, "digest_high": high, "digest_low": low}
        ).filter(sizes > 0)


def _keep_first_occurrences(texts: pa.Array, firsts: pa.Array, least: int) -> Iterator:
    results = []
    for content, first_chunks in zip(
        texts.cast(pa.binary()).to_pylist(), firsts.fill_null([])
    ):
        if content is None:
            results.append(([], None, 0))
            continue
        starts, sizes, has_duplicate = (
            field.to_numpy(zero_copy_only=False)
            for field in first_chunks.values.flatten()
        )
        spans, deduplicated_text = remove_spans(
            content, *_find_gaps(starts, sizes, len(content), least)
        )
        shared_starts, shared_ends = _find_gaps(
            starts[~has_duplicate], sizes[~has_duplicate], len(content), least
        )
        results.append(
            (spans, deduplicated_text, int((shared_ends - shared_starts).sum()))
        )
    return zip(*results)


def _find_gaps(
    starts: np.ndarray, sizes: np.ndarray, length: int, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text ranges of ``least`` bytes or more that the given chunks don't cover."""
    gap_starts = np.append(0, np.sort(starts + sizes))
    gap_ends = np.append(np.sort(starts), length)
    is_long = gap_ends - gap_starts >= least
    return gap_starts[is_long], gap_ends[is_long]
