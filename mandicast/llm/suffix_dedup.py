"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A *window* is the substring of ``min_bytes`` bytes at a given position. A global suffix array would shuffle
many times the corpus size, so the array is built in independent buckets:

1. Bucket each window by its *anchor* (minimizer), the minimum hash of its short substrings. Identical windows
   share an anchor, as do most adjacent ones, so a text splits into a few *pieces*: runs of windows with one anchor.
2. Prune windows that are alone in their bucket and so cannot be duplicates. This uses hashes and shuffles no text.
3. Deduplicate the remaining candidate pieces, keeping the earliest, so a bucket receives a common passage only once.
4. Sort each bucket's suffixes and use the LPF array to find windows with an earlier occurrence.
5. Join the unique windows back to each document. Its other candidate windows from step 3 are duplicates.

Hashes only determine bucketing; equality is checked on the bytes. Oversized buckets are split by rehashing
with longer substrings, and finally with whole windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from mandicast.llm.arrays import (
    blocks,
    sizes_to_offsets,
    merge_ranges,
    concat_ranges,
    find_run_offsets,
    sliding_min,
    split_ranges,
    iter_text_blocks,
    to_utf8_buffer,
    rebatch_by_key,
)
from mandicast.llm.frames import (
    transform_preserving_columns,
    deduplicate_by_id,
    make_text_udf,
    scratch_tables,
    with_joined_struct_fields,
)
from mandicast.llm.spans import SPANS_FIELD, remove_spans
from mandicast.llm.suffix_array import longest_previous_factors, sort_suffixes
from mandicast.session import checkpointed, repartition_if_small

MIN_BYTES = 200
# Sorting uses ``min_bytes`` of memory per suffix.
BUCKET_SUFFIXES = 2**19

_SORT_BLOCK_SIZE = 2**13
_HASH_BLOCK_SIZE = 2**15
_PIECE_WINDOWS = 2**9
# Fixed size of the hot-anchor lookup table. A collision is harmless: the colliding anchor's bucket is also split.
_HOT_ANCHOR_SLOTS = 2**22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PIECE_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "piece": pa.binary(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "copies": pa.int64(),
    }
)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    whole_characters: bool = True,
    max_bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Add ``spans``, the byte ranges covered by repeated substrings of ``min_bytes``, and ``kept``, the other bytes.

    Duplicates are detected on the original input. They may overlap or occur within one document, but never cross
    document boundaries. With ``keep_first``, the occurrence with the lowest ``doc_id`` and offset does not count as a
    duplicate. With ``whole_characters``, spans shrink to character boundaries so that ``kept`` is valid UTF-8.

    Null or short texts have no spans, and ``kept`` is empty for null text. Texts of any length are searched in full,
    and empty input yields empty output. IDs are resolved by ``deduplicate_by_id``. Other columns are preserved unless
    their names collide with an added column.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", "text")
    with scratch_tables(docs.sparkSession) as materialize:
        pieces = _build_pieces(
            repartition_if_small(texts), min_bytes, max_bucket_suffixes, materialize
        )
        anchor_counts = pieces.groupBy("anchor").agg(
            F.sum(1 + col("periodic").cast("int")).alias("sightings")
        )
        repeated_anchors = materialize(
            "shared", anchor_counts.where("sightings > 1").select("anchor")
        )
        candidates = pieces.join(repeated_anchors, "anchor", "left_semi").groupBy(
            "doc_id"
        )
        candidates = checkpointed(
            candidates.agg(
                collect_list(struct("start", "windows", "anchor")).alias("suspect")
            )
        )

    candidate_docs = texts.join(candidates.hint("shuffle_hash"), "doc_id")
    candidate_pieces = candidate_docs.mapInArrow(
        partial(_extract_pieces, length=min_bytes), from_arrow_schema(_PIECE_SCHEMA)
    )
    distinct_pieces = candidate_pieces.groupBy("anchor", "piece")
    distinct_pieces = distinct_pieces.agg(
        F.min(struct("doc_id", "start")).alias("first"), F.sum("copies").alias("copies")
    )
    bucketed_pieces = distinct_pieces.select(
        "anchor", "piece", "first.*", "copies"
    ).repartition("anchor")
    unique_windows = bucketed_pieces.sortWithinPartitions("anchor").mapInArrow(
        partial(_find_unique_windows, length=min_bytes, keep_first=keep_first),
        "doc_id long, start long, windows long",
    )
    unique_windows = unique_windows.groupBy("doc_id").agg(
        collect_list(struct("start", "windows")).alias("new")
    )
    remove_udf = make_text_udf(
        partial(
            _remove_duplicate_spans, length=min_bytes, whole_characters=whole_characters
        ),
        f"{SPANS_FIELD}, kept binary",
    )
    return with_joined_struct_fields(
        docs,
        candidates.join(unique_windows, "doc_id", "left"),
        remove_udf("text", "suspect", "new"),
    )


def deduplicate_substrings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Deduplicate ``text`` using ``remove_repeated_substrings``, keeping first occurrences and preserving nulls."""
    deduped_text = when(col("text").isNotNull(), col("kept").cast("string"))
    return transform_preserving_columns(
        docs,
        lambda df: remove_repeated_substrings(df, min_bytes).withColumn(
            "text", deduped_text
        ),
    )


def _build_pieces(
    texts: DataFrame, length: int, max_bucket_suffixes: int, materialize: Callable
) -> DataFrame:
    """Split texts into pieces, refining hot anchors until each anchor's distinct pieces fit in a bucket.

    Bucket sizes are estimated by sampling pieces whose checksum is a multiple of ``sample_modulus``. The estimate
    only affects partitioning, never the result.
    """
    sample_modulus = max(1, max_bucket_suffixes >> 14)
    hot_slots_by_level = []
    schema = (
        "anchor long, doc_id long, start int, windows int, periodic boolean, probe long"
    )
    while True:
        locate = partial(
            _locate_pieces,
            length=length,
            crowded=tuple(hot_slots_by_level),
            every=sample_modulus,
        )
        pieces = materialize("pieces", texts.mapInArrow(locate, schema))
        if len(hot_slots_by_level) + 1 == len(_anchor_sizes(length)):
            return pieces
        sampled_pieces = (
            pieces.where(col("probe").isNotNull())
            .select("anchor", "probe", "windows")
            .distinct()
        )
        bucket_sizes = sampled_pieces.groupBy("anchor").agg(
            (F.sum("windows") * sample_modulus).alias("suffixes")
        )
        hot_slots = bucket_sizes.where(col("suffixes") > max_bucket_suffixes).select(
            pmod("anchor", lit(_HOT_ANCHOR_SLOTS))
        )
        if not len(hot_slots := hot_slots.distinct().toArrow()[0].to_numpy()):
            return pieces
        hot_slots_by_level.append(hot_slots)


def _anchor_sizes(length: int) -> list[int]:
    return sorted({max(1, length // 4), length - length // 12, length})


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-byte substring at every position by combining hashes of shorter substrings."""
    width = 8 if size >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < size:
        step = min(width, size - width)
        left = hashes[:-step] * _HASH_MULTIPLIER
        left ^= left >> np.uint64(29 + width % 7)
        hashes = np.add(left, hashes[step:], out=left)
        width = width + step
    return hashes * _HASH_MULTIPLIER


def _compute_anchors(
    data: np.ndarray, length: int, crowded: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and a mask of the windows that start with their anchor substring."""
    sizes = _anchor_sizes(length)
    hashes = _hash_substrings(data, sizes[0])
    anchors = sliding_min(hashes, length - sizes[0] + 1)
    starts_with_anchor = hashes[: len(anchors)] == anchors
    needs_refinement = True
    for size, is_hot in zip(sizes[1:], crowded):
        needs_refinement = (
            needs_refinement & is_hot[anchors.view(np.int64) & (_HOT_ANCHOR_SLOTS - 1)]
        )
        if not needs_refinement.any():
            break
        hashes = _hash_substrings(data, size)
        anchors = np.where(
            needs_refinement, sliding_min(hashes, length - size + 1), anchors
        )
        starts_with_anchor = np.where(
            needs_refinement, hashes[: len(anchors)] == anchors, starts_with_anchor
        )
    return anchors.view(np.int64), starts_with_anchor


def _locate_pieces(
    batches: Iterator[pa.RecordBatch],
    length: int,
    crowded: Sequence[np.ndarray],
    every: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's anchor and location.

    A piece is ``periodic`` if its anchor is unchanged after an occurrence of the anchor substring leaves the
    sliding window. Such a piece may contain duplicates of its own windows.
    """
    is_hot = np.zeros((len(crowded), _HOT_ANCHOR_SLOTS), bool)
    for level, slots in enumerate(crowded):
        is_hot[level, slots] = True
    for docs in (
        batch[block] for batch in batches for block in iter_text_blocks(batch["text"])
    ):
        data, bounds = to_utf8_buffer(docs["text"])
        if len(data) < length:
            continue
        change_points, anchors, recurrences = [], [], []
        for block_start in range(0, len(data) - length + 1, _HASH_BLOCK_SIZE):
            block_anchors, starts_with_anchor = _compute_anchors(
                data[block_start : block_start + _HASH_BLOCK_SIZE + length],
                length,
                is_hot,
            )
            run_starts = find_run_offsets(block_anchors)[1 if block_start else 0 : -1]
            change_points.append(block_start + run_starts)
            anchors.append(block_anchors[run_starts])
            recurrences.append(
                block_start
                + np.flatnonzero(
                    starts_with_anchor[:-1] & (block_anchors[:-1] == block_anchors[1:])
                )
            )
        change_points, anchors, recurrences = map(
            np.concatenate, (change_points, anchors, recurrences)
        )

        starts = np.union1d(change_points, bounds[bounds < len(data)])
        doc_indices = np.searchsorted(bounds, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), bounds[doc_indices + 1] - length + 1
        )
        run_indices, starts, window_counts = split_ranges(
            starts, np.maximum(ends - starts, 0), _PIECE_WINDOWS
        )
        content, byte_ends = memoryview(data), starts + window_counts + length - 1
        checksums = np.array(
            [
                zlib.crc32(content[start:end])
                for start, end in zip(starts.tolist(), byte_ends.tolist())
            ],
            np.int64,
        )
        yield pa.record_batch(
            {
                "anchor": anchors[np.searchsorted(change_points, starts, "right") - 1],
                "doc_id": docs["doc_id"].take(doc_indices[run_indices]),
                "start": (starts - bounds[doc_indices[run_indices]]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "periodic": np.searchsorted(recurrences, starts)
                < np.searchsorted(recurrences, starts + window_counts),
                "probe": pa.array(checksums, mask=checksums % every != 0),
            }
        )


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract candidate pieces' bytes, pre-aggregating duplicates per batch into a count and earliest location."""
    for docs in (
        batch[block]
        for batch in batches
        for block in iter_text_blocks(batch["text"], 2**23)
    ):
        seen = {}
        for doc_id, text, candidates in zip(
            docs["doc_id"].to_pylist(), docs["text"], docs["suspect"]
        ):
            content = text.as_buffer().to_pybytes()
            for start, window_count, anchor in zip(
                *(field.to_numpy().tolist() for field in candidates.values.flatten())
            ):
                piece_key = anchor, content[start : start + window_count + length - 1]
                first_location, count = seen.get(piece_key, ((doc_id, start), 0))
                seen[piece_key] = min(first_location, (doc_id, start)), count + 1
        rows = (
            (*piece_key, *first_location, count)
            for piece_key, (first_location, count) in seen.items()
        )
        yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)


def _find_unique_windows(
    batches: Iterator[pa.RecordBatch], length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that are first occurrences or, if ``keep_first`` is false, that occur exactly once."""
    for batch in rebatch_by_key(batches, "anchor"):
        bucket_offsets = find_run_offsets(batch["anchor"].to_numpy())
        suffix_offsets = sizes_to_offsets(
            np.diff(to_utf8_buffer(batch["piece"])[1]) - length + 1
        )
        for block in blocks(suffix_offsets[bucket_offsets], _SORT_BLOCK_SIZE):
            yield _search_buckets(
                batch[bucket_offsets[block.start] : bucket_offsets[block.stop]],
                length,
                keep_first,
            )


def _search_buckets(
    pieces: pa.RecordBatch, length: int, keep_first: bool
) -> pa.RecordBatch:
    data, bounds = to_utf8_buffer(pieces["piece"])
    doc_ids, starts, occurrence_counts = (
        pieces[name].to_numpy() for name in ("doc_id", "start", "copies")
    )
    window_counts = np.diff(bounds) - length + 1
    piece_indices = np.repeat(np.arange(len(pieces)), window_counts)
    offsets = concat_ranges(0, window_counts)
    positions = (
        np.argsort(np.lexsort((starts, doc_ids)))[piece_indices] * _PIECE_WINDOWS
        + offsets
    )

    order, lcp = sort_suffixes(data, bounds[piece_indices] + offsets, length)
    lpf, source_ranks = longest_previous_factors(positions[order], lcp, length)
    is_unique = np.empty(len(order), bool)
    is_unique[order] = lpf < length
    if not keep_first:
        is_unique[order[source_ranks[source_ranks >= 0]]] = False
        is_unique &= occurrence_counts[piece_indices] == 1

    run_offsets = find_run_offsets(piece_indices, is_unique)
    run_starts = run_offsets[:-1][is_unique[run_offsets[:-1]]]
    run_lengths = np.diff(run_offsets)[is_unique[run_offsets[:-1]]]
    columns = {
        "doc_id": doc_ids[piece_indices[run_starts]],
        "start": starts[piece_indices[run_starts]] + offsets[run_starts],
        "windows": run_lengths,
    }
    return pa.record_batch(columns)


def _remove_duplicate_spans(
    texts: pa.Array,
    suspects: pa.Array,
    news: pa.Array,
    length: int,
    whole_characters: bool,
) -> Iterator:
    results = []
    for content, candidate_runs, unique_runs in zip(
        texts.cast(pa.binary()).fill_null(b"").to_pylist(), suspects, news
    ):
        if not candidate_runs.is_valid:
            results.append(([], content))
            continue
        # Unique windows are a subset of the candidates, so endpoints with an odd count delimit the duplicate ranges.
        endpoints = []
        for runs in (
            (candidate_runs, unique_runs) if unique_runs.is_valid else (candidate_runs,)
        ):
            starts = runs.values.field("start").to_numpy()
            endpoints += [starts, starts + runs.values.field("windows").to_numpy()]
        endpoints, counts = np.unique(np.concatenate(endpoints), return_counts=True)
        endpoints = endpoints[counts % 2 == 1]
        starts, ends = merge_ranges(endpoints[::2], endpoints[1::2] + length - 1)
        if whole_characters:
            starts, ends = _shrink_to_char_boundaries(content, starts, ends)
        results.append(remove_spans(content, starts, ends))
    return zip(*results)


def _shrink_to_char_boundaries(
    content: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(content + b" ", np.uint8)
    for _ in range(3):
        starts = starts + (data[starts] >> 6 == 2)
        ends = ends - (data[ends] >> 6 == 2)
    return starts[starts < ends], ends[starts < ends]
