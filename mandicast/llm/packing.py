"""Bulk-synchronous best-fit packing of documents into training sequences.

Pieces are range-sorted once by length, and all sequences are filled in parallel in supersteps:

1. The open sequences are range-sorted by their *gap* (remaining capacity), and new ones are opened up to a lower
   bound on what the longest pieces need. A gap provides one *slot*, or several if the longest piece fits several times.
2. Pieces and slots are partitioned into *lanes* by rank. A piece's lane is its rank, longest first, plus the number of
   slots too small for it. A slot's lane is its rank, smallest first, plus the number of pieces too long for it.
   Pieces competing for a gap therefore get different lanes, and the lower-ranked one shares the gap's lane.
3. Each lane is scanned independently in order of size: a piece is matched to the next row if that is a slot. The
   matches are the same as if each piece in turn were assigned to the smallest free slot that fits it.
4. Each gap is reduced by the pieces assigned to it, and unmatched pieces carry over to the next superstep.

A lane has at most one piece and one slot of each size, however skewed the sizes are. The driver collects only
counts per size and range partition to derive ranks; it never computes or collects matches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from mandicast.llm.arrays import sizes_to_offsets, concat_ranges, iter_text_blocks
from mandicast.llm.frames import (
    lookup,
    deduplicate_by_id,
    columns_except,
    get_task_count,
)
from mandicast.llm.tokens import (
    ENCODE_BLOCK_BYTES,
    get_cached_encoder,
    pack_token_ids,
    broadcast_tokenizer,
)
from mandicast.session import checkpointed, repartition_if_small
from mandicast.sources.storage import no_rows

SEQUENCE_CAPACITY = 2048
ROWS_PER_TASK = 2**17

# A superstep opens sequences only for pieces longer than this fraction of its longest. Shorter ones fill existing gaps.
_OPENING_SHARE = 0.7
_ROW_BITS = 33


class RankedRows(NamedTuple):
    """Rows with a ``size`` and a zero-based ``rank`` within that size, plus the row count per size."""

    rows: DataFrame
    counts: np.ndarray


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it is longer than ``capacity``.

    Returns ``doc_id``, a zero-based ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). All pieces except a document's first are full. A null or empty text gives just ``end_id``. Duplicate
    document ids are resolved by ``deduplicate_by_id``, and other columns are ignored.
    """
    tokenize_fn = partial(
        _tokenize_and_split_batches,
        tokenizer=broadcast_tokenizer(docs.sparkSession, tokenizer_file),
        end_id=end_id,
        capacity=capacity,
    )
    texts = repartition_if_small(deduplicate_by_id(docs).select("doc_id", "text"))
    return texts.mapInArrow(
        tokenize_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    key: Sequence[str] = ("doc_id", "piece"),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it, so that no sequence exceeds ``capacity``.

    Sequence ids are consecutive from 0, and each sequence holds its pieces longest first. Ties in ``length`` are
    broken by ``key``, and duplicate rows are each placed. A piece whose length is null, below 1 or above the
    capacity gets nulls, and empty input gives empty output. Other columns pass through unless an output column
    replaces them. The result doesn't depend on how the rows are partitioned.
    """
    input_struct = struct(*columns_except(pieces, "sequence_id", "offset")).alias(
        "given"
    )
    size = (
        when(col("length").between(1, capacity), col("length"))
        .cast("long")
        .alias("size")
    )
    pieces = pieces.select(
        input_struct,
        size,
        struct(*key).alias("key"),
        monotonically_increasing_id().alias("row"),
    )
    pieces = checkpointed(pieces)
    # The supersteps need only sizes. The payload columns are shuffled once, in the final join.
    sizes = pieces.drop("given").dropna(subset="size")
    queue = rank_within_size(
        sizes, ["key", "row"], capacity, get_task_count(pieces.count(), rows_per_task)
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "superstep", "rank"
    )
    offset = F.sum("size").over(sequence_window) - col("size")
    assignments = _run_supersteps(queue, capacity, rows_per_task).select(
        "row", "sequence_id", offset.alias("offset")
    )
    return pieces.join(assignments, "row", "left").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``pack_best_fit`` sequence: its concatenated ``ids``, ``doc_ids`` and piece ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = (
        ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(*columns)
    )


def rank_within_size(
    df: DataFrame, order_cols: Sequence[str], capacity: int, num_partitions: int
) -> RankedRows:
    """Rank the rows of each ``size`` by ``order_cols``. A frequent size can span several range partitions."""
    sorted_df = df.repartitionByRange(
        num_partitions, "size", *order_cols
    ).sortWithinPartitions("size", *order_cols)
    sorted_df = checkpointed(
        sorted_df.withColumn("rank", monotonically_increasing_id())
    ).coalesce(num_partitions)
    partition_counts = Counter()
    size_counts = np.zeros(capacity + 1, np.int64)
    partition_id = shiftright("rank", _ROW_BITS)
    for partition, size, count in (
        sorted_df.groupBy(partition_id, "size").count().collect()
    ):
        partition_counts[partition] += count
        size_counts[size] += count
    offsets = sizes_to_offsets(
        [
            partition_counts[partition]
            for partition in range(max(partition_counts, default=0))
        ]
    ).tolist()
    rank = (
        lookup(offsets, partition_id)
        + col("rank") % 2**_ROW_BITS
        - _lookup_by_size(sizes_to_offsets(size_counts))
    )
    return RankedRows(sorted_df.withColumn("rank", rank), size_counts)


def match_pieces_to_gaps(
    queue: RankedRows, gaps: RankedRows, num_partitions: int
) -> DataFrame:
    """Return the pieces matched to a slot, each with its gap's ``sequence_id``. ``queue`` must not be empty."""
    max_size = np.flatnonzero(queue.counts)[-1]
    slots_per_gap = np.maximum(np.arange(len(gaps.counts)) // max_size, 1)
    first_lanes = (
        sizes_to_offsets(gaps.counts * slots_per_gap)[:-1]
        + _reverse_cumsum(queue.counts)
        - queue.counts
    )
    # Stop at the last lane that has a piece, so large gaps never generate more slots than there are pieces.
    last_lane = lit(int((first_lanes + queue.counts)[queue.counts > 0].max()) - 1)

    start_lane = _lookup_by_size(first_lanes) + col("rank") * _lookup_by_size(
        slots_per_gap
    )
    slot_lanes = sequence(
        start_lane, least(start_lane + _lookup_by_size(slots_per_gap) - 1, last_lane)
    )
    slots_df = gaps.rows.filter(start_lane <= last_lane).select(
        "size", "sequence_id", explode(slot_lanes).alias("lane")
    )
    pieces_df = queue.rows.select(
        "size",
        "rank",
        "row",
        (_lookup_by_size(first_lanes) + col("rank")).alias("lane"),
    )
    lanes_df = pieces_df.unionByName(slots_df, allowMissingColumns=True).repartition(
        num_partitions, "lane"
    )
    next_sequence_id = lead("sequence_id").over(
        Window.partitionBy("lane").orderBy("size", asc_nulls_first("sequence_id"))
    )
    return lanes_df.select(
        "size", "rank", "row", next_sequence_id.alias("sequence_id")
    ).dropna()


def _run_supersteps(queue: RankedRows, capacity: int, rows_per_task: int) -> DataFrame:
    """Assign every piece a ``sequence_id``. Each superstep places at least all pieces of the largest pending size."""
    spark = queue.rows.sparkSession
    gaps = RankedRows(
        no_rows(spark, "sequence_id long, size long, rank long"),
        np.zeros_like(queue.counts),
    )
    assignments = no_rows(
        spark, "size long, rank long, row long, sequence_id long, superstep int"
    )
    pending = queue
    assigned_counts = np.zeros_like(queue.counts)
    next_id = 0
    superstep = 0
    while pending.counts.any():
        num_new = _sequences_needed(pending.counts, gaps.counts)
        gaps = _add_empty_sequences(gaps, next_id, num_new, rows_per_task)
        next_id = next_id + num_new
        superstep = superstep + 1
        num_partitions = get_task_count(
            int(pending.counts.sum() + gaps.counts.sum()), rows_per_task
        )

        matches = checkpointed(
            match_pieces_to_gaps(pending, gaps, num_partitions)
        ).coalesce(num_partitions)
        assignments = assignments.unionByName(
            matches.withColumn("superstep", lit(superstep))
        )
        for size, count in matches.groupBy("size").count().collect():
            assigned_counts[size] += count
        # Pieces of each size are assigned in rank order, so the pending ones don't need to be sorted again.
        reranked_df = queue.rows.withColumn(
            "rank", col("rank") - _lookup_by_size(assigned_counts)
        )
        pending = RankedRows(
            reranked_df.filter("rank >= 0"), queue.counts - assigned_counts
        )

        if pending.counts.any():
            deltas = gaps.rows.select("sequence_id", "size").union(
                matches.select("sequence_id", -col("size"))
            )
            remaining_gaps = deltas.groupBy("sequence_id").agg(
                F.sum("size").alias("size")
            )
            usable_gaps = remaining_gaps.filter(
                col("size") >= int(np.flatnonzero(pending.counts)[0])
            )
            gaps = rank_within_size(
                usable_gaps,
                ["sequence_id"],
                capacity,
                get_task_count(int(gaps.counts.sum()), rows_per_task),
            )
    return assignments


def _sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for the longest pieces, by token count and by piece count."""
    sizes = np.arange(len(piece_counts))
    capacity = len(piece_counts) - 1
    piece_counts = piece_counts * (
        sizes > _OPENING_SHARE * np.flatnonzero(piece_counts)[-1]
    )
    cum_pieces = _reverse_cumsum(piece_counts)
    cum_gaps = _reverse_cumsum(gap_counts)
    token_bound = -(
        -_reverse_cumsum((piece_counts - gap_counts) * sizes).max() // capacity
    )
    count_bounds = (
        -((cum_gaps[size::size].sum() - cum_pieces[size]) // (capacity // size))
        for size in sizes[piece_counts > 0]
    )
    return int(max(0, token_bound, *count_bounds))


def _add_empty_sequences(
    gaps: RankedRows, first_id: int, count: int, rows_per_task: int
) -> RankedRows:
    """Return ``gaps`` with a full-capacity gap added for each of ``count`` new sequences."""
    new_gaps = gaps.rows.sparkSession.range(
        0, count, numPartitions=get_task_count(count, rows_per_task)
    )
    new_gaps = new_gaps.selectExpr(
        f"id + {first_id} AS sequence_id",
        f"{len(gaps.counts) - 1}L AS size",
        "id AS rank",
    )
    return RankedRows(
        gaps.rows.unionByName(new_gaps), np.append(gaps.counts[:-1], count)
    )


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    """Return, for each size, the total over that size and all larger ones."""
    return np.cumsum(counts[::-1])[::-1]


def _lookup_by_size(values: np.ndarray) -> Column:
    return lookup(values.tolist(), col("size"))


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[block]
        for batch in batches
        for block in iter_text_blocks(batch["text"], ENCODE_BLOCK_BYTES)
    ):
        token_ids, doc_offsets = get_cached_encoder(tokenizer).encode(
            docs["text"], end_id
        )
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(docs)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            0,
            doc_offsets[doc_idx + 1]
            - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "ids": pack_token_ids(token_ids, piece_offsets),
            }
        )
