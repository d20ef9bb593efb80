"""Store labelled integer vectors as Hilbert-ordered Parquet blocks, and run exact top-k searches within score windows.

A directory contains ``blocks/``, whose files have one row group per block, and ``zones/``, the zone map: each block's
min and max label, and its min and max value in each dimension. Only files listed in the zone map are read, so task
retries are safe.

Interval arithmetic on these statistics bounds an anchor's inner product with any vector in a block. A block is read
only if that range overlaps one of an anchor's windows, and is scored only for those windows. Once a window has k
results, its floor rises to the k-th best score, which prunes more blocks.

Each of the few frequent labels gets its own bucket (the ``shelf`` column), which is sorted separately and shares no
blocks with other labels. A same-label search therefore skips most blocks even if the vectors aren't clustered. All
rare labels share one bucket.

Anchors are grouped in the same order, so anchors in a group need the same blocks. Each task searches one group
against one page (a hash partition) of the zone map. Candidates are never shuffled after they are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from mandicast.llm.arrays import select_exact_dtype, to_padded_matrix, find_run_offsets
from mandicast.llm.frames import get_task_count, with_running_total
from mandicast.llm.hilbert import hilbert_keys
from mandicast.session import measured
from mandicast.sources.filesystem import get_arrow_filesystem, qualify_path

BLOCK_ROWS = 512
ANCHORS_PER_GROUP = 1024
# Bounds of the widest possible window. The value just below it is the sentinel for a missing score.
LOWEST_SCORE = -(2**63) + 2
HIGHEST_SCORE = 2**63 - 1

_NO_SCORE = LOWEST_SCORE - 1
_CURVE_BITS = 6
_BLOCKS_PER_FILE = 32
_BLOCKS_PER_PAGE = 4096
# A label gets its own bucket if it has at least 1 / _MOST_SHELVES of all rows and fills _SHELF_BLOCKS blocks.
_MOST_SHELVES, _SHELF_BLOCKS = 64, 4
_SORT_COLUMNS = ("shelf", "position", "vec_id")
_ZONE_MAP_SCHEMA = "file string, row_group long, least_label long, greatest_label long, low array<long>, high array<long>"
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("anchor_id", "window_id", "vec_id", "score"), pa.int64())
)


class _Grid(NamedTuple):
    """The hypercube covered by the Hilbert curve: ``width`` dimensions, each from ``-extent`` to ``extent``."""

    width: int
    extent: float

    @classmethod
    def around(cls, df: DataFrame, *vector_cols: str) -> _Grid:
        values = concat(*vector_cols)
        max_abs = greatest(
            -array_min(values).cast("double"), array_max(values).cast("double")
        )
        width, extent = df.agg(F.max(size(vector_cols[0])), F.max(max_abs)).first()
        return cls(width or 1, (extent or 0) + 1)

    def position(self, vector_col: str) -> Column:
        @arrow_udf("binary")
        def to_hilbert_keys(vectors: pa.Array) -> pa.Array:
            cells = (to_padded_matrix(vectors, self.width) / self.extent + 1) * 2 ** (
                _CURVE_BITS - 1
            )
            return pa.array(
                map(
                    bytes, hilbert_keys(cells.clip(0, 2**_CURVE_BITS - 1), _CURVE_BITS)
                ),
                pa.binary(),
            )

        return to_hilbert_keys(vector_col)


def write_blocks(
    vectors: DataFrame, directory: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Write ``vec_id``, ``label`` and ``vector``, which must be non-null, to a new directory. Returns the zone map."""
    spark = vectors.sparkSession
    grid = _Grid.around(vectors, "vector")
    # The id is part of the sort key, so runs of identical vectors can be split across partitions too.
    keyed = vectors.withColumn(
        "shelf", _label_bucket(vectors, _SHELF_BLOCKS * block_rows)
    )
    keyed = keyed.withColumn("position", grid.position("vector")).repartitionByRange(
        *_SORT_COLUMNS
    )
    ordered = keyed.sortWithinPartitions(*_SORT_COLUMNS).select(
        "shelf", "vec_id", "label", "vector"
    )
    write_partition = partial(
        _write_files,
        root=qualify_path(spark, directory),
        width=grid.width,
        block_rows=block_rows,
    )
    ordered.mapInArrow(write_partition, _ZONE_MAP_SCHEMA).write.parquet(
        f"{directory}/zones"
    )
    return read_zone_map(spark, directory)


def read_zone_map(spark: SparkSession, directory: str) -> DataFrame:
    """Read the zone map, which has one row per block."""
    return spark.read.schema(_ZONE_MAP_SCHEMA).parquet(f"{directory}/zones")


def search_windows(
    anchors: DataFrame,
    directory: str,
    k: int,
    same_label: bool,
    group_anchors: int = ANCHORS_PER_GROUP,
) -> DataFrame:
    """Return the top ``k`` stored rows per window: ``anchor_id``, ``window_id``, ``rank``, ``vec_id`` and ``score``.

    Anchors have the same columns as stored rows, plus ``windows``, each with an ``id`` and an inclusive ``floor`` and
    ``ceiling``. A window matches only rows with the anchor's label if ``same_label`` is true, and only rows with other
    labels if not. The anchor's own id is always excluded. Ties go to the smaller id.
    """
    spark = anchors.sparkSession
    zones = read_zone_map(spark, directory)
    grid = _Grid.around(zones, "low", "high")
    anchors, metrics = measured(
        anchors.withColumn("position", grid.position("vector")), anchors=F.count("*")
    )
    num_groups = get_task_count(metrics["anchors"], group_anchors)
    num_pages = max(
        get_task_count(zones.count(), _BLOCKS_PER_PAGE),
        get_task_count(spark.sparkContext.defaultParallelism, num_groups),
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    bucket = (
        _label_bucket(anchors, group_anchors // 2)
        if same_label and num_groups > 1
        else lit(0)
    )
    anchors = with_running_total(
        anchors.withColumn("shelf", bucket), _SORT_COLUMNS, lit(1), "place"
    )
    anchor_groups = anchors.withColumn(
        "group", expr(f"place DIV {group_anchors}")
    ).drop("shelf", "position", "place")
    zone_pages = zones.withColumn("page", pmod(xxhash64("file"), lit(num_pages)))
    root = qualify_path(spark, directory)

    def search(group: pa.Table, page: pa.Table) -> pa.Table:
        return search_page(group, page, _make_block_reader(root), k, same_label)

    sides = anchor_groups.withColumn(
        "page", explode_range(num_pages)
    ), zone_pages.withColumn("group", explode_range(num_groups))
    # Set the partition count explicitly: Spark sizes tasks by row bytes, but the cost here is in the referenced blocks.
    num_partitions = min(
        num_groups * num_pages, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    grouped_anchors, grouped_zones = (
        side.repartition(num_partitions, "group", "page").groupBy("group", "page")
        for side in sides
    )
    matches = grouped_anchors.cogroup(grouped_zones).applyInArrow(
        search, "anchor_id long, window_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("anchor_id", "window_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select(
        "anchor_id", "window_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def search_page(
    anchors: pa.Table,
    zones: pa.Table,
    read_block: Callable[[str, int], pa.Table],
    k: int,
    same_label: bool,
) -> pa.Table:
    """Return the top ``k`` rows per anchor window, scanning the blocks in descending order of estimated score."""
    if not len(anchors) or not len(zones):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    width = len(zones["low"][0])
    windows = anchors["windows"].combine_chunks()
    vectors, lows, highs = (
        to_padded_matrix(column, width)
        for column in (anchors["vector"], zones["low"], zones["high"])
    )
    dtype = select_exact_dtype(
        np.abs(1.0 * vectors).sum(axis=1).max()
        * max(-1.0 * lows.min(), 1.0 * highs.max())
    )
    block_priority = (1.0 * lows + highs) @ vectors.mean(axis=0)
    vectors, lows, highs = (matrix.astype(dtype) for matrix in (vectors, lows, highs))
    pos_part = np.maximum(vectors, 0)
    neg_part = np.minimum(vectors, 0)

    anchor_idx = np.repeat(np.arange(len(anchors)), windows.value_lengths())
    anchor_ids, labels = (
        anchors[name].to_numpy()[anchor_idx] for name in ("vec_id", "label")
    )
    window_ids, floors, ceilings = (
        windows.flatten().field(name).to_numpy() for name in ("id", "floor", "ceiling")
    )
    best_scores = np.full((len(anchor_idx), k), _NO_SCORE)
    best_ids = np.zeros((len(anchor_idx), k), np.int64)
    blocks = zones.drop_columns(["low", "high"]).to_pylist()

    for block_idx in np.argsort(-block_priority):
        block = blocks[block_idx]
        low = lows[block_idx]
        high = highs[block_idx]
        if not (label_mask := _may_contain_matches(block, labels, same_label)).any():
            continue
        lower_bounds = pos_part @ low + neg_part @ high
        upper_bounds = pos_part @ high + neg_part @ low
        current_floors = np.maximum(floors, best_scores[:, -1])
        overlaps = (upper_bounds[anchor_idx] >= current_floors) & (
            lower_bounds[anchor_idx] <= ceilings
        )
        if not len(active := np.flatnonzero(overlaps & label_mask)):
            continue
        rows = read_block(block["file"], block["row_group"])
        ids, (active_anchors, inverse) = rows["vec_id"].to_numpy(), np.unique(
            anchor_idx[active], return_inverse=True
        )
        scores = (
            vectors[active_anchors]
            @ to_padded_matrix(rows["vector"], width).astype(dtype).T
        )
        # Most floors soon exceed a block's max score, so materialize score rows only for the remaining windows.
        reaches_floor = scores.max(axis=1)[inverse] >= current_floors[active]
        active = active[reaches_floor]
        scores = scores[inverse[reaches_floor]]
        is_match = (scores >= current_floors[active, None]) & (
            scores <= ceilings[active, None]
        )
        is_match &= (
            (labels[active, None] == rows["label"].to_numpy()) == same_label
        ) & (anchor_ids[active, None] != ids)
        has_match = is_match.any(axis=1)
        active = active[has_match]
        scores = np.where(
            is_match[has_match],
            (scores[has_match] * is_match[has_match]).astype(np.int64),
            _NO_SCORE,
        )
        best_scores[active], best_ids[active] = _merge_top_k(
            best_scores[active], best_ids[active], scores, ids
        )

    window_idx, rank_idx = np.nonzero(best_scores > _NO_SCORE)
    result_columns = (
        anchor_ids[window_idx],
        window_ids[window_idx],
        best_ids[window_idx, rank_idx],
        best_scores[window_idx, rank_idx],
    )
    return pa.table(list(result_columns), schema=_SEARCH_RESULT_SCHEMA)


def _label_bucket(df: DataFrame, min_rows: int) -> Column:
    """Return a 1-based bucket id for each frequent label, and 0 for the rest. Affects search cost, not results."""
    counts, metrics = measured(df.groupBy("label").count(), vectors=F.sum("count"))
    frequent = counts.filter(
        col("count") >= max((metrics["vectors"] or 0) / _MOST_SHELVES, min_rows)
    )
    labels = sorted(row.label for row in frequent.collect())
    return array_position(lit(labels).cast("array<long>"), col("label").cast("long"))


def _may_contain_matches(
    block: dict, labels: np.ndarray, same_label: bool
) -> np.ndarray:
    if same_label:
        return (block["least_label"] <= labels) & (labels <= block["greatest_label"])
    return (block["least_label"] != labels) | (labels != block["greatest_label"])


def _merge_top_k(
    best_scores: np.ndarray, best_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's scores into each window's top k. ``ids`` must be ascending so that ties go to the smaller id."""
    window_idx = np.arange(len(scores))
    k = best_scores.shape[1]
    all_scores, all_ids = [best_scores], [best_ids]
    for _ in range(k):
        top_idx = scores.argmax(axis=1)
        all_scores.append(scores[window_idx, top_idx])
        all_ids.append(ids[top_idx])
        scores[window_idx, top_idx] = _NO_SCORE
    all_scores = np.column_stack(all_scores)
    all_ids = np.column_stack(all_ids)
    order = np.lexsort((all_ids, -all_scores))[:, :k]
    return np.take_along_axis(all_scores, order, 1), np.take_along_axis(
        all_ids, order, 1
    )


def _make_block_reader(root: str) -> Callable[[str, int], pa.Table]:
    fs, base_path = get_arrow_filesystem(root)

    @lru_cache(_BLOCKS_PER_PAGE // _BLOCKS_PER_FILE)
    def open_file(name: str) -> pq.ParquetFile:
        return pq.ParquetFile(f"{base_path}/{name}", filesystem=fs)

    return lambda name, row_group: open_file(name).read_row_group(
        row_group, use_threads=False
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into blocks that never span label buckets."""
    for batch in batches:
        for bucket_start, bucket_end in pairwise(
            find_run_offsets(batch["shelf"].to_numpy()).tolist()
        ):
            rows = batch[bucket_start:bucket_end].drop_columns("shelf")
            yield from (
                rows[start : start + block_rows]
                for start in range(0, len(rows), block_rows)
            )


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str, width: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    fs, base_path = get_arrow_filesystem(root)
    for blocks in batched(_split_into_blocks(batches, block_rows), _BLOCKS_PER_FILE):
        name = f"blocks/{uuid.uuid4().hex}.parquet"
        zones = []
        fs.create_dir(f"{base_path}/blocks")
        with pq.ParquetWriter(
            f"{base_path}/{name}", blocks[0].schema, filesystem=fs
        ) as writer:
            for row_group, block in enumerate(blocks):
                writer.write_batch(block.sort_by("vec_id"), row_group_size=len(block))
                matrix, labels = (
                    to_padded_matrix(block["vector"], width),
                    block["label"].to_numpy(),
                )
                zones.append(
                    {
                        "file": name,
                        "row_group": row_group,
                        "least_label": labels.min(),
                        "greatest_label": labels.max(),
                    }
                    | {"low": matrix.min(axis=0), "high": matrix.max(axis=0)}
                )
        yield pa.RecordBatch.from_pylist(zones)
