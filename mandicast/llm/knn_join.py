"""Exact top-k inner product search as a Voronoi kNN join (based on Lu et al., 2012).

An extra coordinate lifts all candidates onto a sphere, where maximum inner product equals minimum distance
and the triangle inequality holds. The join then proceeds as follows:

1. Assign each query and candidate to the Voronoi cell of its nearest pivot.
2. Bound each query's kNN radius using its actual neighbours in a sample and the distances of the few candidates
   nearest to each pivot.
3. Aggregate the bounds per cell: a result's maximum distance from the pivot and beyond the boundary with each other cell.
4. Group neighbouring query cells, and replicate each candidate only to the groups whose bounds it satisfies.
5. Compute exact integer scores for each group in tiles of bounded size, and merge the per-tile top-k results.

Pivots are fitted on a bounded sample and only affect how much is pruned. If the vectors have no cluster structure,
nothing is pruned and the join degrades to a blocked scan of all candidates for each query group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from mandicast.llm.arrays import (
    sizes_to_offsets,
    select_exact_dtype,
    to_padded_matrix,
    concat_ranges,
)
from mandicast.llm.frames import deduplicate_by_id
from mandicast.session import broadcast_if_small, checkpointed, repartition_if_small
from mandicast.sources.storage import no_rows

NUM_PIVOTS = 256
SAMPLE_PER_PIVOT = 16
# Maximum size of either side of a tile, in vectors and in 8-byte components.
TILE_VECTORS = 2**16
TILE_COMPONENTS = 2**22

_REFINEMENT_ITERATIONS = 5
_MIN_TILE_SIDE = 1024
_SCORE_BLOCK_SIZE = 2**20
# Margin added to the bounds, far larger than the rounding error of a distance on the unit sphere.
_TOLERANCE = 1e-6
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``, or null if it isn't finite."""
    return transform(
        vector_col,
        lambda x: when(F.abs(x) < float("inf"), floor(scale * x.cast("double"))),
    )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    num_pivots: int = NUM_PIVOTS,
    group_queries: int | None = None,
    tile_candidates: int | None = None,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer array ``vector``. A query never matches its own id, and ties are
    broken by the smaller id. Vectors that are null or contain a null are skipped, and short vectors are
    zero-padded. Returned scores must fit in 64 bits. Empty input returns no rows. Ids are deduplicated with
    ``deduplicate_by_id``, and other columns are ignored.

    ``group_queries`` and ``tile_candidates`` override the tile dimensions, which are otherwise derived from the
    input size. They affect performance, never the result.
    """
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    if (fitted := _fit_cells(candidates, num_pivots)) is None:
        return no_rows(
            queries.sparkSession, "query_id long, rank int, vec_id long, score long"
        )
    cells, sample = fitted
    queries = checkpointed(_assign_cells(queries, cells, as_queries=True))
    query_counts, bounds = _compute_query_bounds(
        queries, _assign_cells(candidates, cells, as_queries=False), cells, sample, k
    )
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    tile_side = _choose_tile_side(
        int(query_counts.sum()) * cells.n_candidates, cells.width, num_cores
    )
    group_queries = group_queries or tile_side
    tile_candidates = tile_candidates or tile_side
    queries, replicas = _assign_groups(
        queries, candidates, cells, query_counts, bounds, group_queries
    )

    slice_counts = broadcast_if_small(
        replicas.groupBy("group").agg(
            ceil(count("*") / tile_candidates).alias("slices")
        )
    )
    replicas = replicas.join(slice_counts, "group").withColumn(
        "slice", pmod(xxhash64("vec_id"), "slices")
    )
    queries = queries.join(slice_counts, "group").withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    query_df = queries.select("group", "slice", "vec_id", "vector", "cell").toDF(
        "group", "slice", "id", "vector", "cell"
    )
    candidate_df = replicas.select("group", "slice", "vec_id", "vector").toDF(
        "group", "slice", "id", "vector"
    )

    def search_cogroup(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, cells, bounds, k)

    tiles = query_df.groupBy("group", "slice").cogroup(
        candidate_df.groupBy("group", "slice")
    )
    tile_top_k = tiles.applyInArrow(
        search_cogroup, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _VoronoiCells:
    """Pivots on the unit sphere, and the maximum candidate norm, which is scaled to 1."""

    pivots: np.ndarray
    norm: float
    n_candidates: int

    @property
    def width(self) -> int:
        return self.pivots.shape[1] - 1

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Pad or truncate vectors to the maximum candidate width, as extra components can't affect a score."""
        return to_padded_matrix(vectors, self.width)

    def lifted(self, matrix: np.ndarray, as_queries: bool = False) -> np.ndarray:
        """Lift vectors onto the sphere. Queries are normalized; a zero query ties with all candidates and maps to the origin."""
        points = matrix / (
            np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
            if as_queries
            else self.norm
        )
        extra_coord = (
            np.zeros(len(points))
            if as_queries
            else np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        )
        return np.column_stack((points, extra_coord))


class _PruningBounds(NamedTuple):
    """Per query cell, a result's maximum distance from the pivot (``reach``) and beyond each cell boundary (``depth``)."""

    reach: np.ndarray
    depth: np.ndarray

    def admit(
        self, points: np.ndarray, pivots: np.ndarray, query_cells: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that satisfy the bounds of each cell in ``query_cells``."""
        distances = _pivot_distances(points, pivots)
        cell_ids = distances.argmin(axis=1)
        return (
            (distances <= self.reach)
            & (
                _hyperplane_distances(points, pivots, cell_ids)
                <= self.depth.T[cell_ids]
            )
        )[:, query_cells]


def _choose_tile_side(num_pairs: int, width: int, num_cores: int) -> int:
    """Choose the largest square tile that keeps all cores busy, since a vector is shuffled once per tile it is in."""
    return min(
        max(math.isqrt(num_pairs // num_cores), _MIN_TILE_SIDE),
        TILE_VECTORS,
        max(TILE_COMPONENTS // width, 1),
    )


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum((points**2).sum(axis=1)[:, None] + 1 - 2 * points @ pivots.T, 0)
    )


def _hyperplane_distances(
    points: np.ndarray, pivots: np.ndarray, cell_ids: np.ndarray
) -> np.ndarray:
    """Return lower bounds on each point's distance to the hyperplanes bisecting its own pivot and each other pivot."""
    products = points @ pivots.T
    margins = np.take_along_axis(products, cell_ids[:, None], axis=1) - products
    return margins / (_pivot_distances(pivots, pivots) + _TOLERANCE)[cell_ids]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select("vec_id", col("vector").cast("array<long>"))
    return repartition_if_small(deduplicate_by_id(df, "vec_id", "vector")).filter(
        forall("vector", lambda x: x.isNotNull())
    )


def _fit_cells(
    candidates: DataFrame, num_pivots: int
) -> tuple[_VoronoiCells, np.ndarray] | None:
    """Fit pivots to a sample by farthest-first traversal and spherical k-means. Return the cells and sample points."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    width, max_norm, n_candidates = candidates.agg(
        F.max(F.size("vector")), sqrt(F.max(squared_norm)), count("*")
    ).first()
    if width is None:
        return None
    sample = (
        candidates.orderBy(xxhash64("vec_id"))
        .limit(num_pivots * SAMPLE_PER_PIVOT)
        .toArrow()["vector"]
    )
    unfitted_cells = _VoronoiCells(
        np.zeros((0, max(width, 1) + 1)), max(max_norm, 1), n_candidates
    )
    points = unfitted_cells.lifted(unfitted_cells.matrix(sample.combine_chunks()))
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(pivot_indices) < num_pivots and min_distances.max() > _TOLERANCE:
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pivot_distances(points, points[pivot_indices[-1:]])[:, 0]
        )
    pivots = points[pivot_indices]
    for _ in range(_REFINEMENT_ITERATIONS):
        sums = _TOLERANCE * pivots
        np.add.at(sums, (points @ pivots.T).argmax(axis=1), points)
        pivots = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return _VoronoiCells(pivots, unfitted_cells.norm, n_candidates), points


def _assign_cells(df: DataFrame, cells: _VoronoiCells, as_queries: bool) -> DataFrame:
    @arrow_udf("cell long, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pivot_distances(
            cells.lifted(cells.matrix(vectors), as_queries), cells.pivots
        )
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
        )

    return df.withColumn("nearest", find_nearest_pivot("vector")).select(
        "vec_id", "vector", "nearest.*"
    )


def _compute_query_bounds(
    queries: DataFrame,
    candidates: DataFrame,
    cells: _VoronoiCells,
    sample: np.ndarray,
    k: int,
) -> tuple[np.ndarray, _PruningBounds]:
    """Return the query count and pruning bounds of each cell.

    Any ``k + 1`` candidates bound a query's kNN radius. This uses its nearest neighbours in the sample or, via the
    triangle inequality, those of its pivot. The depth beyond a boundary is the radius minus the distance to it.
    """
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        candidates.select("cell", "distance", rank.alias("place"))
        .filter(col("place") <= k + 1)
        .toArrow()
    )
    distance_bounds = (
        _pivot_distances(cells.pivots, cells.pivots)[:, nearest["cell"].to_numpy()]
        + nearest["distance"].to_numpy()
    )
    pivot_radii = _knn_radius(distance_bounds, k)

    def compute_partition_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reach = np.full(len(cells.pivots), -np.inf)
        depth = np.full((len(cells.pivots),) * 2, -np.inf)
        chunk_size = max(_SCORE_BLOCK_SIZE // len(sample), 1)
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            cell_ids = chunk["cell"].to_numpy()
            distance = chunk["distance"].to_numpy()
            points = cells.lifted(cells.matrix(chunk["vector"]), as_queries=True)
            radius = (
                np.minimum(
                    _knn_radius(_pivot_distances(points, sample), k),
                    distance + pivot_radii[cell_ids],
                )
                + _TOLERANCE
            )
            np.maximum.at(reach, cell_ids, distance + radius)
            np.maximum.at(
                depth,
                cell_ids,
                radius[:, None] - _hyperplane_distances(points, cells.pivots, cell_ids),
            )
        cell, other_cell = np.nonzero(depth >= -_TOLERANCE)
        yield pa.record_batch(
            {
                "cell": cell,
                "other": other_cell,
                "reach": reach[cell],
                "depth": depth[cell, other_cell],
            }
        )

    summaries = queries.mapInArrow(
        compute_partition_bounds, "cell long, other long, reach double, depth double"
    )
    summaries = (
        summaries.groupBy("cell", "other").agg(F.max("reach"), F.max("depth")).toArrow()
    )
    cell, other_cell, reach, depth = (column.to_numpy() for column in summaries.columns)
    bounds = _PruningBounds(
        np.zeros(len(cells.pivots)), np.full((len(cells.pivots),) * 2, -np.inf)
    )
    bounds.reach[cell], bounds.depth[cell, other_cell] = reach, depth
    query_counts = dict(queries.groupBy("cell").count().collect())
    return (
        np.array([query_counts.get(cell, 0) for cell in range(len(cells.pivots))]),
        bounds,
    )


def _knn_radius(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the radius that covers ``k + 1`` neighbours in each row, since one may be the query itself."""
    return (
        np.partition(distances, k, axis=1)[:, k]
        if distances.shape[1] > k
        else np.full(len(distances), np.inf)
    )


def _assign_groups(
    queries: DataFrame,
    candidates: DataFrame,
    cells: _VoronoiCells,
    query_counts: np.ndarray,
    bounds: _PruningBounds,
    size: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each query a ``group`` and replicate each candidate to the groups that need it.

    Cells are ordered by a greedy nearest-neighbour traversal, then split into groups of about ``size`` queries. Small
    cells therefore share a group, while a skewed cell is spread across several.
    """
    distances = _pivot_distances(cells.pivots, cells.pivots)
    cell_order = []
    unvisited = np.flatnonzero(query_counts).tolist()
    while unvisited:
        cell_order.append(
            unvisited.pop(
                distances[cell_order[-1], unvisited].argmin() if cell_order else 0
            )
        )
    cell_order = np.array(cell_order, np.int64)
    offsets = sizes_to_offsets(query_counts[cell_order])
    layout = pa.table(
        {"cell": cell_order, "first": offsets[:-1], "count": query_counts[cell_order]}
    )
    queries = queries.join(
        broadcast(queries.sparkSession.createDataFrame(layout)), "cell"
    )
    queries = queries.withColumn(
        "group", expr(f"(first + pmod(xxhash64(vec_id), count)) DIV {size}")
    )

    first_groups = offsets[:-1] // size
    end_groups = -(-offsets[1:] // size)
    find_groups = partial(
        _find_target_groups,
        cells=cells,
        line=cell_order,
        bounds=bounds,
        firsts=first_groups,
        ends=end_groups,
    )
    replicas = candidates.withColumn(
        "groups",
        arrow_udf(lambda vectors: find_groups(vectors), "array<long>")("vector"),
    )
    return queries, checkpointed(replicas).select(
        "vec_id", "vector", explode("groups").alias("group")
    )


def _find_target_groups(
    vectors: pa.Array,
    cells: _VoronoiCells,
    line: np.ndarray,
    bounds: _PruningBounds,
    firsts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    row, cell = np.nonzero(
        bounds.admit(cells.lifted(cells.matrix(vectors)), cells.pivots, line)
    )
    # Consecutive cells can share a group, so trim overlapping ranges to send a candidate to each group only once.
    previous_ends = np.where(np.diff(row, prepend=-1) == 0, np.roll(ends[cell], 1), 0)
    starts = np.maximum(firsts[cell], previous_ends)
    groups_per_row = np.bincount(row, ends[cell] - starts, len(vectors))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(groups_per_row), concat_ranges(starts, ends[cell] - starts)
    )


def _search_tile(
    query_table: pa.Table,
    candidate_table: pa.Table,
    cells: _VoronoiCells,
    bounds: _PruningBounds,
    k: int,
) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return _RESULT_SCHEMA.empty_table()
    query_ids = query_table["id"].to_numpy()
    query_cells = query_table["cell"].to_numpy()
    candidate_ids = candidate_table["id"].to_numpy()
    queries, candidates = (
        cells.matrix(table["vector"].combine_chunks())
        for table in (query_table, candidate_table)
    )
    dtype = select_exact_dtype(np.linalg.norm(queries, axis=1).max() * cells.norm)
    points, results = cells.lifted(candidates), []
    for cell in np.unique(query_cells):
        candidate_idx = np.flatnonzero(
            _pivot_distances(points, cells.pivots[[cell]])[:, 0] <= bounds.reach[cell]
        )
        query_idx = np.flatnonzero(query_cells == cell)
        candidate_matrix = candidates[candidate_idx].astype(dtype).T
        for chunk in (
            np.array_split(
                query_idx, -(-len(query_idx) * len(candidate_idx) // _SCORE_BLOCK_SIZE)
            )
            if len(candidate_idx)
            else ()
        ):
            scores = queries[chunk].astype(dtype) @ candidate_matrix
            cutoff_idx = max(len(candidate_idx) - k - 1, 0)
            row, column = np.nonzero(
                scores >= np.partition(scores, cutoff_idx, axis=1)[:, [cutoff_idx]]
            )
            row, column = np.compress(
                query_ids[chunk][row] != candidate_ids[candidate_idx][column],
                (row, column),
                axis=1,
            )
            matches = np.array(
                [
                    query_ids[chunk][row],
                    candidate_ids[candidate_idx][column],
                    scores[row, column].astype(np.int64),
                ]
            )
            matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
            results.append(
                matches[
                    :,
                    np.arange(matches.shape[1])
                    - np.searchsorted(matches[0], matches[0])
                    < k,
                ]
            )
    return (
        pa.table(list(np.hstack(results)), schema=_RESULT_SCHEMA)
        if results
        else _RESULT_SCHEMA.empty_table()
    )
