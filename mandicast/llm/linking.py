"""Clustering of similar texts in bounded-size partitions (*tiles*), without materializing candidate pairs.

A task compares the texts of a tile, skips those already known to be connected, and returns only the cluster
merges. Three passes cover every pair that can reach the threshold, and each reduces the work for the next:

1. Each text is assigned to one *home* tile, with the texts that it is most likely to match. This resolves most
   clusters.
2. Prefix filtering: shingles are ranked from rare to frequent. Texts from different home tiles can be similar only
   if their rarest shared shingle ranks early in both, and the later it ranks, the smaller the other text must be.
   The filter needs only hashes and ids. The remaining posting lists are merged into candidate groups (the ``crowd``
   column), and a text is shuffled once per group.
3. A group that spanned several tiles now has one large cluster. Each text outside that cluster is compared only
   with the size buckets (the ``shelf`` column) that it can still match.

Each text is therefore shuffled about twice, regardless of the size of its near-duplicate cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from mandicast.llm.arrays import sizes_to_offsets
from mandicast.llm.shingling import Shingles
from mandicast.operators.components import connected_components
from mandicast.operators.frames import skew_join
from mandicast.session import (
    broadcast_if_small,
    checkpointed,
    counted_for_join,
    measured,
    repartition_if_small,
)

TILE_BYTES = 2**22
# Subtracted from thresholds to allow for floating-point rounding in comparisons.
FLOAT_TOLERANCE = 1e-9

# Every text counts as at least this fraction of a tile, which bounds the number of texts per tile.
_MIN_LOAD = 2**-9
# Candidate groups up to this fraction of a tile are packed into shared tiles, whose average load is also this value.
_PACKED_LOAD = 0.25
# Ratio between the upper and lower bound of each size bucket in the last pass.
_SIZE_BUCKET_RATIO = 1.03

_FIRST_PASS_SCHEMA = """doc_id long, home long, load double, class_id long, size double,
    lists array<struct<shingle: long, reach: double>>"""


class Tile:
    """The texts that one task compares, in ascending order of shingle count, with their cluster ids."""

    def __init__(
        self, sets: Shingles, cluster_ids: np.ndarray, home_tiles: np.ndarray
    ) -> None:
        self.sets = sets
        self.classes = cluster_ids.copy()
        self._homes = home_tiles

    def unsettled(self, text: int) -> np.ndarray:
        """Return the indices of earlier texts that share neither a cluster nor a home tile with this one."""
        return np.flatnonzero(
            (self.classes[:text] != self.classes[text])
            & (self._homes[:text] != self._homes[text])
        )

    def merge(self, one: int, other: int) -> None:
        """Merge the clusters of two texts, keeping the smaller cluster id."""
        min_id, max_id = sorted((self.classes[one], self.classes[other]))
        self.classes[self.classes == max_id] = min_id


class Matcher(NamedTuple):
    """The functions used to shingle texts and to link the similar ones within a tile.

    Linked texts must have a probability Jaccard similarity of at least ``threshold``. Where all counts are 1, that
    is the plain Jaccard index.
    """

    shingle: Callable[[pa.Array], Shingles]
    connect: Callable[[Tile], None]
    threshold: float


def cluster_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    matcher: Matcher,
    materialize: Callable,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Map each candidate connected to a smaller id (``node``) to the minimum id in its cluster (``root``).

    ``candidates`` has the ``doc_id`` and ``n_bytes`` of the ``docs`` that may have a match; all must have shingles.
    Its ``crowd`` column is a grouping hint that affects only performance. ``materialize`` stores intermediate tables.
    """
    load = greatest(least(col("n_bytes") / tile_bytes, lit(0.5)), lit(_MIN_LOAD)).alias(
        "load"
    )
    home_tiles = _assign_tiles(candidates.select("crowd", "doc_id", load)).select(
        "doc_id", "tile", "load"
    )
    texts = materialize(
        "texts",
        repartition_if_small(docs.select("doc_id", "text")).join(
            broadcast_if_small(home_tiles), "doc_id"
        ),
    )
    first_pass = materialize("solved", _cluster_home_tiles(texts, matcher, materialize))
    merges = first_pass.filter("doc_id != class_id").select(
        col("doc_id").alias("node"), col("class_id").alias("root")
    )

    def cluster_tiles(assignments: DataFrame) -> DataFrame:
        assignments, count = counted_for_join(
            assignments.select("tile", "doc_id", "home", "class_id").distinct()
        )
        if not count:
            return merges.limit(0)
        tiles = (
            texts.select("doc_id", "text").join(assignments, "doc_id").groupBy("tile")
        )
        return connected_components(
            tiles.applyInArrow(
                lambda table: _find_merges(table, matcher), "node long, root long"
            )
        )

    members = _assign_tiles(_build_candidate_groups(first_pass))
    second_pass = cluster_tiles(members)
    third_pass = cluster_tiles(
        _build_comparison_tiles(
            replace_with_roots(members.filter("blocks > 1"), second_pass, "class_id")
        )
    )
    cross_tile_merges = replace_with_roots(second_pass, third_pass, "root").unionByName(
        third_pass
    )
    return replace_with_roots(merges, cross_tile_merges, "root").unionByName(
        cross_tile_merges
    )


def replace_with_roots(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
    """Replace each id in ``column`` that is a ``node`` of ``merges`` by its ``root``."""
    joined_df = df.join(
        broadcast_if_small(merges.select("node", "root").toDF(column, "new_root")),
        column,
        "left",
    )
    return joined_df.withColumn(column, coalesce("new_root", column)).select(
        *df.columns
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Add each member's ``tile``. Small groups share tiles, and large ones are split into ``blocks`` tiles."""
    members, totals = measured(members, load=F.sum("load"))
    group_loads = (
        members.groupBy("crowd")
        .agg(F.sum("load").alias("load"))
        .filter(col("load") > _PACKED_LOAD)
    )
    large_groups = broadcast_if_small(
        group_loads.select("crowd", ceil("load").alias("blocks"))
    )
    shared_tile = pmod(
        xxhash64("crowd"), lit(math.ceil((totals["load"] or 1) / _PACKED_LOAD))
    )
    tile = when(col("blocks").isNull(), shared_tile).otherwise(
        xxhash64("crowd", _hash_to_block(members, "blocks"))
    )
    return members.join(large_groups, "crowd", "left").withColumn("tile", tile)


def _hash_to_block(members: DataFrame, count: str) -> Column:
    """Hash all columns to a block index, so that block assignments are independent between passes."""
    return pmod(xxhash64(*members.columns), count)


def _cluster_home_tiles(
    texts: DataFrame, matcher: Matcher, materialize: Callable
) -> DataFrame:
    """Run the first pass. Each tile gets the global document frequency of the shingles it shares with other tiles."""
    tiles = texts.groupBy("tile")
    tile_freqs = tiles.applyInArrow(
        lambda table: _count_tile_shingles(table, matcher),
        "tile long, shingle long, holders long",
    )
    tile_freqs = materialize("held", tile_freqs)
    doc_freqs = tile_freqs.groupBy("shingle").agg(
        F.count("*").alias("tiles"), F.sum("holders").alias("length")
    )
    shared_df = tile_freqs.select("tile", "shingle").join(
        materialize("spanning", doc_freqs.filter("tiles > 1").drop("tiles")), "shingle"
    )
    cogrouped = tiles.cogroup(shared_df.groupBy("tile"))
    return cogrouped.applyInArrow(
        lambda table, shared: _cluster_home_tile(table, shared, matcher),
        _FIRST_PASS_SCHEMA,
    )


def _build_candidate_groups(first_pass: DataFrame) -> DataFrame:
    """Return one row per text and candidate group in which it may have a match.

    Posting lists with the same minimum cluster id form one group.
    """
    doc_cols = ["doc_id", "home", "load", "class_id", "size"]
    postings = first_pass.select(*doc_cols, inline("lists"))
    is_unresolved = (F.min("home") != F.max("home")) & (
        F.min("class_id") != F.max("class_id")
    )
    stats = postings.groupBy("shingle").agg(
        is_unresolved.alias("is_open"),
        F.min("class_id").alias("crowd"),
        *_size_bound_aggregates(),
    )
    candidates = skew_join(postings, stats.filter("is_open"), ["shingle"]).filter(
        _may_match()
    )
    return candidates.groupBy("crowd", *doc_cols).agg(F.max("reach").alias("reach"))


def _build_comparison_tiles(members: DataFrame) -> DataFrame:
    """Build the third-pass tiles, pairing each block of a size bucket with each block of its probe texts.

    The probes are the texts outside the group's largest cluster that may match the bucket.
    """
    members = checkpointed(
        members.withColumn(
            "shelf", floor(log(_SIZE_BUCKET_RATIO, greatest("size", lit(1.0))))
        )
    )
    clusters = members.groupBy("crowd", "class_id").agg(F.sum("load").alias("load"))
    largest_clusters = clusters.groupBy("crowd").agg(
        F.max(struct("load", "class_id"))["class_id"].alias("class_id")
    )
    size_buckets = members.groupBy("crowd", "shelf").agg(
        *_size_bound_aggregates(), ceil(F.sum("load")).alias("host_blocks")
    )
    unmerged = members.drop("shelf").join(
        broadcast_if_small(largest_clusters), ["crowd", "class_id"], "left_anti"
    )
    probes = unmerged.join(broadcast_if_small(size_buckets), "crowd").filter(
        _may_match()
    )
    block_counts = probes.groupBy("crowd", "shelf", "host_blocks").agg(
        ceil(F.sum("load")).alias("guest_blocks")
    )
    block_counts = broadcast_if_small(block_counts)

    def replicate(df: DataFrame, side: str, other: str) -> DataFrame:
        df = (
            df.select(*members.columns)
            .join(block_counts, ["crowd", "shelf"])
            .withColumn(side, _hash_to_block(members, side))
        )
        df = df.withColumn(other, explode(sequence(lit(0), col(other) - 1)))
        return df.withColumn(
            "tile", xxhash64("crowd", "shelf", "host_blocks", "guest_blocks")
        )

    return replicate(members, "host_blocks", "guest_blocks").unionByName(
        replicate(probes, "guest_blocks", "host_blocks")
    )


def _size_bound_aggregates() -> tuple[Column, Column]:
    return F.min("size").alias("smallest"), F.max("reach").alias("furthest")


def _may_match() -> Column:
    return (col("reach") >= col("smallest")) & (col("size") <= col("furthest"))


def _count_tile_shingles(table: pa.Table, matcher: Matcher) -> pa.Table:
    hashes, doc_freqs = np.unique(
        matcher.shingle(table["text"].combine_chunks()).hashes, return_counts=True
    )
    tile = pa.repeat(table["tile"][0], len(hashes))
    return pa.table(
        {"tile": tile, "shingle": hashes.view(np.int64), "holders": doc_freqs}
    )


def _link_tile(
    table: pa.Table, matcher: Matcher, cluster_col: str, home_col: str
) -> tuple[pa.Table, Tile]:
    """Build a tile and link its similar texts. Return the rows in tile order, and the tile."""
    sets = matcher.shingle(table["text"].combine_chunks())
    order = np.lexsort((table["doc_id"].to_numpy(), sets.sizes))
    table = table.drop_columns("text").take(order)
    tile = Tile(
        sets.take(order), table[cluster_col].to_numpy(), table[home_col].to_numpy()
    )
    matcher.connect(tile)
    return table, tile


def _find_merges(table: pa.Table, matcher: Matcher) -> pa.Table:
    table, tile = _link_tile(table, matcher, "class_id", "home")
    edges = np.array([table["class_id"].to_numpy(), tile.classes])
    return pa.table(
        list(np.unique(edges[:, edges[0] != edges[1]], axis=1)), ["node", "root"]
    )


def _cluster_home_tile(
    table: pa.Table, shared_shingles: pa.Table, matcher: Matcher
) -> pa.Table:
    table, tile = _link_tile(table, matcher, "doc_id", "doc_id")
    hashes = shared_shingles["shingle"].to_numpy().view(np.uint64)
    doc_freqs = shared_shingles["length"].to_numpy()
    sizes, prefixes = compute_rare_prefixes(
        tile.sets, hashes, doc_freqs, matcher.threshold - FLOAT_TOLERANCE
    )
    result_cols = {"class_id": tile.classes, "size": sizes, "lists": prefixes}
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "home": table["tile"],
            "load": table["load"],
            **result_cols,
        }
    )


def compute_rare_prefixes(
    sets: Shingles, hashes: np.ndarray, doc_freqs: np.ndarray, threshold: float
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's size and prefix: the shingles in ``hashes`` that may be the rarest it shares with a match.

    The odds of unshared to shared weight, summed over both texts, cannot exceed ``1 / threshold - 1``. Everything
    ranked before the rarest shared shingle is unshared, and the remaining budget gives ``reach``, an upper bound on
    the other text's size. A size is the number of distinct shingles, minus a correction for repeated ones.
    """
    num_texts = len(sets.sizes)
    text_idx = sets.owners
    max_odds = 1 / threshold - 1
    weights = np.bincount(text_idx, sets.counts, num_texts)
    hash_order = np.argsort(hashes)
    shared_idx = np.flatnonzero(np.isin(sets.hashes, hashes))
    doc_freqs = doc_freqs[hash_order][
        np.searchsorted(hashes[hash_order], sets.hashes[shared_idx])
    ]
    shared_idx = shared_idx[np.lexsort((doc_freqs, text_idx[shared_idx]))]

    text_idx = text_idx[shared_idx]
    cum_weights = sizes_to_offsets(sets.counts[shared_idx])
    ends = np.searchsorted(text_idx, text_idx, "right")
    odds = weights[text_idx] / (cum_weights[ends] - cum_weights[:-1]) - 1
    max_match_size = (ends - np.arange(len(shared_idx))) * (1 + max_odds - odds)
    in_prefix = odds <= max_odds
    postings = pa.StructArray.from_arrays(
        [sets.hashes[shared_idx].view(np.int64), max_match_size], ["shingle", "reach"]
    )
    prefixes = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_idx[in_prefix], minlength=num_texts)),
        postings.filter(in_prefix),
    )
    return sets.sizes - max_odds * (weights - sets.sizes), prefixes
