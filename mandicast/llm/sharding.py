"""Weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, the row's key is hashed to an exponential arrival time per child, with the child's weight as the
rate. The row is routed to the child with the minimum time (the straw buckets of Weil et al., 2006). For a given
key, that time depends only on the child's name and weight, so rows never move between two unchanged subtrees.

A tree may contain vacant leaves, which count towards the weights. A row routed to one falls back to the shard
with the next arrival time. Filling a vacancy therefore changes no sampled times and only moves rows to the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from mandicast.llm.arrays import hash_to_exponential, splitmix64
from mandicast.llm.frames import columns_except, with_running_total
from mandicast.session import broadcast_if_small, checkpointed


@dataclass(frozen=True)
class Place:
    """A leaf node holding a shard number, or ``None`` if vacant."""

    name: str
    shard: int | None
    weight: float = 1.0

    @property
    def has_vacancy(self) -> bool:
        return self.shard is None


@dataclass(frozen=True)
class Branch:
    """An internal node: a rack, a region or the root. Names must be unique in the tree and stable across changes."""

    name: str
    children: tuple[Branch | Place, ...]

    @cached_property
    def weight(self) -> float:
        return sum(child.weight for child in self.children)

    @cached_property
    def has_vacancy(self) -> bool:
        return any(child.has_vacancy for child in self.children)


def build_balanced_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> Branch:
    """Build a tree of equally weighted shards 0 to ``num_shards - 1``, padding the last region with vacant leaves."""
    capacity = num_shards + -num_shards % (shards_per_rack * racks_per_region)
    leaves = [
        Place(f"place-{i}", i if i < num_shards else None) for i in range(capacity)
    ]
    racks = [
        Branch(f"rack-{i}", children)
        for i, children in enumerate(batched(leaves, shards_per_rack))
    ]
    regions = [
        Branch(f"region-{i}", children)
        for i, children in enumerate(batched(racks, racks_per_region))
    ]
    return Branch("root", tuple(regions))


def shard_for_key(key_col: str, tree: Branch) -> Column:
    """Return the shard for each value of ``key_col``. Equal keys map to the same shard, as do all null keys."""
    nodes = list(_iter_nodes(tree))
    if len({node.name for node in nodes}) < len(nodes) or any(
        node.weight < 0 for node in nodes
    ):
        raise ValueError("a tree needs unique names, and weights that aren't negative")
    if not any(
        isinstance(node, Place) and node.weight and not node.has_vacancy
        for node in nodes
    ):
        raise ValueError("the tree has no shard with any weight")

    @arrow_udf("int")
    def route_hashes(hashes: pa.Array) -> pa.Array:
        return pa.array(_route_to_shards(tree, hashes.to_numpy().view(np.uint64))[1])

    return route_hashes(xxhash64(col(key_col).cast("string")))


def assign_shards(df: DataFrame, tree: Branch, key_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row number within the shard, ordered by ``key_col``.

    Slots are computed over range partitions of all shards, so no shard has to pass through a single task.
    Assignment depends only on the key, not the text. Rows with duplicate or null keys are all kept, sharing a
    shard but getting distinct slots. Empty input yields empty output. Other columns are preserved unless their
    names collide with an added column.
    """
    input_struct = struct(*columns_except(df, "shard", "slot")).alias("given")
    sharded_df = df.select(
        input_struct,
        col(key_col).alias("key"),
        shard_for_key(key_col, tree).alias("shard"),
    )
    sharded_df = checkpointed(
        sharded_df.withColumn("tie", monotonically_increasing_id())
    )
    shard_sizes = sharded_df.groupBy("shard").count()
    shard_offsets = with_running_total(
        shard_sizes, ["shard"], col("count"), "first"
    ).select("shard", "first")
    numbered_df = with_running_total(
        sharded_df, ["shard", "key", "tie"], lit(1), "number"
    )
    joined_df = numbered_df.join(broadcast_if_small(shard_offsets), "shard")
    return joined_df.select(
        "given.*", "shard", (col("number") - col("first")).alias("slot")
    )


def write_shards(
    df: DataFrame, tree: Branch, path: str, key_col: str = "doc_id"
) -> None:
    """Write ``df`` as Parquet, partitioned by shard and sorted by key. ``path`` must not already exist."""
    sharded_df = df.select(
        *columns_except(df, "shard"), shard_for_key(key_col, tree).alias("shard")
    )
    sharded_df.repartitionByRange("shard", key_col).sortWithinPartitions(
        "shard", key_col
    ).write.parquet(path, partitionBy="shard")


def _iter_nodes(node: Branch | Place) -> Iterator[Branch | Place]:
    yield node
    for child in getattr(node, "children", ()):
        yield from _iter_nodes(child)


def _route_to_shards(
    node: Branch | Place, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Route each key hash to a shard under ``node``, returning the arrival delays relative to it and the shards."""
    if isinstance(node, Place):
        delay = np.inf if node.has_vacancy else 0.0
        return np.full(len(hashes), delay), np.full(
            len(hashes), node.shard or 0, np.int32
        )
    children = [child for child in node.children if child.weight > 0]
    seeds = [
        np.uint64(xxhash.xxh64_intdigest(child.name.encode())) for child in children
    ]
    arrival_times = np.array(
        [
            hash_to_exponential(splitmix64(hashes ^ seed)) / child.weight
            for child, seed in zip(children, seeds)
        ]
    )
    # Align the earliest child with its parent. Exponential times are memoryless, so the other delays stay unbiased.
    arrival_times -= arrival_times.min(axis=0)
    for i, child in enumerate(children):
        if child.has_vacancy:
            arrival_times[i] += _route_to_shards(child, hashes)[0]
    child_indices = arrival_times.argmin(axis=0)
    shards = np.zeros(len(hashes), np.int32)
    for i in np.unique(child_indices):
        shards[child_indices == i] = _route_to_shards(
            children[i], hashes[child_indices == i]
        )[1]
    return arrival_times.min(axis=0), shards
