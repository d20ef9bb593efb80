import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import xxhash

from mandicast.llm import queries
from mandicast.llm.sharding import (
    Branch,
    Place,
    assign_shards,
    build_balanced_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.support import (
    assert_column_conflicts_resolved,
    collect_by_id,
    corpus,
    make_random_text,
    read_sample_texts,
    add_conflicting_columns,
)

NUM_KEYS = 60_000


def collect_shard_assignments(spark, *trees):
    assignments_df = spark.range(NUM_KEYS).select(
        *(
            shard_for_key("id", tree).alias(f"tree_{index}")
            for index, tree in enumerate(trees)
        )
    )
    return [column.to_numpy() for column in assignments_df.toArrow().columns]


def assert_shard_sizes_match_weights(shards, weights):
    expected = NUM_KEYS * np.array(weights) / sum(weights)
    assert (
        abs(np.bincount(shards, minlength=len(weights)) - expected)
        <= 4.5 * np.sqrt(expected)
    ).all()


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def brute_force_assign_shard(key, node, arrival_time=0.0):
    """Return the (arrival time, shard ID) of the key's earliest shard by traversing every leaf of the tree."""
    if isinstance(node, Place):
        return (math.inf, 0) if node.shard is None else (arrival_time, node.shard)

    def sample_exponential(child):
        hash_value = (
            xxhash.xxh64_intdigest(str(key), 42) ^ xxhash.xxh64_intdigest(child.name)
        ) + 0x9E3779B97F4A7C15
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            hash_value = (hash_value % 2**64 ^ hash_value % 2**64 >> shift) * factor
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / child.weight

    samples = list(map(sample_exponential, node.children))
    return min(
        brute_force_assign_shard(key, child, arrival_time + sample - min(samples))
        for child, sample in zip(node.children, samples)
    )


def test_query_matches_brute_force(spark, small_dir):
    for doc_id, row in collect_by_id(
        queries.hash_tree_shards(spark, small_dir)
    ).items():
        assert (row.shard, row.grown_shard) == tuple(
            brute_force_assign_shard(doc_id, build_balanced_tree(num_shards))[1]
            for num_shards in (24, 25)
        )


def test_adding_shard_rebalances_keys_only_to_new_shard(spark):
    assignments = collect_shard_assignments(
        spark, *(build_balanced_tree(num_shards) for num_shards in range(1, 27))
    )
    for num_shards, (before, after) in enumerate(zip(assignments, assignments[1:]), 1):
        assert set(after[before != after]) == {num_shards}
        assert_shard_sizes_match_weights(after, [1] * (num_shards + 1))


def test_weight_change_moves_rows_only_to_or_from_ancestor_subtrees(spark):
    tree = build_balanced_tree(36)
    region = tree.children[0]
    rack = tree.children[0].children[0]
    rack = replace(
        rack,
        children=(
            replace(rack.children[0], weight=5),
            replace(rack.children[1], weight=0),
            *rack.children[2:],
        ),
    )
    reweighted_tree = replace(
        tree,
        children=(
            replace(region, children=(rack, *region.children[1:])),
            *tree.children[1:],
        ),
    )
    before, after = collect_shard_assignments(spark, tree, reweighted_tree)
    assert_shard_sizes_match_weights(after, [5, 0] + [1] * 34)
    assert after[before != after].max() < 12
    assert after[(before != after) & (before < 12)].max() < 4


def test_rejects_invalid_trees(spark):
    for tree in (
        build_balanced_tree(0),
        Branch("root", (Place("a", 0), Place("a", 1))),
        Branch("root", (Place("a", 0, -1),)),
    ):
        with pytest.raises(ValueError):
            shard_for_key("id", tree)


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark, output_dir):
    docs = corpus(
        spark,
        [
            (None, "a"),
            (None, None),
            *[(7, "")] * 300,
            (8, make_random_text(1, 100_000)),
            *map(str, range(600)),
        ],
    )
    sharded_df = assign_shards(add_conflicting_columns(docs), build_balanced_tree(5))
    rows = sharded_df.collect()
    assert len(rows) == 903 and len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)
    assert_column_conflicts_resolved(sharded_df, {"shard", "slot"})
    write_shards(docs, build_balanced_tree(5), output_dir)
    assert Counter(map(tuple, spark.read.parquet(output_dir).collect())) == Counter(
        (row.doc_id, row.text, row.shard) for row in rows
    )
    assert assign_shards(corpus(spark, []), build_balanced_tree(5)).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    actual = collect_by_id(queries.hash_tree_shards(spark, sample_dir))
    expected = {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == expected
    assert {row.shard for row in actual.values()} == set(range(24))
    assert {
        row.grown_shard for row in actual.values() if row.grown_shard != row.shard
    } == {24}
    assert_contiguous_slots(actual.values())
