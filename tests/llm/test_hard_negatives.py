import random
from itertools import product
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mandicast.llm import queries
from mandicast.llm.hard_negatives import (
    mine_hard_negatives,
    mine_stored_candidates,
    store_candidates,
)
from mandicast.llm.hilbert import hilbert_keys
from mandicast.llm.vector_blocks import read_zone_map, search_page, write_blocks
from tests.llm.support import read_sample_rows, add_conflicting_columns


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label long, vector array<long>")


def brute_force_hard_negatives(rows, every):
    rows, triplets = [row for row in rows if None not in row and None not in row[2]], []
    for anchor_id, label, vector in (row for row in rows if row[0] % every == 0):
        ranked = sorted(
            (-sum(map(mul, vector, other)), vec_id, other_label)
            for vec_id, other_label, other in rows
            if vec_id != anchor_id
        )
        ranked = [
            (-neg_score, vec_id, other_label == label)
            for neg_score, vec_id, other_label in ranked
            if abs(neg_score) < 2**63
        ]
        for positive_score, positive_id, _ in [entry for entry in ranked if entry[2]][
            :5
        ]:
            negatives = [
                entry
                for entry in ranked
                if not entry[2]
                and 50 * positive_score <= 100 * entry[0] <= 95 * positive_score
            ][:3]
            triplets += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (score, vec_id, _) in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def collect_hard_negatives(vectors, every, **kwargs):
    return sorted(
        mine_hard_negatives(
            vectors.filter(f"vec_id % {every} = 0"), vectors, **kwargs
        ).collect()
    )


@pytest.mark.parametrize(("width", "bits"), [(1, 8), (2, 5), (3, 3), (5, 2), (9, 1)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(width, bits):
    cells = np.array(list(product(range(2**bits), repeat=width)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
    )


@pytest.mark.parametrize("settings", [{}, {"block_rows": 4, "group_anchors": 9}])
def test_triplets_match_brute_force_with_ties_and_edge_case_vectors(spark, settings):
    rng = random.Random(1)
    vectors = [[rng.randint(-4, 4) for _ in range(3)] for _ in range(300)] + [
        [3, 1, -2]
    ] * 150
    vectors += [[0, 0, 0], [], [4], [1, 2, 3, 4], None, [1, None, 2]] * 5
    rows = [
        (vec_id - 50, rng.choice([0, 1, 2, -7, None]), vector)
        for vec_id, vector in enumerate(vectors)
    ]
    rows += [(1000, 5, [1, 1, 1]), (1001, 5, [-1, -1, -1]), (1005, 6, [2, 2, 2])]
    assert collect_hard_negatives(
        add_conflicting_columns(table(spark, rows)), 5, **settings
    ) == brute_force_hard_negatives(rows, 5)


@pytest.mark.parametrize("size", [2**29, 2**32])
def test_large_scores_are_exact_and_int64_overflows_are_excluded(spark, size):
    rng = random.Random(size)
    rows = [
        (vec_id, vec_id % 3, [rng.randint(-size, size) for _ in range(2)])
        for vec_id in range(90)
    ]
    assert collect_hard_negatives(
        table(spark, rows), 4, block_rows=8
    ) == brute_force_hard_negatives(rows, 4)


def test_zone_maps_prune_most_blocks(spark, tmp_path):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (40, 16))
    vectors = np.repeat(centroids, 200, axis=0) + rng.integers(-3, 4, (8000, 16))
    rows = [
        (int(vec_id), 0, vector)
        for vec_id, vector in zip(rng.permutation(8000), vectors.tolist())
    ]
    zone_map = write_blocks(table(spark, rows), str(tmp_path), block_rows=25).toArrow()
    blocks_read = []

    def read_block(file, row_group):
        blocks_read.append((file, row_group))
        return pq.ParquetFile(tmp_path / file).read_row_group(row_group)

    scores = vectors @ centroids[0]
    window = {
        "id": 1,
        "floor": int(scores.max() * 0.5),
        "ceiling": int(scores.max() * 0.99),
    }
    anchor = pa.Table.from_pylist(
        [
            {
                "vec_id": -1,
                "label": 1,
                "vector": centroids[0].tolist(),
                "windows": [window],
            }
        ]
    )
    matches = search_page(anchor, zone_map, read_block, 3, same_label=False)
    assert (
        matches["score"].to_pylist()
        == sorted(scores[scores <= window["ceiling"]], reverse=True)[:3]
    )
    assert len(blocks_read) < len(zone_map) / 5
    assert not search_page(anchor, zone_map, None, 3, same_label=True)


def test_frequent_labels_get_dedicated_blocks_and_stored_candidates_are_reusable(
    spark, tmp_path
):
    rng, blocks_read = np.random.default_rng(2), []
    labels = [
        *[-(2**40)] * 500,
        *[1, 2, 3, 4, 5, 6, 7, 8] * 110,
        *range(100, 160),
        *range(100, 160),
    ]
    rows = list(zip(range(1500), labels, rng.integers(-50, 50, (1500, 32)).tolist()))
    vectors = table(spark, rows)
    candidates_dir = store_candidates(vectors, str(tmp_path), block_rows=20)
    for anchor_stride in (40, 7):
        result_df = mine_stored_candidates(
            vectors.filter(f"vec_id % {anchor_stride} = 0"),
            candidates_dir,
            group_anchors=16,
        )
        assert sorted(result_df.collect()) == brute_force_hard_negatives(
            rows, anchor_stride
        )

    def read_block(file, row_group):
        blocks_read.append(pq.ParquetFile(tmp_path / file).read_row_group(row_group))
        return blocks_read[-1]

    window = {"id": 1, "floor": -(2**40), "ceiling": 2**40}
    anchor = pa.Table.from_pylist(
        [{"vec_id": -1, "label": 3, "vector": rows[0][2], "windows": [window]}]
    )
    search_page(
        anchor,
        read_zone_map(spark, candidates_dir).toArrow(),
        read_block,
        5,
        same_label=True,
    )
    assert set(pa.concat_tables(blocks_read)["label"].to_pylist()) == {3}


def test_handles_null_and_duplicate_ids_and_empty_input(spark):
    rows = [(0, 1, [10]), (1, 1, [10]), (2, 2, [7])]
    assert collect_hard_negatives(
        table(spark, [*rows, *rows, (2, 2, [6]), (None, 2, [8])]), 5
    ) == [(0, 1, 1, 2, 100, 70)]
    assert (
        collect_hard_negatives(table(spark, []), 5)
        == collect_hard_negatives(table(spark, rows[1:]), 5)
        == []
    )


def test_triplets_match_brute_force_on_sample_data(spark, sample_dir):
    result_df = queries.embedding_triplets(
        queries.read_corpus_table(spark, sample_dir, "embeddings")
    )
    rows = [
        (row["vec_id"], row["label"], [int(256 * x // 1) for x in row["embedding"]])
        for row in read_sample_rows(sample_dir, "embeddings")
    ]
    assert sorted(result_df.collect()) == brute_force_hard_negatives(rows, 50)
