import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mandicast.llm import queries
from mandicast.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    rank_within_size,
    match_pieces_to_gaps,
)
from mandicast.llm.tokens import get_tokenizer_path
from tests.llm.support import (
    assert_column_conflicts_resolved,
    corpus,
    make_random_text,
    read_sample_texts,
    add_conflicting_columns,
)

RNG = np.random.default_rng(1)
LENGTH_DISTRIBUTIONS = {
    "long tail": np.clip(RNG.lognormal(6.3, 0.9, 3000), 1, 2048),
    "a third alike": np.append(np.full(1000, 700), RNG.integers(1, 2049, 2000)),
    "tiny": RNG.integers(1, 4, 3000),
}


def pieces(spark, lengths):
    return spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        "doc_id long, piece int, length long",
    )


def count_best_fit_bins(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else 2048) - length,
        )
    return len(free_space)


def assert_well_packed(rows):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= 1.005 * count_best_fit_bins(
        [row.length for row in rows]
    )


@pytest.mark.parametrize("shape", LENGTH_DISTRIBUTIONS)
def test_packing_efficiency_is_close_to_sequential_best_fit(spark, shape):
    lengths = LENGTH_DISTRIBUTIONS[shape].astype(int).tolist()
    rows = pack_best_fit(pieces(spark, lengths), rows_per_task=700).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert_well_packed(rows)


@pytest.mark.parametrize(
    ("longest", "n_pieces", "n_gaps"),
    [(40, 300, 120), (40, 90, 300), (7, 400, 60), (1, 5, 200)],
)
def test_gap_assignment_matches_sequential_best_fit(spark, longest, n_pieces, n_gaps):
    rng = np.random.default_rng(n_pieces)
    lengths = rng.integers(1, longest + 1, n_pieces).tolist()
    gap_sizes = rng.integers(1, 41, n_gaps).tolist()
    slots = sorted(
        (size, gap_id)
        for gap_id, size in enumerate(gap_sizes)
        for _ in range(max(size // max(lengths), 1))
    )
    expected = []
    for row_id, length in sorted(enumerate(lengths), key=lambda piece: -piece[1]):
        if (index := bisect_left(slots, (length, 0))) < len(slots):
            expected.append((row_id, slots.pop(index)[1]))

    def rank_sizes(sizes, id_column):
        return rank_within_size(
            spark.createDataFrame(
                pa.table({id_column: range(len(sizes)), "size": sizes})
            ),
            [id_column],
            40,
            3,
        )

    matches = match_pieces_to_gaps(
        rank_sizes(lengths, "row"), rank_sizes(gap_sizes, "sequence_id"), 4
    )
    assert sorted(matches.select("row", "sequence_id").collect()) == sorted(expected)


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = pieces(spark, [5] * 100 + [i % 12 + 1 for i in range(200)])
    multi_task_df = pack_best_fit(
        pieces_df.repartition(5), capacity=12, rows_per_task=40
    )
    assert sorted(multi_task_df.collect()) == sorted(
        pack_best_fit(pieces_df, capacity=12).collect()
    )


def test_selects_smallest_fitting_gap_and_breaks_ties_by_key(spark):
    rows = sorted(
        pack_best_fit(
            pieces(spark, [7, 6, 6, 3, 4, 3, None, 0, 11]), capacity=10
        ).collect()
    )
    assert [row[3:] for row in rows] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (0, 7),
        (1, 6),
        (2, 6),
        *[(None, None)] * 3,
    ]


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    tokenizer_path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    texts = {
        0: None,
        1: "",
        2: " a" * 15,
        3: " a" * 16,
        4: " a" * 31,
        5: make_random_text(1, 5000),
    }
    docs = add_conflicting_columns(
        corpus(spark, [*texts.items(), (2, texts[2]), (None, "x")])
    )
    packed_df = pack_best_fit(
        tokenize_and_split(docs, tokenizer_path, 0, capacity=16), capacity=16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        sequence = sequences[row.sequence_id]
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 16
        )
        tokens_by_doc[row.doc_id] += np.frombuffer(sequence.ids, "<u4")[
            row.offset : row.offset + row.length
        ].tolist()
    encode = Tokenizer.from_file(tokenizer_path).encode
    assert tokens_by_doc == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    packed_df = pack_best_fit(
        add_conflicting_columns(pieces(spark, [1000]).union(pieces(spark, [1000])))
    )
    assert sorted(row.offset for row in packed_df.collect()) == [0, 1000]
    assert_column_conflicts_resolved(packed_df, set())
    assert pack_best_fit(packed_df).columns == packed_df.columns
    assert queries.packing_plan(corpus(spark, [])).collect() == []


def test_query_splits_and_packs_sample_data(spark, small_dir):
    encode = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_TOKENIZER)).encode
    expected = []
    for doc_id, text in read_sample_texts(small_dir).items():
        token_ids = np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4")
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    rows = queries.packed_sequences(spark, small_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert_well_packed(rows)
