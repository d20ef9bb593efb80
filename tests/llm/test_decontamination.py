import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mandicast.llm.aho_corasick import Automaton
from mandicast.llm.arrays import sizes_to_offsets
from mandicast.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    assert_column_conflicts_resolved,
    collect_by_id,
    corpus,
    make_random_text,
    add_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

QUESTION = make_random_text(1, 30)
ANSWER = make_random_text(2, 13)
BENCHMARK_ITEMS = [
    *(
        (10, QUESTION, ANSWER),
        (10, QUESTION, ANSWER),
        (9, f"{make_random_text(3, 5)} {QUESTION}", None),
        (2, "Émile 42", "?!"),
    ),
    *((3, None, ""), (None, make_random_text(4, 14), None), (4, "la la", None)),
]
TEXTS = [
    *(
        None,
        "",
        "...",
        QUESTION,
        QUESTION.upper().replace(" ", ",\n_"),
        make_random_text(1, 12),
        make_random_text(1, 13),
        f"x{ANSWER}",
    ),
    *(
        "émile 42",
        "日本 Émile-42!",
        "la la la",
        make_random_text(4, 14),
        f"{ANSWER} {make_random_text(5, 247)}",
        f"{ANSWER} {make_random_text(5, 248)}",
    ),
    *(
        f"{make_random_text(6, 200_000)} {ANSWER} {QUESTION} then {ANSWER}",
        make_random_text(7, 100),
    ),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string, answer string")


def brute_force_contamination(text):
    matches = list(WORD_PATTERN.finditer((text or "").translate(ASCII_LOWERCASE_TABLE)))
    words = [match[0] for match in matches]
    hit_indices = set()
    item_ids = set()
    for item_id, *fields in BENCHMARK_ITEMS:
        for field_words in (
            WORD_PATTERN.findall(field.translate(ASCII_LOWERCASE_TABLE))
            for field in fields
            if field
        ):
            size = min(len(field_words), 13)
            ngrams = {
                tuple(field_words[i : i + size])
                for i in range(len(field_words) - size + 1)
                if size
            }
            for i in (
                i for i in range(len(words)) if tuple(words[i : i + size]) in ngrams
            ):
                hit_indices.update(range(i, i + size))
                item_ids.add(item_id)
    starts = [
        len(text[: matches[i].start()].encode())
        for i in sorted(hit_indices)
        if i - 1 not in hit_indices
    ]
    ends = [
        len(text[: matches[i].end()].encode())
        for i in sorted(hit_indices)
        if i + 1 not in hit_indices
    ]
    contaminated = bool(hit_indices) and 20 * len(hit_indices) >= len(words)
    return (
        len(words),
        len(hit_indices),
        list(zip(starts, ends)),
        sorted(map(str, item_ids - {None})),
        contaminated,
    )


@pytest.mark.parametrize("automaton_bytes", [2**22, 1500])
def test_hits_and_offsets_match_brute_force_for_any_automaton_size(
    spark, automaton_bytes
):
    result_df = find_contamination(
        corpus(spark, TEXTS),
        benchmark(spark),
        ("text", "answer"),
        automaton_bytes=automaton_bytes,
    )
    rows_by_id = collect_by_id(result_df)
    assert [rows_by_id[i][2:] for i in range(len(TEXTS))] == [
        brute_force_contamination(text) for text in TEXTS
    ]
    assert [rows_by_id[i].contaminated for i in (5, 6, 12, 13)] == [
        False,
        True,
        True,
        False,
    ]


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    docs = add_conflicting_columns(
        corpus(spark, [(None, "a"), (1, QUESTION), (1, QUESTION), (2, None)])
    )
    added_columns = {"n_words", "n_hit", "spans", "item_ids", "contaminated"}
    assert_column_conflicts_resolved(
        find_contamination(docs, benchmark(spark)), added_columns
    )
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert list(collect_by_id(clean_df)) == [2]
    assert_column_conflicts_resolved(clean_df, set())
    assert set(collect_by_id(drop_contaminated(docs, benchmark(spark, [])))) == {1, 2}
    assert find_contamination(corpus(spark, []), benchmark(spark)).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), max_size=12),
    st.randoms(use_true_random=True),
)
def test_automaton_finds_all_nested_and_overlapping_matches(patterns, rng):
    symbols = np.array(sum(patterns, []), np.int64)
    offsets = sizes_to_offsets([len(pattern) for pattern in patterns])
    text = rng.choices(range(symbols.max(initial=0) + 1), k=rng.choice([0, 1, 64, 300]))
    automaton = Automaton(symbols, offsets[:-1], np.diff(offsets))
    expected = {
        (start, start + len(pattern), end_state)
        for pattern, end_state in zip(patterns, automaton.ends)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(np.array(text, np.int64)))) == sorted(expected)


def test_ngrams_do_not_cross_document_boundaries(spark):
    words = ANSWER.split()
    docs = corpus(
        spark, [" ".join(words[:6]), None, " ".join(words[6:]), "la", "la", ANSWER]
    ).coalesce(1)
    rows_by_id = collect_by_id(
        find_contamination(docs, benchmark(spark), ("text", "answer"))
    )
    assert [rows_by_id[i].n_hit for i in range(6)] == [0, 0, 0, 0, 0, 13]


def test_large_benchmark_item_is_matched_in_one_scan_without_missing_ngrams(spark):
    words = make_random_text(8, 400_000).split()
    ngrams = [
        " ".join(words[i : i + 13]) for i in [*range(1000, 1050), len(words) - 13]
    ]
    docs = corpus(spark, [*ngrams, " ".join(words[-12:])])
    result_df = find_contamination(docs, benchmark(spark, [(1, " ".join(words), None)]))
    assert "Join" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert [row.n_hit for _, row in sorted(collect_by_id(result_df).items())] == [
        13
    ] * len(ngrams) + [0]
