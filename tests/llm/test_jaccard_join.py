import random
from collections import Counter
from itertools import accumulate, chain, combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mandicast.llm.divide_skip import InvertedLists, merge_skip
from mandicast.llm.jaccard_join import find_jaccard_components, word_sets
from tests.llm.support import (
    corpus,
    replace_random_words,
    make_random_text,
    add_conflicting_columns,
)


def shingle_set(text, size=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_jaccard_clusters(texts, percent=80, size=5):
    shingle_sets, components = [shingle_set(text, size) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if (
            components[i] != components[j]
            and overlap
            and 100 * overlap >= percent * (len(a) + len(b) - overlap)
        ):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), components))


@given(
    st.lists(st.sets(st.integers(0, 12)), max_size=8),
    st.integers(1, 6),
    st.sets(st.integers(0, 12)),
)
def test_merge_skip_matches_brute_force_counts(posting_lists, min_count, candidates):
    postings = [*chain(*map(sorted, posting_lists))]
    bounds = pairwise(accumulate(map(len, posting_lists), initial=0))
    expected = [
        (value, count)
        for value, count in Counter(postings).items()
        if count >= min_count and value in candidates
    ]
    assert list(merge_skip(postings, bounds, min_count, sorted(candidates))) == sorted(
        expected
    )


def test_merge_skip_avoids_full_scan_of_long_posting_list():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    postings = ReadCountingList([*range(100_000), 7, 90_000])
    matches = merge_skip(
        postings, [(0, 100_000), (100_000, 100_002)], 2, list(range(100_000))
    )
    assert list(matches) == [(7, 2), (90_000, 2)] and postings.reads < 200


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("abcd"), max_size=25).map(" ".join), min_size=2),
    st.integers(1, 9),
)
def test_search_returns_exact_overlaps(texts, min_overlap):
    *others, query = (shingle_set(text, 2) for text in texts)
    matches = InvertedLists(word_sets(pa.array(texts), 2)).search(
        len(others), min_overlap, list(range(len(others)))
    )
    assert list(matches) == [
        (i, len(query & other))
        for i, other in enumerate(others)
        if len(query & other) >= min_overlap
    ]


@pytest.mark.parametrize("tile_bytes", [2**22, 12_000])
def test_components_match_brute_force_for_any_tile_size(spark, tile_bytes):
    rng = random.Random(2)
    base_text = make_random_text(1, 120)
    long_text = make_random_text(2, 60_000)
    edit_chain = [make_random_text(3, 100)]
    while len(edit_chain) < 25:
        edit_chain.append(replace_random_words(edit_chain[-1], 2, rng))
    texts = [
        None,
        None,
        "",
        "",
        " \t",
        "?",
        "?",
        "Two words",
        "two\vWORDS",
        "two, words",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += [
        make_random_text(4, 12),
        make_random_text(4, 14),
        make_random_text(5, 12),
        make_random_text(5, 15),
        "la " * 5,
        "la " * 500,
        *[make_random_text(6, 50)] * 40,
    ]
    texts += [
        *edit_chain,
        *(replace_random_words(base_text, rng.randint(1, 4), rng) for _ in range(150)),
        make_random_text(1, 100),
        make_random_text(1, 140),
    ]
    texts += [
        *(
            f"{make_random_text(7, 70)} {make_random_text(100 + i, i % 20)}"
            for i in range(60)
        ),
        long_text,
        f"{make_random_text(8, 3000)} {long_text}",
    ]
    rng.shuffle(texts)
    expected = brute_force_jaccard_clusters(texts)
    assert (
        sorted(
            find_jaccard_components(
                corpus(spark, texts), tile_bytes=tile_bytes
            ).collect()
        )
        == expected
    )
    assert (
        expected[texts.index(make_random_text(4, 12))][2]
        == expected[texts.index(make_random_text(4, 14))][2]
    )


def test_custom_threshold_and_shingle_size_on_overlapping_texts(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("abcdefgh", k=rng.randint(1, 12))) for _ in range(300)
    ]
    result_df = find_jaccard_components(
        corpus(spark, texts), percent=45, shingle_words=2, tile_bytes=200
    )
    assert sorted(result_df.collect()) == brute_force_jaccard_clusters(texts, 45, 2)


def test_handles_edge_case_ids_extra_columns_and_empty_input(spark):
    docs = corpus(
        spark,
        [
            (None, "x"),
            (2, make_random_text(1, 60)),
            (2, make_random_text(1, 60)),
            (-3, make_random_text(1, 59)),
            (4, None),
        ],
    )
    assert sorted(find_jaccard_components(add_conflicting_columns(docs)).collect()) == [
        (-3, 55, -3),
        (2, 56, -3),
        (4, 0, 4),
    ]
    assert find_jaccard_components(corpus(spark, [])).collect() == []
