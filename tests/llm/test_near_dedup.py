import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from mandicast.llm import linking, near_dedup, queries
from mandicast.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from mandicast.llm.probminhash import (
    SimilarityBounds,
    probability_jaccard,
    shingles,
    compute_signatures,
)
from tests.llm.support import (
    assert_column_conflicts_resolved,
    collect_by_id,
    corpus,
    replace_random_words,
    make_random_text,
    read_sample_texts,
    add_conflicting_columns,
)


def count_shingles(text, size=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return Counter(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def probability_jaccard_similarity(x, y):
    weight_pairs = (
        Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
        if x.keys() & y.keys()
        else {}
    )
    shared = ((a, b, count) for (a, b), count in weight_pairs.items() if a and b)
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pairs.items())
        for a, b, count in shared
    )


def brute_force_duplicate_clusters(texts):
    shingle_counts, cluster_ids = {
        doc_id: count_shingles(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if (texts[left] or "") == (
            texts[right] or ""
        ) or probability_jaccard_similarity(
            shingle_counts[left], shingle_counts[right]
        ) >= 0.8 - 1e-9:
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = (
                {
                    doc_id: low if root == high else root
                    for doc_id, root in cluster_ids.items()
                }
                if low < high
                else cluster_ids
            )
    return cluster_ids


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abc"), min_size=1, max_size=25).map(" ".join),
        min_size=2,
        max_size=5,
    )
)
def test_similarity_matches_definition_and_respects_upper_bound(texts):
    shingle_sets = shingles(pa.array(texts), 2)
    similarities = probability_jaccard(shingle_sets, 0, np.arange(1, len(texts)))
    assert similarities == pytest.approx(
        [
            probability_jaccard_similarity(
                count_shingles(texts[0], 2), count_shingles(text, 2)
            )
            for text in texts[1:]
        ]
    )
    assert (
        similarities
        <= SimilarityBounds(shingle_sets).between(0, np.arange(1, len(texts))) + 1e-9
    ).all()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from("abcdefgh"), min_size=1).map(" ".join),
        min_size=2,
        max_size=2,
    ),
    st.randoms(),
)
def test_similar_texts_share_a_prefix_shingle_within_size_bounds(texts, rng):
    shingle_sets = shingles(pa.array(texts), 1)
    similarity = probability_jaccard_similarity(
        *(count_shingles(text, 1) for text in texts)
    )
    assume(similarity)
    hashes = np.unique(shingle_sets.hashes)
    lengths = np.array([rng.randint(2, 4) for _ in hashes])
    sizes, prefixes = linking.compute_rare_prefixes(
        shingle_sets, hashes, lengths, similarity - linking.FLOAT_TOLERANCE
    )
    left, right = (
        {entry["shingle"]: entry["reach"] for entry in prefix}
        for prefix in prefixes.to_pylist()
    )
    assert any(
        left[shingle] >= sizes[1] and right[shingle] >= sizes[0]
        for shingle in left.keys() & right.keys()
    )


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    texts = ["a a a a a a b c", "a b b b c d", "a", make_random_text(1, 40_000), None]
    batch_signatures = compute_signatures(shingles(pa.array(texts), 1), 4096)
    assert (batch_signatures[0] == batch_signatures[1]).mean() == pytest.approx(
        probability_jaccard_similarity(
            count_shingles(texts[0], 1), count_shingles(texts[1], 1)
        ),
        abs=0.025,
    )
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(shingles(pa.array([text], pa.string()), 1), 4096)[0]
            == signature
        ).all()


@pytest.mark.parametrize("tile_bytes", [2**22, 12_000])
def test_clusters_match_brute_force_for_any_tile_size(spark, tile_bytes):
    rng = random.Random(1)
    base_text = make_random_text(1, 120)
    long_text = make_random_text(2, 60_000)
    edit_chain = [make_random_text(3, 100)]
    while len(edit_chain) < 25:
        edit_chain.append(replace_random_words(edit_chain[-1], 2, rng))
    texts = [
        None,
        "",
        "?",
        "?",
        "!",
        "Two words",
        "two, WORDS",
        make_random_text(4, 12),
        make_random_text(4, 14),
        make_random_text(5, 12),
        make_random_text(5, 15),
    ]
    texts += [
        *edit_chain,
        *(replace_random_words(base_text, rng.randint(1, 4), rng) for _ in range(150)),
        *[make_random_text(6, 50)] * 40,
    ]
    texts += [
        f"{make_random_text(7, 70)} {make_random_text(100 + i, 22)}" for i in range(60)
    ]
    rng.shuffle(texts)
    expected = brute_force_duplicate_clusters(dict(enumerate(texts))) | {
        len(texts): len(texts),
        len(texts) + 1: len(texts),
    }
    docs = corpus(
        spark, [*texts, f"{make_random_text(8, 3000)} {long_text}", long_text]
    )
    assert (
        dict(cluster_near_duplicates(docs, tile_bytes=tile_bytes).collect()) == expected
    )
    assert (
        expected[texts.index(make_random_text(4, 12))]
        == expected[texts.index(make_random_text(4, 14))]
    )


def generate_variants(count):
    rng = random.Random(count)
    base_text = make_random_text(1, 120)
    return [
        replace_random_words(base_text, rng.randint(1, 4), rng) for _ in range(count)
    ]


@pytest.mark.parametrize("count", [500, 2000])
def test_tile_verifies_about_one_pair_per_text(monkeypatch, count):
    calls, original_jaccard = [], probability_jaccard
    monkeypatch.setattr(
        near_dedup,
        "probability_jaccard",
        lambda *args: calls.append(1) or original_jaccard(*args),
    )
    tile = linking.Tile(
        shingles(pa.array(generate_variants(count)), 5),
        np.arange(count),
        np.arange(count),
    )
    near_dedup.verify_candidates(tile, (32, 5), 0.8)
    assert count / 5 < len(calls) < count


def test_text_replication_scales_linearly_with_near_duplicate_count(spark, monkeypatch):
    original_counted_for_join = linking.counted_for_join
    replica_counts = Counter()

    def record_replicas(assignments):
        assignments, n_replicas = original_counted_for_join(assignments)
        replica_counts[n_variants] += n_replicas
        return assignments, n_replicas

    monkeypatch.setattr(linking, "counted_for_join", record_replicas)
    for n_variants in (1000, 2000):
        cluster_near_duplicates(
            corpus(spark, [make_random_text(1, 120), *generate_variants(n_variants)]),
            tile_bytes=2**16,
        )
    assert (
        0 < replica_counts[2000] < 2.5 * replica_counts[1000]
        and replica_counts[2000] < 3 * 2000
    )


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    docs = corpus(
        spark,
        [
            (None, "x"),
            (2, make_random_text(1, 60)),
            (2, make_random_text(1, 60)),
            (3, make_random_text(1, 59)),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(add_conflicting_columns(docs))
    assert sorted(collect_by_id(deduplicated_df)) == [2, 4]
    assert_column_conflicts_resolved(deduplicated_df, set())
    assert cluster_near_duplicates(corpus(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    assert dict(
        queries.near_duplicates(spark, small_dir).collect()
    ) == brute_force_duplicate_clusters(read_sample_texts(small_dir))
