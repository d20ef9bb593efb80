import random
import re
from collections import Counter

import pytest

from mandicast.llm.collocations import mine_collocations, score_phrases
from mandicast.llm.frequent_phrases import frequent_phrases
from tests.llm.support import make_random_text, add_conflicting_columns


def create_labelled_df(spark, rows, num_partitions=8):
    return spark.createDataFrame(rows, "lang string, text string").repartition(
        num_partitions
    )


def count_phrases(rows, longest=4):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words, lang = re.findall("[^ \t]+", segment), (
                "und" if lang is None else lang
            )
            for start in range(len(words)):
                counts.update(
                    (lang, *words[start:end])
                    for end in range(start, min(start + longest, len(words)) + 1)
                )
    return counts


def brute_force_collocations(rows, min_support, top_k):
    counts, scored_by_lang = count_phrases(rows), {}
    candidates = [
        (lang, words, count)
        for (lang, *words), count in counts.items()
        if len(words) > 1 and count >= min_support
    ]
    for lang, words, count in candidates:
        phrase = " ".join(words)
        longer_phrases = (
            (other, other_count)
            for other_lang, other, other_count in candidates
            if other_lang == lang and len(other) > len(words)
        )
        if not any(
            100 * other_count >= 80 * count and f" {phrase} " in f" {' '.join(other)} "
            for other, other_count in longer_phrases
        ):
            split_counts = [
                (counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (2_000_000 * count // sum(pair), k, *pair)
                for k, pair in enumerate(split_counts)
            )
            scored_by_lang.setdefault(lang, []).append(
                (-score, -count, phrase.encode(), left, right)
            )
    return sorted(
        (
            lang,
            rank,
            phrase.decode(),
            -neg_count,
            left,
            right,
            counts[lang,],
            -neg_score,
        )
        for lang, entries in scored_by_lang.items()
        for rank, (neg_score, neg_count, phrase, left, right) in enumerate(
            sorted(entries)[:top_k], 1
        )
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = ["of", "the", "The", "new", "york", "É", "é", "～", "😀", "a\xa0b", "x\x00"]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\v", "?!"]

    def generate_text(num_words):
        return "".join(
            word + rng.choice(separators)
            for word in rng.choices(words, range(11, 0, -1), k=num_words)
        )

    synthetic_rows = [
        (rng.choice(["en", "a b", "", None, "und"]), generate_text(rng.randint(0, 80)))
        for _ in range(400)
    ]
    synthetic_rows += [
        ("en", f"hot pair {make_random_text(seed, 2)}") for seed in range(300)
    ]
    return [
        *synthetic_rows,
        ("en", None),
        ("xx", ""),
        ("la", "la " * 50_000),
        *[("fr", "one fixed line of six words")] * 40,
    ]


@pytest.mark.parametrize("shard_windows", [2**20, 300, 20])
def test_counts_are_exact_for_any_shard_size(spark, rows, shard_windows):
    expected = [
        (lang, " ".join(words), count)
        for (lang, *words), count in count_phrases(rows).items()
        if count >= 9
    ]
    assert sorted(
        frequent_phrases(create_labelled_df(spark, rows), 9, 4, shard_windows).collect()
    ) == sorted(expected)


def test_finds_phrase_at_min_support_across_many_partitions(spark):
    rows = [("en", "just enough" + ". one short" * (i > 0)) for i in range(30)]
    result_df = frequent_phrases(create_labelled_df(spark, rows, 30), 30, 2).select(
        "phrase", "count"
    )
    assert dict(result_df.collect()) == {
        "": 118,
        "just": 30,
        "enough": 30,
        "just enough": 30,
    }


def test_ranking_matches_brute_force_with_extra_columns(spark, rows):
    result_df = mine_collocations(
        add_conflicting_columns(create_labelled_df(spark, rows)),
        support=4,
        per_language=70,
    )
    assert sorted(result_df.collect()) == brute_force_collocations(rows, 4, 70)


def test_scores_are_exact_beyond_int64_and_ties_use_first_split(spark):
    scale = 2**61
    counts = {
        "x": 3 * scale,
        "y": 3 * scale + 1,
        "z": 2 * scale,
        "x y": 3 * scale,
        "y z": 2 * scale,
        "x y z": scale,
    }
    counts_df = spark.createDataFrame(
        [("en", *item) for item in counts.items()],
        "lang string, phrase string, count long",
    )
    assert sorted(
        score_phrases(counts_df).select("phrase", "l", "r", "score").collect()
    ) == [
        ("x y", 3 * scale, 3 * scale + 1, 999_999),
        ("x y z", 3 * scale, 2 * scale, 400_000),
        ("y z", 3 * scale + 1, 2 * scale, 799_999),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(create_labelled_df(spark, rows)).collect() == []
