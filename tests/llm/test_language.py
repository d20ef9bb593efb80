import math
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mandicast.llm import cross_parsing, queries
from mandicast.llm.arrays import sizes_to_offsets
from mandicast.llm.cross_parsing import (
    CrossParser,
    Lanes,
    build_packed_automaton,
    build_suffix_automaton,
)
from mandicast.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    assert_column_conflicts_resolved,
    collect_by_id,
    corpus,
    make_random_text,
    read_sample_rows,
    add_conflicting_columns,
)

# Synthetic languages. The first two share an alphabet; the third's alphabet exceeds the table's symbol limit.
SYLLABLES = {
    "ab": ["ka", "ti", "mo"],
    "ba": ["ko", "ta", "mi"],
    "zz": [chr(0x4E00 + i) for i in range(300)],
}
TRAINING_ROWS = [
    (lang, make_random_text(seed, 60, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(20)
]


def create_labelled_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id long, lang string, text string")


def greedy_parse(text, reference):
    """Split `text` into longest matches against `reference` and return (phrase count, unseen character count).

    Each unseen character also counts as a phrase.
    """
    phrases = []
    for char in text:
        if phrases and phrases[-1] + char in reference:
            phrases[-1] += char
        else:
            phrases.append(char)
    return len(phrases), sum(phrase not in reference for phrase in phrases)


def brute_force_detect_language(text, training_rows):
    def normalize(text):
        return "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
        )

    costs = []
    for lang in {lang for lang, _ in training_rows}:
        reference = normalize(
            " ".join(
                sorted({doc_text for label, doc_text in training_rows if label == lang})
            )
        )
        n_phrases, n_unseen = greedy_parse(normalize(text), reference)
        costs.append(
            (
                (n_phrases - n_unseen) * math.log2(len(reference) + 2) + 21 * n_unseen,
                lang,
            )
        )
    min_cost, best_lang = min(costs)
    return (
        (best_lang, 1 / sum(2 ** ((min_cost - bits) / 4) for bits, _ in costs))
        if normalize(text)
        else ("und", 0)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_labelled_df(
            spark,
            [
                *TRAINING_ROWS,
                *TRAINING_ROWS,
                (None, "kati"),
                ("none", None),
                ("digits", "12 34"),
            ],
        )
    )


@given(st.text("abc", max_size=30))
def test_suffix_automaton_accepts_exactly_the_substrings(text):
    transitions = build_suffix_automaton(text)
    accepted = set()
    stack = [("", 0)]
    while stack:
        prefix, state = stack.pop()
        accepted.add(prefix)
        stack += [
            (prefix + symbol, target) for symbol, target in transitions[state].items()
        ]
    assert accepted == {
        text[start:end]
        for start in range(len(text) + 1)
        for end in range(len(text) + 1)
    }
    assert len(transitions) <= max(2 * len(text), 1)


@settings(deadline=None)
@given(
    st.text("abcd", min_size=1, max_size=40),
    st.lists(st.text("aabcde", max_size=60), min_size=1, max_size=4),
)
def test_cross_parser_matches_greedy_parse_with_short_lanes_and_rare_symbols(
    reference, texts
):
    texts += [reference * 3, "a" * 41]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cross_parsing, "_LANE", 5)
        patch.setattr(cross_parsing, "_TABLE_SYMBOLS", 4)
        lanes = Lanes.of(
            np.array([*map(ord, "".join(texts))]), sizes_to_offsets([*map(len, texts)])
        )
        counts = CrossParser(*build_packed_automaton([*map(ord, reference)])[:2]).count(
            lanes
        )
    assert list(zip(*counts)) == [greedy_parse(text, reference) for text in texts]


def test_query_matches_brute_force_with_large_alphabet_long_matches_and_many_languages(
    spark, tmp_path
):
    rows = [
        (lang, make_random_text(seed, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(3)
    ]
    rows += [(f"l{i}", make_random_text(i, 4, "abcde")) for i in range(170)]
    rows += [
        (None, text)
        for text in (
            None,
            "12",
            rows[1][1][7:900],
            make_random_text(9, 30, SYLLABLES["zz"]),
            "kati" * 400,
        )
    ]
    create_labelled_df(spark, rows).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = collect_by_id(queries.language_id(spark, str(tmp_path)))
    training_rows = [
        row
        for doc_id, row in enumerate(rows)
        if row[0] and not predictions[doc_id].held_out
    ]
    assert len({lang for lang, _ in training_rows}) > 128
    for doc_id, (_, text) in enumerate(rows):
        assert predictions[doc_id][2:] == pytest.approx(
            brute_force_detect_language(text, training_rows)
        )


def test_handles_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    assert sorted(row.lang for row in model.collect()) == sorted(SYLLABLES)
    texts = [
        None,
        "",
        "12 + 34 = ½",
        *(
            make_random_text(99, 8, syllables).upper()
            for syllables in SYLLABLES.values()
        ),
        "ж",
    ]
    texts.append(
        f"{make_random_text(98, 60_000, SYLLABLES['ab'])} {make_random_text(97, 160_000, SYLLABLES['ba'])}"
    )
    predictions = collect_by_id(identify_languages(corpus(spark, texts), model))
    assert [predictions[i].lang_pred for i in (0, 1, 2, 3, 4, 5, 7)] == ["und"] * 3 + [
        "ab",
        "ba",
        "zz",
        "ba",
    ]
    assert [round(predictions[i].score, 1) for i in (0, 1, 2, 3, 4, 5, 7)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ]
    assert (
        predictions[6][2:]
        == pytest.approx(brute_force_detect_language("ж", TRAINING_ROWS))
        and predictions[6].score < 0.5
    )
    assert sorted(
        collect_by_id(filter_by_language(corpus(spark, texts[:7]), model, ["ab", "zz"]))
    ) == [3, 5]


def test_predicts_dominant_language_for_mixed_script_text(spark, model):
    text = f"{make_random_text(96, 150, SYLLABLES['ab'])} {make_random_text(95, 130, SYLLABLES['zz'])}"
    assert identify_languages(corpus(spark, [text]), model).first().lang_pred == "ab"


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = corpus(spark, ["same"])
    tied_model = train_language_model(
        create_labelled_df(spark, [("y", "same text"), ("x", "same text")])
    )
    assert identify_languages(docs, tied_model).first()[2:] == ("x", 0.5)
    assert identify_languages(docs, tied_model, batch_bytes=1).first()[2:] == ("x", 0.5)
    assert filter_by_language(docs, tied_model).isEmpty()
    assert identify_languages(
        docs, train_language_model(create_labelled_df(spark, []))
    ).first()[2:] == ("und", 0.0)


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark, model):
    text = make_random_text(99, 8, SYLLABLES["ab"])
    docs = add_conflicting_columns(corpus(spark, [(None, text), (1, text), (1, text)]))
    assert_column_conflicts_resolved(
        identify_languages(docs, model), {"lang_pred", "score"}
    )
    assert filter_by_language(docs, model).collect() == docs.collect()
    assert identify_languages(corpus(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    predictions = collect_by_id(queries.language_id(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if predictions[doc["doc_id"]].held_out
    ]
    assert len(predictions) == len(docs) and np.mean(is_correct) >= 0.98
