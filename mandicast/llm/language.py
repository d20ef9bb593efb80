"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton over a sample of its labelled texts, which accepts exactly the substrings
of that sample. A text is parsed greedily into the longest phrases that the automaton accepts. Encoding a phrase
costs about log2(sample length) bits, so the total cost per letter estimates the text's cross entropy. The
language with the lowest cross entropy is predicted.
"""

from __future__ import annotations

import sys
from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from mandicast.llm.arrays import blocks, sizes_to_offsets, release_memory
from mandicast.llm.cross_parsing import CrossParser, Lanes, build_packed_automaton
from mandicast.llm.frames import (
    transform_preserving_columns,
    columns_except,
    make_text_udf,
    with_struct_fields,
)
from mandicast.session import broadcast_if_small, checkpointed, repartition_if_small

UNKNOWN_LANGUAGE = "und"
# Maximum number of labelled training rows per language.
SAMPLE_ROWS = 32
MIN_SCORE = 0.5
# Languages are scored in batches whose automata take about this much of a task's memory.
BATCH_BYTES = 2**28

# Cost of a letter missing from the training sample, which is encoded as a raw code point.
UNSEEN_BITS = 21
# Softmax temperature. Phrase counts give overconfident scores, so differences in bits are divided by this.
TEMPERATURE = 4

_SPACE = ord(" ")
_LETTER = r"\p{L}"
_BEST_MATCH_SCHEMA = "lang_pred string, bits double, odds double"


def train_language_model(
    labelled_df: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Train a model with one row per value of ``lang``, which can be stored like any table.

    Each language is trained on the full texts of at most ``sample_rows`` rows, sampled by hash. Duplicate texts
    count once. Rows with a null ``lang`` or no letters are ignored, and empty input gives an empty model.
    """
    texts = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    texts = texts.select("lang", "text", xxhash64("doc_id", "text").alias("draw"))
    # Spark pushes the rank limit down to each task, so only the smallest hashes are shuffled.
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled_keys = texts.select("lang", "draw", row_number.alias("place")).filter(
        col("place") <= sample_rows
    )
    sample = texts.join(
        broadcast_if_small(sampled_keys), ["lang", "draw"], "left_semi"
    ).groupBy("lang")
    sample = sample.agg(
        array_join(sort_array(collect_set("text")), " ").alias("sample")
    )
    automaton_udf = make_text_udf(
        _build_automata,
        "n_symbols long, alphabet array<int>, transitions binary, n_bytes long",
    )
    return checkpointed(
        with_struct_fields(sample, automaton_udf("sample")).drop("sample")
    )


def identify_languages(
    docs: DataFrame, model: DataFrame, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``lang_pred``, the predicted language of ``text``, and ``score``, its softmax confidence.

    Only ``text`` is used, and it is never truncated. Texts that are null or have no letters get ``und`` and 0,
    as do all texts if the model is empty. Ties are broken by language name. All rows are kept, including
    duplicates, and empty input gives empty output. Other columns pass through unless an output column replaces
    them. A model may have any number of languages; each batch of languages costs one pass over the texts.
    """
    bytes_by_lang = dict(sorted(model.select("lang", "n_bytes").collect()))
    sc = docs.sparkSession.sparkContext
    initial_match = expr(
        f"struct('{UNKNOWN_LANGUAGE}' AS lang_pred, double('inf') AS bits, 0d AS odds)"
    ).alias("leader")
    input_struct = struct(*columns_except(docs, "lang_pred", "score")).alias("given")
    scored_df = repartition_if_small(docs).select(input_struct, initial_match)
    model_broadcast = None
    for batch in blocks(sizes_to_offsets(list(bytes_by_lang.values())), batch_bytes):
        if model_broadcast is not None:
            scored_df = checkpointed(scored_df)
            model_broadcast.unpersist()
        languages = (
            model.filter(col("lang").isin(list(bytes_by_lang)[batch]))
            .toArrow()
            .sort_by("lang")
            .to_pylist()
        )
        model_broadcast = sc.broadcast((languages, _build_letter_table()))
        best_match_udf = make_text_udf(
            partial(_update_best_matches, model=model_broadcast), _BEST_MATCH_SCHEMA
        )
        scored_df = scored_df.withColumn(
            "leader", best_match_udf("given.text", "leader")
        )
    score = coalesce(try_divide(lit(1), "leader.odds"), lit(0.0))
    return scored_df.select("given.*", "leader.lang_pred", score.alias("score"))


def filter_by_language(
    docs: DataFrame,
    model: DataFrame,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the rows whose predicted language is in ``languages`` (default: any) and scores above ``min_score``.

    Rows are scored by ``identify_languages`` and returned unchanged. The default ``min_score`` drops texts on which
    two languages tie. If the model is empty and ``languages`` is not given, every text with a letter is kept.
    """
    if languages is None and model.isEmpty():
        return docs.filter(col("text").rlike(_LETTER))
    is_accepted = (col("lang_pred") != UNKNOWN_LANGUAGE) & (col("score") > min_score)
    if languages is not None:
        is_accepted &= col("lang_pred").isin(list(languages))
    return transform_preserving_columns(
        docs, lambda df: identify_languages(df, model).filter(is_accepted)
    )


def _build_letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _extract_letters(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased letters as code points, with one space after each run, and each text's offsets."""
    lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
    code_points = np.frombuffer(
        " ".join([*lowercased, ""]).encode("utf-32-le"), np.int32
    )
    is_letter = letter_table.take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    sizes = np.add.reduceat(
        keep_mask,
        sizes_to_offsets([len(text) + 1 for text in lowercased])[:-1],
        dtype=np.int64,
    )
    return np.where(is_letter, code_points, _SPACE)[keep_mask], sizes_to_offsets(sizes)


def _build_automata(samples: pa.Array) -> list:
    code_points, offsets = _extract_letters(samples, _build_letter_table())
    automata = [
        (len(sample), *build_packed_automaton(sample.tolist()))
        for sample in np.split(code_points, offsets[1:-1])
    ]
    release_memory()
    return list(zip(*automata))


def _compute_bit_costs(lanes: Lanes, language: dict) -> np.ndarray:
    """Return each text's encoding cost in bits. The language's automaton is unpacked once per Python worker."""
    if "parser" not in language:
        language["parser"] = CrossParser(language["alphabet"], language["transitions"])
    phrase_counts, unseen_counts = language["parser"].count(lanes)
    return (phrase_counts - unseen_counts) * np.log2(
        language["n_symbols"] + 2
    ) + UNSEEN_BITS * unseen_counts


def _update_best_matches(
    texts: pa.Array, leaders: pa.Array, model: Broadcast
) -> tuple[np.ndarray, ...]:
    """Update the running best matches in ``leaders`` with one batch of languages.

    Returns each text's best language, its cost in bits, and the summed odds of all languages so far relative to it.
    """
    languages, letter_table = model.value
    code_points, offsets = _extract_letters(texts, letter_table)
    lanes = Lanes.of(code_points, offsets)
    has_letters = np.diff(offsets) > 0
    best_langs, min_bits, odds = (
        field.to_numpy(zero_copy_only=False) for field in leaders.flatten()
    )
    for language in languages:
        bits = _compute_bit_costs(lanes, language)
        best_langs = np.where(
            has_letters & (bits < min_bits), language["lang"], best_langs
        )
        new_min = np.minimum(bits, min_bits)
        odds = odds * np.exp2((new_min - min_bits) / TEMPERATURE) + np.exp2(
            (new_min - bits) / TEMPERATURE
        )
        min_bits = new_min
    return best_langs, min_bits, odds * has_letters
