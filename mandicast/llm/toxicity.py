"""Score toxicity by matching clauses against a weighted finite-state grammar.

A lexicon maps each word to a class, and ``toxicity_grammar`` weights every clause containing an insult or a
violent word. A clause's evidence is that weight times the weights of its offending terms. A single clause can
make a text toxic, so the score is a noisy-OR: ``1 - exp(-evidence)``, with evidence summed over distinct clauses.

The grammar is handwritten. Training adds insults to the lexicon, as words or stems, and fits all term weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    log,
    struct,
    xxhash64,
)

from mandicast.llm.arrays import (
    sizes_to_offsets,
    find_run_offsets,
    split_words,
    iter_text_blocks,
    to_utf8_buffer,
)
from mandicast.llm.frames import make_text_udf, with_struct_fields
from mandicast.llm.probminhash import shingles
from mandicast.llm.toxicity_grammar import (
    END,
    INSULT,
    OTHER,
    PAUSE,
    QUOTE,
    VIOLENCE,
    WORDS,
    Grammar,
    build_abuse_grammar,
)
from mandicast.session import checkpointed, repartition_if_small

# Limits on the size of the labelled training sample and on the number of terms learned from it.
SAMPLE_ROWS = 20_000
MAX_LEARNED_TERMS = 2_000

# A stem has a trailing "*" and matches words by prefix.
STEM_LENGTHS = (7, 5, 4)

_MIN_TOXIC_DOCS = 3
# A sample has many terms, so some reach this log-likelihood ratio by chance.
_LLR_THRESHOLD = 12
# Strength of a term's prior weight, as a number of observations.
_PRIOR_PSEUDOCOUNT = 0.5
_FIT_ITERATIONS = 300
_MIN_WEIGHT = 0.05

_PUNCTUATION = np.zeros(256, np.uint8)
_PUNCTUATION[list(b".!?;\n")], _PUNCTUATION[list(b",:()")] = END, PAUSE
_NORMALIZATION_RULES = (("n['’]t", " not"), ("[“”„«»]", '"'), ("[¡¿…‘’–— ]", " "))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the offending terms, plus the background evidence added to every text.

    If several terms match a word, the first one takes precedence.
    """

    terms: dict[str, float]
    background: float


def untrained_model() -> ToxicityModel:
    """Return the built-in lexicon model, in which one plain insult or targeted threat makes a text toxic."""
    return ToxicityModel(
        dict.fromkeys(f"{WORDS[INSULT]} {WORDS[VIOLENCE]}".split(), 1.75), 0.01
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    max_learned_terms: int = MAX_LEARNED_TERMS,
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` documents, sampled by hash, whose ``toxic`` in ``labels`` is 0 or 1.

    Exact duplicates and most near-duplicates count once; otherwise every word of a heavily duplicated text would look
    like an insult. A document with conflicting labels is toxic. Returns the untrained model if there are no labels.
    """
    sample = _sample_training_docs(docs, labels, sample_rows)
    prior_model = untrained_model()
    num_docs, num_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    if not num_docs:
        return prior_model
    toxic_terms = _select_toxic_terms(
        sample, (num_toxic + 1) / (num_docs + 2), max_learned_terms
    )
    term_priors = {
        term: _estimate_term_prior(toxic_rate, llr)
        for term, toxic_rate, llr in toxic_terms
    }
    term_priors |= {
        term: (weight, _PRIOR_PSEUDOCOUNT) for term, weight in prior_model.terms.items()
    }
    term_priors = dict(sorted(term_priors.items(), key=lambda item: -item[1][0]))
    evidence_udf = make_text_udf(
        _Matcher(list(term_priors), build_abuse_grammar()).evidence,
        "terms array<long>, strengths array<double>",
    )
    examples = (
        with_struct_fields(sample, evidence_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    prior_weights, pseudocounts = np.array(
        [*term_priors.values(), (prior_model.background, _PRIOR_PSEUDOCOUNT)]
    ).T
    *weights, background = _fit_weights(examples, prior_weights, pseudocounts).tolist()
    terms = {
        term: weight
        for term, weight in zip(term_priors, weights)
        if weight >= _MIN_WEIGHT
    }
    return ToxicityModel(terms, background)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``offences``, the terms that the grammar flagged.

    Scores depend only on the text, which is never truncated. Null or empty texts get the background score. All rows
    are preserved, including duplicates, and empty input gives empty output. Other columns pass through unless they
    share a name with an added column.
    """
    score_fn = partial(
        _score_texts,
        model=model,
        matcher=_Matcher(list(model.terms), build_abuse_grammar()),
    )
    return with_struct_fields(
        repartition_if_small(docs),
        make_text_udf(score_fn, "score double, offences array<string>")("text"),
    )


class _Matcher:
    """Runs the grammar over the clauses that contain any of ``terms``."""

    def __init__(self, terms: list[str], grammar: Grammar) -> None:
        classes = {
            word: word_class
            for word_class, words in WORDS.items()
            for word in words.split()
        }
        self.terms = pa.array(terms, pa.large_string())
        self.grammar = grammar
        self.known = pa.array(classes, pa.large_string())
        self.classes = np.array([*classes.values(), OTHER], np.uint8)

    def evidence(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's offending terms and, per term, the total weight of the distinct clauses that flag it."""
        texts = _normalize_texts(texts)
        (data, text_bounds), words = to_utf8_buffer(texts), split_words(texts)
        encoded = words.values.dictionary_encode()
        term_ids = np.min(
            [
                _places(forms, self.terms)
                for forms in _expand_with_stems(encoded.dictionary)
            ],
            axis=0,
        )
        classes = self.classes[_places(encoded.dictionary, self.known)]
        is_term = term_ids < len(self.terms)
        classes[is_term & (classes == OTHER)] = INSULT
        word_ids = encoded.indices.to_numpy()

        # Store the class of each word and punctuation mark at its first byte, so that a clause is a byte range.
        symbols = _PUNCTUATION.take(data)
        quotes = _find_quote_pairs(data, text_bounds)
        symbols[quotes] = QUOTE
        clause_bounds = np.union1d(np.flatnonzero(symbols == END), text_bounds)
        is_token = symbols != OTHER
        symbols[words.byte_starts], is_token[words.byte_starts] = (
            classes[word_ids],
            True,
        )

        strengths_by_text = [Counter() for _ in range(len(texts))]
        seen = set()
        for clause_idx in np.unique(
            np.searchsorted(
                clause_bounds, words.byte_starts[is_term[word_ids]], "right"
            )
        ):
            start, end = clause_bounds[clause_idx - 1 : clause_idx + 1]
            text_idx = np.searchsorted(text_bounds, start, "right") - 1
            token_offsets = start + np.flatnonzero(is_token[start:end])
            if (quotes_before := np.searchsorted(quotes, start)) % 2:
                # The clause starts inside a quotation, so prepend the opening quote for the grammar.
                token_offsets = np.append(quotes[quotes_before - 1], token_offsets)
            offences, weight = self.grammar.match(symbols[token_offsets].tolist())
            dedup_key = (
                text_idx,
                weight,
                word_ids[
                    slice(*np.searchsorted(words.byte_starts, (start, end)))
                ].tobytes(),
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            flagged_ids = term_ids[
                word_ids[np.searchsorted(words.byte_starts, token_offsets[offences])]
            ]
            strengths_by_text[text_idx].update(
                dict.fromkeys(
                    flagged_ids[flagged_ids < len(self.terms)].tolist(), weight
                )
            )
        return (
            pa.array(
                [sorted(strengths) for strengths in strengths_by_text],
                pa.list_(pa.int64()),
            ),
            pa.array(
                [
                    [strengths[term_id] for term_id in sorted(strengths)]
                    for strengths in strengths_by_text
                ],
                pa.list_(pa.float64()),
            ),
        )


def _find_quote_pairs(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of alternating opening and closing quotes, ignoring any quote left unmatched on its line."""
    quotes = np.flatnonzero(data == ord('"'))
    line_bounds = np.union1d(np.flatnonzero(data == ord("\n")), text_bounds)
    run_offsets = find_run_offsets(np.searchsorted(line_bounds, quotes, "right"))
    return np.delete(quotes, run_offsets[1:][np.diff(run_offsets) % 2 == 1] - 1)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _NORMALIZATION_RULES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return texts


def _expand_with_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words plus one array of stems per stem length, with nulls where a word is too short."""
    lengths, forms = pc.utf8_length(words), [words]
    for length in STEM_LENGTHS:
        stems = pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, length), length + 1, "*")
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return forms


def _places(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``len(value_set)`` if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(len(value_set)).to_numpy()


def _sample_training_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(size)
    )
    sample = repartition_if_small(docs.select("doc_id", "text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = with_struct_fields(
        sample, make_text_udf(_min_shingle_hash, "family long")("text")
    )
    deduplicated = sample.groupBy("family", "toxic").agg(
        F.min(struct("doc_id", "text")).alias("one")
    )
    return checkpointed(deduplicated.select("one.*", "toxic"))


def _min_shingle_hash(texts: pa.Array) -> list[np.ndarray]:
    shingle_sets = shingles(texts, 5)
    return [
        np.append(shingle_sets.hashes.view(np.int64), 0)[
            np.where(np.diff(shingle_sets.bounds) > 0, shingle_sets.bounds[:-1], -1)
        ]
    ]


def _select_toxic_terms(
    sample: DataFrame, base_rate: float, max_terms: int
) -> list[tuple[str, float, float]]:
    """Return the terms found mostly in toxic documents, with their smoothed toxic rate and log-likelihood ratio."""
    counts = sample.mapInArrow(
        _count_terms, "term string, toxic long, total long"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    toxic, total = col("toxic"), col("total")
    outcomes = ((toxic, base_rate), (total - toxic, 1 - base_rate))
    llr = sum(
        count * log(greatest(count, lit(1)) / total / rate) for count, rate in outcomes
    )
    candidates = counts.filter(
        (toxic >= _MIN_TOXIC_DOCS) & (toxic > total * (1 + base_rate) / 2)
    )
    ranked = candidates.select(
        "term", toxic / (total + 2), llr.alias("surprise")
    ).orderBy(desc("surprise"), "term")
    return ranked.take(max_terms)


def _estimate_term_prior(toxic_rate: float, llr: float) -> tuple[float, float]:
    """Estimate a term's prior weight and pseudocount in isolation. Insignificant terms are shrunk towards 0."""
    chance_odds = math.exp(_LLR_THRESHOLD - llr)
    return -math.log(
        1 - toxic_rate / (1 + chance_odds)
    ), _PRIOR_PSEUDOCOUNT + math.sqrt(chance_odds)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[block]
        for batch in batches
        for block in iter_text_blocks(batch["text"], 2**22)
    ):
        words, toxic = (
            split_words(_normalize_texts(docs["text"])),
            docs["toxic"].to_numpy(),
        )
        encoded = words.values.dictionary_encode()
        word_doc_idx = np.repeat(np.arange(len(docs)), np.diff(words.bounds))
        for forms in _expand_with_stems(encoded.dictionary):
            terms = forms.dictionary_encode(null_encoding="encode")
            term_doc_keys = np.sort(
                terms.indices.to_numpy().astype(np.int64)[encoded.indices.to_numpy()]
                * len(docs)
                + word_doc_idx
            )
            term_ids, doc_idx = np.divmod(
                term_doc_keys[find_run_offsets(term_doc_keys)[:-1]], len(docs)
            )
            counts = (
                np.bincount(ids, minlength=len(terms.dictionary))
                for ids in (term_ids[toxic[doc_idx] == 1], term_ids)
            )
            yield pa.record_batch(
                [terms.dictionary.cast(pa.string()), *counts],
                ["term", "toxic", "total"],
            ).drop_null()


def _build_sparse_features(
    terms: pa.Array, strengths: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse document-term matrix in COO format (rows, columns, values). The last column is the background."""
    num_docs = len(terms)
    return (
        np.append(pc.list_parent_indices(terms), np.arange(num_docs)),
        np.append(pc.list_flatten(terms), np.full(num_docs, width - 1)),
        np.append(pc.list_flatten(strengths), np.ones(num_docs)),
    )


def _fit_weights(
    examples: pa.Table, prior_weights: np.ndarray, pseudocounts: np.ndarray
) -> np.ndarray:
    """Fit MAP weights by balancing the toxic texts each term explains against the non-toxic texts it occurs in."""
    rows, columns, values = _build_sparse_features(
        examples["terms"], examples["strengths"], len(prior_weights)
    )
    is_toxic = examples["toxic"].to_numpy()[rows] == 1
    negative_counts = pseudocounts + np.bincount(
        columns, values * ~is_toxic, len(prior_weights)
    )
    weights = np.maximum(prior_weights, 0.1)
    for _ in range(_FIT_ITERATIONS):
        evidence = np.bincount(rows, values * weights[columns]).clip(max=50)
        explained = weights * np.bincount(
            columns, values * is_toxic / np.expm1(evidence)[rows], len(prior_weights)
        )
        # Damp the update: a full step would overshoot where several terms explain the same texts.
        weights = (
            weights**0.8
            * ((explained + pseudocounts * prior_weights) / negative_counts) ** 0.2
        )
    return weights


def _score_texts(
    texts: pa.Array, model: ToxicityModel, matcher: _Matcher
) -> tuple[np.ndarray, pa.Array]:
    weights, (terms, strengths) = np.array(
        [*model.terms.values(), model.background]
    ), matcher.evidence(texts)
    rows, columns, values = _build_sparse_features(terms, strengths, len(weights))
    term_names = matcher.terms.cast(pa.string()).take(terms.values)
    offences = pa.ListArray.from_arrays(
        sizes_to_offsets(terms.value_lengths()), term_names
    )
    return -np.expm1(-np.bincount(rows, values * weights[columns])), offences
