"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z are lowercased, and words are split on ASCII whitespace
and punctuation. The automaton uses whole words as symbols and contains every window of every item. The benchmark is
broadcast, so each document is scanned locally, once. Matches are mapped back to byte offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from mandicast.llm.aho_corasick import UNKNOWN_SYMBOL, STATE_BYTES, Automaton
from mandicast.llm.arrays import (
    Words,
    merge_ranges,
    concat_ranges,
    split_words,
    to_utf8_buffer,
)
from mandicast.llm.frames import (
    transform_preserving_columns,
    deduplicate_by_id,
    make_text_udf,
    get_task_count,
    with_struct_fields,
    with_joined_struct_fields,
)
from mandicast.llm.spans import SPANS_FIELD
from mandicast.session import checkpointed, repartition_if_small

WINDOW_WORDS = 13
# A document is contaminated if the fraction of matched words is at least 1 / WORDS_PER_HIT.
WORDS_PER_HIT = 20
# Memory budget for one automaton in a Python worker, enough for over a million windows.
AUTOMATON_BYTES = 2**28

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PASSAGE_WINDOWS = 1024
_FIELDS = f"n_words long, n_hit long, {SPANS_FIELD}, item_ids array<string>, contaminated boolean"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the matched ``spans``, the sorted matching ``item_ids``, and ``contaminated``.

    ``benchmark`` has an ``item_id`` and the text columns in ``fields``, such as question and answer. A window is
    ``window_words`` consecutive words of one field, or the whole field if shorter. ``n_hit`` counts the words covered
    by a matching window. Benchmarks needing more than ``automaton_bytes`` are sharded, with one scan per shard.

    Null or empty documents have no words and are not contaminated; null or empty items produce no windows. Texts are
    never truncated. Duplicate items count once, and items with a null id match but are omitted from ``item_ids``. An
    empty benchmark flags nothing, and empty ``docs`` gives empty output. Document ids are resolved by
    ``deduplicate_by_id``. Other columns pass through unless an added column has the same name.
    """
    docs, passages = deduplicate_by_id(docs), checkpointed(
        _build_passages(benchmark, fields, window_words)
    )
    (total_bytes,) = passages.agg(F.sum(_estimate_memory_bytes(window_words))).first()
    n_shards = get_task_count(total_bytes or 0, automaton_bytes)

    def make_scan_udf(shard_id: int):
        shard = passages.filter(
            pmod(xxhash64("words", "item_id"), lit(n_shards)) == shard_id
        )
        shard = shard.select("item_id", array_join("words", " ").alias("text"))
        shard_broadcast = docs.sparkSession.sparkContext.broadcast(
            {"passages": shard.toArrow()}
        )
        scan = partial(
            _scan_texts,
            shipped=shard_broadcast,
            window_words=window_words,
            words_per_hit=words_per_hit,
        )
        return make_text_udf(scan, _FIELDS)

    if n_shards == 1:
        return with_struct_fields(repartition_if_small(docs), make_scan_udf(0)("text"))
    scans = (
        docs.select("doc_id", make_scan_udf(shard_id)("text").alias("scan"))
        for shard_id in range(1, n_shards)
    )
    hits = reduce(
        DataFrame.union, (checkpointed(scan.filter("scan.n_hit > 0")) for scan in scans)
    )
    hits = hits.groupBy("doc_id").agg(
        flatten(collect_list("scan.spans")).alias("spans"),
        flatten(collect_list("scan.item_ids")).alias("items"),
    )
    return with_joined_struct_fields(
        docs, hits, make_scan_udf(0)("text", struct("spans", "items"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, fields: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    return transform_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark, fields).filter("NOT contaminated"),
    )


def _build_passages(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return each item's normalised ``words``. Long fields are split into overlapping passages so no window is lost."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    words = regexp_extract_all(
        translate("text", _UPPER_CASE, _UPPER_CASE.lower()), lit(_WORD), 0
    )
    items = texts.select("item_id", words.alias("words")).filter(size("words") > 0)
    starts = sequence(lit(1), _window_count(window_words), lit(_PASSAGE_WINDOWS))
    passages = transform(
        starts,
        lambda start: F.slice("words", start, _PASSAGE_WINDOWS + window_words - 1),
    )
    return items.select(explode(passages).alias("words"), "item_id").distinct()


def _window_count(window_words: int) -> Column:
    return greatest(size("words") - window_words + 1, lit(1))


def _estimate_memory_bytes(window_words: int) -> Column:
    """Estimate the bytes for a passage's text, states and per-window entries, assuming no states are shared."""
    n_entries = _window_count(window_words).cast("long") * (
        least(size("words"), lit(window_words)) + 1
    )
    return octet_length(concat_ws(" ", "words", "item_id")) + STATE_BYTES * n_entries


class _Matcher:
    """An automaton over passage windows, with its vocabulary and a mapping from windows to benchmark items."""

    def __init__(self, passages: pa.Table, window_words: int) -> None:
        words = split_words(passages["text"].combine_chunks())
        encoded = words.values.dictionary_encode()
        lengths = np.diff(words.bounds)
        window_counts = np.maximum(lengths - window_words + 1, 1)
        passage_indices = np.repeat(
            np.arange(len(passages), dtype=np.int32), window_counts
        )
        windows = (
            concat_ranges(words.bounds[:-1], window_counts),
            np.minimum(lengths, window_words)[passage_indices],
        )
        self.vocabulary = encoded.dictionary
        self.automaton = Automaton(_symbols(encoded.indices), *windows)
        order = np.argsort(self.automaton.ends)
        self.ends = self.automaton.ends[order].astype(np.int32)
        self.passages = passage_indices[order]
        self.item_ids = passages["item_id"].combine_chunks()

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return one column per match (start and stop indices in ``words``, end state) and per-text match offsets."""
        symbols = _symbols(pc.index_in(words.values, value_set=self.vocabulary))
        starts, stops, end_states = self.automaton.matches(symbols)
        text_indices = np.searchsorted(words.bounds, stops) - 1
        within_text = starts >= words.bounds[text_indices]
        return np.array([starts, stops, end_states])[:, within_text], np.searchsorted(
            text_indices[within_text], np.arange(len(words.bounds))
        )

    def items(self, ends: np.ndarray) -> list[str]:
        """Return the ids of items with a window that ends in one of the given states."""
        ends = np.unique(ends).astype(np.int32)
        starts = np.searchsorted(self.ends, ends)
        stops = np.searchsorted(self.ends, ends, "right")
        return (
            self.item_ids.take(
                np.unique(self.passages[concat_ranges(starts, stops - starts)])
            )
            .drop_null()
            .to_pylist()
        )


def _symbols(indices: pa.Array) -> np.ndarray:
    """Convert vocabulary indices to automaton symbols, mapping nulls to ``UNKNOWN_SYMBOL``."""
    return pc.add(indices, UNKNOWN_SYMBOL + 1).fill_null(UNKNOWN_SYMBOL).to_numpy()


def _scan_texts(
    texts: pa.Array,
    known: pa.Array | None = None,
    *,
    shipped: Broadcast,
    window_words: int,
    words_per_hit: int,
) -> Iterator:
    """Scan texts and merge in the spans and items ``known`` from other shards. Each Python worker caches its matcher."""
    if "matcher" not in shipped.value:
        shipped.value["matcher"] = _Matcher(shipped.value["passages"], window_words)
    matcher = shipped.value["matcher"]
    words = split_words(texts)
    text_starts = to_utf8_buffer(texts)[1]
    word_starts = words.byte_starts
    word_ends = words.byte_starts + np.diff(to_utf8_buffer(words.values)[1])
    (matches, bounds), results = matcher.matches(words), []
    known = [{}] * len(texts) if known is None else known.to_pylist()
    for text_idx, (n_words, prior_hits) in enumerate(
        zip(np.diff(words.bounds).tolist(), known)
    ):
        if bounds[text_idx] == bounds[text_idx + 1] and not prior_hits.get("spans"):
            results.append((n_words, 0, [], [], False))
            continue
        starts, stops, end_states = matches[:, bounds[text_idx] : bounds[text_idx + 1]]
        spans, text_start = prior_hits.get("spans") or (), text_starts[text_idx]
        starts, stops = merge_ranges(
            np.append(
                starts,
                np.searchsorted(
                    word_starts, [text_start + span["start"] for span in spans]
                ),
            ),
            np.append(
                stops,
                np.searchsorted(
                    word_starts, [text_start + span["end"] for span in spans]
                ),
            ),
        )
        spans = list(
            zip(
                (word_starts[starts] - text_start).tolist(),
                (word_ends[stops - 1] - text_start).tolist(),
            )
        )
        item_ids = sorted(
            {*matcher.items(end_states), *(prior_hits.get("items") or ())}
        )
        n_hit = int((stops - starts).sum())
        results.append(
            (n_words, n_hit, spans, item_ids, n_hit * words_per_hit >= n_words)
        )
    return zip(*results)
