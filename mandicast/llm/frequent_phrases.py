"""Exact frequent phrase counting with the SON algorithm (Savasere, Omiecinski and Navathe, 1995).

The mined records are sliding *windows*: the few words that follow each position in a text. They are distributed
evenly across *shards* that fit in memory.

1. Mine each shard exhaustively, level by level, with a proportionally scaled support threshold.
2. Union the locally frequent phrases into a candidate set. There are no false negatives, because a phrase below the
   local threshold in every shard is also below the global one.
3. Count all candidates in each shard and sum the counts.

If the support were divided among all shards, the local threshold would fall to 1 on any large corpus and every phrase
would be a candidate. Windows are therefore first hash-partitioned into *stripes* by their first two words. No phrase
occurs in two stripes, so each is an independent problem with only a few shards, and no global candidate list has to be
broadcast. A stripe skewed by a very common word pair gets more shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    rtrim,
    sequence,
    split,
    unhex,
    when,
    xxhash64,
)

from mandicast.llm.arrays import (
    splitmix64,
    find_run_offsets,
    split_words,
    from_utf8_buffer,
    iter_text_blocks,
    to_utf8_buffer,
    build_word_byte_table,
)
from mandicast.llm.frames import get_task_count
from mandicast.llm.shingling import hash_strings
from mandicast.session import checkpointed, repartition_if_small

UNKNOWN_LANGUAGE = "und"
# Phrases never span these delimiters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
SHARD_WINDOWS = 2**19

_STRIPE_SHARDS = 4
_TEXT_BYTES_PER_WINDOW = 6
_TEXT_BLOCK_BYTES = 2**21
_LAYOUT_SAMPLE_FRACTION = 0.02
_WORD_BYTE_TABLE = build_word_byte_table(b" \t" + SEGMENT_DELIMITERS)
_IS_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_SPACE = ord(" ")
_BUNDLE_SCHEMA = (
    "stripe long, shard long, shards long, windows long, n_bytes long, content binary"
)

# Maps a level's distinct phrases and their counts to a mask of those to emit and extend by one word.
PhraseSelector = Callable[[pa.Array, np.ndarray], np.ndarray]


def frequent_phrases(
    docs: DataFrame, min_support: int, longest: int, shard_windows: int = SHARD_WINDOWS
) -> DataFrame:
    """Return, per ``lang``, every ``phrase`` of up to ``longest`` words whose ``count`` is at least ``min_support``.

    Texts are split into segments on ``SEGMENT_DELIMITERS``, then into words on spaces and tabs, with A-Z lowercased. A
    phrase is a sequence of words joined by single spaces. All occurrences within a segment are counted, including
    overlapping ones. The count of the empty phrase is the total number of words.

    Rows are not deduplicated and texts are not truncated. A null ``lang`` is treated as ``und`` and a null text as
    empty. Empty input returns no rows. Other columns are ignored.
    """
    if min_support < 1 or longest < 2:
        raise ValueError(
            "the support must be at least 1, and the longest phrase at least 2 words"
        )
    # Hex-encode the language so that any value can prefix a window as a single token.
    texts = docs.select(
        "text",
        F.hex(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))).alias(
            "lang"
        ),
    )
    (n_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    stripes = get_task_count(
        n_bytes or 0, _STRIPE_SHARDS * shard_windows * _TEXT_BYTES_PER_WINDOW
    )
    parts = _find_skewed_stripes(
        texts, longest, stripes, _STRIPE_SHARDS * shard_windows
    )
    bundles = repartition_if_small(texts).mapInArrow(
        partial(_build_bundles, longest=longest, stripes=stripes, parts=parts),
        _BUNDLE_SCHEMA,
    )
    counts = _count_candidates(bundles, min_support, longest).filter(
        col("count") >= min_support
    )
    lang, phrase = (get(split(rtrim("key"), " ", 2), index) for index in (0, 1))
    key_cols = unhex(lang).cast("string").alias("lang"), coalesce(
        phrase, lit("")
    ).alias("phrase")
    return checkpointed(counts.select(*key_cols, "count"))


def _find_skewed_stripes(
    texts: DataFrame, longest: int, stripes: int, windows_per_stripe: int
) -> dict[int, int]:
    """Estimate a shard multiplier for each skewed stripe. Sampling affects only the partitioning, never the result."""
    sample = texts.sample(_LAYOUT_SAMPLE_FRACTION, seed=0)
    bundles = sample.mapInArrow(
        partial(_build_bundles, longest=longest, stripes=stripes, parts={}),
        _BUNDLE_SCHEMA,
    )
    multiplier = (
        F.round(F.sum("windows") / _LAYOUT_SAMPLE_FRACTION / windows_per_stripe)
        .cast("long")
        .alias("parts")
    )
    return dict(bundles.groupBy("stripe").agg(multiplier).filter("parts > 1").collect())


def _count_candidates(bundles: DataFrame, min_support: int, longest: int) -> DataFrame:
    """Run both SON passes. With at least ``min_support`` shards, the first emits every phrase, so its sums are final."""

    def generate_candidates(shard: pa.Table) -> pa.Table:
        stripe = shard["stripe"][0]
        num_shards = shard["shards"][0]
        phrases = _mine_shard(
            shard, longest, lambda _, counts: counts * num_shards.as_py() >= min_support
        )
        stripe_cols = {
            "own_stripe": pa.repeat(stripe, len(phrases)),
            "own_shards": pa.repeat(num_shards, len(phrases)),
        }
        return pa.table(
            {"key": phrases["key"], "count": phrases["count"], **stripe_cols}
        )

    def recount_candidates(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(candidates) or candidates["is_final"][0].as_py():
            return candidates.select(["key", "count"])
        candidate_keys = candidates["key"].cast(pa.large_string()).combine_chunks()
        return _mine_shard(
            shard,
            longest,
            lambda keys, _: pc.is_in(keys, candidate_keys).to_numpy(
                zero_copy_only=False
            ),
        )

    shards = bundles.groupBy("stripe", "shard")
    local_counts = shards.applyInArrow(
        generate_candidates, "key string, count long, own_stripe long, own_shards long"
    )
    merged_counts = local_counts.groupBy("key", "own_stripe", "own_shards").agg(
        F.sum("count").alias("count")
    )
    is_final = col("own_shards") >= min_support
    all_shards = sequence(lit(0), col("own_shards") - 1)
    target_shards = when(
        is_final, array(pmod(xxhash64("key"), "own_shards"))
    ).otherwise(all_shards)
    candidates = merged_counts.filter(~is_final | (col("count") >= min_support)).select(
        "key",
        "count",
        is_final.alias("is_final"),
        "own_stripe",
        explode(target_shards).alias("asked"),
    )
    shard_counts = shards.cogroup(
        candidates.groupBy("own_stripe", "asked")
    ).applyInArrow(recount_candidates, "key string, count long")
    return shard_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _build_bundles(
    batches: Iterator[pa.RecordBatch],
    longest: int,
    stripes: int,
    parts: Mapping[int, int],
) -> Iterator[pa.RecordBatch]:
    """Pack each block's windows into one compressed row per shard, merging duplicates into a weighted window.

    Input partitions are assigned round-robin to a stripe's shards. In a skewed stripe, a hash of the trailing words
    selects one of its ``parts``. The assignment is deterministic, so a retried task sends each window to the same shard.
    """
    shard_offset = TaskContext.get().partitionId() % _STRIPE_SHARDS
    multipliers = np.ones(stripes, np.int64)
    multipliers[list(parts)] = list(parts.values())
    for docs in (
        batch[block]
        for batch in batches
        for block in iter_text_blocks(batch["text"], _TEXT_BLOCK_BYTES)
    ):
        terms, windows, weights = _extract_windows(docs, longest)
        if not len(weights):
            continue
        hashes = hash_strings(terms)
        prefix_hash, suffix_hash = (
            _combine_hashes(hashes, term_ids) for term_ids in (windows[:3], windows[2:])
        )
        stripe = prefix_hash % stripes
        part = suffix_hash % multipliers[stripe]
        # Sort windows with the same first word together to improve compression.
        order = np.argsort(
            windows[1].astype(np.int64) << 32
            | prefix_hash >> 47 << 16
            | suffix_hash >> 47
        )
        for key in (part, stripe):
            order = order[
                np.argsort(
                    key[order].astype(np.min_scalar_type(key.max())), kind="stable"
                )
            ]
        run_starts = find_run_offsets(*windows.take(order, axis=1))[:-1]
        weights, order = (
            np.add.reduceat(weights[order], run_starts).astype(np.int32),
            order[run_starts],
        )

        data, offsets = to_utf8_buffer(
            terms.take(windows.take(order, axis=1).T.ravel())
        )
        offsets, shard_bounds, codec = (
            offsets[:: longest + 1],
            find_run_offsets(stripe[order], part[order]),
            pa.Codec("zstd"),
        )
        payloads = [
            weights[a:b].tobytes() + data[offsets[a] : offsets[b]].tobytes()
            for a, b in pairwise(shard_bounds)
        ]
        stripe = stripe[order[shard_bounds[:-1]]]
        part = part[order[shard_bounds[:-1]]]
        yield pa.record_batch(
            {
                "stripe": stripe,
                "shard": part * _STRIPE_SHARDS + shard_offset,
                "shards": multipliers[stripe] * _STRIPE_SHARDS,
                "windows": np.diff(shard_bounds),
                "n_bytes": [*map(len, payloads)],
                "content": [
                    codec.compress(payload, asbytes=True) for payload in payloads
                ],
            }
        )


def _extract_windows(
    docs: pa.RecordBatch, longest: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the space-terminated terms, a term id matrix with one column per window, and the window weights.

    A window is a language followed by ``longest`` words, padded with the empty term (id 0). Unigram counts and
    per-language word totals are emitted as separate windows.
    """
    words = split_words(docs["text"], _WORD_BYTE_TABLE)
    langs = docs["lang"].dictionary_encode()
    encoded_words = words.values.dictionary_encode()
    empty_term = pa.scalar("", pa.large_string())
    terms = pa.concat_arrays(
        [
            pa.repeat(empty_term, 1),
            langs.dictionary.cast(empty_term.type),
            encoded_words.dictionary,
        ]
    )
    lang_ids = np.repeat(langs.indices.to_numpy() + 1, np.diff(words.bounds))
    term_ids = [lang_ids, encoded_words.indices.to_numpy() + 1 + len(langs.dictionary)]

    continues_segment = np.ones(len(lang_ids) + 1, bool)
    continues_segment[words.bounds] = False
    continues_segment[
        np.searchsorted(
            words.byte_starts,
            np.flatnonzero(_IS_DELIMITER[to_utf8_buffer(docs["text"])[0]]),
        )
    ] = False
    while len(term_ids) <= longest:
        term_ids.append(np.roll(term_ids[-1], -1) * continues_segment[1:])
    multiword_windows = np.array(term_ids).compress(continues_segment[1:], axis=1)

    keys = lang_ids.astype(np.int64) * len(terms)
    keys, counts = np.unique(
        np.concatenate((keys, keys + term_ids[1])), return_counts=True
    )
    short_windows = np.zeros((longest + 1, len(keys)), np.int32)
    short_windows[:2] = np.divmod(keys, len(terms))
    delimited_terms = pc.binary_join_element_wise(
        terms, empty_term, pa.scalar(" ", empty_term.type)
    )
    return (
        delimited_terms,
        np.hstack((short_windows, multiword_windows)),
        np.append(counts, np.ones(multiword_windows.shape[1], np.int64)),
    )


def _combine_hashes(hashes: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    factors = splitmix64(np.arange(len(term_ids), dtype=np.uint64)) | np.uint64(1)
    return (
        sum((hashes * factor).take(row) for row, factor in zip(term_ids, factors))
        >> np.uint64(1)
    ).view(np.int64)


def _mine_shard(shard: pa.Table, longest: int, selector: PhraseSelector) -> pa.Table:
    """Return a shard's selected phrases as ``key`` and ``count``. Only windows with a selected prefix are extended."""
    data, ends, weights = _unpack_shard(shard, longest)
    starts = np.append(0, ends[:-1, -1])
    active_rows = np.arange(len(ends))
    levels = []
    for num_words in range(2, longest + 1):
        if num_words > 2:
            active_rows = active_rows[
                ends[active_rows, num_words] - ends[active_rows, num_words - 1] > 1
            ]
        offsets = np.append(
            np.column_stack((starts[active_rows], ends[active_rows, num_words])),
            len(data),
        )
        keys = (
            from_utf8_buffer(data, offsets)
            .take(2 * np.arange(len(active_rows)))
            .dictionary_encode()
        )
        key_indices = keys.indices.to_numpy()
        counts = np.bincount(key_indices, weights[active_rows]).astype(np.int64)
        is_selected = selector(keys.dictionary, counts)
        levels.append(
            pa.table(
                {
                    "key": keys.dictionary.filter(is_selected).cast(pa.string()),
                    "count": counts[is_selected],
                }
            )
        )
        active_rows = active_rows[is_selected[key_indices]]
    return pa.concat_tables(levels)


def _unpack_shard(
    shard: pa.Table, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompress a shard into its text buffer, the term end offsets of each window, and the window weights."""
    text = bytearray()
    ends = bytearray()
    weights = bytearray()
    codec = pa.Codec("zstd")
    for n_windows, n_bytes, payload in zip(
        shard["windows"].to_pylist(), shard["n_bytes"].to_pylist(), shard["content"]
    ):
        bundle = np.frombuffer(codec.decompress(payload.as_buffer(), n_bytes), np.uint8)
        weights += bundle[: 4 * n_windows].data
        ends += (
            (np.flatnonzero(bundle[4 * n_windows :] == _SPACE) + len(text) + 1)
            .astype(np.uint32)
            .data
        )
        text += bundle[4 * n_windows :].data
    ends = np.frombuffer(ends, np.uint32).reshape(-1, longest + 1)
    return np.frombuffer(text, np.uint8), ends, np.frombuffer(weights, np.int32)
