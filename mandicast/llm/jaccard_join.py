"""Exact Jaccard similarity self-join on word n-grams, implemented as a T-occurrence search.

Two sets meet the threshold if and only if their overlap is at least ``T``, which is determined by their sizes. Each
text therefore queries the inverted lists of its shingles for texts that appear in at least ``T`` of them.

1. Remove exact duplicates.
2. Count list lengths across the corpus for a fixed third of the shingle hash space. Most lists hold a single text, and
   a text with too many unique shingles can't reach ``T`` with any other. This prunes most texts without shuffling them.
3. Use ``linking`` to partition the rest into tiles, initially by minimum shingle hash, so all similar texts are compared.
4. Build the inverted lists of each tile and search them with DivideSkip.

The result is exact: the hash sample and the tiling only affect how early a text is pruned.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sha2,
    unhex,
)

from mandicast.llm.arrays import sizes_to_offsets, split_words, build_word_byte_table
from mandicast.llm.divide_skip import InvertedLists
from mandicast.llm.frames import deduplicate_by_id, make_text_udf, scratch_tables
from mandicast.llm.linking import (
    TILE_BYTES,
    Matcher,
    Tile,
    cluster_candidates,
    replace_with_roots,
)
from mandicast.llm.shingling import Shingles, build_shingle_sets
from mandicast.operators.frames import skew_join
from mandicast.session import broadcast_if_small, checkpointed, repartition_if_small

THRESHOLD_PERCENT = 80
SHINGLE_WORDS = 5

_WORD_BYTE_TABLE = build_word_byte_table(b" \t\n\v\f\r")
_HASH_SAMPLE_CUTOFF = np.uint64(2**64 // 3)


def find_jaccard_components(
    docs: DataFrame,
    percent: int = THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct sequences of
    ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two documents match if their
    intersection is at least ``percent`` of their union; the threshold is inclusive.

    Texts are not truncated. A null or blank text has an empty set and matches nothing, not even its duplicates. Empty
    input returns no rows. Ids are deduplicated with ``deduplicate_by_id``, and other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = deduplicate_by_id(docs).select("doc_id", "text")
    shingle = partial(word_sets, size=shingle_words)
    matcher = Matcher(shingle, partial(search_tile, percent=percent), percent / 100)
    summary_udf = make_text_udf(
        partial(_summarize_shingles, shingle=shingle),
        "n_shingles long, crowd long, counted array<long>",
    )

    with scratch_tables(docs.sparkSession) as materialize:
        digest = unhex(sha2("text", 256)).alias("digest")
        n_bytes = octet_length("text").alias("n_bytes")
        summary_df = repartition_if_small(texts).select(
            "doc_id", digest, n_bytes, summary_udf("text").alias("set")
        )
        summary_df = materialize(
            "sets", summary_df.select("doc_id", "digest", "n_bytes", "set.*")
        )
        non_empty_df = summary_df.filter("n_shingles > 0")
        duplicates_df = checkpointed(_find_exact_duplicates(non_empty_df))
        deduplicated_df = non_empty_df.join(
            broadcast_if_small(duplicates_df.selectExpr("node AS doc_id")),
            "doc_id",
            "left_anti",
        )
        merges_df = cluster_candidates(
            texts,
            _find_candidates(deduplicated_df, percent),
            matcher,
            materialize,
            tile_bytes,
        )

        singletons_df = summary_df.select(
            "doc_id", "n_shingles", col("doc_id").alias("component_id")
        )
        return checkpointed(
            replace_with_roots(
                replace_with_roots(singletons_df, duplicates_df, "component_id"),
                merges_df,
                "component_id",
            )
        )


def word_sets(texts: pa.Array, size: int) -> Shingles:
    """Build each text's set of word shingles, counting repeated shingles once."""
    shingle_sets = build_shingle_sets(split_words(texts, _WORD_BYTE_TABLE), size)
    return shingle_sets._replace(counts=np.ones_like(shingle_sets.counts))


def search_tile(tile: Tile, percent: int) -> None:
    """Match each text in a tile against the smaller texts and merge the components of matching pairs."""
    index = InvertedLists(tile.sets)
    sizes = tile.sets.sizes
    overlap_ratio = Fraction(percent, 100 + percent)
    for query in range(1, len(sizes)):
        min_overlap = -(
            -(sizes[:query] + sizes[query])
            * overlap_ratio.numerator
            // overlap_ratio.denominator
        )
        candidates = tile.unsettled(query)
        candidates = candidates[
            np.minimum(index.shared[candidates], index.shared[query])
            >= min_overlap[candidates]
        ]
        pending = candidates.tolist()
        for candidate, overlap in (
            index.search(query, int(min_overlap[pending[0]]), pending)
            if pending
            else ()
        ):
            if overlap >= min_overlap[candidate]:
                tile.merge(query, candidate)
                pending[:] = candidates[
                    tile.classes[candidates] != tile.classes[query]
                ].tolist()


def _summarize_shingles(
    texts: pa.Array, shingle: Callable[[pa.Array], Shingles]
) -> tuple:
    """Return each text's shingle count, minimum shingle hash, and the hashes sampled for frequency counting."""
    shingle_sets = shingle(texts)
    hashes = shingle_sets.hashes.view(np.int64)
    is_sampled = shingle_sets.hashes < _HASH_SAMPLE_CUTOFF
    sampled_hashes = pa.ListArray.from_arrays(
        sizes_to_offsets(is_sampled)[shingle_sets.bounds], hashes[is_sampled]
    )
    return (
        shingle_sets.sizes,
        np.append(hashes, 0)[shingle_sets.bounds[:-1]],
        sampled_hashes,
    )


def _find_exact_duplicates(summary_df: DataFrame) -> DataFrame:
    groups_df = summary_df.groupBy("digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("copies")
    )
    duplicates_df = skew_join(
        summary_df.selectExpr("digest", "doc_id AS node"),
        groups_df.filter("copies > 1"),
        ["digest"],
    )
    return duplicates_df.filter("node != root").select("node", "root")


def _find_candidates(summary_df: DataFrame, percent: int) -> DataFrame:
    """Return texts that could share ``percent`` of their shingles with others, a necessary condition for a match."""
    postings_df = summary_df.select("doc_id", explode("counted").alias("shingle"))
    frequencies_df = postings_df.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("length")
    )
    unique_counts_df = (
        frequencies_df.filter("length = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_private"))
    )
    joined_df = summary_df.select("doc_id", "n_bytes", "n_shingles", "crowd").join(
        unique_counts_df, "doc_id", "left"
    )
    return joined_df.filter(
        100 * coalesce("n_private", lit(0)) <= (100 - percent) * col("n_shingles")
    )
