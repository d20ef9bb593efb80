"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

Two texts are *linked* if the probability Jaccard similarity of their word shingles, each weighted by its count,
reaches the threshold. A cluster is a connected component of the links. Exact duplicates are collapsed first. The
remaining texts are *candidates* if their signatures agree in a whole band, and texts with no candidate are skipped.

Candidate pairs are never materialized. ``linking`` partitions the candidates into tiles, initially by the minimum id
that each shares a band with. Within a tile, a pair is verified exactly unless it is already connected or a cheap
upper bound rules it out.
"""

from __future__ import annotations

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
    first,
    lit,
    octet_length,
    sha2,
    unhex,
)

from mandicast.llm.arrays import sizes_to_offsets, splitmix64
from mandicast.llm.frames import (
    deduplicate_by_id,
    columns_except,
    make_text_udf,
    scratch_tables,
)
from mandicast.llm.linking import (
    FLOAT_TOLERANCE,
    TILE_BYTES,
    Matcher,
    Tile,
    cluster_candidates,
    replace_with_roots,
)
from mandicast.llm.probminhash import (
    SimilarityBounds,
    probability_jaccard,
    shingles,
    compute_signatures,
)
from mandicast.llm.shingling import Shingles
from mandicast.session import broadcast_if_small, checkpointed, repartition_if_small

SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5
# A pair at the threshold shares no bucket with probability (1 - 0.8 ** 5) ** 32, which is 3 in a million.
NUM_BANDS = 32
REGISTERS_PER_BAND = 5


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = NUM_BANDS,
    band_registers: int = REGISTERS_PER_BAND,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the minimum id in its cluster of exact and near duplicates.

    Texts are never truncated. A text without words is clustered only with its exact duplicates, and null is treated
    as empty. The threshold is inclusive. Empty input gives empty output. Duplicate ids are resolved by
    ``deduplicate_by_id``, and other columns are ignored.
    """
    texts = deduplicate_by_id(docs).select(
        "doc_id", coalesce("text", lit("")).alias("text")
    )
    shingle_fn = partial(shingles, size=shingle_words)
    shape = (bands, band_registers)
    matcher = Matcher(
        shingle_fn,
        partial(verify_candidates, shape=shape, threshold=threshold),
        threshold,
    )
    bands_udf = make_text_udf(
        lambda block: [_band_key_lists(shingle_fn(block), shape)], "bands array<long>"
    )

    with scratch_tables(docs.sparkSession) as materialize:
        digest = unhex(sha2("text", 256)).alias("digest")
        n_bytes = octet_length("text").alias("n_bytes")
        fingerprints = materialize(
            "prints",
            repartition_if_small(texts).select(
                "doc_id", digest, n_bytes, bands_udf("text").bands.alias("bands")
            ),
        )
        dedup_aggs = (
            F.min("doc_id").alias("doc_id"),
            first("n_bytes").alias("n_bytes"),
            first("bands").alias("bands"),
        )
        unique_docs = materialize(
            "originals", fingerprints.groupBy("digest").agg(*dedup_aggs)
        )
        members = unique_docs.select(
            "doc_id", "n_bytes", explode("bands").alias("bucket")
        )
        buckets = members.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), count("*").alias("size")
        )
        collisions = members.join(
            materialize("buckets", buckets.filter("size > 1").drop("size")), "bucket"
        )
        candidates = collisions.groupBy("doc_id", "n_bytes").agg(
            F.min("leader").alias("crowd")
        )
        merges = cluster_candidates(texts, candidates, matcher, materialize, tile_bytes)

        exact_clusters = fingerprints.join(
            unique_docs.select("digest", col("doc_id").alias("class_id")), "digest"
        )
        return checkpointed(
            replace_with_roots(
                exact_clusters.select("doc_id", "class_id"), merges, "class_id"
            )
        )


def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``cluster_near_duplicates`` cluster, with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        cluster_near_duplicates(docs, **settings)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        *columns_except(docs)
    )


def verify_candidates(tile: Tile, shape: tuple[int, int], threshold: float) -> None:
    """Merge the clusters of a tile's texts that share a band and reach the similarity threshold.

    Candidates are verified in descending order of their similarity upper bound.
    """
    keys = _band_keys(tile.sets, shape)
    bounds = SimilarityBounds(tile.sets)
    threshold = threshold - FLOAT_TOLERANCE
    for text_idx in range(1, len(keys)):
        candidates = tile.unsettled(text_idx)
        if not len(
            candidates := candidates[(keys[candidates] == keys[text_idx]).any(axis=1)]
        ):
            continue
        upper_bounds = bounds.between(text_idx, candidates)
        candidates = candidates[
            np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds >= threshold)]
        ]
        while len(candidates):
            top_candidate = candidates[:1]
            candidates = candidates[1:]
            if probability_jaccard(tile.sets, text_idx, top_candidate)[0] >= threshold:
                tile.merge(text_idx, top_candidate[0])
                candidates = candidates[
                    tile.classes[candidates] != tile.classes[text_idx]
                ]


def _band_keys(sets: Shingles, shape: tuple[int, int]) -> np.ndarray:
    salts = splitmix64(np.arange(shape[0] * shape[1], dtype=np.uint64))
    return (
        splitmix64(compute_signatures(sets, len(salts)) ^ salts)
        .reshape(-1, *shape)
        .sum(axis=2)
        .view(np.int64)
    )


def _band_key_lists(sets: Shingles, shape: tuple[int, int]) -> pa.Array:
    has_words = sets.sizes > 0
    return pa.ListArray.from_arrays(
        sizes_to_offsets(has_words * shape[0]),
        _band_keys(sets, shape)[has_words].ravel(),
    )
