"""Hard negative mining: build (anchor, positive, negative) triplets for training an embedding model.

A negative that scores nearly as high as the positive is often mislabeled, while one far below it provides no training
signal. Each positive therefore defines a score window between these extremes. Both the positive and the negative
search are exact and use ``vector_blocks``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    floor,
    forall,
    lit,
    struct,
)

from mandicast.llm.frames import new_shared_path, deduplicate_by_id
from mandicast.llm.vector_blocks import (
    BLOCK_ROWS,
    ANCHORS_PER_GROUP,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    search_windows,
    write_blocks,
)
from mandicast.session import checkpointed, repartition_if_small

NUM_POSITIVES = 5
NUM_NEGATIVES = 3
# Lower and upper bounds on a hard negative's score, as a percentage of its positive's score.
WINDOW_PERCENT = (50, 95)


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    folder: str | None = None,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    block_rows: int = BLOCK_ROWS,
    group_anchors: int = ANCHORS_PER_GROUP,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both inputs need a ``vec_id``, an integer ``label`` and an integer array ``vector``. Scores are inner products with
    the anchor. An anchor's positives are the top ``num_positives`` other candidates with the same label. Each is paired
    with the top ``num_negatives`` candidates with a different label in its score window, ranked from 1. Ties are broken
    by the smaller id. A positive that scores below zero has an empty window, and one without negatives produces no
    rows. The candidate blocks are written to the new ``folder`` and are not deleted.

    Rows with a null label, vector or vector element are skipped, as are pairs whose score overflows 64 bits. Short
    vectors are zero-padded. Empty input returns no rows. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the greatest (vector, label). Other columns are ignored.
    """
    _validate_mining_params(num_positives, num_negatives, window_percent)
    folder = store_candidates(candidates, folder, block_rows)
    return mine_stored_candidates(
        anchors, folder, num_positives, num_negatives, window_percent, group_anchors
    )


def store_candidates(
    candidates: DataFrame, folder: str | None = None, block_rows: int = BLOCK_ROWS
) -> str:
    """Write valid candidates as blocks to a new folder, under the shared folder by default, and return its path."""
    folder = folder or new_shared_path(candidates.sparkSession, "vectors")
    write_blocks(_filter_valid_vectors(candidates), folder, block_rows)
    return folder


def mine_stored_candidates(
    anchors: DataFrame,
    folder: str,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    group_anchors: int = ANCHORS_PER_GROUP,
) -> DataFrame:
    """Like ``mine_hard_negatives``, but reuse stored candidates to avoid re-sorting them for new anchors or windows."""
    _validate_mining_params(num_positives, num_negatives, window_percent)
    anchors = checkpointed(_filter_valid_vectors(anchors))
    positive_queries = anchors.withColumn(
        "windows", array(_window_struct(lit(0), lit(LOWEST_SCORE), lit(HIGHEST_SCORE)))
    )
    positives_df = search_windows(
        positive_queries,
        folder,
        num_positives,
        same_label=True,
        group_anchors=group_anchors,
    )
    positives_df = checkpointed(
        positives_df.selectExpr(
            "anchor_id", "vec_id AS positive_id", "score AS positive_score"
        )
    )

    min_score, max_score = (
        col("positive_score").cast("decimal(20)") * percent / 100
        for percent in window_percent
    )
    window = _window_struct(col("positive_id"), ceil(min_score), floor(max_score))
    positives_by_anchor = positives_df.filter(
        window["floor"] <= window["ceiling"]
    ).groupBy(col("anchor_id").alias("vec_id"))
    negative_queries = anchors.join(
        positives_by_anchor.agg(collect_list(window).alias("windows")), "vec_id"
    )
    negatives_df = search_windows(
        negative_queries,
        folder,
        num_negatives,
        same_label=False,
        group_anchors=group_anchors,
    )
    negatives_df = negatives_df.toDF(
        "anchor_id", "positive_id", "rank", "negative_id", "negative_score"
    )
    return negatives_df.join(positives_df, ["anchor_id", "positive_id"]).select(
        *negatives_df.columns[:-1], "positive_score", "negative_score"
    )


def _validate_mining_params(
    num_positives: int, num_negatives: int, window_percent: tuple[int, int]
) -> None:
    if (
        not 0 <= window_percent[0] <= window_percent[1] <= 100
        or min(num_positives, num_negatives) < 1
    ):
        raise ValueError(
            "the window must lie within 0 to 100 percent, and at least one of each kind must be asked for"
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    content = struct(
        col("vector").cast("array<long>").alias("vector"),
        col("label").cast("long").alias("label"),
    )
    df = deduplicate_by_id(
        df.select("vec_id", content.alias("content")), "vec_id", "content"
    )
    df = repartition_if_small(df).select("vec_id", "content.label", "content.vector")
    return df.filter(
        col("label").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _window_struct(window_id: Column, min_score: Column, max_score: Column) -> Column:
    fields = {"id": window_id, "floor": min_score, "ceiling": max_score}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))
