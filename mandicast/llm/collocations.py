"""Collocation mining: find frequent phrases whose parts rarely occur separately.

``frequent_phrases`` provides exact counts. Every subphrase of a frequent phrase is also frequent, so scoring needs
only self-joins on that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
    struct,
)

from mandicast.llm.frames import top_n_per_group
from mandicast.llm.frequent_phrases import SHARD_WINDOWS, frequent_phrases
from mandicast.session import broadcast_if_small

MIN_SUPPORT = 30
MAX_PHRASE_WORDS = 4
COVERED_PERCENT = 80
TOP_K_PER_LANGUAGE = 2000
# Maximum score, reached when a phrase's parts never occur separately.
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    support: int = MIN_SUPPORT,
    longest: int = MAX_PHRASE_WORDS,
    covered_percent: int = COVERED_PERCENT,
    per_language: int = TOP_K_PER_LANGUAGE,
    shard_windows: int = SHARD_WINDOWS,
) -> DataFrame:
    """Return the top ``per_language`` rows of ``score_phrases`` for each ``lang``, with a 1-based ``rank``.

    ``n`` is the language's total word count. Ties are broken by descending frequency, and then by phrase in
    UTF-8 byte order.

    Rows are not deduplicated and texts are not truncated. A null ``lang`` is treated as ``und`` and a null text
    as empty. Empty input gives empty output. Other columns are ignored.
    """
    counts = frequent_phrases(docs, support, longest, shard_windows)
    order = [desc("score"), desc("a"), "phrase"]
    top_phrases = top_n_per_group(
        score_phrases(counts, covered_percent), "lang", order, per_language
    )
    totals = broadcast_if_small(
        counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    )
    return top_phrases.join(totals, "lang").select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(
    counts: DataFrame, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """Return each multi-word phrase with its count ``a`` and its minimum Dice ``score`` over all two-way splits.

    ``l`` and ``r`` are the counts of that split's left and right parts; ties go to the earliest split. A phrase is
    dropped if a longer phrase containing it is at least ``covered_percent`` percent as frequent. Arithmetic is exact.
    """
    phrases = counts.select(
        "lang", "phrase", col("count").alias("a"), split("phrase", " ").alias("words")
    )
    phrases = phrases.filter(size("words") > 1)
    n_words = size("words")
    splits = phrases.withColumn("k", explode(sequence(lit(1), n_words - 1))).select(
        "lang",
        "phrase",
        "a",
        "k",
        _subphrase(1, col("k")).alias("head"),
        _subphrase(col("k") + 1, n_words).alias("rest"),
    )
    splits = splits.join(counts.toDF("lang", "head", "l"), ["lang", "head"])
    splits = splits.join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = expr(
        f"{2 * SCORE_SCALE} * CAST(a AS decimal(20)) DIV (CAST(l AS decimal(20)) + r)"
    ).alias("score")
    min_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, "k", "l", "r")).alias("cut")
    )

    # Checking one-word extensions is enough, as no longer containing phrase can be more frequent.
    subphrases = phrases.filter(n_words > 2).withColumn(
        "phrase", explode(array(_subphrase(1, n_words - 1), _subphrase(2, n_words)))
    )
    extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").cast("decimal(20)").alias("cover")
    )
    not_subsumed = col("cover").isNull() | (
        100 * col("cover") < covered_percent * col("a").cast("decimal(20)")
    )
    filtered_phrases = min_splits.join(
        extension_counts, ["lang", "phrase"], "left"
    ).filter(not_subsumed)
    return filtered_phrases.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _subphrase(start: Column | int, length: Column) -> Column:
    return array_join(F.slice("words", start, length), " ")
