"""Bloom filter joins that look up a batch's keys in a much larger table without shuffling that table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Maximum filter size in 64-bit words, regardless of key count. Ten million keys give a 1% false positive rate.
FILTER_WORDS = 2**21
_BITS_PER_KEY = 4


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, words: int = FILTER_WORDS
) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys``, plus a few false positives, without shuffling ``df``.

    Uses a blocked Bloom filter: each key sets a few bits in one word. Only non-zero words are broadcast.
    """
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64({key}, 1) >> {6 * i} & 63))"
        for i in range(_BITS_PER_KEY)
    )
    word_index = pmod(xxhash64(key), lit(words))
    bitmask = expr(" | ".join(bit_exprs))
    bloom = keys.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(bitmask).alias("bloom_bits")
    )
    might_contain = (word_index == col("bloom_word")) & (
        col("bloom_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom), might_contain, "left_semi")


def bloom_semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` is in ``keys``, shuffling only those that pass the Bloom filter."""
    return apply_bloom_filter(df, keys, key).join(keys.select(key), key, "left_semi")
