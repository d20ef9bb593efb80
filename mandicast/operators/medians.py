"""Exact medians for groups with too many distinct values to fit in one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    median,
    percentile_approx,
    struct,
)

from mandicast.session import broadcast_if_small


def exact_medians(
    df: DataFrame, key_columns: Sequence[str], value_column: str, accuracy: int = 10_000
) -> DataFrame:
    """Return the exact ``median`` of ``value_column`` per key. Scans ``df`` twice.

    Spark's ``median`` buffers every distinct value in a group. To limit memory, a quantile sketch first
    finds narrow bounds guaranteed to contain the median, and all values are clamped to them. This
    preserves the median but leaves only about ``8 / accuracy`` of the distinct values.
    """
    margin = 4 / accuracy
    bounds = percentile_approx(value_column, [0.5 - margin, 0.5 + margin], accuracy)
    values = df.select(struct(*key_columns).alias("key"), value_column).filter(
        col(value_column).isNotNull()
    )
    bounds_by_key = broadcast_if_small(values.groupBy("key").agg(bounds.alias("band")))
    clamped_value = least(greatest(value_column, col("band")[0]), col("band")[1])
    medians = (
        values.join(bounds_by_key, "key")
        .groupBy("key")
        .agg(median(clamped_value).alias("median"))
    )
    return medians.select("key.*", "median")
