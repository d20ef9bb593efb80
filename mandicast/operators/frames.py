"""Generic DataFrame helpers shared by several jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    max_by,
    min_by,
    raise_error,
    struct,
    to_json,
    when,
)

from mandicast.functions.text import ColumnOrName


def first_by(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Uses an aggregate so that skewed keys are reduced before the shuffle."""
    return _deduplicate_by_key(df, key_columns, order_by, min_by)


def last_by(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key; see ``first_by``."""
    return _deduplicate_by_key(df, key_columns, order_by, max_by)


def skew_join(
    df: DataFrame,
    aggregated_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to one that was aggregated by the join keys.

    Spark broadcasts the aggregate if it is small at runtime. Otherwise it splits skewed partitions, but
    only if both sides come directly from a shuffle. An aggregate on the join keys doesn't, hence the hint.
    """
    return df.join(aggregated_df.hint("rebalance"), list(join_keys), how)


def filter_newer_rows(
    df: DataFrame,
    stored_df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the rows that sort after every stored row with the same key, according to ``order_by``."""
    latest_stored = stored_df.groupBy(*key_columns).agg(
        F.max(struct(*order_by)).alias("newest")
    )
    is_newer = col("newest").isNull() | (struct(*order_by) > col("newest"))
    return (
        df.join(latest_stored, list(key_columns), "left")
        .filter(is_newer)
        .select(*df.columns)
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to parse, without predicate pushdown.

    Spark would push a plain ``where`` below the projection and parse every row twice. Generators
    are not pushed down, so the filter is expressed as an ``explode``.
    """
    return df.withColumn("kept", explode(when(condition, array(lit(0))))).drop("kept")


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows found in exactly one input, using the columns of ``left``. Neither may contain duplicates."""
    return (
        left.union(right.select(*left.columns))
        .groupBy(*left.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def require_unique(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, with a lazy check that fails any job reading them on a duplicate key."""
    key_count = count("*").over(Window.partitionBy(*key_columns))
    message = concat(lit("duplicate key "), to_json(struct(*key_columns)))
    check = when(col("copies") > 1, raise_error(message)).otherwise(True)
    return df.withColumn("copies", key_count).filter(check).drop("copies")


def _deduplicate_by_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in key_columns))
    deduplicated = df.groupBy(*key_columns).agg(
        agg_func(value_struct, struct(*order_by)).alias("chosen")
    )
    return deduplicated.select(*key_columns, "chosen.*").select(*df.columns)
