"""Build version histories: detect changes to each key's measures, number them and link each to its successor.

Each row is compared only with the previous row, so the values A, A, B, A produce three versions. Regular
keys need one shuffle and one sort. Hot keys, which have too many rows to sort in one task, are
range-partitioned into slices that are numbered in parallel and then combined. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from mandicast.operators.frames import last_by
from mandicast.session import broadcast_if_small, checkpointed, estimate_size_bytes

# A key is hot if at least this many of its rows are sampled. The sampling rate is derived from this value.
_HOT_KEY_SAMPLE_ROWS = 100
# A single task can sort an input of this size in seconds, so hot key detection isn't worth the extra scan.
_SMALL_INPUT_BYTES = 8 * 2**20


@dataclass(frozen=True)
class VersioningRule:
    """Versioning configuration: key columns, ordering columns and the measures tracked for changes."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    measures: tuple[str, ...]
    # Maximum number of rows of one key that a single task should process.
    task_rows: int = 100_000
    # Subset of the key to repartition by, so downstream windows over these columns avoid another shuffle.
    dealt_by: tuple[str, ...] = ()


def number_versions(rows: DataFrame, rule: VersioningRule) -> DataFrame:
    """Return all rows with a ``begins_version`` flag and the key's current ``version`` as of each row."""
    regular_rows, hot_rows = _split_hot_keys(rows, rule)
    versioned = _number_versions_in_group(regular_rows, rule.key, rule)
    return (
        versioned
        if hot_rows is None
        else versioned.unionByName(_number_versions_in_slices(hot_rows, rule))
    )


def versions(
    rows: DataFrame, rule: VersioningRule, lead_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the first row of each version, with ``version`` and ``is_latest``.

    ``lead_columns`` maps output column names to the columns to copy from the key's next version.
    """
    regular_rows, hot_rows = _split_hot_keys(rows, rule)
    history = _build_unsliced_histories(regular_rows, rule, lead_columns or {})
    if hot_rows is None:
        return history
    return history.unionByName(
        link_versions(
            _filter_version_starts(_number_versions_in_slices(hot_rows, rule)),
            rule,
            lead_columns or {},
        )
    )


def get_latest_versions(rows: DataFrame, rule: VersioningRule) -> DataFrame:
    """Return the first row of each key's latest version, with its ``version`` number."""
    regular_rows, hot_rows = _split_hot_keys(rows, rule)
    latest = (
        _build_unsliced_histories(regular_rows, rule, {})
        .filter("is_latest")
        .drop("is_latest")
    )
    if hot_rows is None:
        return latest
    return latest.unionByName(
        last_by(
            _filter_version_starts(_number_versions_in_slices(hot_rows, rule)),
            rule.key,
            ["version"],
        )
    )


def link_versions(
    versioned: DataFrame, rule: VersioningRule, lead_columns: Mapping[str, str]
) -> DataFrame:
    """Add ``is_latest`` and the ``lead_columns``, which are copied from the key's next version.

    Long histories are partitioned into blocks. The first version of each block is replicated into the
    previous block so that ``lead`` works across the boundary.
    """
    version_block = floor(col("version") / rule.task_rows)
    predecessor_block = floor((col("version") - 1) / rule.task_rows)
    block_window = Window.partitionBy(*rule.key, "block").orderBy("version")
    lead_exprs = {
        name: lead(source).over(block_window) for name, source in lead_columns.items()
    }
    return (
        versioned.withColumn(
            "block", explode(sequence(predecessor_block, version_block))
        )
        .withColumns(
            {"is_latest": lead("version").over(block_window).isNull(), **lead_exprs}
        )
        .filter(col("block") == version_block)
        .drop("block")
    )


def _split_hot_keys(
    rows: DataFrame, rule: VersioningRule
) -> tuple[DataFrame, DataFrame | None]:
    """Return regular-key rows and hot-key rows (or ``None``). Sampling affects only the plan, not the result."""
    if estimate_size_bytes(rows) < _SMALL_INPUT_BYTES:
        return rows, None
    key_hash = xxhash64(*(rule.dealt_by or rule.key))
    sample_rate = min(1.0, _HOT_KEY_SAMPLE_ROWS / rule.task_rows)
    # Unlike DataFrame.sample, this filter is pushed down below parsing, so only sampled rows are parsed.
    sample = rows.filter(F.abs(xxhash64(*rule.order) / 2.0**63) <= sample_rate)
    counts = sample.groupBy(key_hash.alias("key_hash")).count()
    hot_keys = checkpointed(
        counts.filter(col("count") >= rule.task_rows * sample_rate).select("key_hash")
    )
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = broadcast_if_small(hot_keys)
    is_hot = key_hash == col("key_hash")
    return rows.join(hot_keys, is_hot, "left_anti"), rows.join(
        hot_keys, is_hot, "left_semi"
    )


def _build_unsliced_histories(
    rows: DataFrame, rule: VersioningRule, lead_columns: Mapping[str, str]
) -> DataFrame:
    window = Window.partitionBy(*rule.key).orderBy(*rule.order)
    changes = _filter_version_starts(
        _mark_changes(
            rows.repartition(*rule.dealt_by) if rule.dealt_by else rows, window, rule
        )
    )
    return changes.withColumns(
        {
            "version": row_number().over(window),
            **_next_version_columns(window, lead_columns),
        }
    )


def _mark_changes(
    rows: DataFrame, window: WindowSpec, rule: VersioningRule
) -> DataFrame:
    measures = struct(*rule.measures)
    return rows.withColumn(
        "begins_version", ~measures.eqNullSafe(lag(measures).over(window))
    )


def _filter_version_starts(rows: DataFrame) -> DataFrame:
    return rows.filter("begins_version").drop("begins_version")


def _next_version_columns(
    window: WindowSpec, lead_columns: Mapping[str, str]
) -> dict[str, Column]:
    lead_exprs = {
        name: lead(source).over(window) for name, source in lead_columns.items()
    }
    return {"is_latest": lead(lit(False), default=True).over(window), **lead_exprs}


def _number_versions_in_group(
    rows: DataFrame, partition_columns: Sequence[str], rule: VersioningRule
) -> DataFrame:
    window = Window.partitionBy(*partition_columns).orderBy(*rule.order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    version = count_if("begins_version").over(cumulative_window).cast("int")
    return _mark_changes(rows, window, rule).withColumn("version", version)


def _number_versions_in_slices(rows: DataFrame, rule: VersioningRule) -> DataFrame:
    # The first checkpoint avoids rescanning all other keys when sampling range boundaries. The second
    # materializes the slice assignments, which must be identical in both uses below.
    partitioned = checkpointed(rows).repartitionByRange(*rule.key, *rule.order)
    sliced = checkpointed(partitioned.withColumn("slice", spark_partition_id()))
    versioned = _number_versions_in_group(sliced, (*rule.key, "slice"), rule)

    measures = struct(*rule.measures)
    sort_key = struct(*rule.order)
    boundaries = versioned.groupBy(*rule.key, "slice").agg(
        min_by(measures, sort_key).alias("opening"),
        max_by(measures, sort_key).alias("closing"),
        F.max("version").alias("versions"),
    )
    # If a slice's first values match the previous slice's last values, it continues the same version.
    slice_window = Window.partitionBy(*rule.key).orderBy("slice")
    boundaries = boundaries.withColumn(
        "continues", col("opening").eqNullSafe(lag("closing").over(slice_window))
    )
    cumulative_versions = F.sum(col("versions") - col("continues").cast("int")).over(
        slice_window
    )
    join_key = struct(*rule.key, "slice")
    offsets = boundaries.select(
        join_key.alias("place"),
        "continues",
        (cumulative_versions - col("versions")).alias("offset"),
    )

    is_continuation = col("continues") & (col("version") == 1)
    return (
        versioned.withColumn("place", join_key)
        .join(offsets, "place")
        .select(
            *rows.columns,
            (col("begins_version") & ~is_continuation).alias("begins_version"),
            (col("version") + col("offset")).cast("int").alias("version"),
        )
    )
