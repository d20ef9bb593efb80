"""Incremental maintenance of a table derived from an append-only log.

The log retains every accepted record, including duplicates, because a duplicate becomes a new version if a
late-arriving record sorts just before it. Batches can therefore arrive in any order, and the derived table can
always be rebuilt.

Both tables use the same bucketing by key. The unit of work is a partition: one bucket of one day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from mandicast.functions.text import ColumnOrName
from mandicast.session import broadcast_if_small, checkpointed, run_concurrently
from mandicast.sources.storage import Table

# Maximum batch size for which the 8-byte key hashes are safe to broadcast.
SMALL_BATCH_ROWS = 2_000_000
# Maximum number of rows in a day that is assigned to a single task.
DAY_TASK_ROWS = 2_000_000


def merge_batch(
    batch_df: DataFrame,
    log: Table,
    derived: Table,
    transform: Callable[[DataFrame], DataFrame],
    key: Sequence[ColumnOrName],
    derived_key: Sequence[ColumnOrName] | None = None,
    day: str | None = None,
    reopened: DataFrame | None = None,
    by_day: bool = False,
) -> list[str]:
    """Append a batch's new rows to the log, update ``derived``, and return its affected partitions.

    ``derived`` has one partition column; ``day`` is that column's name in the log, if different. Unaffected
    partitions are neither read nor written. ``transform`` builds derived rows from log rows and must process each
    ``key`` independently. ``reopened`` holds log rows that it now handles differently, such as retracted ones.

    A small batch scans its log partitions once, recomputes only its own keys, and preserves the other rows. A large
    batch recomputes its partitions in full. So does a replayed batch or one with ``reopened`` rows, because an
    earlier attempt may have failed at any point.

    Set ``by_day`` if every grouping in ``transform`` includes the day column. When full partitions are recomputed
    for many moderately sized days, a single shuffle by day then serves all groupings and the write.
    """
    if log.buckets != derived.buckets:
        raise ValueError(
            f"{log.spec.name} and {derived.spec.name} must have the same number of buckets"
        )
    (partition_col,), batch_df = derived.spec.partition_by, log.conform(batch_df)
    affected_df, day = (
        batch_df if reopened is None else batch_df.unionByName(reopened)
    ), day or partition_col
    partition_expr = derived.partition_name(**{partition_col: col(day)})
    partition_counts = (
        affected_df.groupBy(
            log.partition_name(), partition_expr, col(day).cast("string")
        )
        .count()
        .collect()
    )
    if not partition_counts:
        log.create()
        derived.create()
        return []
    log_partitions, partitions, days, row_counts = zip(*partition_counts)
    partitions, day_type = (
        sorted(partitions),
        log.spec.schema[day].dataType.simpleString(),
    )
    day_filter = expr(
        f"{day} IN ({', '.join(f'CAST({value!r} AS {day_type})' for value in set(days))})"
    )

    def read_log() -> DataFrame:
        return log.read(set(log_partitions)).filter(day_filter)

    def recompute_partitions(
        df: DataFrame, changed_df: DataFrame | None = None
    ) -> None:
        table = derived
        if by_day and _can_partition_by_day(df, day):
            table = derived.dealt("whole")
            df = df.repartition(day)
        table.replace(
            table.rows_within(transform(df), partitions), partitions, changed_df
        )

    is_small = sum(row_counts) <= SMALL_BATCH_ROWS
    if not is_small and log.buckets == 1:
        log = log.dealt("as_they_are")
    if not log.exists():
        run_concurrently(
            log.spark,
            lambda: log.append(batch_df),
            lambda: recompute_partitions(batch_df),
        )
        return partitions

    if reopened is None and is_small:
        # Hash collisions are harmless: colliding keys are recomputed together.
        key_hashes_df = broadcast(
            batch_df.select(xxhash64(*key).alias("touched")).distinct()
        )
        prior_df = checkpointed(
            read_log().join(
                key_hashes_df, xxhash64(*key) == col("touched"), "left_semi"
            )
        )
        if prior_df.join(batch_df, list(log.spec.key), "left_semi").isEmpty():
            log.append(batch_df)
            unchanged_df = derived.read(partitions).join(
                key_hashes_df,
                xxhash64(*(derived_key or key)) == col("touched"),
                "left_anti",
            )
            derived.replace(
                derived.conform(transform(prior_df.unionByName(batch_df))).unionByName(
                    unchanged_df
                ),
                partitions,
                affected_df,
            )
            return partitions

    id_cols = list(log.spec.key)
    existing_ids_df = broadcast_if_small(
        batch_df.select(*id_cols).join(read_log(), id_cols, "left_semi")
    )
    log.append(batch_df.join(existing_ids_df, id_cols, "left_anti"))
    recompute_partitions(read_log(), affected_df)
    return partitions


def _can_partition_by_day(df: DataFrame, day: str) -> bool:
    """Return whether each day fits in one task and holds at most one core's share of the rows."""
    max_day_rows, total_rows = (
        df.groupBy(day).count().agg(F.max("count"), F.sum("count")).first()
    )
    return bool(total_rows) and max_day_rows <= min(
        DAY_TASK_ROWS, total_rows / df.sparkSession.sparkContext.defaultParallelism
    )
