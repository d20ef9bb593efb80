"""Track which registered files are active and which have been replaced by new content at the same path.

The registry retains every file and its payload. An *observation* records a path's content when it was read. A
*tombstone* records that a registered file's content is no longer at any path, or that it has reappeared. Both tables
are append-only, and the latest row per path or file takes precedence. A file that is only deleted from the volume
stays active, so old downloads can be purged.

Content that reappears is a new delivery, effective from that time. A file that is only touched keeps its original
timestamp. Tombstones also record whether a file is recalled. A file is active if it is neither replaced nor recalled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when, zeroifnull

from mandicast.feeds import ALL_FEEDS
from mandicast.operators.bloom import bloom_semi_join, apply_bloom_filter
from mandicast.operators.frames import last_by
from mandicast.session import broadcast_if_small, checkpointed, measured
from mandicast.sources.layers import (
    BRONZE_FILE_OBSERVATIONS,
    BRONZE_TOMBSTONES,
    feed_partitions,
)
from mandicast.sources.storage import Table, Warehouse

_IS_INACTIVE = "(is_replaced OR recall_reason IS NOT NULL)"


def get_latest_observations(
    warehouse: Warehouse, feeds: Sequence[str], paths: DataFrame
) -> DataFrame:
    """Return the latest observation of each ``file_path``. Bloom filter false positives may add other paths."""
    table = warehouse.table(BRONZE_FILE_OBSERVATIONS)
    if not table.exists():
        return table.read()
    observations = apply_bloom_filter(
        table.read(feed_partitions(feeds)), paths, "file_path"
    )
    return checkpointed(last_by(observations, ["file_path"], ["sighting_no"]))


def find_other_paths_by_checksum(
    warehouse: Warehouse,
    feeds: Sequence[str],
    entries: DataFrame,
    hashed_files: DataFrame,
) -> DataFrame:
    """Return the latest observation of each path that ever had an entry's checksum, excluding ``hashed_files``."""
    matches = bloom_semi_join(
        warehouse.table(BRONZE_FILE_OBSERVATIONS).read(feed_partitions(feeds)),
        entries,
        "checksum",
    )
    return get_latest_observations(warehouse, feeds, matches).join(
        hashed_files, "file_path", "left_anti"
    )


def record_replacements(
    warehouse: Warehouse,
    feeds: Sequence[str],
    entries: DataFrame,
    current_files: DataFrame,
    run_id: str,
) -> None:
    """Append a tombstone for each registry entry whose replacement status changed.

    ``current_files`` must include every path that may currently contain an entry's content.
    """
    table = warehouse.table(BRONZE_TOMBSTONES)
    join_keys = ["feed", "checksum"]
    tombstones = _get_latest_tombstones(
        apply_bloom_filter(table.read(feed_partitions(feeds)), entries, "file_id")
    )
    tombstones = tombstones.selectExpr(
        "file_id", "is_replaced AS was_replaced", "recall_reason", "tombstone_no"
    )
    current_checksums = current_files.groupBy(*join_keys).agg(
        min_by("modified_at", "file_path").alias("returned_at")
    )
    statuses = (
        entries.join(
            current_checksums.withColumn("is_held", lit(True)), join_keys, "left"
        )
        .join(
            current_files.selectExpr("file_path", "file_id AS successor"),
            "file_path",
            "left",
        )
        .join(tombstones, "file_id", "left")
        .withColumn("is_replaced", col("is_held").isNull())
    )
    changes = statuses.filter("is_replaced != (was_replaced IS TRUE)")
    _append_tombstones(
        table,
        changes.withColumn("replaced_by", when(col("is_replaced"), col("successor"))),
        run_id,
    )


def record_recalls(
    warehouse: Warehouse, entries: DataFrame, reason: str | None, run_id: str
) -> None:
    """Recall the active files in ``entries``. If no ``reason`` is given, clear any existing recalls instead."""
    table = warehouse.table(BRONZE_TOMBSTONES)
    entries = entries.select("feed", "file_path", "file_id")
    tombstones = _get_latest_tombstones(
        apply_bloom_filter(table.read(), entries, "file_id")
    )
    tombstones = tombstones.select(
        "file_id",
        "tombstone_no",
        "is_replaced",
        "replaced_by",
        "returned_at",
        "recall_reason",
    )
    statuses = entries.join(tombstones, "file_id", "left").fillna(
        {"is_replaced": False}
    )
    changes = statuses.filter(
        f"NOT {_IS_INACTIVE}" if reason else "recall_reason IS NOT NULL"
    )
    _append_tombstones(
        table, changes.withColumn("recall_reason", lit(reason).cast("string")), run_id
    )


def get_replaced_files(
    warehouse: Warehouse, feeds: Sequence[str] = ALL_FEEDS
) -> DataFrame:
    """Return the ``file_id`` of each replaced file and the id of its replacement, ``replaced_by``."""
    tombstones = _get_latest_tombstones(
        warehouse.table(BRONZE_TOMBSTONES).read(feed_partitions(feeds))
    )
    return tombstones.filter("is_replaced").select("file_id", "replaced_by")


def filter_active_rows(
    warehouse: Warehouse, rows: DataFrame, feeds: Sequence[str] = ALL_FEEDS
) -> DataFrame:
    """Return the rows whose ``file_id`` is neither replaced nor recalled."""
    table = warehouse.table(BRONZE_TOMBSTONES)
    if not table.exists():
        return rows
    inactive_files = (
        _get_latest_tombstones(table.read(feed_partitions(feeds)))
        .filter(_IS_INACTIVE)
        .select("file_id")
    )
    return rows.join(broadcast_if_small(inactive_files), "file_id", "left_anti").select(
        *rows.columns
    )


def get_active_records(
    warehouse: Warehouse, records: DataFrame, feed: str
) -> DataFrame:
    """Return the records of active files.

    For a redelivered file, ``landed_at`` is set to the redelivery time unless the record has a ``fetch_id``.
    """
    table = warehouse.table(BRONZE_TOMBSTONES)
    if not table.exists():
        return records
    tombstones = _get_latest_tombstones(table.read(feed_partitions([feed])))
    tombstones = tombstones.selectExpr(
        "file_id", f"{_IS_INACTIVE} AS is_out", "returned_at"
    )
    active_records = records.join(
        broadcast_if_small(tombstones), "file_id", "left"
    ).filter("is_out IS NOT TRUE")
    landed_at = coalesce(
        when(col("fetch_id").isNull(), col("returned_at")), "landed_at"
    )
    return active_records.withColumn("landed_at", landed_at).select(*records.columns)


def _append_tombstones(table: Table, changes: DataFrame, run_id: str) -> None:
    """Append each row as a new tombstone, incrementing its ``tombstone_no``."""
    audit_columns = {
        "tombstone_no": zeroifnull("tombstone_no") + 1,
        "run_id": lit(run_id),
    }
    changes, metrics = measured(changes.withColumns(audit_columns), files=count("*"))
    if metrics["files"]:
        table.append(changes)


def _get_latest_tombstones(tombstones: DataFrame) -> DataFrame:
    return last_by(tombstones, ["file_id"], ["tombstone_no"])
