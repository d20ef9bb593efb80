"""The second bronze stage: parse each registered file once into typed rows.

Valid records are written to an append-only table, from which the affected row versions are recomputed.
A file's status is written last, so after a failure at any point the file is still pending and a retry
creates no duplicates. Late-arriving files are ordered correctly in the version history.

Records from a replaced file remain in that table, but its tombstone excludes them from the row versions. The affected
versions are recomputed along with the new files, so the rows always match a full reload of the volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    when,
)

from mandicast.defaults import LAST_ARCHIVE_LOAD, LAST_PARSE, SMALL_PAYLOAD_LIMIT_BYTES
from mandicast.feeds import ALL_FEEDS, FUTURES, JSON_FEEDS, PRICES, TRADES, WEATHER
from mandicast.functions.hashing import stable_id
from mandicast.functions.paths import has_suffix
from mandicast.operators import bronze_rows, files, futures, records
from mandicast.operators.bloom import apply_bloom_filter
from mandicast.operators.bronze_rows import ROW_COUNT_COLUMNS
from mandicast.operators.frames import union_batches
from mandicast.operators.intervals import single_day_intervals
from mandicast.operators.reports import PRICE_KEY
from mandicast.plans.backlog import Backlog
from mandicast.plans.files import read_feeds, read_futures_archives
from mandicast.plans.incremental import merge_batch
from mandicast.plans.registry import read_registry, register_files, register_in_two_runs
from mandicast.plans.replacements import (
    get_replaced_files,
    get_active_records,
    filter_active_rows,
)
from mandicast.session import (
    broadcast_if_small,
    checkpointed,
    run_concurrently,
    measured,
    repartition_if_small,
)
from mandicast.sources import layers
from mandicast.sources.contents import with_digests
from mandicast.sources.publishing import publish_view
from mandicast.sources.storage import Partitions, Warehouse, new_run_id

STAGE, RECOVERY_STAGE = "parse", "recover"

# Maps each JSON feed to its (valid records table, row versions table).
FEED_TABLES = {
    PRICES.name: (layers.BRONZE_PRICE_RECORDS, layers.BRONZE_PRICE_ROWS),
    TRADES.name: (layers.BRONZE_TRADE_RECORDS, layers.BRONZE_TRADE_ROWS),
    WEATHER.name: (layers.BRONZE_WEATHER_RECORDS, layers.BRONZE_WEATHER_ROWS),
}

WEATHER_VIEW_COLUMNS = (
    "row_id",
    "file_id",
    "place_name_norm",
    "lat",
    "lon",
    "date_utc",
)

_PASSTHROUGH_COLUMNS = (*records.ITEM_SOURCE_COLUMNS, *bronze_rows.FILE_COLUMNS)


def parse_files(
    warehouse: Warehouse,
    run_id: str,
    feeds: Sequence[str] = ALL_FEEDS,
    modified_before: datetime | None = None,
    futures_headers: Mapping[str, str] = futures.REPORT_HEADERS,
    by_fetch_time: bool = False,
) -> None:
    """Parse the given feeds' pending files, apply new tombstones, mark both as processed, and write the manifest.

    Use ``by_fetch_time`` for files written by the landing jobs, whose records include a fetch timestamp.
    """
    backlog = Backlog(warehouse, feeds)
    (pending, pending_feeds), tasks = backlog.pending(modified_before), []
    tombstones, affected_by_feed = _find_unapplied_tombstones(warehouse, feeds)
    if json_feeds := [
        feed for feed in JSON_FEEDS if feed in pending_feeds or feed in affected_by_feed
    ]:
        parts = files.extract_payload_parts(
            pending.filter(col("feed").isin(*json_feeds)), _PASSTHROUGH_COLUMNS
        )
        tasks.append(
            partial(
                _parse_json_files,
                warehouse,
                parts,
                json_feeds,
                run_id,
                affected_by_feed,
                by_fetch_time,
            )
        )
    if FUTURES in affected_by_feed:
        _reprocess_records(warehouse, FUTURES, affected_by_feed[FUTURES])
    if FUTURES in pending_feeds:
        tasks.append(
            partial(_load_futures_reports, warehouse, pending, futures_headers, run_id)
        )

    audit_columns = {"parse_run_id": lit(run_id)}
    if results := run_concurrently(warehouse.spark, *tasks):
        warehouse.table(layers.BRONZE_FILE_STATUS).append(
            union_batches(results).withColumns(audit_columns)
        )
    if not modified_before:
        backlog.settle()
    if affected_by_feed:
        warehouse.table(layers.BRONZE_APPLIED_TOMBSTONES).append(
            tombstones.withColumns(audit_columns)
        )
    if WEATHER.name in feeds:
        _publish_weather(warehouse)
    _write_manifest(warehouse, run_id, STAGE)


def apply_tombstones(warehouse: Warehouse, run_id: str) -> None:
    """Apply new tombstones to the rows of all feeds without parsing pending files."""
    tombstones, affected = _find_unapplied_tombstones(warehouse, ALL_FEEDS)
    if affected:
        run_concurrently(
            warehouse.spark,
            *(
                partial(_reprocess_records, warehouse, *item)
                for item in affected.items()
            ),
        )
        warehouse.table(layers.BRONZE_APPLIED_TOMBSTONES).append(
            tombstones.withColumn("parse_run_id", lit(run_id))
        )


def parse_oversized_files(
    warehouse: Warehouse, landed_files: DataFrame, run_id: str
) -> None:
    """Parse the files in ``landed_files`` that the registry flagged as too large to store.

    The registry flag is unchanged. Files modified or deleted since registration are not parsed.
    """
    oversized = read_registered_files(warehouse).filter(
        "payload_state = 'too_large' AND is_recovered IS NOT TRUE"
    )
    oversized = broadcast_if_small(
        oversized.select("file_path", *bronze_rows.FILE_COLUMNS)
    )
    hashed_files = with_digests(
        landed_files.drop("modified_at").join(oversized, "file_path", "left_semi")
    )
    # Each file is read by a single task, so rebalance to parse its parts in parallel.
    parts = files.capture(
        hashed_files.join(oversized, ["file_path", "file_id"]), max_bytes=None
    ).hint("rebalance")
    results = _parse_json_files(warehouse, parts, tuple(JSON_FEEDS), run_id, {})
    recovered = results.withColumns(
        {"is_recovered": lit(True), "parse_run_id": lit(run_id)}
    )
    warehouse.table(layers.BRONZE_FILE_STATUS).upsert(recovered)
    _publish_weather(warehouse)
    _write_manifest(warehouse, run_id, RECOVERY_STAGE)


def read_registered_files(warehouse: Warehouse) -> DataFrame:
    """Read the registry with each file's parse status (``PENDING`` until parsed), row counts and replacement."""
    status = warehouse.table(layers.BRONZE_FILE_STATUS).read()
    entries = read_registry(warehouse).join(status, ["feed", "file_id"], "left")
    entries = entries.join(
        get_replaced_files(warehouse).withColumn("is_replaced", lit(True)),
        "file_id",
        "left",
    )
    return entries.fillna(
        {
            "parse_status": "PENDING",
            "is_replaced": False,
            **dict.fromkeys(ROW_COUNT_COLUMNS, 0),
        }
    )


def read_latest_rows(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read the latest version of each bronze row for a JSON feed."""
    return warehouse.table(FEED_TABLES[feed][1]).read().filter("is_latest")


def read_futures_rows(
    warehouse: Warehouse, archives: bool = False, partitions: Partitions | None = None
) -> DataFrame:
    """Read the bronze rows of active CSV futures reports, including zipped reports if ``archives`` is set."""
    rows = warehouse.table(layers.BRONZE_FUTURES_ROWS).read(partitions)
    return filter_active_rows(
        warehouse,
        rows if archives else rows.filter(col("file_path").endswith(".csv")),
        [FUTURES],
    )


def parse_price_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Register and parse new price files, and return every version of the bronze price rows."""
    columns = (*PRICE_KEY, "market_name_norm", "commodity_group", *PRICES.measures)
    return _build_row_versions(
        PRICES.name, columns, spark, data_dir, output_dir, run_id
    )


def parse_trade_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Register and parse new trade files, and return every version of the bronze trade rows."""
    dimensions = (
        "state_name",
        "apmc",
        "apmc_norm",
        "commodity",
        "commodity_uom",
        "reported_date",
    )
    return _build_row_versions(
        TRADES.name,
        (*dimensions, *TRADES.measures),
        spark,
        data_dir,
        output_dir,
        run_id,
    )


def parse_weather_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Register and parse new weather files, and return every version of the bronze weather rows."""
    columns = ("place_name_norm", "lat", "lon", "date_utc", *WEATHER.measures)
    return _build_row_versions(
        WEATHER.name, columns, spark, data_dir, output_dir, run_id
    )


def load_futures_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    headers: Mapping[str, str] = futures.REPORT_HEADERS,
) -> DataFrame:
    """Register and load new futures reports, and return the bronze futures rows.

    ``headers`` specifies the source report header for each column.
    """
    warehouse = Warehouse(spark, output_dir)
    run_id = run_id or new_run_id()
    register_files(warehouse, read_feeds(spark, data_dir, [FUTURES]), run_id, [FUTURES])
    parse_files(warehouse, run_id, [FUTURES], futures_headers=headers)
    return read_futures_rows(warehouse).select(
        "file_path", "record_index", "file_id", *futures.REPORT_COLUMNS
    )


def load_futures_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = LAST_ARCHIVE_LOAD,
) -> DataFrame:
    """Register zipped futures reports in two runs (before ``cutoff``, then all), load them, and return their rows.

    They share a bronze table with the CSV reports. An archive with no rows appears once, with its error.
    """
    warehouse = Warehouse(spark, output_dir)
    register_in_two_runs(
        warehouse, read_futures_archives(spark, data_dir), [FUTURES], cutoff
    )
    parse_files(warehouse, new_run_id(), [FUTURES])
    archives = read_registered_files(warehouse).filter(
        has_suffix("file_path", files.ARCHIVE_SUFFIXES)
    )
    archives = filter_active_rows(warehouse, archives, [FUTURES])
    rows = archives.join(
        warehouse.table(layers.BRONZE_FUTURES_ROWS).read(),
        ["file_id", "file_path"],
        "left",
    )
    error = when(col("payload_state") != "ok", col("raw_payload")).otherwise(
        col("skip_reason")
    )
    return rows.select(
        "file_path",
        coalesce("record_index", lit(records.WHOLE_FILE)).alias("record_index"),
        "row_id",
        "file_id",
        "run_no",
        "year",
        "month",
        "parse_status",
        error.alias("parse_error"),
        *futures.REPORT_COLUMNS,
    )


def load_oversize_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    max_payload_bytes: int = files.MAX_PAYLOAD_BYTES,
) -> DataFrame:
    """Register and parse new files, then load those over the payload limit and return their per-record outcomes.

    The outcome is ``rejected``, ``skipped`` (duplicate), ``inserted`` (first version) or ``updated`` (later version).
    The resulting version history matches a load with no limit.
    """
    warehouse = Warehouse(spark, output_dir)
    run_id = run_id or new_run_id()
    feeds = tuple(JSON_FEEDS)
    landed_files = read_feeds(spark, data_dir)
    register_files(
        warehouse, landed_files, run_id, feeds, max_payload_bytes=max_payload_bytes
    )
    parse_files(warehouse, run_id, feeds)
    parse_oversized_files(warehouse, landed_files, run_id)
    return _get_record_outcomes(
        warehouse, read_registry(warehouse).filter("payload_state = 'too_large'")
    )


def recover_oversize_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``load_oversize_files`` with a registry payload limit of a few kilobytes."""
    return load_oversize_files(
        spark, data_dir, output_dir, max_payload_bytes=SMALL_PAYLOAD_LIMIT_BYTES
    )


def parse_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    modified_before: datetime = LAST_PARSE,
) -> DataFrame:
    """Register all JSON feed files, parse those older than ``modified_before``, and return each file's status."""
    warehouse = Warehouse(spark, output_dir)
    run_id = run_id or new_run_id()
    register_files(warehouse, read_feeds(spark, data_dir), run_id, tuple(JSON_FEEDS))
    parse_files(warehouse, run_id, tuple(JSON_FEEDS), modified_before)
    entries = read_registered_files(warehouse).filter(col("feed").isin(*JSON_FEEDS))
    return entries.select(
        "file_path", "feed", "parse_status", "skip_reason", *ROW_COUNT_COLUMNS
    )


def _get_record_outcomes(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Derive the load outcome of each record in the given registered files from the stored history."""
    join_keys = ["file_id", "source_row_number"]
    version_columns = ("row_id", "version", "is_latest")
    accepted = (
        warehouse.table(spec).read().select(*join_keys)
        for spec, _ in FEED_TABLES.values()
    )
    versions = union_batches(
        warehouse.table(spec).read().select(*join_keys, *version_columns)
        for _, spec in FEED_TABLES.values()
    )
    quarantined = (
        warehouse.table(layers.BRONZE_QUARANTINE)
        .read()
        .filter("item_index >= 0 AND reason != 'broken_line'")
    )
    rejected = quarantined.selectExpr(
        "file_id", "item_index + 1 AS source_row_number", "reason"
    )
    outcome = (
        when(col("reason").isNotNull(), "rejected")
        .when(col("version").isNull(), "skipped")
        .when(col("version") == 1, "inserted")
        .otherwise("updated")
    )
    return (
        union_batches([*accepted, rejected])
        .join(
            broadcast_if_small(entries.select("file_id", "file_path", "feed")),
            "file_id",
        )
        .join(versions, join_keys, "left")
        .select(
            "file_path",
            "source_row_number",
            "feed",
            outcome.alias("outcome"),
            *version_columns,
        )
    )


def _find_unapplied_tombstones(
    warehouse: Warehouse, feeds: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the unapplied tombstones and a mapping from each affected feed to those files' stored records."""
    table = warehouse.table(layers.BRONZE_TOMBSTONES)
    partitions = layers.feed_partitions(feeds)
    if not table.exists():
        return table.read(), {}
    applied, status = map(
        warehouse.table, (layers.BRONZE_APPLIED_TOMBSTONES, layers.BRONZE_FILE_STATUS)
    )
    unapplied = table.read(partitions).join(
        applied.read(partitions), list(table.spec.key), "left_anti"
    )
    unapplied, metrics = measured(unapplied, feeds=collect_set("feed"))

    def read_affected_records(feed: str) -> DataFrame:
        record_table = warehouse.table(
            FEED_TABLES[feed][0] if feed in FEED_TABLES else layers.BRONZE_FUTURES_ROWS
        )
        file_ids = broadcast_if_small(
            unapplied.filter(col("feed") == feed).select("file_id").distinct()
        )
        parsed = checkpointed(
            status.read(layers.feed_partitions([feed])).join(
                file_ids, "file_id", "left_semi"
            )
        )
        days = single_day_intervals(
            parsed.select(explode("record_days").alias("date_utc"))
        )
        # An interrupted run may have written a file's records without the status row needed for partition pruning.
        months = (
            record_table.partitions_between(days)
            if file_ids.join(parsed, "file_id", "left_anti").isEmpty()
            else None
        )
        return checkpointed(
            record_table.read(months).join(file_ids, "file_id", "left_semi")
        )

    affected = run_concurrently(
        warehouse.spark,
        *(partial(read_affected_records, feed) for feed in metrics["feeds"]),
    )
    return unapplied, dict(zip(metrics["feeds"], affected))


def _reprocess_records(warehouse: Warehouse, feed: str, stored: DataFrame) -> None:
    """Reprocess stored records affected by a tombstone. Futures are unversioned, so only their change log is updated."""
    if feed == FUTURES:
        futures_table = warehouse.table(layers.BRONZE_FUTURES_ROWS)
        futures_table.changes.add(stored.selectExpr(*futures_table.spec.change_key))
        return
    _merge_versions(warehouse, feed, stored.limit(0), stored)
    if feed == WEATHER.name:
        _publish_weather(warehouse)


def _merge_versions(
    warehouse: Warehouse, feed: str, new_records: DataFrame, reopened: DataFrame | None
) -> DataFrame:
    """Append new records, recompute the versions affected by them or ``reopened``, and return the rewritten rows."""

    def build_versions(stored_records: DataFrame) -> DataFrame:
        return bronze_rows.build_row_versions(
            get_active_records(warehouse, stored_records, feed), feed
        )

    record_table, row_table = map(warehouse.table, FEED_TABLES[feed])
    return row_table.read(
        merge_batch(
            new_records,
            record_table,
            row_table,
            build_versions,
            bronze_rows.id_parts(feed),
            reopened=reopened,
        )
    )


def _publish_weather(warehouse: Warehouse) -> None:
    publish_view(
        warehouse, warehouse.table(layers.BRONZE_WEATHER_ROWS), WEATHER_VIEW_COLUMNS
    )


def _write_manifest(warehouse: Warehouse, run_id: str, stage: str) -> None:
    stage_filter = (col("parse_run_id") == run_id) & (
        col("is_recovered") == (stage == RECOVERY_STAGE)
    )
    statuses = warehouse.table(layers.BRONZE_FILE_STATUS).read()
    totals = warehouse.write_manifest_files(
        run_id,
        stage,
        statuses.filter(stage_filter),
        files_parsed=count("*"),
        files_failed=count_if(col("parse_status") == "ERROR"),
        **{name: coalesce(F.sum(name), lit(0)) for name in ROW_COUNT_COLUMNS},
    )
    warehouse.finish_stage(run_id, stage, [totals])


def _parse_json_files(
    warehouse: Warehouse,
    parts: DataFrame,
    feeds: Sequence[str],
    run_id: str,
    reopened: Mapping[str, DataFrame],
    by_fetch_time: bool = False,
) -> DataFrame:
    raw_items = records.split_payloads(parts, bronze_rows.FILE_COLUMNS)
    items = checkpointed(records.with_validation_results(raw_items)).withColumn(
        "run_id", lit(run_id)
    )
    accepted = items.filter(col("reason").isNull())
    rejected = items.filter(col("reason").isNotNull()).withColumnRenamed(
        "item_text", "raw_text"
    )

    def quarantine_rejected() -> None:
        quarantine = warehouse.table(layers.BRONZE_QUARANTINE)
        existing = apply_bloom_filter(
            quarantine.read(layers.feed_partitions(feeds)), rejected, "file_id"
        )
        quarantine.append(
            rejected.join(existing, list(quarantine.spec.key), "left_anti")
        )

    def write_versions(feed: str) -> DataFrame:
        typed_records = bronze_rows.build_typed_records(accepted, feed, by_fetch_time)
        return _merge_versions(
            warehouse, feed, typed_records, reopened.get(feed)
        ).select("file_id", "version")

    _, *row_versions = run_concurrently(
        warehouse.spark,
        quarantine_rejected,
        *(partial(write_versions, feed) for feed in feeds),
    )
    return bronze_rows.summarize_parse_results(items, union_batches(row_versions))


def _load_futures_reports(
    warehouse: Warehouse, pending: DataFrame, headers: Mapping[str, str], run_id: str
) -> DataFrame:
    reports = pending.filter(col("feed") == FUTURES)
    readable = repartition_if_small(
        reports.filter(col("payload_state") == "ok")
    ).withColumn("payload", col("raw_payload"))
    parsed_rows = futures.parse_report_rows(
        readable, ["file_id", "file_path", "partition_path"], headers
    )
    rows = checkpointed(parsed_rows).withColumns(
        {
            "row_id": stable_id("file_id", "record_index"),
            "partition_hint": col("partition_path"),
            "run_id": lit(run_id),
        }
    )
    warehouse.table(layers.BRONZE_FUTURES_ROWS).append_new(rows)
    return futures.summarize_load_results(reports.filter(col("part_no") == 0), rows)


def _build_row_versions(
    feed: str,
    columns: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_id: str | None,
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    run_id = run_id or new_run_id()
    register_files(warehouse, read_feeds(spark, data_dir, [feed]), run_id, [feed])
    parse_files(warehouse, run_id, [feed])
    _, row_table = FEED_TABLES[feed]
    return (
        warehouse.table(row_table)
        .read()
        .select(
            "file_path",
            "source_row_number",
            "row_id",
            "file_id",
            *columns,
            "has_nulls",
            "is_complete",
            "null_field_count",
            "version",
            "is_latest",
            "superseded_by",
            "record_hash",
        )
    )


JOBS = (
    parse_price_files,
    parse_trade_files,
    parse_weather_files,
    load_futures_files,
    load_futures_archives,
    load_oversize_files,
    recover_oversize_files,
    parse_manifest,
)
