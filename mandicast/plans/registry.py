"""The first bronze stage: register each landed file once, along with its payload."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when, zeroifnull

from mandicast.defaults import LAST_LOAD
from mandicast.feeds import ALL_FEEDS, JSON_FEEDS, PRICES, TRADES, WEATHER
from mandicast.functions.text import lookup
from mandicast.operators.bloom import bloom_semi_join
from mandicast.operators.files import (
    IDENTITY_RULES,
    MAX_PAYLOAD_BYTES,
    build_registry_entries,
)
from mandicast.operators.frames import first_by, last_by, union_batches
from mandicast.plans.files import read_feeds
from mandicast.plans.replacements import (
    get_latest_observations,
    find_other_paths_by_checksum,
    record_replacements,
)
from mandicast.session import broadcast_if_small, run_concurrently, measured
from mandicast.sources.contents import with_digests
from mandicast.sources.layers import (
    BRONZE_FILES,
    BRONZE_FILE_OBSERVATIONS,
    feed_partitions,
)
from mandicast.sources.storage import Partitions, Warehouse, new_run_id, read_json_lines
from mandicast.sources.tables import columns_ddl

STAGE = "register"

_LISTING_COLUMNS = ["file_path", "size_bytes", "modified_at"]
_IDENTITY_COLUMNS = ["feed", "file_path", "file_id", "checksum"]
# SQL expressions for a single file's contribution to each manifest total.
_MANIFEST_TOTALS = {
    "files_scanned": "1",
    "files_ingested": "outcome = 'ingested'",
    "files_skipped": "outcome = 'skipped'",
    "files_unreadable": "(payload_state != 'ok') IS TRUE",
    "rows_ingested": "zeroifnull(row_count)",
}


def read_registry(
    warehouse: Warehouse, partitions: Partitions | None = None
) -> DataFrame:
    """Return one row per registered file, with the first part of its payload."""
    return warehouse.table(BRONZE_FILES).read(partitions).filter(col("part_no") == 0)


def register_files(
    warehouse: Warehouse,
    files: DataFrame,
    run_id: str,
    feeds: Sequence[str] = ALL_FEEDS,
    identity_rule: str = "path",
    rehash: bool = False,
    max_payload_bytes: int = MAX_PAYLOAD_BYTES,
) -> DataFrame:
    """Register the new files in the listing for ``feeds``, write the manifest, and return its totals.

    Files with a known path, size and modification time are skipped without being read, unless ``rehash`` is set.
    A registered file whose path now has different content is marked as replaced. Each step is idempotent, and file
    observations are written last.
    """
    if identity_rule not in IDENTITY_RULES:
        raise ValueError(
            f"unknown identity rule {identity_rule!r}; use one of {tuple(IDENTITY_RULES)}"
        )
    run_no = lookup(
        {feed: warehouse.run_number(run_id, feed) for feed in feeds}, "feed", "int"
    )
    observations = get_latest_observations(warehouse, feeds, files)
    hashed = with_digests(
        files if rehash else files.join(observations, _LISTING_COLUMNS, "left_anti")
    )
    hashed = hashed.select(
        *_LISTING_COLUMNS,
        "feed",
        "file_id",
        col(IDENTITY_RULES[identity_rule]).alias("checksum"),
    )
    hashed = hashed.join(
        observations.selectExpr("file_path", "checksum AS held_before", "sighting_no"),
        "file_path",
        "left",
    )
    hashed, hashed_metrics = measured(hashed, files=count("*"))
    if hashed_metrics["files"]:
        related, has_related = _find_related_entries(warehouse, feeds, hashed)
        # Deduplicate new files by feed and checksum, keeping the first path.
        dedup_keys = ["feed", "checksum"]
        new_files = first_by(
            hashed.join(related, dedup_keys, "left_anti"), dedup_keys, ["file_path"]
        )

        def append_entries() -> None:
            to_register = files.join(
                broadcast_if_small(
                    new_files.select(*_LISTING_COLUMNS, "file_id", "checksum")
                ),
                _LISTING_COLUMNS,
            )
            audit_columns = {"run_id": lit(run_id), "run_no": run_no}
            warehouse.table(BRONZE_FILES).append(
                build_registry_entries(to_register, max_payload_bytes).withColumns(
                    audit_columns
                )
            )

        get_current_files = partial(
            measured,
            last_by(hashed, ["file_path"], ["modified_at", "file_id"]),
            files=count("*"),
        )
        _, (current_files, current_metrics) = run_concurrently(
            warehouse.spark, append_entries, get_current_files
        )
        if has_related or current_metrics != hashed_metrics:
            other_paths = (
                [find_other_paths_by_checksum(warehouse, feeds, related, hashed)]
                if identity_rule == "content"
                else []
            )
            entries = related.union(new_files.select(*_IDENTITY_COLUMNS))
            record_replacements(
                warehouse,
                feeds,
                entries,
                union_batches([current_files, *other_paths]),
                run_id,
            )
        new_observations = current_files.join(
            observations, [*_LISTING_COLUMNS, "checksum"], "left_anti"
        )
        warehouse.table(BRONZE_FILE_OBSERVATIONS).append(
            new_observations.withColumn("sighting_no", zeroifnull("sighting_no") + 1)
        )
    return _write_manifest(warehouse, files, run_id, feeds)


def register_in_two_runs(
    warehouse: Warehouse,
    files: DataFrame,
    feeds: Sequence[str],
    cutoff: datetime,
    identity_rule: str = "path",
) -> DataFrame:
    """Register files modified before ``cutoff``, then all files, and return the totals as ``run_no`` 1 and 2."""
    scans = {"before": files.filter(col("modified_at") < cutoff), "after": files}
    totals = (
        register_files(
            warehouse, scan, f"{name}-{cutoff:%Y%m%dT%H%M%S}", feeds, identity_rule
        )
        for name, scan in scans.items()
    )
    return union_batches(
        df.withColumn("run_no", lit(run_no)) for run_no, df in enumerate(totals, 1)
    )


def register_landed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    feeds: Sequence[str] = ALL_FEEDS,
    identity_rule: str = "path",
    modified_since: datetime | None = None,
    rehash: bool = False,
) -> DataFrame:
    """Register the feeds' new files in a single ingestion run, and return outcome counts per feed.

    Only files with a new path, size or modification time are read. ``rehash`` reads all to detect in-place changes.
    """
    warehouse = Warehouse(spark, output_dir)
    files = read_feeds(spark, data_dir, feeds, modified_since)
    return register_files(
        warehouse, files, run_id or new_run_id(), feeds, identity_rule, rehash
    )


def register_price_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = LAST_LOAD,
) -> DataFrame:
    """Register price files in two runs (before ``cutoff``, then all), and return the registry."""
    return _build_registry_in_two_runs(
        spark, data_dir, output_dir, PRICES.name, cutoff
    ).select(
        "file_path",
        "file_id",
        "run_no",
        "file_name",
        "size_bytes",
        "year",
        "month",
        "reported_date",
        "data_format",
        "payload_state",
        "row_count",
        "partition_path",
    )


def register_trade_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = LAST_LOAD,
) -> DataFrame:
    """Register trade files in two runs, and return the registry with metadata from each file's first record."""
    return _build_registry_in_two_runs(
        spark, data_dir, output_dir, TRADES.name, cutoff
    ).select(
        "file_path",
        "file_id",
        "run_no",
        "year",
        "month",
        "data_format",
        "row_count",
        "state_name",
        "apmc_raw",
        "apmc_norm",
        "commodity_name",
        "trade_status",
        "commodity_uom",
        "partition_path",
    )


def register_weather_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = LAST_LOAD,
) -> DataFrame:
    """Register weather files in two runs, and return the registry with the location parsed from each file name."""
    return _build_registry_in_two_runs(
        spark, data_dir, output_dir, WEATHER.name, cutoff
    ).select(
        "file_path",
        "file_id",
        "run_no",
        "year",
        "month",
        "row_count",
        "country",
        "state_name",
        "district_name",
        "place_name_raw",
        "place_name_norm",
        "lat",
        "lon",
        "lat_tile",
        "lon_tile",
        "geo_type",
        "partition_path",
    )


def ingest_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = LAST_LOAD,
) -> DataFrame:
    """Ingest the files in two runs under each file identity rule, and return the manifest totals."""
    root = Warehouse(spark, output_dir)
    files = read_feeds(spark, data_dir)

    def ingest(rule: str) -> DataFrame:
        totals = register_in_two_runs(
            Warehouse(spark, root.path(f"by_{rule}")),
            files,
            tuple(JSON_FEEDS),
            cutoff,
            rule,
        )
        count_columns = (
            name for name in totals.columns if name not in ("feed", "run_no")
        )
        return totals.select(
            "feed", lit(rule).alias("identity_rule"), "run_no", *count_columns
        )

    return union_batches(
        run_concurrently(spark, *(partial(ingest, rule) for rule in IDENTITY_RULES))
    )


def _find_related_entries(
    warehouse: Warehouse, feeds: Sequence[str], hashed_files: DataFrame
) -> tuple[DataFrame, bool]:
    """Return registry entries matching a hashed file's path, checksum or previous checksum, and whether any exist."""
    entries = read_registry(warehouse, feed_partitions(feeds)).select(
        *_IDENTITY_COLUMNS
    )
    if not warehouse.table(BRONZE_FILES).exists():
        return entries, False
    lookup_keys = hashed_files.select(
        explode(array("file_path", "checksum", "held_before")).alias("mark")
    )
    related = bloom_semi_join(
        entries.withColumn("mark", explode(array("file_path", "checksum"))),
        lookup_keys.dropna(),
        "mark",
    )
    related, metrics = measured(
        related.select(*_IDENTITY_COLUMNS).distinct(), files=count("*")
    )
    return related, metrics["files"] > 0


def _write_manifest(
    warehouse: Warehouse, files: DataFrame, run_id: str, feeds: Sequence[str]
) -> DataFrame:
    added = read_registry(
        warehouse, [f"{feed}/run_id={run_id}" for feed in feed_partitions(feeds)]
    )

    def build_totals_expr(feed: str) -> Column:
        return array(
            *(
                F.expr(f"sum(if(feed = '{feed}', bigint({expr}), 0))")
                for expr in _MANIFEST_TOTALS.values()
            )
        )

    outcomes = _get_file_outcomes(files, added)
    counts = warehouse.write_manifest_files(
        run_id, STAGE, outcomes, **{feed: build_totals_expr(feed) for feed in feeds}
    )
    totals = (
        {"feed": feed, **dict(zip(_MANIFEST_TOTALS, counts[feed]))} for feed in feeds
    )
    path = warehouse.finish_stage(
        run_id, STAGE, (row for row in totals if row["files_scanned"])
    )
    return read_json_lines(
        warehouse.spark, path, f"feed string, {columns_ddl(_MANIFEST_TOTALS, 'bigint')}"
    )


def _get_file_outcomes(scanned_files: DataFrame, added: DataFrame) -> DataFrame:
    details = added.select("file_path", "file_id", "payload_state", "row_count")
    is_skipped = col("file_id").isNull()
    return (
        scanned_files.select("file_path", "feed")
        .join(details, "file_path", "left")
        .withColumn("outcome", when(is_skipped, "skipped").otherwise("ingested"))
        .withColumn("reason", when(is_skipped, "already_ingested"))
    )


def _build_registry_in_two_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: str,
    cutoff: datetime,
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    register_in_two_runs(warehouse, read_feeds(spark, data_dir, [feed]), [feed], cutoff)
    return read_registry(warehouse, feed_partitions([feed]))


JOBS = (
    register_landed_files,
    register_price_files,
    register_trade_files,
    register_weather_files,
    ingest_manifest,
)
