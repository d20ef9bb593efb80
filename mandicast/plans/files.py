"""Jobs that inspect, read and reorganise the landing volume without using the file registry.

In this module, ``data_dir`` either contains the ``landed_files`` snapshot table or is the volume itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    map_keys,
    struct,
    substr,
    when,
)

from mandicast.defaults import NOW, RANGE_END, RANGE_START
from mandicast.feeds import FUTURES, JSON_FEEDS, PRICES
from mandicast.functions.numbers import price_number
from mandicast.functions.paths import LANDING_ROOT, MIRROR_ROOT
from mandicast.operators import files, futures, records, trees
from mandicast.operators.frames import filter_without_pushdown
from mandicast.session import broadcast_if_small, checkpointed, run_concurrently
from mandicast.sources.contents import read_content_blocks, with_digests
from mandicast.sources.landing import read_landing
from mandicast.sources.layers import (
    BRONZE_QUARANTINE,
    LARGE_ROW_OPTIONS,
    feed_partitions,
)
from mandicast.sources.payloads import read_payloads
from mandicast.sources.storage import TableSpec, Warehouse
from mandicast.sources.strict_json import parse_json_items

# Envelope keys that may contain an export's records, in order of precedence.
EXPORT_ENVELOPES = ("records", "data")

DAILY_FILE_SUFFIX = ".jsonl.gz"
DAILY_PRICE_SCHEMA = {
    "state_name": "string",
    "market_name": "string",
    "commodity_name": "string",
    "reported_date": "string",
    "arrivals": "double",
    "modal_price": "double",
}

MERGED_TREES = TableSpec(
    "merged_trees",
    "The landing tree with the mirror merged in, once per merge mode; a large file has several blocks",
    """merge_mode string, rel_path string, origin string, size_bytes bigint, action string,
    modified_at timestamp, block_no int, file_bytes binary""",
    key=("merge_mode", "rel_path", "block_no"),
    partition_by=("merge_mode",),
    dealing="as_they_are",
    options=LARGE_ROW_OPTIONS,
)


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] = tuple(JSON_FEEDS),
    modified_since: datetime | None = None,
    include_futures_archives: bool = False,
) -> DataFrame:
    """Recursively list the data files under the given feeds' directories."""
    path_prefix = f"{LANDING_ROOT}{feeds[0]}/" if len(feeds) == 1 else LANDING_ROOT
    feed_files = files.filter_feed_files(
        read_landing(spark, data_dir, path_prefix), feeds, include_futures_archives
    )
    return (
        feed_files.filter(col("modified_at") >= modified_since)
        if modified_since
        else feed_files
    )


def read_futures_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ZIP archives in the futures feed."""
    archives = read_landing(
        spark, data_dir, f"{LANDING_ROOT}{FUTURES}/", files.ARCHIVE_SUFFIXES
    )
    return files.list_files(archives, files.ARCHIVE_SUFFIXES)


def read_daily_items(
    spark: SparkSession, data_dir: str, feed: str, start: date | None, end: date | None
) -> DataFrame:
    """Read items from a feed's compressed files named for a ``file_day`` in the range. Either bound may be None."""
    feed_files = files.list_files(
        read_landing(
            spark, data_dir, f"{LANDING_ROOT}{feed}/", (DAILY_FILE_SUFFIX,), start, end
        )
    )
    file_day = col("file_day")
    daily_files = feed_files.withColumnRenamed("name_date", "file_day")
    in_range = file_day.between(
        coalesce(lit(start), file_day), coalesce(lit(end), file_day)
    )
    daily_files = daily_files.filter(
        in_range & (col("file_name") == concat(file_day, lit(DAILY_FILE_SUFFIX)))
    )
    return records.split_payloads(
        files.capture(daily_files, max_bytes=None), ["file_day"]
    )


def read_feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price, trade and weather files with their payloads."""
    return files.capture(read_feeds(spark, data_dir))


def scan_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing tree's data files with their size and the year, month and date inferred from their paths."""
    data_files = files.list_files(
        read_landing(spark, data_dir, LANDING_ROOT, files.DATA_FILE_SUFFIXES)
    )
    return data_files.select(
        "file_path",
        "feed",
        "file_name",
        "size_bytes",
        "modified_at",
        "year",
        "month",
        "name_date",
    )


def fingerprint_files(
    spark: SparkSession,
    data_dir: str,
    algorithm: str = "sha256",
    with_time: bool = False,
) -> DataFrame:
    """Fingerprint each file by path and content, by content alone and by metadata, and identify its first copy."""
    return files.fingerprints(read_landing(spark, data_dir), algorithm, with_time)


def capture_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read status and row count of each price, trade and weather file."""
    return files.capture(read_feeds(spark, data_dir), text="none").select(
        "file_path",
        "feed",
        "data_format",
        "payload_state",
        "payload_bytes",
        "row_count",
    )


def explode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all readable files into numbered JSON records. Blank and malformed lines are not numbered."""
    items = records.split_payloads(read_feed_payloads(spark, data_dir))
    return items.dropna(subset="source_row_number").select(
        "file_path", "source_row_number", "feed", *_record_columns()
    )


def flag_row_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that are incomplete or have null measures, distinguishing missing fields from null ones."""
    items = records.split_payloads(read_feed_payloads(spark, data_dir))
    return records.with_quality_flags(items.filter(col("fields").isNotNull())).select(
        "file_path",
        "source_row_number",
        "feed",
        "has_nulls",
        "is_complete",
        "null_field_count",
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each file, line and record rejected during parsing, and return them with the rejection reason."""
    payloads = files.capture(with_digests(read_feeds(spark, data_dir)))
    items = records.with_validation_results(
        records.split_payloads(payloads, ["file_id"])
    )
    rejected_df = filter_without_pushdown(items, col("reason").isNotNull())
    quarantine = Warehouse(spark, output_dir).table(BRONZE_QUARANTINE)
    quarantine.append_new(
        rejected_df.withColumnRenamed("item_text", "raw_text"),
        feed_partitions(JSON_FEEDS),
    )
    return quarantine.read().select("file_path", "item_index", "reason", "feed")


def attach_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's raw values, checksum, parse warnings, file id and partition hint."""
    entries = files.build_registry_entries(with_digests(read_feeds(spark, data_dir)))
    passthrough_columns = ["file_id", "partition_path"]
    parts = files.extract_payload_parts(
        checkpointed(entries), [*records.ITEM_SOURCE_COLUMNS, *passthrough_columns]
    )
    items = records.with_validation_results(
        records.split_payloads(parts, passthrough_columns)
    )
    return records.with_lineage(
        filter_without_pushdown(items, col("reason").isNull())
    ).select(
        "file_path",
        col("item_index").alias("record_index"),
        "feed",
        "file_id",
        col("partition_path").alias("partition_hint"),
        "parse_warnings",
        "raw_vars",
        "row_checksum",
    )


def read_date_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = RANGE_START,
    end: date = RANGE_END,
) -> DataFrame:
    """Read records from the daily compressed price files in a date range, skipping files for other days.

    Unreadable files are treated as empty and reported. On a volume, other months' directories are never listed.
    """
    fields = col("fields")
    typed_columns = (
        (price_number(fields[name]) if data_type == "double" else fields[name]).alias(
            name
        )
        for name, data_type in DAILY_PRICE_SCHEMA.items()
    )
    record = struct("file_day", *typed_columns)
    items = checkpointed(
        read_daily_items(spark, data_dir, PRICES.name, start, end).select(
            "file_path",
            "payload_state",
            when(fields.isNotNull(), record).alias("record"),
        )
    )
    unreadable_files = items.filter(col("payload_state") != "ok").drop("record")
    Warehouse(spark, output_dir).report("unreadable_price_files", unreadable_files)
    return items.filter(col("record").isNotNull()).select("record.*")


def convert_json_to_jsonl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the exported JSON documents into JSON Lines, and return the numbered records.

    Each document is split and written by a single task, so its records stay together and in order.
    """
    documents = read_landing(spark, data_dir, f"{LANDING_ROOT}exports/", (".json",))
    payloads = read_payloads(
        documents.withColumn("data_format", lit("json")), envelopes=EXPORT_ENVELOPES
    )
    items = parse_json_items(payloads, ["file_path"])
    numbered_records = items.dropna(subset="record_no").select(
        "file_path", "record_no", *_record_columns()
    )
    numbered_records = checkpointed(numbered_records)
    numbered_records.select("record_json").write.text(
        Warehouse(spark, output_dir).new_edition("exports", "records")
    )
    return numbered_records


def unpack_futures_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the end-of-day report rows from each futures ZIP archive. Failed downloads are reported."""
    payloads = checkpointed(files.capture(read_futures_archives(spark, data_dir)))
    bad_archives = payloads.dropna(subset="problem").select("file_path", "problem")
    Warehouse(spark, output_dir).report("bad_futures_archives", bad_archives)
    report_rows = futures.parse_report_rows(payloads, ["file_path", "member_name"])
    return report_rows.select(
        "file_path", "record_index", "member_name", *futures.REPORT_COLUMNS
    )


def merge_landing_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    modes: Sequence[str] = trees.MERGE_MODES,
    now: datetime = NOW,
) -> DataFrame:
    """Merge the mirror into the landing tree once per conflict resolution mode, and list the merged files.

    The merged files are stored with their contents. Neither input tree is modified.
    """
    source, destination = (
        read_landing(spark, data_dir, root).withColumns(
            {"origin": lit(origin), "rel_path": substr("file_path", lit(len(root) + 1))}
        )
        for origin, root in (("source", MIRROR_ROOT), ("destination", LANDING_ROOT))
    )
    merged_df = checkpointed(trees.merge_trees(source, destination, now, modes))
    contents = read_content_blocks(source.unionByName(destination)).selectExpr(
        "origin",
        "rel_path AS origin_path",
        "modified_at",
        "block_no",
        "content AS file_bytes",
    )
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table(MERGED_TREES)
    run_concurrently(
        spark,
        lambda: table.replace_partitions(
            contents.join(broadcast_if_small(merged_df), ["origin", "origin_path"])
        ),
        lambda: warehouse.report(
            "merge_actions", merged_df.groupBy("merge_mode", "action").count()
        ),
    )
    return merged_df.drop("origin_path")


def merge_mirror(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "skip",
    now: datetime = NOW,
) -> DataFrame:
    """Merge the mirror into the landing tree with one conflict resolution mode. The default is non-destructive."""
    return merge_landing_trees(spark, data_dir, output_dir, [mode], now)


def _record_columns() -> tuple[Column, Column]:
    field_count = array_size(map_keys("fields"))
    return field_count.alias("field_count"), col("item_text").alias("record_json")


JOBS = (
    scan_landing_files,
    fingerprint_files,
    capture_payloads,
    explode_payloads,
    flag_row_quality,
    quarantine_records,
    attach_row_lineage,
    read_date_range,
    convert_json_to_jsonl,
    unpack_futures_archives,
    merge_landing_trees,
    merge_mirror,
)
