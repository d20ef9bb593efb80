"""List, fingerprint and read landed files, and build their registry entries."""

from __future__ import annotations

from collections.abc import Collection
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    month,
    unix_micros,
    when,
    year,
)

from mandicast.feeds import FUTURES, JSON_FEEDS, TRADES, WEATHER
from mandicast.functions import paths
from mandicast.functions.dates import utc_date
from mandicast.functions.geo import tile
from mandicast.functions.hashing import metadata_hash
from mandicast.functions.numbers import plain_decimal
from mandicast.functions.text import place_key
from mandicast.operators.frames import skew_join
from mandicast.session import checkpointed, repartition_if_small
from mandicast.sources.contents import with_digests
from mandicast.sources.payloads import PART_COLUMN_NAMES, TextMode, read_payloads
from mandicast.sources.strict_json import IS_DOCUMENT

DATA_FILE_SUFFIXES = (".json", ".jsonl", ".jsonl.gz", ".csv")
# The suffix of a futures archive can be any mix of upper and lower case.
ARCHIVE_SUFFIXES = tuple(map("".join, product(".", "zZ", "iI", "pP")))
MAX_PAYLOAD_BYTES = 100_000_000
# Maps each file identity rule to the hash column used to detect duplicates.
IDENTITY_RULES = {"path": "file_id", "content": "content_hash"}


def list_files(
    files: DataFrame, suffixes: Collection[str] = DATA_FILE_SUFFIXES
) -> DataFrame:
    """Return the data files in the landing zone, with ``feed``, ``file_name`` and the period they cover.

    ``year`` and ``month`` come from the folder names, falling back to the modification time.
    """
    file_name = paths.file_name("file_path")
    modified_date = utc_date("modified_at")
    data_files = files.filter(paths.has_suffix("file_path", suffixes)).withColumns(
        {
            "feed": paths.feed_name("file_path"),
            "file_name": file_name,
            "year": coalesce(paths.folder_year("file_path"), year(modified_date)),
            "month": coalesce(paths.folder_month("file_path"), month(modified_date)),
            "name_date": paths.name_date(file_name),
        }
    )
    return data_files.filter(col("feed") != "")


def filter_feed_files(
    files: DataFrame,
    feeds: Collection[str] = tuple(JSON_FEEDS),
    include_archives: bool = False,
) -> DataFrame:
    """Return the files that belong to ``feeds``: CSV for futures and JSON for the other feeds.

    With ``include_archives``, futures ZIP files are also returned.
    """
    zip_suffixes = ARCHIVE_SUFFIXES if include_archives else ()
    is_valid_format = paths.has_suffix("file_path", (".csv", *zip_suffixes)) == (
        col("feed") == FUTURES
    )
    return list_files(files, (*DATA_FILE_SUFFIXES, *zip_suffixes)).filter(
        col("feed").isin(*feeds) & is_valid_format
    )


def fingerprints(
    files: DataFrame, algorithm: str = "sha256", include_mtime: bool = False
) -> DataFrame:
    """Compute each file's ID, content hash, metadata hash and ``first_copy``, the smallest path with the same content.

    The metadata hash covers path and size, plus the modification time if ``include_mtime`` is set.
    """
    metadata_columns = ["file_path", "size_bytes"] + (
        [unix_micros("modified_at")] if include_mtime else []
    )
    metadata_digest = metadata_hash(*metadata_columns, algorithm=algorithm).alias(
        "metadata_hash"
    )
    hashes = checkpointed(
        with_digests(files, algorithm).select(
            "file_path", "file_id", "content_hash", metadata_digest
        )
    )
    duplicates = (
        hashes.groupBy("content_hash")
        .agg(F.min("file_path").alias("first_copy"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    first_copy = coalesce("first_copy", "file_path").alias("first_copy")
    return skew_join(hashes, duplicates, ["content_hash"], "left").select(
        *hashes.columns, first_copy
    )


def capture(
    files: DataFrame,
    max_bytes: int | None = MAX_PAYLOAD_BYTES,
    text: TextMode = "lines",
) -> DataFrame:
    """Read listed files into one row per ``payload`` part, with the file's format, state, size and ``row_count``.

    JSON feed files whose stored size exceeds ``max_bytes`` are not opened. Like unreadable files, they produce
    one row with a null payload. There is no limit on the decompressed size.
    """
    file_name = col("file_name")
    is_futures = col("feed") == FUTURES
    data_format = (
        when(file_name.endswith(".json"), "json")
        .when(is_futures, "csv")
        .otherwise("jsonl")
    )
    is_too_large = max_bytes is not None and ~is_futures & (
        col("size_bytes") > max_bytes
    )
    needs_first_object = text == "stored" and col("feed") == TRADES.name
    parts = read_payloads(
        files.withColumn("data_format", data_format),
        is_too_large,
        needs_first_object,
        text,
    )

    error = col("problem")
    payload_state = (
        when(error.isNull(), "ok")
        .when(error == "too_large", error)
        .otherwise("read_error")
    )
    return parts.withColumns(
        {
            "payload_state": payload_state,
            "payload_bytes": when(error.isNull(), col("payload_bytes")),
            "row_count": coalesce("row_count", lit(1)),
        }
    )


def build_registry_entries(
    files: DataFrame, max_bytes: int | None = MAX_PAYLOAD_BYTES
) -> DataFrame:
    """Build registry entries for listed files, one row per payload part, excluding the digests.

    Metadata comes from the first record of a trade file and from the name of a weather file. An unreadable
    payload is replaced by an error marker that gives the reason.
    """
    is_weather = col("feed") == WEATHER.name
    entries = capture(files, max_bytes, "stored")
    first_trade = col("first_object")
    geography = paths.parse_filename_geography("file_name")
    error_marker = when(
        col("payload_state") == "too_large",
        format_string("[PAYLOAD_TOO_LARGE: %d bytes]", "size_bytes"),
    ).otherwise(format_string("[READ_ERROR: %s]", "problem"))
    entries = entries.withColumns(
        {
            **{name: when(is_weather, value) for name, value in geography.items()},
            "reported_date": col("name_date"),
            "raw_payload": coalesce("payload", error_marker),
            "country": when(is_weather, geography["country"]).otherwise("IN"),
            "state_name": when(is_weather, geography["state_name"]).otherwise(
                first_trade["state"]
            ),
            "apmc_raw": first_trade["apmc"],
            "apmc_norm": place_key(first_trade["apmc"]),
            "commodity_name": first_trade["commodity"],
            "trade_status": first_trade[TRADES.field("trade_status")],
            "commodity_uom": first_trade[TRADES.field("commodity_uom")],
        }
    )
    geo_type = (
        when(col("place_name_norm") != "", "place_name")
        .when(col("lat").isNotNull(), "latlon")
        .when(is_weather, "unknown")
    )
    entries_with_geo = entries.withColumns(
        {"lat_tile": tile("lat"), "lon_tile": tile("lon"), "geo_type": geo_type}
    )
    return entries_with_geo.withColumn("partition_path", _partition_path()).drop(
        "first_object", "payload"
    )


def extract_payload_parts(
    entries: DataFrame, keep_columns: Collection[str]
) -> DataFrame:
    """Select the ``payload`` parts of registry entries for ``parse_json_items``, flagging whole JSON documents."""
    is_readable = col("payload_state") == "ok"
    is_document = is_readable & (col("data_format") == "json")
    payload = when(is_readable, col("raw_payload")).alias("payload")
    return repartition_if_small(
        entries.select(
            *keep_columns, *PART_COLUMN_NAMES, payload, is_document.alias(IS_DOCUMENT)
        )
    )


def _partition_path() -> Column:
    """Build the suggested partition path for a file's rows: by yard or location if it has one, then by month."""
    yard_prefix = format_string(
        "apmc=%s/state=%s",
        coalesce("apmc_norm", lit("unknown_apmc")),
        coalesce(place_key("state_name"), lit("unknown_state")),
    )
    tiles = (plain_decimal("lat_tile"), plain_decimal("lon_tile"))
    geo_type = col("geo_type")
    location_prefix = (
        when(col("feed") == TRADES.name, yard_prefix)
        .when(
            geo_type == "place_name",
            format_string("place_name_norm=%s", "place_name_norm"),
        )
        .when(geo_type == "latlon", format_string("lat_tile=%s/lon_tile=%s", *tiles))
        .when(geo_type == "unknown", "unknown_place")
    )
    return concat_ws(
        "/", location_prefix, format_string("year=%d/month=%02d", "year", "month")
    )
