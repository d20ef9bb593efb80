"""Build typed, versioned bronze rows from accepted file records and summarize each file's parse result."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    map_contains_key,
    row_number,
    timestamp_micros,
    when,
)

from mandicast.feeds import FETCH_ID_FIELD, FETCH_TIME_FIELD, PRICES, TRADES, WEATHER
from mandicast.functions.hashing import concat_id_parts, record_hash, stable_id
from mandicast.functions.numbers import finite_or_null, plain_decimal, price_number
from mandicast.functions.text import ColumnOrName, place_key, trimmed_or_null
from mandicast.operators import reports
from mandicast.operators.records import WHOLE_FILE, with_lineage, with_quality_flags
from mandicast.operators.versions import VersioningRule, link_versions, versions

# File-level columns needed to build a bronze row from a record.
FILE_COLUMNS = (
    "file_id",
    "modified_at",
    "partition_path",
    "state_name",
    "district_name",
    "place_name_norm",
    "lat",
    "lon",
)
ROW_COUNT_COLUMNS = ("rows_inserted", "rows_updated", "rows_skipped", "rows_rejected")

_FILE_ORDER = ("landed_at", "fetch_id", "file_path", "source_row_number")


def build_typed_records(
    accepted: DataFrame, feed: str, use_fetch_time: bool = False
) -> DataFrame:
    """Return one feed's accepted records with typed columns, quality flags and lineage.

    ``landed_at`` is the file's modification time. With ``use_fetch_time``, a record's own fetch time takes precedence.
    """
    records = with_lineage(with_quality_flags(accepted.filter(col("feed") == feed)))
    fetch_time, fetch_id = (
        col("fields")[name].try_cast("bigint")
        for name in (FETCH_TIME_FIELD, FETCH_ID_FIELD)
    )
    fetch_columns = {
        "landed_at": coalesce(timestamp_micros(fetch_time), "modified_at"),
        "fetch_id": fetch_id,
    }
    arrival_columns = (
        fetch_columns if use_fetch_time else {"landed_at": col("modified_at")}
    )
    return records.withColumns(
        {
            **_RULES[feed].columns(),
            **arrival_columns,
            "partition_hint": col("partition_path"),
        }
    )


def build_row_versions(records: DataFrame, feed: str) -> DataFrame:
    """Return one row per version of a feed's typed records, with its IDs and a link to the superseding version.

    ``row_id`` is derived from the file ID and the record's ID parts. A file may hold several versions with the same
    parts, so all but the first also include an occurrence number. All windows partition on them and share one shuffle.
    """
    feed_rules = _RULES[feed]
    rule = replace(
        feed_rules.versioning,
        key=("id_names", *feed_rules.versioning.key),
        dealt_by=("id_names",),
    )
    keyed = records.withColumns(
        {
            "id_names": concat_id_parts(*feed_rules.id_parts()),
            **feed_rules.versioning_columns(),
        }
    )
    occurrence = row_number().over(
        Window.partitionBy("id_names", "file_id").orderBy("source_row_number")
    )
    suffix = when(occurrence > 1, occurrence.cast("string"))
    versioned = versions(keyed, rule).withColumn(
        "row_id", stable_id(concat_ws("|", "file_id", "id_names", suffix))
    )
    linked = link_versions(
        versioned, rule, {"superseded_by": "row_id", "superseded_at": "landed_at"}
    )
    return linked.withColumn("record_hash", record_hash(rule.measures))


def id_parts(feed: str) -> tuple[ColumnOrName, ...]:
    """Return the key columns in a feed's row IDs. Records that differ in them are versioned independently."""
    return _RULES[feed].id_parts()


def summarize_parse_results(items: DataFrame, row_versions: DataFrame) -> DataFrame:
    """Compute each file's parse status and row counts from its validated items and row versions."""
    is_file_level = col("item_index") == WHOLE_FILE
    validation_stats = items.groupBy("file_id", "feed").agg(
        count_if(col("reason").isNull()).alias("accepted"),
        count_if(col("reason").isNotNull() & ~is_file_level).alias("rows_rejected"),
        bool_or(col("reason") == "payload_error").alias("unreadable"),
        bool_or(is_file_level).alias("skipped"),
        collect_set(when(col("reason").isNull(), col("record_date"))).alias(
            "record_days"
        ),
    )
    change_counts = row_versions.groupBy("file_id").agg(
        count("*").alias("rows_inserted"),
        count_if(col("version") > 1).alias("rows_updated"),
    )
    file_stats = validation_stats.join(change_counts, "file_id", "left").fillna(
        0, ["rows_inserted", "rows_updated"]
    )
    skip_reason = when(col("unreadable"), "payload_error").when(
        col("skipped"), "no_records"
    )
    status = (
        when(col("accepted") == 0, "ERROR")
        .when(col("rows_rejected") > 0, "PARSED_WITH_WARNINGS")
        .otherwise("PARSED")
    )
    rows_skipped = col("accepted") - col("rows_inserted")
    return file_stats.withColumn("rows_skipped", rows_skipped).select(
        "file_id",
        "feed",
        status.alias("parse_status"),
        skip_reason.alias("skip_reason"),
        *ROW_COUNT_COLUMNS,
        "record_days",
    )


def _price_columns() -> dict[str, Column]:
    fields = col("fields")
    string_columns = (*reports.PRICE_NAMES, "commodity_group")
    return {
        **{
            name: trimmed_or_null(fields[PRICES.field(name)]) for name in string_columns
        },
        **{name: price_number(fields[name]) for name in PRICES.measures},
        "market_name_norm": place_key(fields["market_name"]),
        "reported_date": col("record_date"),
    }


def _trade_columns() -> dict[str, Column]:
    fields = col("fields")
    string_columns = (
        "state_name",
        "apmc",
        "commodity",
        "commodity_uom",
        "trade_status",
    )

    def parse_measure(name: str) -> Column:
        # The feed omits measures that are zero, whereas an explicit null means unknown.
        return when(
            map_contains_key(fields, name), price_number(fields[name])
        ).otherwise(0.0)

    return {
        **{name: fields[TRADES.field(name)] for name in string_columns},
        **{name: parse_measure(name) for name in TRADES.measures},
        "apmc_norm": place_key(fields["apmc"]),
        "reported_date": col("record_date"),
    }


def _weather_columns() -> dict[str, Column]:
    def parse_measure(name: str) -> Column:
        number = when(~array_contains("non_numbers", name), col("fields")[name])
        return finite_or_null(number.cast("double"))

    return {
        **{name: parse_measure(name) for name in WEATHER.measures},
        "date_utc": col("record_date"),
    }


def _weather_versioning_columns() -> dict[str, Column]:
    """Build the weather versioning columns. A record without coordinates gets a unique key, so it supersedes none."""
    missing_coordinates = col("lat").isNull() | col("lon").isNull()
    unique_key = when(
        missing_coordinates, concat_id_parts("file_id", "source_row_number")
    )
    return {"unlocated_record": unique_key, "is_observed": reports.is_observed()}


@dataclass(frozen=True)
class _RowRules:
    columns: Callable[[], dict[str, Column]]
    versioning: VersioningRule
    id_parts: Callable[[], tuple[ColumnOrName, ...]]
    versioning_columns: Callable[[], dict[str, Column]] = dict


_RULES = {
    PRICES.name: _RowRules(
        _price_columns,
        VersioningRule(reports.PRICE_KEY, _FILE_ORDER, PRICES.measures),
        lambda: ("market_name", "commodity_name", "variety", "grade", "reported_date"),
    ),
    TRADES.name: _RowRules(
        _trade_columns,
        VersioningRule(reports.TRADE_KEY, _FILE_ORDER, TRADES.measures),
        lambda: ("apmc", "commodity", "reported_date"),
    ),
    WEATHER.name: _RowRules(
        _weather_columns,
        VersioningRule(
            (*reports.WEATHER_KEY, "unlocated_record"),
            ("landed_at", "is_observed", "fetch_id", "file_path", "source_row_number"),
            WEATHER.measures,
        ),
        lambda: ("date_utc", plain_decimal("lat"), plain_decimal("lon")),
        _weather_versioning_columns,
    ),
}
