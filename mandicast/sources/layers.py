"""Table definitions for the bronze, master, silver, gold and metadata layers.

Append-only and rebuilt tables are partitioned by ``year_month``; tables rewritten by corrections are partitioned by
day. Every key includes the date, so a correction stays within its partition and a load rewrites only affected
partitions. Tables that receive corrections are also bucketed by location and expose a change feed to the next layer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

import numpy as np

from mandicast.feeds import (
    FUTURES,
    PRICE_MEASURES,
    PRICES,
    TRADE_MEASURES,
    TRADES,
    WEATHER,
    WEATHER_MEASURES,
)
from mandicast.sources.payloads import PART_SCHEMA
from mandicast.sources.storage import TableSpec
from mandicast.sources.tables import PRICE_REPORTS, columns_ddl

WRITE_TIME = "current_timestamp()"
# Readers load a whole row group at once, so multi-megabyte rows need small row groups and frequent size checks.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}

_PRICE_MEASURES_DDL = columns_ddl(PRICE_MEASURES, "double")
_TRADE_MEASURES_DDL = columns_ddl(TRADE_MEASURES, "double")
_WEATHER_MEASURES_DDL = columns_ddl(WEATHER_MEASURES, "double")
_PRICE_KEY_DDL = """state_name string, district_name string, market_name string NOT NULL,
    commodity_name string NOT NULL, variety string, grade string, reported_date date NOT NULL"""
_WEATHER_FEATURES_DDL = """temp_lag_1 double, temp_lag_7 double, precip_cum_7 double, temp_roll_30 double,
    temp_std_30 double, days_since_rain int, percent_imputed double"""
_CROP_DAY_DDL = (
    "market_id string NOT NULL, crop_id string NOT NULL, date_utc date NOT NULL"
)
_CROP_DAY_KEY = ("market_id", "crop_id", "date_utc")
_MARKET, _POINT = ("market_id",), ("lat", "lon")


def feed_partitions(feeds: Iterable[str]) -> list[str]:
    """Return the partition names for the given feeds in a table partitioned by feed."""
    return [f"feed={feed}" for feed in feeds]


def to_monthly_partitions(partitions: Iterable[str]) -> set[str]:
    """Map daily partitions to the monthly partitions that contain their dates."""
    return {f"year_month={partition.split('=')[1][:7]}" for partition in partitions}


def with_shifted_days(partitions: Iterable[str], offset_days: int) -> list[str]:
    """Return the given daily partitions plus each one shifted by ``offset_days``, deduplicated and sorted."""
    parsed = (partition.split("=") for partition in partitions)
    return sorted(
        {
            f"{column}={np.datetime64(day) + shift}"
            for column, day in parsed
            for shift in (0, offset_days)
        }
    )


def _make_daily_spec(
    name: str,
    purpose: str,
    columns: str,
    key: tuple[str, ...],
    day: str = "date_utc",
    **kwargs,
) -> TableSpec:
    return TableSpec(name, purpose, columns, key, partition_by=(day,), **kwargs)


def _make_monthly_spec(
    name: str,
    purpose: str,
    columns: str,
    key: tuple[str, ...],
    day: str = "date_utc",
    within: tuple[str, ...] = (),
    defaults: Mapping[str, str] | None = None,
    **kwargs,
) -> TableSpec:
    return TableSpec(
        name,
        purpose,
        f"{columns}, year_month string",
        key=key,
        partition_by=(*within, "year_month"),
        defaults={**(defaults or {}), "year_month": f"left(CAST({day} AS string), 7)"},
        **kwargs,
    )


def _make_bronze_specs(
    record_type: str,
    columns: str,
    day: str,
    sort_by: tuple[str, ...],
    bucket_by: tuple[str, ...],
    change_key: tuple[str, ...],
) -> tuple[TableSpec, TableSpec]:
    """Build the specs for a feed's append-only table of accepted records and the versioned table derived from it."""
    common_columns = f"""file_id string NOT NULL, file_path string NOT NULL, landed_at timestamp NOT NULL, fetch_id bigint,
        source_row_number int NOT NULL, country string, {columns}, year int, month int, day int,
        has_nulls boolean, is_complete boolean, null_field_count int, run_id string NOT NULL,
        created_at timestamp"""
    defaults = {part: f"{part}({day})" for part in ("year", "month", "day")}
    defaults |= {"country": "'IN'", "created_at": WRITE_TIME}
    records_spec = _make_monthly_spec(
        f"bronze_{record_type}_records",
        f"Every accepted {record_type} record of the landed files, typed, beside its raw form",
        f"""{common_columns}, raw_vars string, row_checksum string, parse_warnings array<string>,
        partition_hint string""",
        key=("file_id", "source_row_number"),
        day=day,
        bucket_by=bucket_by,
        sort_by=(day, "file_id", "source_row_number"),
        defaults=defaults,
    )
    rows_spec = _make_daily_spec(
        f"bronze_{record_type}_rows",
        f"One row per version of each {record_type} record; unchanged repeats are left out",
        f"""row_id string NOT NULL, {common_columns}, record_hash string NOT NULL, version int,
        is_latest boolean, superseded_by string, superseded_at timestamp""",
        key=("row_id",),
        day=day,
        bucket_by=bucket_by,
        change_key=change_key,
        sort_by=sort_by,
        defaults=defaults,
    )
    return records_spec, rows_spec


def _make_report_digest_spec(feed: str, **key_types: str) -> TableSpec:
    columns = ", ".join(f"{name} {data_type}" for name, data_type in key_types.items())
    key = (*key_types, "date_utc")
    purpose = f"A digest of each place and day in the report table of {feed}, to find what changed there"
    return _make_monthly_spec(
        f"digests_of_{feed}",
        purpose,
        f"{columns}, date_utc date, digest decimal(38)",
        key,
        change_key=key,
    )


# Partitioned by run so that parsing only reads payloads from unfinished runs.
BRONZE_FILES = TableSpec(
    "bronze_files",
    "The registry of landed files of all feeds, each with its whole payload; a long one takes several parts",
    f"""file_id string NOT NULL, checksum string NOT NULL, file_path string NOT NULL,
    file_name string NOT NULL, size_bytes bigint, modified_at timestamp, year int, month int,
    reported_date date, data_format string, payload_state string, raw_payload string, row_count int,
    partition_path string, country string, state_name string, district_name string,
    apmc_raw string, apmc_norm string, commodity_name string, trade_status string,
    commodity_uom string, place_name_raw string, place_name_norm string, lat double, lon double,
    lat_tile double, lon_tile double, geo_type string, ingest_ts timestamp, {PART_SCHEMA}, run_no int,
    feed string NOT NULL, run_id string NOT NULL""",
    key=("file_id", "part_no"),
    partition_by=("feed", "run_id"),
    sort_by=("file_path", "part_no"),
    defaults={"ingest_ts": WRITE_TIME},
    options=LARGE_ROW_OPTIONS,
)
BRONZE_FILE_OBSERVATIONS = TableSpec(
    "bronze_sightings",
    "What each path held whenever it was opened, so that an unchanged file needn't be opened again",
    """file_path string NOT NULL, sighting_no int NOT NULL, size_bytes bigint, modified_at timestamp,
    file_id string NOT NULL, checksum string NOT NULL, feed string NOT NULL""",
    key=("file_path", "sighting_no"),
    partition_by=("feed",),
)
BRONZE_TOMBSTONES = TableSpec(
    "bronze_tombstones",
    "Each time that a registered file was replaced by other content at its path, came back, was recalled or restored",
    """file_id string NOT NULL, tombstone_no int NOT NULL, file_path string NOT NULL, is_replaced boolean NOT NULL,
    replaced_by string, returned_at timestamp, recall_reason string, run_id string NOT NULL, created_at timestamp,
    feed string NOT NULL""",
    key=("file_id", "tombstone_no"),
    partition_by=("feed",),
    defaults={"created_at": WRITE_TIME},
)
BRONZE_APPLIED_TOMBSTONES = TableSpec(
    "bronze_applied_tombstones",
    "The tombstones that the bronze rows already reflect",
    "file_id string NOT NULL, tombstone_no int NOT NULL, parse_run_id string NOT NULL, feed string NOT NULL",
    key=BRONZE_TOMBSTONES.key,
    partition_by=("feed",),
)
BRONZE_FILE_STATUS = TableSpec(
    "bronze_file_status",
    "The registry's parse results, kept apart so that recording one rewrites no payload",
    """file_id string NOT NULL, parse_status string NOT NULL, skip_reason string,
    rows_inserted bigint, rows_updated bigint, rows_skipped bigint, rows_rejected bigint,
    record_days array<date>, is_recovered boolean, parse_run_id string NOT NULL, parsed_at timestamp,
    feed string NOT NULL""",
    key=("file_id",),
    partition_by=("feed",),
    defaults={"is_recovered": "false", "parsed_at": WRITE_TIME},
)
BRONZE_QUARANTINE = TableSpec(
    "bronze_quarantine",
    "Files, lines and records that parsing could not accept",
    """file_id string NOT NULL, file_path string NOT NULL, item_index int NOT NULL,
    reason string NOT NULL, raw_text string, run_id string, created_at timestamp,
    feed string NOT NULL""",
    key=("file_id", "item_index", "reason"),
    partition_by=("feed",),
    defaults={"created_at": WRITE_TIME},
)
BRONZE_PRICE_RECORDS, BRONZE_PRICE_ROWS = _make_bronze_specs(
    "price",
    f"{_PRICE_KEY_DDL}, market_name_norm string, commodity_group string, {_PRICE_MEASURES_DDL}",
    day="reported_date",
    sort_by=("market_name_norm", "commodity_name", "reported_date"),
    bucket_by=("market_name_norm",),
    change_key=(
        "coalesce(market_name_norm, '') AS market_key",
        "reported_date AS date_utc",
    ),
)
BRONZE_TRADE_RECORDS, BRONZE_TRADE_ROWS = _make_bronze_specs(
    "trade",
    f"""state_name string, apmc string, apmc_norm string, commodity string, commodity_uom string,
    trade_status string, reported_date date NOT NULL, {_TRADE_MEASURES_DDL}""",
    day="reported_date",
    sort_by=("apmc_norm", "commodity", "reported_date"),
    bucket_by=("apmc_norm",),
    change_key=("coalesce(apmc_norm, '') AS market_key", "reported_date AS date_utc"),
)
BRONZE_WEATHER_RECORDS, BRONZE_WEATHER_ROWS = _make_bronze_specs(
    "weather",
    f"""state_name string, district_name string, place_name_norm string, lat double, lon double,
    date_utc date NOT NULL, {_WEATHER_MEASURES_DDL}""",
    day="date_utc",
    sort_by=("lat", "lon", "date_utc"),
    bucket_by=_POINT,
    change_key=(*_POINT, "date_utc"),
)
BRONZE_FUTURES_ROWS = _make_monthly_spec(
    "bronze_futures_rows",
    "The lines of the daily futures reports, typed, beside their raw form",
    """row_id string NOT NULL, file_id string NOT NULL, file_path string NOT NULL,
    record_index int NOT NULL, ticker_symbol string, crop_name string, contract_type string,
    price_value double, price_unit string, date_utc date, raw_vars string, row_checksum string,
    parse_warnings array<string>, partition_hint string, run_id string NOT NULL,
    created_at timestamp""",
    key=("file_id", "record_index"),
    change_key=("crop_name", "date_utc"),
    defaults={"created_at": WRITE_TIME},
)
WEATHER_SHARDS = TableSpec(
    "bronze_weather_shards",
    "All dated weather readings as monthly shards",
    f"""reading_id bigint NOT NULL, landed_at timestamp, file_path string NOT NULL,
    place_name_norm string, lat double, lon double, lat_tile double, lon_tile double,
    date_utc date NOT NULL, {_WEATHER_MEASURES_DDL}, year int, month int""",
    key=("reading_id",),
    partition_by=("year", "month"),
    defaults={"year": "year(date_utc)", "month": "month(date_utc)"},
)

PRICE_REPORT_LOG = _make_monthly_spec(
    "bronze_price_report_log",
    "Every accepted price report, typed; the history is derived from it",
    f"""report_id bigint NOT NULL, landed_at timestamp NOT NULL, {_PRICE_KEY_DDL},
    commodity_group string, {_PRICE_MEASURES_DDL}""",
    key=("report_id",),
    day="reported_date",
    bucket_by=("market_name", "commodity_name"),
    sort_by=("reported_date", "report_id"),
)
# The label stream has its own log so that it can progress independently of the price history.
LABEL_REPORT_LOG = replace(
    PRICE_REPORT_LOG, name="bronze_label_report_log", bucket_by=()
)
PRICE_HISTORY = _make_daily_spec(
    "bronze_price_history",
    "One row per version of each reported price",
    f"""report_id bigint NOT NULL, landed_at timestamp NOT NULL, {_PRICE_KEY_DDL}, {_PRICE_MEASURES_DDL},
    version int, is_latest boolean, superseded_by bigint, superseded_at timestamp""",
    key=("report_id",),
    day="reported_date",
    bucket_by=PRICE_REPORT_LOG.bucket_by,
    sort_by=("market_name", "commodity_name", "reported_date"),
)
REJECTED_PRICE_REPORTS = TableSpec(
    "bronze_rejected_price_reports",
    "Price reports that lack a date, market or commodity, as they came",
    f"{PRICE_REPORTS.columns}, reason string NOT NULL",
    key=("report_id",),
)
WEATHER_READING_LOG = _make_monthly_spec(
    "bronze_weather_reading_log",
    "Every located and dated weather reading; the current weather is derived from it",
    f"""reading_id bigint NOT NULL, landed_at timestamp NOT NULL, lat double NOT NULL,
    lon double NOT NULL, date_utc date NOT NULL, file_path string NOT NULL, {_WEATHER_MEASURES_DDL}""",
    key=("reading_id",),
    bucket_by=_POINT,
    sort_by=("date_utc", "reading_id"),
)
CURRENT_WEATHER = _make_daily_spec(
    "bronze_current_weather",
    "The latest version of the weather of each point and day",
    f"""reading_id bigint NOT NULL, lat double NOT NULL, lon double NOT NULL,
    date_utc date NOT NULL, file_path string NOT NULL, {_WEATHER_MEASURES_DDL}, version int""",
    key=("lat", "lon", "date_utc"),
    bucket_by=_POINT,
)
REPORT_DIGESTS = {
    PRICES.name: _make_report_digest_spec(PRICES.name, market_key="string"),
    TRADES.name: _make_report_digest_spec(TRADES.name, market_key="string"),
    WEATHER.name: _make_report_digest_spec(WEATHER.name, lat="double", lon="double"),
    FUTURES: _make_report_digest_spec(FUTURES, crop_id="string"),
}

MARKET_MASTER = TableSpec(
    "market_master",
    "One row per market, with a stable id and coordinates",
    """market_id string NOT NULL, market_name string NOT NULL, state_name string,
    district_name string, lat double, lon double, resolved_name string, country_code string,
    created_at timestamp, country string""",
    key=("market_id",),
    partition_by=("country",),
    defaults={"created_at": WRITE_TIME, "country": "'IN'"},
)
RUN_MARKETS = replace(
    MARKET_MASTER,
    name="silver_markets",
    purpose="The markets that the last run matched its rows to",
    change_key=("market_id", "market_name"),
)

SILVER_PRICES = _make_monthly_spec(
    "silver_prices_daily",
    "One corrected value per market, crop, day and price type",
    f"""price_id string NOT NULL, {_CROP_DAY_DDL}, price_type string NOT NULL, price_value double,
    price_unit string, source string, source_ts timestamp, created_at timestamp""",
    key=(*_CROP_DAY_KEY, "price_type"),
    id_column="price_id",
    bucket_by=_MARKET,
    change_key=_CROP_DAY_KEY,
    defaults={"source": "'prices'", "created_at": WRITE_TIME},
)
SILVER_TRADES = _make_monthly_spec(
    "silver_trades_daily",
    "The spot trade price per market, crop and day, in INR per quintal",
    f"{_CROP_DAY_DDL}, price_value double, n_trades bigint, created_at timestamp",
    key=_CROP_DAY_KEY,
    bucket_by=_MARKET,
    change_key=_CROP_DAY_KEY,
    defaults={"created_at": WRITE_TIME},
)
SILVER_FUTURES = _make_monthly_spec(
    "silver_futures_daily",
    "The futures price per crop and day, in INR per quintal",
    "crop_id string NOT NULL, date_utc date NOT NULL, price_value double, created_at timestamp",
    key=("crop_id", "date_utc"),
    change_key=("crop_id", "date_utc"),
    defaults={"created_at": WRITE_TIME},
)
SILVER_WEATHER = _make_monthly_spec(
    "silver_weather_daily",
    "Clean daily weather per market, in degrees Celsius, mm, percent and m/s",
    f"""weather_id string NOT NULL, market_id string NOT NULL, date_utc date NOT NULL, lat double,
    lon double, {columns_ddl(WEATHER_MEASURES[:13], "double")}, wind_direction_10m_dominant int,
    precip_mm double, precip_alt_mm double, upstream_files array<string>, percent_imputed double,
    quality_flag smallint, is_outlier boolean, imputed_by string, data_source string,
    cleaning_version string NOT NULL, created_at timestamp""",
    key=("market_id", "date_utc"),
    id_column="weather_id",
    bucket_by=_MARKET,
    change_key=("market_id", "date_utc"),
    defaults={"data_source": "'weather'", "created_at": WRITE_TIME},
)
MODAL_PRICES = _make_daily_spec(
    "silver_modal_prices",
    "The modal price per market, crop and day, as kept current by the label stream",
    f"{_CROP_DAY_DDL}, price_value double",
    key=_CROP_DAY_KEY,
)

PRICE_LABELS = _make_daily_spec(
    "gold_price_labels",
    "Each modal price, and how it had changed 7 days later",
    f"{_CROP_DAY_DDL}, price_t double, price_t7 double, target_pct_change_7d double",
    key=_CROP_DAY_KEY,
)
GOLD_FEATURES = _make_monthly_spec(
    "gold_features",
    "Model-ready features and the 7-day label, one snapshot per feature version",
    f"""{_CROP_DAY_DDL}, feature_id string NOT NULL, {_WEATHER_FEATURES_DDL},
    day_of_year int, doy_sin double, doy_cos double, price_t double,
    target_pct_change_7d double, feature_generation_ts timestamp, upstream_silver_version string,
    lineage_json string, feature_version string NOT NULL""",
    key=("feature_version", *_CROP_DAY_KEY),
    id_column="feature_id",
    within=("feature_version",),
    bucket_by=_MARKET,
    defaults={"feature_generation_ts": WRITE_TIME},
)
GOLD_CHANGES = TableSpec(
    "gold_changes",
    "The gold rows that each run inserted, updated or deleted, with their values afterwards",
    f"""{_CROP_DAY_DDL}, change_type string NOT NULL, old_price double, old_target double, price_t double,
    target_pct_change_7d double, {_WEATHER_FEATURES_DDL}, feature_version string NOT NULL, run_id string NOT NULL""",
    key=("feature_version", "run_id", *_CROP_DAY_KEY),
    partition_by=("feature_version", "run_id"),
)
PREDICTIONS = _make_monthly_spec(
    "gold_predictions",
    "Predicted prices, per model version",
    f"""{_CROP_DAY_DDL}, target_date date, price_t double, predicted_change double,
    predicted_price double, scored_at timestamp, model_version string NOT NULL""",
    key=("model_version", *_CROP_DAY_KEY),
    within=("model_version",),
    defaults={"scored_at": WRITE_TIME},
)
PREDICTION_HISTORY = TableSpec(
    "gold_prediction_history",
    "What was predicted on each scoring day, from what was known then; never changed afterwards",
    f"""{_CROP_DAY_DDL}, target_date date, price_t double, predicted_change double, predicted_price double,
    model_version string NOT NULL, scoring_day date NOT NULL""",
    key=("scoring_day", *_CROP_DAY_KEY),
    partition_by=("scoring_day",),
)
# Lineage rows arrive already ordered, and the table is too large for another shuffle or sort.
GOLD_LINEAGE = _make_monthly_spec(
    "gold_lineage",
    "The landed files behind the price, label and weather of each gold row",
    f"{_CROP_DAY_DDL}, role string NOT NULL, file_path string NOT NULL, file_id string, feature_version string NOT NULL",
    key=("feature_version", *_CROP_DAY_KEY, "role", "file_path"),
    within=("feature_version",),
    dealing="as_they_are",
    sort_by=("year_month",),
)

TABLE_MANIFEST = TableSpec(
    "metadata_table_manifest",
    "What each table is for, and when it was last checked against its data",
    """purpose string, primary_keys string, partitioning string, row_count bigint,
    last_verified timestamp, table_name string NOT NULL""",
    key=("table_name",),
    partition_by=("table_name",),
    defaults={"last_verified": WRITE_TIME},
)
SCHEMA_REGISTRY = TableSpec(
    "metadata_schema_registry",
    "Each table's columns, with their meaning and how often they are null",
    """column_name string NOT NULL, column_no int, data_type string, is_nullable boolean,
    column_default string, description string, row_count bigint, null_count bigint,
    schema_version string NOT NULL, created_at timestamp, table_name string NOT NULL""",
    key=("table_name", "column_name"),
    partition_by=("table_name",),
    defaults={"created_at": WRITE_TIME},
)
RUN_LOG = TableSpec(
    "metadata_run_log",
    "One line per monitored run",
    """run_date date NOT NULL, rows_bronze bigint, rows_silver bigint, rows_gold bigint,
    imputed_pct double, mae double, notes string, run_id string NOT NULL""",
    key=("run_id",),
    file_format="csv",
    options={"header": "true", "multiLine": "true"},
)

LAYERS = {
    "bronze": (
        BRONZE_FILES,
        BRONZE_FILE_STATUS,
        BRONZE_QUARANTINE,
        BRONZE_PRICE_RECORDS,
        BRONZE_PRICE_ROWS,
        BRONZE_TRADE_RECORDS,
        BRONZE_TRADE_ROWS,
        BRONZE_WEATHER_RECORDS,
        BRONZE_WEATHER_ROWS,
        BRONZE_FUTURES_ROWS,
    ),
    "master": (MARKET_MASTER,),
    "silver": (SILVER_PRICES, SILVER_TRADES, SILVER_FUTURES, SILVER_WEATHER),
    "gold": (GOLD_FEATURES, PREDICTIONS),
    "metadata": (TABLE_MANIFEST, SCHEMA_REGISTRY),
}
