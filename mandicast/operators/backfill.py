"""Find pending downloads by anti-joining the expected ones against the ledgers or landed files.

Dates are exploded per entity, so expanding a date range needs no join.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    date_format,
    explode,
    format_string,
    inline,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
)

from mandicast.functions.dates import date_spine, day_file
from mandicast.functions.geo import is_located, location_key
from mandicast.functions.paths import LANDING_ROOT
from mandicast.functions.text import lookup, trimmed_or_null
from mandicast.functions.urls import build_url, get_url_parameter
from mandicast.operators.answers import BULLETIN_KEY, bulletin_path
from mandicast.operators.frames import filter_without_pushdown
from mandicast.operators.reports import MAX_LEAD_DAYS
from mandicast.session import repartition_if_small

PRICE_SEARCH_URL = "https://prices.example/search"

# The weather archive lags this many days behind today.
ARCHIVE_LAG_DAYS = 5

# File suffixes that count as a landed daily file for each feed; new downloads use the first.
DAILY_FILE_SUFFIXES = {"trades": [".jsonl.gz", ".jsonl"], "futures": [".zip", ".csv"]}


class WeatherWindow(NamedTuple):
    """The date range of one weather request. ``period`` identifies it in the ledger."""

    period: str
    fetch_mode: str
    start_date: date
    end_date: date


def archive_window(year: int, today: date) -> WeatherWindow:
    """Return the part of ``year`` that is available in the archive as of ``today``."""
    latest_date = today - timedelta(days=ARCHIVE_LAG_DAYS)
    return WeatherWindow(
        str(year), "archive", date(year, 1, 1), min(date(year, 12, 31), latest_date)
    )


def forecast_window(today: date) -> WeatherWindow:
    """Return today's forecast window. Its period is the date, so a new forecast is requested each day."""
    last_day = today + timedelta(days=MAX_LEAD_DAYS)
    return WeatherWindow(today.isoformat(), "forecast", today, last_day)


def find_missing_price_pages(
    commodities: DataFrame,
    ledger: DataFrame,
    start: date,
    end: date,
    url: str = PRICE_SEARCH_URL,
) -> DataFrame:
    """Return the commodity and date pairs whose price page is missing from the collector's ledger."""
    requested = repartition_if_small(
        ledger.select(trimmed_or_null("entry_text").alias("entry"), "collector_id")
    ).select(
        "collector_id",
        get_url_parameter("entry", "Tx_Commodity").alias("code"),
        get_url_parameter("entry", "DateFrom").alias("day_text"),
        get_url_parameter("entry", "DateTo").alias("last_day_text"),
    )
    join_keys = ["collector_id", "code", "day_text"]
    completed = (
        filter_without_pushdown(requested, col("day_text") == col("last_day_text"))
        .select(*join_keys)
        .distinct()
    )
    expected = commodities.withColumn(
        "file_day", explode(date_spine(start, end))
    ).withColumn("day_text", date_format("file_day", "dd-MMM-yyyy"))
    query_params = {
        "Tx_Commodity": col("code"),
        "DateFrom": col("day_text"),
        "DateTo": col("day_text"),
        "Tx_CommodityHead": col("label"),
    }
    return expected.join(completed, join_keys, "left_anti").select(
        "collector_id",
        col("code").alias("commodity_code"),
        "file_day",
        col("label").alias("commodity_name"),
        day_file("file_day", ".jsonl.gz").alias("target_path"),
        build_url(url, query_params).alias("request_url"),
    )


def find_missing_weather_windows(
    markets: DataFrame, ledger: DataFrame, windows: Iterable[WeatherWindow]
) -> DataFrame:
    """For each market with coordinates, return the windows not recorded in any collector's ledger."""
    window_structs = [
        struct(*(lit(value).alias(name) for name, value in window._asdict().items()))
        for window in windows
    ]
    if not window_structs:
        raise ValueError("name an archive year or ask for the forecast")
    market_locations = markets.filter(is_located()).select(
        "market_id", location_key().alias("location_key")
    )
    expected = (
        market_locations.select("*", inline(array(*window_structs)))
        .filter(col("start_date") <= col("end_date"))
        .withColumn("ledger_key", _ledger_key(col("period"), col("fetch_mode")))
    )
    entries = ledger.filter(col("entry_text").contains(".json:"))
    completed = entries.select(
        trimmed_or_null("entry_text").alias("ledger_key")
    ).distinct()
    return expected.join(completed, "ledger_key", "left_anti").select(
        "market_id",
        "ledger_key",
        "location_key",
        "fetch_mode",
        "start_date",
        "end_date",
    )


def weather_ledger_entries(completed_requests: DataFrame) -> DataFrame:
    """Return the distinct ``entry_text`` values that mark these weather requests' windows as complete."""
    forecast_key = _ledger_key(col("start_date").cast("string"), lit("forecast"))
    archive_key = _ledger_key(F.year("start_date"), lit("archive"))
    entry = when(col("fetch_mode") == "forecast", forecast_key).otherwise(archive_key)
    return completed_requests.select(entry.alias("entry_text")).distinct()


def find_missing_bulletins(
    districts: DataFrame, landed: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the district and date pairs for which the collector has no landed bulletin."""
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    expected = districts.select(
        "collector_id",
        col("scope").alias("state_name"),
        col("code").alias("district_name"),
        explode(date_spine(start, end)).alias("bulletin_date"),
    ).withColumn("target_path", bulletin_path())
    completed = landed.select(*BULLETIN_KEY).distinct()
    return expected.join(completed, list(BULLETIN_KEY), "left_anti").select(
        *expected.columns
    )


def find_missing_feed_days(files: DataFrame, start: date, end: date) -> DataFrame:
    """Return the dates for which a collector's trades or futures folder has no non-empty daily file."""
    path_pattern = rf"(?s)^{LANDING_ROOT}([^/]+)/([^/]+)/([^.]*)(.*)"
    part_names = ("feed", "collector_folder", "stem", "ending")
    parts = (
        regexp_extract("file_path", path_pattern, i).alias(name)
        for i, name in enumerate(part_names, start=1)
    )
    feed_files = files.select(*parts, "size_bytes").filter(
        col("feed").isin(*DAILY_FILE_SUFFIXES)
    )

    suffixes = lookup(DAILY_FILE_SUFFIXES, "feed", "array<string>")
    landed = feed_files.filter(
        (col("size_bytes") > 0) & array_contains(suffixes, lower("ending"))
    )
    expected = (
        feed_files.select("feed", "collector_folder")
        .distinct()
        .withColumn("file_day", explode(date_spine(start, end)))
        .withColumn("stem", day_file("file_day"))
    )
    target_path = format_string(
        f"{LANDING_ROOT}%s/%s/%s%s", *part_names[:3], suffixes[0]
    )
    return expected.join(landed, list(part_names[:3]), "left_anti").select(
        "feed", "collector_folder", "file_day", target_path.alias("target_path")
    )


def _ledger_key(period: Column, fetch_mode: Column) -> Column:
    return format_string("%s.json:%s:%s", "location_key", period, fetch_mode)
