"""Apply the cleaning rules to each distinct name, date and number in the feeds.

Values are aggregated first, so each rule runs once per distinct string rather than once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from mandicast.feeds import PRICE_MEASURES
from mandicast.functions import dates, numbers, text
from mandicast.functions.states import state_key
from mandicast.operators.frames import union_batches
from mandicast.operators.quality import value_counts
from mandicast.sources.tables import (
    MARKETS,
    PRICE_REPORTS,
    TRADE_REPORTS,
    WEATHER_READINGS,
    read_table,
)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct market name with its join key, location-key part and file-name part."""
    market_names = read_table(spark, data_dir, PRICE_REPORTS).select("market_name")
    return value_counts(market_names, "n_rows").withColumns(
        {
            "place_key": text.place_key("market_name"),
            "key_part": text.key_part("market_name"),
            "file_part": text.file_part("market_name"),
        }
    )


def canonical_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each state spelling in the feeds and the market master to its canonical name."""
    state_names = union_batches(
        read_table(spark, data_dir, spec).select("state_name")
        for spec in (PRICE_REPORTS, TRADE_REPORTS, MARKETS)
    )
    return value_counts(state_names, "n_rows").withColumn(
        "state_key", state_key("state_name")
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string in the feeds with every source's date parser."""
    date_columns = (
        (PRICE_REPORTS, "reported_date"),
        (TRADE_REPORTS, "created_at"),
        (WEATHER_READINGS, "reading_date"),
    )
    raw_dates = union_batches(
        read_table(spark, data_dir, spec).select(col(column_name).alias("raw_text"))
        for spec, column_name in date_columns
    )
    return value_counts(raw_dates, "n_rows").withColumns(
        {
            "price_date": dates.price_date("raw_text"),
            "trade_date": dates.trade_date("raw_text"),
            "weather_date": dates.weather_date("raw_text"),
            "general_date": dates.general_date("raw_text"),
        }
    )


def standardize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct measure string in the price reports with all three number parsers."""
    reports = read_table(spark, data_dir, PRICE_REPORTS)
    raw_values = reports.select(explode(array(*PRICE_MEASURES)).alias("raw_text"))
    return value_counts(raw_values, "n_values").withColumns(
        {
            "price_number": numbers.price_number("raw_text"),
            "station_number": numbers.station_number("raw_text"),
            "bulletin_number": numbers.bulletin_number("raw_text"),
        }
    )


JOBS = (normalize_names, canonical_states, standardize_dates, standardize_numbers)
