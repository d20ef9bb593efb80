"""Parse the raw price, trade and weather tables and apply their corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    max_by,
    struct,
    when,
    xxhash64,
)

from mandicast.feeds import (
    FORECAST_SUFFIX,
    PRICE_MEASURES,
    TRADE_MEASURES,
    WEATHER_MEASURES,
)
from mandicast.functions.dates import (
    month_start,
    price_date,
    trade_date,
    utc_date,
    weather_date,
)
from mandicast.functions.numbers import price_number
from mandicast.functions.states import state_key
from mandicast.functions.text import is_blank, null_as_empty, place_key, trimmed_or_null
from mandicast.operators.frames import filter_without_pushdown, skew_join
from mandicast.operators.versions import VersioningRule, get_latest_versions, versions

PRICE_NAMES = (
    "state_name",
    "district_name",
    "market_name",
    "commodity_name",
    "variety",
    "grade",
)
PRICE_KEY = (*PRICE_NAMES, "reported_date")
TRADE_KEY = ("state_name", "apmc", "commodity", "reported_date")
WEATHER_KEY = ("lat", "lon", "date_utc")

MAX_LEAD_DAYS = 15

PRICE_VERSIONING = VersioningRule(PRICE_KEY, ("landed_at", "report_id"), PRICE_MEASURES)
TRADE_VERSIONING = VersioningRule(TRADE_KEY, ("landed_at", "trade_id"), TRADE_MEASURES)
# Forecasts sort first within a load, so observations from the same load take precedence.
# Rows for the same point and month repeat their path, coordinates and timestamp, so co-locating them
# improves shuffle compression.
WEATHER_VERSIONING = VersioningRule(
    ("point_month", *WEATHER_KEY),
    ("landed_at", "is_observed", "reading_id"),
    WEATHER_MEASURES,
    dealt_by=("point_month",),
)

_PRICE_VERSION_COLUMNS = ("report_id", "landed_at", *PRICE_KEY, *PRICE_MEASURES)


def parse_price_reports(reports: DataFrame) -> DataFrame:
    """Trim and cast price reports, keeping those with a valid date, a market and a commodity.

    Unparseable measures become null and never cause a row to be dropped.
    """
    parsed = reports.select(
        "report_id",
        "landed_at",
        *(trimmed_or_null(name).alias(name) for name in PRICE_NAMES),
        price_date("reported_date").alias("reported_date"),
        place_key("market_name").alias("market_name_norm"),
        trimmed_or_null("commodity_group").alias("commodity_group"),
        *(price_number(name).alias(name) for name in PRICE_MEASURES),
    )
    return filter_without_pushdown(
        parsed, _all_not_null("reported_date", "market_name", "commodity_name")
    )


def get_rejected_prices(reports: DataFrame) -> DataFrame:
    """Return the raw reports that ``parse_price_reports`` drops, each with a rejection ``reason``."""
    reason = (
        when(null_as_empty("reported_date") == "", "missing_date")
        .when(price_date("reported_date").isNull(), "bad_date")
        .when(is_blank("market_name") | is_blank("commodity_name"), "missing_name")
    )
    return filter_without_pushdown(
        reports.withColumn("reason", reason), _all_not_null("reason")
    )


def parse_trade_reports(reports: DataFrame) -> DataFrame:
    """Return trade reports with a valid date, casting measures and leaving text columns unchanged."""
    parsed = reports.withColumn("reported_date", trade_date("created_at")).select(
        "trade_id",
        "landed_at",
        *TRADE_KEY,
        "commodity_uom",
        *(price_number(name).alias(name) for name in TRADE_MEASURES),
    )
    return filter_without_pushdown(parsed, _all_not_null("reported_date"))


def is_observed() -> Column:
    """Return whether a weather row comes from the archive rather than from a forecast."""
    return ~col("file_path").endswith(FORECAST_SUFFIX)


def filter_dated_weather(readings: DataFrame) -> DataFrame:
    """Parse the reading date into ``date_utc`` and drop readings without a valid date."""
    with_date = readings.withColumn("date_utc", weather_date("reading_date"))
    return filter_without_pushdown(with_date, _all_not_null("date_utc"))


def parse_weather_readings(readings: DataFrame) -> DataFrame:
    """Return weather readings that have coordinates and a valid date."""
    valid_readings = filter_dated_weather(readings.filter(_all_not_null("lat", "lon")))
    return valid_readings.select(
        "reading_id", "landed_at", *WEATHER_KEY, "file_path", *WEATHER_MEASURES
    )


def price_history(
    prices: DataFrame, rule: VersioningRule = PRICE_VERSIONING
) -> DataFrame:
    """Return one row per version of each parsed price, with ``superseded_by`` and ``superseded_at``."""
    lead_columns = {"superseded_by": "report_id", "superseded_at": "landed_at"}
    return versions(prices.select(*_PRICE_VERSION_COLUMNS), rule, lead_columns)


def build_trade_history(trades: DataFrame) -> DataFrame:
    """Return one row per version of each parsed trade, with ``superseded_at``."""
    return versions(trades, TRADE_VERSIONING, {"superseded_at": "landed_at"})


def build_weather_history(readings: DataFrame) -> DataFrame:
    """Return one row per version of the parsed weather for each point and day, with ``superseded_at``."""
    history = versions(
        _prepare_for_versioning(readings),
        WEATHER_VERSIONING,
        {"superseded_at": "landed_at"},
    )
    return history.drop("is_observed", "point_month")


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the latest version of each parsed price."""
    return get_latest_versions(prices.select(*_PRICE_VERSION_COLUMNS), PRICE_VERSIONING)


def current_trades(trades: DataFrame) -> DataFrame:
    """Return the latest version of each parsed trade."""
    return get_latest_versions(trades, TRADE_VERSIONING)


def current_weather(readings: DataFrame) -> DataFrame:
    """Return the latest version of the parsed weather for each point and day."""
    latest = get_latest_versions(_prepare_for_versioning(readings), WEATHER_VERSIONING)
    return latest.drop("landed_at", "is_observed", "point_month")


def classify_merge_outcomes(
    versioned_reports: DataFrame, history: DataFrame
) -> DataFrame:
    """Classify each report as inserted, updated or skipped, given the output of ``number_versions``."""
    begins_version = col("begins_version")
    version = col("version")

    def build_join_key(version_number: Column) -> Column:
        return struct(*PRICE_KEY, version_number.alias("version")).alias("slot")

    outcome = (
        when(~begins_version, "skipped")
        .when(version == 1, "inserted")
        .otherwise("updated")
    )
    outcomes = versioned_reports.select(
        "report_id",
        outcome.alias("outcome"),
        "version",
        build_join_key(version - begins_version.cast("int")),
    )
    previous_versions = history.select(
        build_join_key(version), col("report_id").alias("previous_report_id")
    )
    return outcomes.join(previous_versions, "slot", "left").drop("slot")


def get_prices_as_of(prices: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each parsed price in effect just before ``as_of``, along with its final value."""
    as_of_version = when(col("landed_at") < as_of, col("version"))
    snapshot = (
        versions(prices, PRICE_VERSIONING)
        .groupBy(*PRICE_KEY)
        .agg(
            max_by("report_id", as_of_version).alias("report_id"),
            F.max(as_of_version).alias("version"),
            max_by("modal_price", as_of_version).alias("modal_price"),
            F.max("version").alias("final_version"),
            max_by("modal_price", "version").alias("final_modal_price"),
        )
    )
    other_columns = (name for name in snapshot.columns if name != "report_id")
    return snapshot.filter(_all_not_null("report_id")).select(
        "report_id", *other_columns
    )


def revisions_by_month(prices: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Count late-arriving and revised prices per state and month, and report the maximum delay.

    Each key has exactly one version 1 and at most one version 2, so counting them gives distinct key counts.
    """
    version = col("version")
    delay_days = datediff(utc_date("landed_at"), "reported_date")
    month = month_start("reported_date").alias("month_start")
    return (
        versions(prices, PRICE_VERSIONING)
        .groupBy(state_key("state_name").alias("state_key"), month)
        .agg(
            count_if(version == 1).alias("n_keys"),
            count_if(version == 2).alias("n_revised"),
            F.max(version).alias("max_version"),
            count_if((version == 1) & (delay_days > on_time_days)).alias("n_late"),
            F.max(delay_days).alias("max_settle_days"),
        )
    )


def compute_forecast_errors(readings: DataFrame) -> DataFrame:
    """Compute the mean absolute error by lead time between forecasts and the observations that replaced them."""
    measures = struct("temperature_2m_mean", "precipitation_sum")
    lead_days = datediff("date_utc", utc_date("landed_at"))
    forecasts = readings.filter(
        ~is_observed() & lead_days.between(0, MAX_LEAD_DAYS)
    ).select(*WEATHER_KEY, lead_days.alias("lead_days"), measures.alias("forecast"))
    observations = current_weather(readings).filter(is_observed())
    pairs = skew_join(
        forecasts,
        observations.select(*WEATHER_KEY, measures.alias("seen")),
        WEATHER_KEY,
    )

    def compute_mae(measure: str) -> Column:
        return avg(F.abs(col("forecast")[measure] - col("seen")[measure]))

    return pairs.groupBy("lead_days").agg(
        count("*").alias("n_pairs"),
        compute_mae("temperature_2m_mean").alias("temp_mae"),
        compute_mae("precipitation_sum").alias("precip_mae"),
    )


def _prepare_for_versioning(readings: DataFrame) -> DataFrame:
    """Add ``is_observed`` and ``point_month``. Adding 0.0 normalizes -0.0 so equal coordinates hash identically."""
    point_month = xxhash64(col("lat") + 0.0, col("lon") + 0.0, month_start("date_utc"))
    return readings.withColumns(
        {"is_observed": is_observed(), "point_month": point_month}
    )


def _all_not_null(*columns: str) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
