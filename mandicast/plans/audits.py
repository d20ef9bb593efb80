"""Audits of the feeds and layers: coverage, source agreement, constraints and quality gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandicast.defaults import FEATURE_VERSION
from mandicast.functions.dates import price_date, weather_date
from mandicast.operators import features, futures, prices, quality
from mandicast.operators.frames import union_batches
from mandicast.operators.geocoding import PLACE_COLUMNS
from mandicast.operators.markets import IDENTITY_COLUMNS, with_identity_keys
from mandicast.operators.reports import PRICE_KEY, WEATHER_KEY
from mandicast.plans.files import capture_payloads
from mandicast.plans.views import Views
from mandicast.session import checkpointed
from mandicast.sources.storage import Warehouse
from mandicast.sources.tables import (
    FUTURES_QUOTES,
    PRICE_REPORTS,
    TRADE_REPORTS,
    WEATHER_READINGS,
    read_table,
)


def audit_state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per state in the trade and price feeds."""
    trade_reports, price_reports = (
        read_table(spark, data_dir, spec) for spec in (TRADE_REPORTS, PRICE_REPORTS)
    )
    return quality.state_coverage(trade_reports, price_reports)


def list_futures_symbols(
    spark: SparkSession, data_dir: str, normalize: bool = True
) -> DataFrame:
    """List the distinct traded futures symbols in sorted order to show which crops the exchange covers."""
    return futures.distinct_symbols(
        read_table(spark, data_dir, FUTURES_QUOTES), normalize
    )


def compare_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trade and futures prices with primary prices to assess whether they can be used to fill gaps."""
    views = Views(spark, data_dir)
    return prices.source_agreement(
        views.modal_prices, views.daily_trades, views.daily_futures
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each crop's monthly price quantiles, for use in setting outlier thresholds."""
    return quality.price_quantiles(Views(spark, data_dir).typed_prices)


def flag_extreme_prices(
    spark: SparkSession, data_dir: str, factor: float = 4.0
) -> DataFrame:
    """Return current prices at least ``factor`` times above or below their crop's monthly median, for manual review."""
    current_prices = Views(spark, data_dir).current_prices.select(
        "report_id", *PRICE_KEY, "modal_price"
    )
    outliers = quality.extreme_prices(checkpointed(current_prices), factor)
    return outliers.select(*current_prices.columns, "median_price", "ratio")


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of markets reporting each crop, per month and overall, to detect failing downloads."""
    return quality.market_coverage(Views(spark, data_dir).typed_prices)


def check_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the uniqueness, not-null and foreign key constraints that file-based tables don't enforce.

    Returns the totals for each check and writes the violating keys to a report.
    """
    views = Views(spark, data_dir)
    markets = with_identity_keys(views.markets)
    # Both checks on the parsed prices reuse these counts, so the reports are parsed only once.
    price_key_counts = quality.count_by_key(views.typed_prices, PRICE_KEY)
    place_counts = with_identity_keys(
        quality.count_by_key(price_key_counts, PLACE_COLUMNS)
    )
    readings = views.table(WEATHER_READINGS).withColumn(
        "date_utc", weather_date("reading_date")
    )
    has_date = price_date("reported_date").isNotNull()
    checks = {
        "market_id_unique": quality.check_unique_keys(markets, ["market_id"]),
        "market_identity_unique": quality.check_unique_keys(markets, IDENTITY_COLUMNS),
        "price_key_unique": quality.check_unique_keys(price_key_counts, PRICE_KEY),
        "weather_key_unique": quality.check_unique_keys(readings, WEATHER_KEY),
        "futures_key_unique": quality.check_unique_keys(
            views.table(FUTURES_QUOTES), FUTURES_QUOTES.key
        ),
        "price_date_not_null": quality.check_row_rule(
            views.table(PRICE_REPORTS), ["report_id"], has_date
        ),
        "price_market_known": quality.check_foreign_keys(
            place_counts, IDENTITY_COLUMNS, markets
        ),
    }
    findings = checkpointed(quality.union_findings(checks))
    violations = findings.dropna(subset="violating_key").drop("rows_checked")
    Warehouse(spark, output_dir).report("constraint_violations", violations)
    return quality.summarize_checks(findings, list(checks))


def check_quality_gates(
    spark: SparkSession, data_dir: str, feature_version: str = FEATURE_VERSION
) -> DataFrame:
    """Evaluate the quality gates for all layers: rows per file, weather days per month and label coverage."""
    views = Views(spark, data_dir)
    # Date coverage doesn't depend on measure values, so versioning and median aggregation are skipped.
    market_readings = views.typed_weather.join(views.places, ["lat", "lon"])
    labels = features.price_labels(views.filled_prices)
    return union_batches(
        [
            quality.rows_per_file_gate(capture_payloads(spark, data_dir)),
            quality.days_per_month_gate(
                market_readings.select("market_id", "date_utc").distinct()
            ),
            quality.label_coverage_gate(labels, features.LABEL, feature_version),
        ]
    )


JOBS = (
    audit_state_coverage,
    list_futures_symbols,
    compare_price_sources,
    approx_price_quantiles,
    flag_extreme_prices,
    approx_market_coverage,
    check_constraints,
    check_quality_gates,
)
