"""Silver layer: corrected prices and cleaned weather, conformed to the market master."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from mandicast.defaults import CLEANING_VERSION
from mandicast.feeds import PRICE_MEASURES
from mandicast.operators import prices, weather
from mandicast.operators.markets import find_nearest_markets
from mandicast.operators.reports import PRICE_KEY, TRADE_KEY
from mandicast.plans.views import Views
from mandicast.session import checkpointed, run_concurrently, measured
from mandicast.sources import layers
from mandicast.sources.storage import TableSpec, Warehouse
from mandicast.sources.tables import WEATHER_READINGS

T = TypeVar("T")

IMPUTATION_METHOD = "carry_forward"

# Matched rows per aggregate-and-write task: enough to avoid small files, but few enough to sort in memory.
_FEWEST_TASK_ROWS = 25_000
_MOST_TASK_ROWS = 400_000


class AggregationSpec(NamedTuple):
    """Configuration for aggregating the current rows of a source keyed by market name into a silver table."""

    table: TableSpec
    columns: tuple[str, ...]
    match: Callable[[DataFrame, DataFrame], DataFrame]
    daily: Callable[[DataFrame], DataFrame]
    report: str
    problems: Callable[[DataFrame], DataFrame]


PRICE_AGGREGATION = AggregationSpec(
    layers.SILVER_PRICES,
    ("landed_at", *PRICE_KEY, *PRICE_MEASURES),
    prices.match_prices,
    prices.daily_prices,
    "unmatched_prices",
    lambda matched_df: matched_df.filter("market_id IS NULL"),
)
TRADE_AGGREGATION = AggregationSpec(
    layers.SILVER_TRADES,
    (*TRADE_KEY, "commodity_uom", "modal_price"),
    prices.match_trades,
    prices.daily_trades,
    "unusable_trades",
    prices.trade_problems,
)


def match_and_aggregate(
    warehouse: Warehouse,
    spec: AggregationSpec,
    current_df: DataFrame,
    markets: DataFrame,
    write: Callable[[DataFrame], T],
    repartition: Callable[[DataFrame, int], DataFrame] | None = None,
) -> T:
    """Match current rows to markets, ``write`` their daily aggregates, and report unusable rows.

    ``repartition`` receives the matched rows and their count, and partitions them before aggregation.
    """
    matched_df, metrics = measured(
        spec.match(current_df.select(*spec.columns), markets), rows_in=count("*")
    )
    write_result, _ = run_concurrently(
        warehouse.spark,
        lambda: write(
            spec.daily(
                repartition(matched_df, metrics["rows_in"])
                if repartition
                else matched_df
            )
        ),
        lambda: warehouse.report(spec.report, spec.problems(matched_df)),
    )
    return write_result


def rebuild_aggregated_table(
    warehouse: Warehouse,
    spec: AggregationSpec,
    current_df: DataFrame,
    markets: DataFrame,
) -> None:
    """Overwrite the table with aggregates of all current rows. The aggregation and the write share one shuffle."""
    table = warehouse.table(spec.table).dealt("as_they_are")
    cores = warehouse.spark.sparkContext.defaultParallelism

    def repartition_by_date(matched_df: DataFrame, row_count: int) -> DataFrame:
        num_partitions = max(
            1,
            min(cores, row_count // _FEWEST_TASK_ROWS),
            -(-row_count // _MOST_TASK_ROWS),
        )
        return matched_df.repartitionByRange(
            num_partitions, "reported_date", "market_id"
        )

    match_and_aggregate(
        warehouse, spec, current_df, markets, table.replace, repartition_by_date
    )


def write_silver_prices(
    warehouse: Warehouse, current_df: DataFrame, markets: DataFrame
) -> None:
    """Rebuild the silver price table from current prices, and report rows with no matching market."""
    rebuild_aggregated_table(warehouse, PRICE_AGGREGATION, current_df, markets)


def write_silver_trades(
    warehouse: Warehouse, current_df: DataFrame, markets: DataFrame
) -> None:
    """Rebuild the silver trade table from current trades, and report unusable yards and units."""
    rebuild_aggregated_table(warehouse, TRADE_AGGREGATION, current_df, markets)


def write_silver_futures(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Rebuild the silver futures table from futures quotes."""
    warehouse.table(layers.SILVER_FUTURES).replace(prices.daily_futures(quotes))


def write_silver_weather(
    warehouse: Warehouse, current_df: DataFrame, points: DataFrame, markets: DataFrame
) -> DataFrame:
    """Rebuild the silver weather table, report unmatched points, and return the point-to-market mapping."""
    point_mapping = map_points_to_markets(points, markets)

    def write_weather() -> None:
        clean_df = weather.clean_weather(
            weather.aggregate_by_market(
                current_df, point_mapping.dropna(subset="market_id")
            )
        )
        warehouse.table(layers.SILVER_WEATHER).replace(weather_rows(clean_df, markets))

    run_concurrently(
        warehouse.spark,
        write_weather,
        lambda: report_unmatched_points(warehouse, point_mapping),
    )
    return point_mapping


def map_points_to_markets(points: DataFrame, markets: DataFrame) -> DataFrame:
    """Map each distinct point to its nearest markets. An unmatched point gets one row with a null ``market_id``."""
    points = checkpointed(points.select("lat", "lon").dropna().distinct())
    return checkpointed(
        points.join(
            find_nearest_markets(points, markets).drop("distance_km"),
            ["lat", "lon"],
            "left",
        )
    )


def report_unmatched_points(warehouse: Warehouse, point_mapping: DataFrame) -> None:
    """Report the points that ``map_points_to_markets`` could not match to a market."""
    warehouse.report(
        "unmatched_weather_points",
        point_mapping.filter("market_id IS NULL").select("lat", "lon"),
    )


def weather_rows(clean_df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add the market coordinates and cleaning metadata required by the silver weather schema."""
    return clean_df.join(
        markets.select("market_id", "lat", "lon"), "market_id"
    ).withColumns(
        {
            "imputed_by": when(col("percent_imputed") > 0, IMPUTATION_METHOD),
            "cleaning_version": lit(CLEANING_VERSION),
        }
    )


def build_silver_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the silver price table: one corrected value per market, crop, day and price type."""
    warehouse = Warehouse(spark, output_dir)
    views = Views(spark, data_dir, warehouse)
    write_silver_prices(warehouse, views.current_prices, views.markets)
    silver_df = warehouse.table(layers.SILVER_PRICES).read()
    return silver_df.select(
        *prices.CROP_DAY_KEY, "price_type", "price_value", "price_unit", "source_ts"
    )


def align_trade_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the silver trade table, matching yards to markets and converting prices to INR per quintal."""
    warehouse = Warehouse(spark, output_dir)
    views = Views(spark, data_dir, warehouse)
    write_silver_trades(warehouse, views.current_trades, views.markets)
    silver_df = warehouse.table(layers.SILVER_TRADES).read()
    return silver_df.select(*prices.CROP_DAY_KEY, "price_value", "n_trades")


def daily_futures_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crop's daily median futures price across contracts, in INR per quintal."""
    return Views(spark, data_dir).daily_futures


def fill_prices_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one daily price per market and crop, preferring primary prices, then spot trades, then futures."""
    return Views(spark, data_dir).filled_prices


def median_merge_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather in standard units, aggregated by median over the points near each market."""
    return Views(spark, data_dir).merged_weather.drop("measured")


def build_silver_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build clean daily weather per market: map points, convert units, aggregate, fill short gaps and flag quality."""
    warehouse = Warehouse(spark, output_dir)
    views = Views(spark, data_dir, warehouse)
    points = views.table(WEATHER_READINGS)
    write_silver_weather(warehouse, views.current_weather, points, views.markets)
    return (
        warehouse.table(layers.SILVER_WEATHER)
        .read()
        .select(
            "market_id",
            "date_utc",
            *weather.SILVER_MEASURES,
            "upstream_files",
            "percent_imputed",
            "quality_flag",
            "is_outlier",
        )
    )


JOBS = (
    build_silver_prices,
    align_trade_prices,
    daily_futures_prices,
    fill_prices_by_source,
    median_merge_weather,
    build_silver_weather,
)
