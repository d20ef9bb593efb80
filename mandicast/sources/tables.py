"""Schemas and readers for the raw input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType

from mandicast.feeds import PRICE_MEASURES, TRADE_MEASURES, WEATHER_MEASURES
from mandicast.sources.storage import TableSpec

# By default, the file stream source ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build the DDL for several columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


PRICE_REPORTS = TableSpec(
    "price_reports",
    "Daily market prices as scraped; the primary price source",
    f"""report_id bigint NOT NULL, landed_at timestamp NOT NULL, state_name string,
    district_name string, market_name string, commodity_name string, commodity_group string,
    variety string, grade string, reported_date string, {columns_ddl(PRICE_MEASURES, "string")}""",
    key=("report_id",),
)
TRADE_REPORTS = TableSpec(
    "trade_reports",
    "Spot trades per regulated yard; the second price source",
    f"""trade_id bigint NOT NULL, landed_at timestamp NOT NULL, state_name string, apmc string,
    commodity string, created_at string, {columns_ddl(TRADE_MEASURES, "string")},
    trade_status string, commodity_uom string""",
    key=("trade_id",),
)
FUTURES_QUOTES = TableSpec(
    "futures_quotes",
    "End-of-day futures and option prices; the third price source",
    """ticker_symbol string, trade_date date, crop_name string, contract_type string,
    expiry_date date, price_value double, price_unit string""",
    key=("ticker_symbol", "contract_type", "expiry_date", "trade_date"),
)
WEATHER_READINGS = TableSpec(
    "weather_readings",
    "Observed and forecast daily weather per point",
    f"""reading_id bigint NOT NULL, landed_at timestamp NOT NULL, file_path string NOT NULL,
    lat double, lon double, reading_date string, {columns_ddl(WEATHER_MEASURES, "double")}""",
    key=("reading_id",),
)
MARKETS = TableSpec(
    "markets",
    "The market master as last kept up",
    """market_id string NOT NULL, market_name string NOT NULL, state_name string,
    district_name string, lat double, lon double, resolved_name string, country_code string,
    created_at timestamp""",
    key=("market_id",),
)
GEOCODE_CANDIDATES = TableSpec(
    "geocode_candidates",
    "Answers of a place search",
    """candidate_id bigint NOT NULL, query_text string NOT NULL, candidate_no int NOT NULL,
    display_name string, lat string, lon string, place_class string, place_type string,
    importance double, address struct<country_code: string>""",
    key=("candidate_id",),
)
LANDED_FILES = TableSpec(
    "landed_files",
    "A snapshot of the landing volume, one row per file",
    "file_path string NOT NULL, modified_at timestamp NOT NULL, file_bytes binary NOT NULL",
    key=("file_path",),
)
WEB_RESPONSES = TableSpec(
    "web_responses",
    "Pages and API answers as fetched",
    """response_id bigint NOT NULL, collector_id bigint NOT NULL, page_kind string NOT NULL,
    url string NOT NULL, fetched_at timestamp NOT NULL, http_status int, body string""",
    key=("response_id",),
)
BULLETIN_GRIDS = TableSpec(
    "bulletin_grids",
    "Cell grids cut from district weather bulletins",
    """doc_id bigint NOT NULL, page_no int NOT NULL, table_no int NOT NULL,
    cells array<array<string>> NOT NULL""",
    key=("doc_id", "page_no", "table_no"),
)
WEATHER_RESPONSES = TableSpec(
    "weather_responses",
    "Answers of the weather API, one per request",
    """request_id bigint NOT NULL, fetched_at timestamp NOT NULL, location_key string NOT NULL,
    fetch_mode string NOT NULL, time_zone string NOT NULL, start_date date NOT NULL,
    end_date date NOT NULL, time_start bigint, time_end bigint, interval_s int,
    daily_values array<array<double>>""",
    key=("request_id",),
)
FETCH_LEDGER = TableSpec(
    "fetch_ledger",
    "The collectors' lists of finished requests",
    "collector_id bigint NOT NULL, entry_text string NOT NULL",
    key=("collector_id", "entry_text"),
)


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table exactly as stored."""
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, spec))


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table, replacing NaN and infinite values with null."""
    return _nullify_non_finite(read_raw(spark, data_dir, spec), spec)


def read_stream(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, applying the same cleaning as ``read_table``."""
    reader = spark.readStream.schema(spec.schema).options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _nullify_non_finite(reader.parquet(input_dir), spec)


def _nullify_non_finite(df: DataFrame, spec: TableSpec) -> DataFrame:
    double_columns = [
        column.name for column in spec.schema if column.dataType == DoubleType()
    ]
    return df.withColumns(
        {
            name: expr(f"if(abs({name}) < double('inf'), {name}, NULL)")
            for name in double_columns
        }
    )
