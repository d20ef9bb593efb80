"""Idempotent jobs that write fetched pages and API responses to landing files.

Prices, trades and weather are written under ``landing/`` in the output directory, with the file names and fields
that the registry and parsers expect, so that directory is itself a landing volume. Prices and trades use one file
per collector and day, ``<feed>/c<collector>/2025/Aug/2025-08-07.jsonl.gz``. Readers and planners rely on this path.

Each job writes its files before updating its ledger. If it fails between the two, the next run repeats the
write as a no-op and then completes the ledger.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    length,
    lit,
    struct,
    substr,
    to_json,
    unix_micros,
)

from mandicast.feeds import (
    FETCH_ID_FIELD,
    FETCH_TIME_FIELD,
    PRICES,
    TRADES,
    WEATHER,
    WEATHER_MEASURES,
    Feed,
)
from mandicast.functions.dates import day_file, month_folder
from mandicast.functions.paths import LANDING_ROOT, to_safe_filename
from mandicast.operators import answers, backfill, pages
from mandicast.operators.frames import last_by, filter_newer_rows, union_batches
from mandicast.session import checkpointed, run_concurrently, repartition_if_small
from mandicast.sources.filesystem import path_exists
from mandicast.sources.landing import write_landing_files
from mandicast.sources.storage import TableSpec, Warehouse, no_rows
from mandicast.sources.tables import (
    FETCH_LEDGER,
    WEATHER_RESPONSES,
    WEB_RESPONSES,
    columns_ddl,
    read_table,
)

# A collector's directory name is this prefix followed by its ID.
COLLECTOR_PREFIX = "c"

_PRICE_TEXT_COLUMNS = (*pages.PRICE_PAGE_CELLS, "commodity_name")
_SHARD_REQUEST_KEY = ["shard_path", "request_id"]

TRADE_LEDGER = TableSpec(
    "trade_ledger",
    "The answers that wrote a collector's trade day",
    "collector_id bigint, file_day date, fetched_at timestamp, response_id bigint",
)
WEATHER_REQUEST_LEDGER = TableSpec(
    "weather_request_ledger",
    "The ledger keys of the weather requests that gave days",
    "entry_text string NOT NULL",
    key=("entry_text",),
)
WEATHER_LEDGER = TableSpec(
    "weather_ledger",
    "The requests that wrote a weather shard",
    "shard_path string, fetched_at timestamp, request_id bigint",
)
LANDED_BULLETINS = TableSpec(
    "landed_bulletins",
    "District bulletins, unchanged, under the path at which each is filed",
    """collector_id bigint, target_path string, response_id bigint, state_name string,
    district_name string, bulletin_date date, size_bytes bigint, fetched_at timestamp, body string,
    year int, month int""",
    key=answers.BULLETIN_KEY,
    partition_by=("year", "month"),
    defaults={"year": "year(bulletin_date)", "month": "month(bulletin_date)"},
)


def read_completed_requests(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Return the union of the collectors' ledger entries and those recorded in the warehouse."""
    ledger_dfs = (
        warehouse.table(spec).read() for spec in (FETCH_LEDGER, WEATHER_REQUEST_LEDGER)
    )
    return union_batches(
        [read_table(warehouse.spark, data_dir, FETCH_LEDGER), *ledger_dfs]
    )


def land_price_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append records from new price pages to the daily files and return all landed records.

    A URL is complete if it is in the collector's ledger or was landed by an earlier run. Pages without a usable
    table are reported and remain eligible for retry.
    """
    warehouse = Warehouse(spark, output_dir)
    responses_df = repartition_if_small(read_table(spark, data_dir, WEB_RESPONSES))
    pages_df = checkpointed(
        pages.read_price_pages(
            responses_df, read_completed_requests(warehouse, data_dir)
        )
    )
    run_concurrently(
        spark,
        lambda: _append_price_records(warehouse, pages.extract_price_records(pages_df)),
        lambda: warehouse.report("bad_price_pages", _select_response_errors(pages_df)),
    )
    landed_urls_df = pages_df.filter("problem IS NULL").selectExpr(
        "collector_id", "url AS entry_text"
    )
    warehouse.table(FETCH_LEDGER).append(landed_urls_df.distinct())
    return _read_landed_prices(warehouse)


def land_trade_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest trade response per collector and day, and return the records from those responses.

    A response overwrites only the file for its collector and day, and only if it is newer than the stored one.
    """
    warehouse = Warehouse(spark, output_dir)
    responses_df = checkpointed(
        answers.parse_trade_responses(read_table(spark, data_dir, WEB_RESPONSES))
    )
    latest_df = answers.get_latest_trade_responses(responses_df)
    run_concurrently(
        spark,
        lambda: write_trade_days(warehouse, latest_df),
        lambda: warehouse.report(
            "empty_trade_answers", _select_response_errors(responses_df)
        ),
    )
    return answers.extract_trade_records(latest_df).drop("fetched_at")


def write_trade_days(warehouse: Warehouse, responses_df: DataFrame) -> None:
    """Write daily trade files, skipping stale responses. Expects at most one response per collector and day."""
    ledger = warehouse.table(TRADE_LEDGER)
    pending_df = filter_newer_rows(
        responses_df, ledger.read(), answers.TRADE_DAY_KEY, pages.FETCH_ORDER
    )
    record = _to_json_record(TRADES, "response_id", answers.TRADE_FIELDS)
    lines_df = answers.extract_trade_records(pending_df).select(
        _daily_file_path(TRADES), "record_no", record
    )
    write_landing_files(lines_df, warehouse.root, ["record_no"])
    ledger.append(pending_df)


def land_weather_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weather responses as monthly shards per location and mode, and return their daily records.

    A newer response overwrites exactly the shards for which it has daily records.
    """
    warehouse = Warehouse(spark, output_dir)
    daily_df = checkpointed(
        answers.extract_daily_weather(
            repartition_if_small(read_table(spark, data_dir, WEATHER_RESPONSES))
        )
    )
    latest_df = answers.get_latest_request_per_shard(daily_df)
    write_weather_months(warehouse, daily_df, latest_df)
    completed_df = read_table(spark, data_dir, WEATHER_RESPONSES).join(
        daily_df, "request_id", "left_semi"
    )
    warehouse.table(WEATHER_REQUEST_LEDGER).append_new(
        backfill.weather_ledger_entries(completed_df)
    )
    return (
        daily_df.join(latest_df, _SHARD_REQUEST_KEY, "left_semi")
        .select(*daily_df.columns)
        .drop("fetched_at")
    )


def write_weather_months(
    warehouse: Warehouse, daily_df: DataFrame, requests_df: DataFrame
) -> None:
    """Write each shard from the daily records of its request in ``requests_df``, skipping stale requests."""
    ledger = warehouse.table(WEATHER_LEDGER)
    pending_df = filter_newer_rows(
        requests_df, ledger.read(), ["shard_path"], answers.REQUEST_ORDER
    )
    folder = concat(month_folder("local_date"), lit("/"))
    filename = to_safe_filename(substr("shard_path", length(folder) + 1))
    lines_df = (
        daily_df.join(pending_df, _SHARD_REQUEST_KEY, "left_semi")
        .withColumn(WEATHER.date_field, col("local_date"))
        .select(
            concat(lit(f"{LANDING_ROOT}{WEATHER.name}/"), folder, filename).alias(
                "file_path"
            ),
            "local_date",
            _to_json_record(
                WEATHER, "request_id", (WEATHER.date_field, *WEATHER_MEASURES)
            ),
        )
    )
    write_landing_files(lines_df, warehouse.root, ["local_date"])
    ledger.append(pending_df)


def land_bulletins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched bulletins that are valid PDFs and return metadata for all stored bulletins."""
    warehouse = Warehouse(spark, output_dir)
    bulletins_table = warehouse.table(LANDED_BULLETINS)
    responses_df = answers.parse_bulletin_responses(
        read_table(spark, data_dir, WEB_RESPONSES)
    )
    latest_df = last_by(
        answers.select_valid_bulletins(responses_df),
        answers.BULLETIN_KEY,
        pages.FETCH_ORDER,
    )
    pending_df = filter_newer_rows(
        latest_df, bulletins_table.read(), answers.BULLETIN_KEY, pages.FETCH_ORDER
    )
    run_concurrently(
        spark,
        lambda: bulletins_table.upsert(pending_df),
        lambda: warehouse.report(
            "bad_bulletins", _select_response_errors(responses_df)
        ),
    )
    return bulletins_table.read().drop(
        "fetched_at", "body", *LANDED_BULLETINS.partition_by
    )


def _append_price_records(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Append records to each daily file, skipping pages it already contains."""
    record = _to_json_record(
        PRICES,
        "response_id",
        ("row_no", "collector_id", "file_day", *_PRICE_TEXT_COLUMNS),
    )
    lines_df = records_df.select(
        _daily_file_path(PRICES), "response_id", "row_no", record
    )
    write_landing_files(
        lines_df, warehouse.root, ["response_id", "row_no"], append_by=FETCH_ID_FIELD
    )


def _read_landed_prices(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    text_ddl = columns_ddl(
        [f"`{PRICES.field(name)}`" for name in _PRICE_TEXT_COLUMNS], "string"
    )
    schema = f"{FETCH_ID_FIELD} bigint, row_no int, collector_id bigint, file_day date, {text_ddl}"
    folder = f"{warehouse.root}{LANDING_ROOT}{PRICES.name}"
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.jsonl.gz", mode="FAILFAST"
    )
    df = (
        reader.json(folder, schema)
        if path_exists(spark, folder)
        else no_rows(spark, schema)
    )
    return df.toDF(
        "response_id", "row_no", "collector_id", "file_day", *_PRICE_TEXT_COLUMNS
    )


def _daily_file_path(feed: Feed) -> Column:
    path_template = f"{LANDING_ROOT}{feed.name}/{COLLECTOR_PREFIX}%d/%s"
    return format_string(
        path_template, "collector_id", day_file("file_day", ".jsonl.gz")
    ).alias("file_path")


def _to_json_record(feed: Feed, fetch_id_col: str, columns: Iterable[str]) -> Column:
    """Serialize a row to JSON with the feed's field names, adding fetch metadata so later fetches supersede it."""
    fetch_metadata = unix_micros("fetched_at").alias(FETCH_TIME_FIELD), col(
        fetch_id_col
    ).alias(FETCH_ID_FIELD)
    fields = (col(name).alias(feed.field(name)) for name in columns)
    return to_json(
        struct(*fields, *fetch_metadata), {"ignoreNullFields": "false"}
    ).alias("record")


def _select_response_errors(responses_df: DataFrame) -> DataFrame:
    return responses_df.select(*pages.RESPONSE_COLUMNS, "problem").dropna(
        subset="problem"
    )


JOBS = (land_price_pages, land_trade_days, land_weather_months, land_bulletins)
