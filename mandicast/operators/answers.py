"""Parse fetched API responses into rows: daily trades, yard lists, bulletins and weather series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    format_string,
    get,
    greatest,
    least,
    lit,
    lower,
    month,
    octet_length,
    posexplode,
    sequence,
    size,
    try_make_timestamp,
    try_reflect,
    unix_date,
    unix_seconds,
    when,
    year,
)

from mandicast.feeds import FORECAST_SUFFIX, TRADE_MEASURES, TRADES, WEATHER_MEASURES
from mandicast.functions.dates import SECONDS_PER_DAY, month_folder, parse_date
from mandicast.functions.numbers import finite_or_null
from mandicast.functions.text import empty_as_null, file_part
from mandicast.functions.urls import get_url_parameter
from mandicast.operators.frames import first_by, filter_without_pushdown, last_by
from mandicast.operators.pages import (
    FETCH_ORDER,
    RESPONSE_COLUMNS,
    filter_responses_by_kind,
    filter_successful_responses,
)
from mandicast.session import limit_arrow_batch_bytes
from mandicast.sources.strict_json import extract_envelope_objects

TRADE_DAY_KEY = ("collector_id", "file_day")
TRADE_FIELDS = (
    "state_name",
    "apmc",
    "commodity",
    *TRADE_MEASURES,
    "created_at",
    "trade_status",
    "commodity_uom",
)
BULLETIN_KEY = ("collector_id", "target_path")
REQUEST_ORDER = ("fetched_at", "request_id")
PDF_SIGNATURE = "%PDF-"


def parse_trade_responses(responses: DataFrame) -> DataFrame:
    """Parse trade API responses into ``file_day`` and ``records``, flagging invalid ones in ``problem``."""
    parsed = filter_responses_by_kind(
        limit_arrow_batch_bytes(responses), "trade_day"
    ).select(
        *RESPONSE_COLUMNS,
        "failed",
        parse_date(get_url_parameter("url", "fromDate"), "yyyy-MM-dd").alias(
            "file_day"
        ),
        extract_envelope_objects(col("body"), "data").alias("records"),
    )
    rejection_reason = (
        when(col("failed"), "failed")
        .when(col("records").isNull(), "no_data_array")
        .when(size("records") == 0, "no_records")
        .when(col("file_day").isNull(), "bad_date")
    )
    return parsed.withColumn("problem", rejection_reason).drop("failed")


def get_latest_trade_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid response per collector and day, so an invalid one never overwrites a day's data."""
    return last_by(
        responses.filter(col("problem").isNull()), TRADE_DAY_KEY, FETCH_ORDER
    )


def extract_trade_records(responses: DataFrame) -> DataFrame:
    """Explode trade responses into records of raw string fields, numbered by ``record_no``."""
    return responses.select("*", posexplode("records").alias("index", "fields")).select(
        *TRADE_DAY_KEY,
        (col("index") + 1).alias("record_no"),
        "response_id",
        *(col("fields")[TRADES.field(name)].alias(name) for name in TRADE_FIELDS),
        "fetched_at",
    )


def extract_trading_yards(responses: DataFrame) -> DataFrame:
    """Extract the yards from each collector's latest lists, with their state ID and name."""

    def explode_latest_records(kind: str, key_columns: list[str]) -> DataFrame:
        records = extract_envelope_objects(col("body"), "data").alias("records")
        parsed = filter_successful_responses(responses, kind).select(
            *RESPONSE_COLUMNS, records
        )
        latest = last_by(
            filter_without_pushdown(parsed, col("records").isNotNull()),
            key_columns,
            FETCH_ORDER,
        )
        return latest.select(
            *RESPONSE_COLUMNS, posexplode("records").alias("index", "fields")
        )

    def get_field(name: str) -> Column:
        return col("fields")[name].alias(name)

    join_keys = ["collector_id", "state_id"]
    states = explode_latest_records("yard_states", ["collector_id"]).select(
        "collector_id", "index", get_field("state_id"), get_field("state_name")
    )
    yards = explode_latest_records("yard_list", ["collector_id", "url"])
    return (
        yards.withColumn("state_id", get_url_parameter("url", "state_id"))
        .join(first_by(states, join_keys, ["index"]).drop("index"), join_keys)
        .select(
            "response_id",
            (col("index") + 1).alias("yard_no"),
            *join_keys,
            "state_name",
            get_field("apmc_id"),
            get_field("apmc_name"),
        )
    )


def bulletin_path() -> Column:
    """Build a bulletin's storage path from ``state_name``, ``district_name`` and ``bulletin_date``."""
    state = file_part("state_name")
    district = file_part("district_name")
    file_name = format_string(
        "%s_%s_%s.pdf", state, district, col("bulletin_date").cast("string")
    )
    return concat_ws("/", month_folder("bulletin_date"), state, lower(file_name))


def parse_bulletin_responses(responses: DataFrame) -> DataFrame:
    """Parse the location and date of bulletin responses, flagging invalid ones in ``problem``."""
    parsed = filter_responses_by_kind(responses, "bulletin").select(
        *RESPONSE_COLUMNS,
        "failed",
        "body",
        empty_as_null(get_url_parameter("url", "state")).alias("state_name"),
        empty_as_null(get_url_parameter("url", "district")).alias("district_name"),
        parse_date(get_url_parameter("url", "date"), "yyyy-MM-dd").alias(
            "bulletin_date"
        ),
    )
    rejection_reason = (
        when(col("failed"), "failed")
        .when(~col("body").startswith(PDF_SIGNATURE).eqNullSafe(True), "not_pdf")
        .when(
            col("state_name").isNull() | col("district_name").isNull(), "missing_place"
        )
        .when(col("bulletin_date").isNull(), "bad_date")
    )
    return parsed.withColumn("problem", rejection_reason).drop("failed")


def select_valid_bulletins(responses: DataFrame) -> DataFrame:
    """Filter to valid bulletin responses and add ``target_path`` and ``size_bytes``."""
    return filter_without_pushdown(responses, col("problem").isNull()).withColumns(
        {
            "target_path": bulletin_path(),
            "size_bytes": octet_length("body").cast("bigint"),
        }
    )


def extract_daily_weather(responses: DataFrame) -> DataFrame:
    """Return one row per weather response and local date, with its 16 measures and ``shard_path``.

    Generates the dates and computes the first sample time of each, so an hourly response costs no more
    than a daily one and the dates need no deduplication.
    """
    start = col("time_start")
    end = col("time_end")
    interval = col("interval_s")
    zone = try_reflect(lit("java.time.ZoneId"), lit("of"), col("time_zone"))
    # A local date is at most one day away from the UTC date.
    first_day = greatest(unix_date("start_date"), floor(start / SECONDS_PER_DAY) - 1)
    last_day = least(unix_date("end_date"), floor(end / SECONDS_PER_DAY) + 1)

    def to_midnight_epoch(day: Column) -> Column:
        time_parts = (lit(0), lit(0), lit(0))
        local_midnight = try_make_timestamp(
            year(day), month(day), F.day(day), *time_parts, col("zone")
        )
        return unix_seconds(local_midnight)

    day = col("local_date")
    sample_index = greatest(
        ceil((to_midnight_epoch(day) - start.cast("double")) / interval), lit(0)
    )
    days = (
        responses.dropna(subset="daily_values")
        .filter((interval > 0) & (start < end) & (first_day <= last_day))
        .withColumn("zone", zone)
        .dropna(subset="zone")
        .withColumn("day_no", explode(sequence(first_day, last_day)))
        .withColumn("local_date", date_from_unix_date(col("day_no").cast("int")))
        .withColumn("index", sample_index)
    )
    sample_time = start + col("index").cast("double") * interval
    days = filter_without_pushdown(
        days, sample_time < least(end, to_midnight_epoch(date_add(day, 1)))
    )

    suffix = when(col("fetch_mode") == "forecast", FORECAST_SUFFIX).otherwise(".json")
    values = (
        get(get("daily_values", i), col("index").try_cast("int")) for i in range(16)
    )
    return days.select(
        concat(month_folder(day), lit("/"), "location_key", suffix).alias("shard_path"),
        "local_date",
        "location_key",
        "fetch_mode",
        "request_id",
        *(
            finite_or_null(value).alias(name)
            for name, value in zip(WEATHER_MEASURES, values)
        ),
        "fetched_at",
    )


def get_latest_request_per_shard(daily_weather: DataFrame) -> DataFrame:
    """Return the latest request with data for each monthly shard. That request overwrites the whole shard."""
    return last_by(
        daily_weather.select("shard_path", *REQUEST_ORDER),
        ["shard_path"],
        REQUEST_ORDER,
    )
