"""Parsing of end-of-day futures reports: CSV files with reordered, missing or extra columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    size,
    upper,
    when,
)

from mandicast.functions.dates import trade_date
from mandicast.functions.delimited import cells, data_lines, header_line
from mandicast.functions.hashing import content_hash
from mandicast.functions.numbers import price_number
from mandicast.functions.text import trim_whitespace, trimmed_or_null
from mandicast.operators.numbering import number_rows

# The exchange's header for each column.
REPORT_HEADERS = {
    "ticker_symbol": "TckrSymb",
    "crop_name": "Crop",
    "contract_type": "Contract",
    "price_value": "Close",
    "price_unit": "Unit",
    "date_utc": "TradeDay",
}
REPORT_COLUMNS = tuple(REPORT_HEADERS)


def parse_report_rows(
    reports: DataFrame,
    passthrough_columns: Sequence[str],
    headers: Mapping[str, str] = REPORT_HEADERS,
) -> DataFrame:
    """Parse report chunks into one typed row per data line, numbered by ``record_index``.

    ``headers`` overrides the header of some or all columns. Missing columns and cells become null.
    Unparseable prices and dates also become null and are listed in ``parse_warnings``.
    """
    if unknown := set(headers) - set(REPORT_HEADERS):
        raise ValueError(f"a futures report has no column {sorted(unknown)}")
    csv_text = concat_ws("\n", "header_line", "payload")
    lines = reports.withColumn("header", cells(header_line(csv_text))).select(
        *passthrough_columns,
        "header",
        "records_before",
        posexplode(data_lines(csv_text)).alias("record_index", "raw_vars"),
    )
    lines = lines.withColumn(
        "record_index", col("records_before") + col("record_index")
    ).drop("records_before")

    def get_cell(header: str) -> Column:
        return trimmed_or_null(
            get("cells", array_position("header", header).cast("int") - 1)
        )

    raw_rows = lines.withColumn("cells", cells("raw_vars")).withColumns(
        {
            name: get_cell(header)
            for name, header in {**REPORT_HEADERS, **headers}.items()
        }
    )
    typed_columns = {
        "date_utc": trade_date("date_utc"),
        "price_value": price_number("price_value"),
    }
    parse_warnings = (
        when(col(name).isNotNull() & value.isNull(), name)
        for name, value in typed_columns.items()
    )
    with_metadata = raw_rows.withColumns(
        {
            "parse_warnings": array_compact(array(*parse_warnings)),
            "row_checksum": content_hash("raw_vars"),
        }
    )
    return with_metadata.withColumns(typed_columns).drop("header", "cells")


def summarize_load_results(reports: DataFrame, parsed_rows: DataFrame) -> DataFrame:
    """Return the parse status and row counts of each registered report.

    An unparseable price or date is a warning. Archives contain full reports, so there a missing one is too.
    """
    has_missing_value = col("price_value").isNull() | col("date_utc").isNull()
    has_warning = (size("parse_warnings") > 0) | (
        has_missing_value & ~col("file_path").endswith(".csv")
    )
    record_days = collect_set("date_utc").alias("record_days")
    file_stats = parsed_rows.groupBy("file_id").agg(
        count("*").alias("rows_inserted"),
        bool_or(has_warning).alias("warned"),
        record_days,
    )
    is_empty = col("rows_inserted").isNull()
    status = (
        when(is_empty, "ERROR")
        .when(col("warned"), "PARSED_WITH_WARNINGS")
        .otherwise("PARSED")
    )
    skip_reason = when(col("payload_state") != "ok", "payload_error").when(
        is_empty, "no_records"
    )
    return reports.join(file_stats, "file_id", "left").select(
        "file_id",
        "feed",
        status.alias("parse_status"),
        skip_reason.alias("skip_reason"),
        coalesce("rows_inserted", lit(0)).alias("rows_inserted"),
        *(
            lit(0).alias(name)
            for name in ("rows_updated", "rows_skipped", "rows_rejected")
        ),
        "record_days",
    )


def distinct_symbols(quotes: DataFrame, normalize: bool = True) -> DataFrame:
    """Return distinct ticker symbols, numbered in order by ``sort_no``. ``normalize`` trims and upper-cases them."""
    symbol = (
        upper(trim_whitespace("ticker_symbol")) if normalize else col("ticker_symbol")
    )
    symbols = (
        quotes.dropna(subset="ticker_symbol")
        .select(symbol.alias("ticker_symbol"))
        .distinct()
    )
    return number_rows(symbols, ["ticker_symbol"], "sort_no")
