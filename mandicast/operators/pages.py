"""Parsing of fetched HTML pages: prices, option lists, block links and weekly station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    element_at,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from mandicast.functions import markup
from mandicast.functions.dates import parse_date
from mandicast.functions.numbers import station_number
from mandicast.functions.text import null_as_empty, trim_whitespace, trimmed_or_null
from mandicast.functions.urls import (
    resolve_url,
    split_url,
    get_url_parameter,
    parse_url_parameters,
)
from mandicast.operators.frames import (
    first_by,
    filter_without_pushdown,
    last_by,
    skew_join,
)

FETCH_ORDER = ("fetched_at", "response_id")
RESPONSE_COLUMNS = ("response_id", "collector_id", "url", "fetched_at")

# CSS classes, element IDs and marker text used in the portals' HTML.
PRICE_TABLE_CLASS = "tableagmark_new"
STATION_TABLE_CLASS = "viewtb"
COMMODITY_SELECT_ID = "ddlCommodity"
DISTRICT_SELECT_ID = "seldist"
TOTAL_ROW_MARK = "Total:-"

# The columns of a price page's table, from left to right.
PRICE_PAGE_CELLS = (
    "state_name",
    "district_name",
    "market_name",
    "variety",
    "commodity_group",
    "arrivals",
    "min_price",
    "max_price",
    "modal_price",
    "reported_date",
    "grade",
)

# The label of each metric on a station page.
STATION_METRICS = {
    "rainfall_mm": "Rainfall (mm)",
    "max_temp_c": "Max Temp (°C)",
    "min_temp_c": "Min Temp (°C)",
    "humidity_pct": "Humidity (%)",
    "wind_kmph": "Wind (kmph)",
    "sunshine_h": "Sunshine (h)",
}


def filter_responses_by_kind(responses: DataFrame, *kinds: str) -> DataFrame:
    """Return responses of the given kinds. Timeouts and errors are flagged as ``failed`` and get a null body."""
    is_failed = ~col("http_status").eqNullSafe(200)
    filtered = responses.filter(col("page_kind").isin(*kinds))
    return filtered.withColumns(
        {"failed": is_failed, "body": when(~is_failed, col("body"))}
    )


def filter_successful_responses(responses: DataFrame, *kinds: str) -> DataFrame:
    """Return responses of the given kinds with HTTP status 200."""
    return responses.filter(col("page_kind").isin(*kinds) & (col("http_status") == 200))


def read_price_pages(responses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Parse price pages not marked complete in their collector's ledger, adding ``rows`` and any ``problem``."""
    completed_urls = ledger.select(
        "collector_id", trimmed_or_null("entry_text").alias("url")
    ).distinct()
    pending_pages = skew_join(
        filter_responses_by_kind(responses, "price_page"),
        completed_urls,
        completed_urls.columns,
        "left_anti",
    )
    pages = pending_pages.select(
        *RESPONSE_COLUMNS,
        "failed",
        parse_date(get_url_parameter("url", "DateFrom"), "d-MMM-yyyy").alias(
            "file_day"
        ),
        markup.data_rows(markup.find_table_by_class("body", PRICE_TABLE_CLASS)).alias(
            "rows"
        ),
    )
    rejection_reason = (
        when(col("failed"), "failed")
        .when(col("rows").isNull(), "no_table")
        .when(size("rows") == 0, "no_rows")
        .when(
            exists("rows", lambda row: size(row) != len(PRICE_PAGE_CELLS)),
            "wrong_width",
        )
        .when(col("file_day").isNull(), "bad_date")
    )
    return pages.withColumn("problem", rejection_reason).drop("failed")


def extract_price_records(pages: DataFrame) -> DataFrame:
    """Extract raw records from the earliest valid page per collector and URL, excluding total rows."""
    earliest = first_by(
        pages.filter(col("problem").isNull()), ["collector_id", "url"], FETCH_ORDER
    )
    with_commodity = earliest.withColumn(
        "commodity_name", trim_whitespace(get_url_parameter("url", "Tx_CommodityHead"))
    )
    records = with_commodity.select(
        "*", posexplode("rows").alias("index", "cells")
    ).select(
        "response_id",
        (col("index") + 1).alias("row_no"),
        "collector_id",
        "file_day",
        *(
            get("cells", index).alias(name)
            for index, name in enumerate(PRICE_PAGE_CELLS)
        ),
        "commodity_name",
        "fetched_at",
    )
    return records.filter(~col("commodity_group").eqNullSafe(TOTAL_ROW_MARK))


def option_lists(
    responses: DataFrame,
    kinds: tuple[str, ...] = ("commodity_list", "district_list", "bulletin_districts"),
) -> DataFrame:
    """Extract each option's ``code`` and ``label`` from the latest fetch of each list, excluding placeholders."""
    kind = col("page_kind")
    label = col("label")
    code = col("code")
    is_bulletin = kind == "bulletin_districts"
    scope = when(kind == "district_list", get_url_parameter("url", "selstate")).when(
        is_bulletin, get_url_parameter("url", "s")
    )
    option_markup = (
        when(
            kind == "commodity_list",
            markup.find_select_by_id("body", COMMODITY_SELECT_ID),
        )
        .when(
            kind == "district_list",
            markup.find_select_by_id("body", DISTRICT_SELECT_ID),
        )
        .otherwise(markup.strip_hidden_markup("body"))
    )
    key_columns = ["collector_id", "page_kind", "scope"]
    list_pages = filter_successful_responses(responses, *kinds).withColumn(
        "scope", null_as_empty(scope)
    )
    latest = last_by(
        list_pages.select(*key_columns, *FETCH_ORDER, "body"), key_columns, FETCH_ORDER
    )
    options = latest.select(
        "*",
        posexplode(markup.extract_elements(option_markup, "option")).alias(
            "position", "option"
        ),
    ).select(
        *key_columns,
        trim_whitespace(markup.extract_attribute("option", "value")).alias("code"),
        trim_whitespace(markup.text_of("option")).alias("label"),
        "response_id",
        "position",
    )
    is_placeholder = when(is_bulletin, lower(label).contains("select")).otherwise(
        code == "0"
    )
    valid_options = filter_without_pushdown(options, (code != "") & ~is_placeholder)
    return last_by(valid_options, [*key_columns, "code"], ["position"]).drop("position")


def block_links(responses: DataFrame) -> DataFrame:
    """Extract the name, absolute URL and query parameters of each forecast block on the district pages."""
    table = markup.find_table_by_class("body", STATION_TABLE_CLASS)
    pages = filter_successful_responses(responses, "block_list").withColumn(
        "base", split_url("url")
    )
    rows = pages.select(
        "*", posexplode(markup.extract_elements(table, "tr")).alias("row_no", "row")
    )
    # Row 0 is the header, and a row's first link is only its serial number.
    second_link = F.slice(markup.extract_elements("row", "a"), 2, 1)
    links = (
        rows.filter(col("row_no") > 0)
        .withColumn("link", explode(second_link))
        .withColumn(
            "written", trim_whitespace(markup.extract_attribute("link", "href"))
        )
        .withColumn("target", split_url("written"))
        .withColumn("href", resolve_url(col("base"), col("target")))
        .withColumn(
            "filled",
            F.filter(parse_url_parameters("href"), lambda param: param["value"] != ""),
        )
    )
    unique_params = F.filter(
        "filled",
        lambda param, index: array_position("filled.name", param["name"]) == index + 1,
    )
    return links.select(
        "response_id",
        "row_no",
        trim_whitespace(markup.text_of("link")).alias("block_name"),
        "href",
        transform(
            unique_params, lambda param: concat_ws("=", param["name"], param["value"])
        ).alias("params"),
    )


def read_station_pages(responses: DataFrame) -> DataFrame:
    """Parse each fetched station page's table into ``rows``, which is null if the table is missing."""
    rows = markup.data_rows(markup.find_table_by_class("body", STATION_TABLE_CLASS))
    return filter_successful_responses(responses, "station_week").select(
        *RESPONSE_COLUMNS,
        get_url_parameter("url", "si").alias("station_id"),
        rows.alias("rows"),
    )


def extract_station_values(pages: DataFrame) -> DataFrame:
    """Unpivot each station page into one row per metric and date, plus each metric's total as ``column_no`` 0."""
    dates = transform(get("rows", 0), lambda cell: parse_date(cell, "d-M-yyyy"))
    metric_rows = F.slice("rows", 2, size("rows"))
    metrics = pages.withColumn("dates", dates).select(
        "response_id",
        "station_id",
        "dates",
        posexplode(metric_rows).alias("index", "cells"),
    )
    # Both the header and the metric rows start with a label and end with a total.
    value_count = greatest(least(size("cells"), size("dates")) - 2, lit(0))
    is_total = col("column_no") == 0
    cell = when(is_total, element_at("cells", -1)).otherwise(get("cells", "column_no"))
    return (
        metrics.filter(size("cells") >= 2)
        .withColumn("column_no", explode(sequence(lit(0), value_count)))
        .select(
            "response_id",
            (col("index") + 1).alias("metric_no"),
            "column_no",
            get("cells", 0).alias("metric"),
            is_total.alias("is_total"),
            when(~is_total, get("dates", "column_no")).alias("station_date"),
            station_number(cell).alias("metric_value"),
            "station_id",
        )
    )


def pivot_station_values(values: DataFrame) -> DataFrame:
    """Pivot station values to one row per page and day, with a column per known metric."""
    metrics = (
        F.max(when(col("metric") == label, col("metric_value"))).alias(name)
        for name, label in STATION_METRICS.items()
    )
    daily_values = values.dropna(subset="station_date")
    return daily_values.groupBy("response_id", "station_date", "station_id").agg(
        *metrics
    )
