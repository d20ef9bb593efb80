"""Parse forecast rows from the cell grids extracted from district weather bulletins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    exists,
    expr,
    flatten,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from mandicast.functions.dates import bulletin_date
from mandicast.functions.numbers import bulletin_number
from mandicast.functions.text import (
    empty_as_null,
    lookup,
    null_as_empty,
    normalize_whitespace,
)
from mandicast.operators.frames import first_by, filter_without_pushdown

BULLETIN_MEASURES = (
    "rainfall",
    "tmax",
    "tmin",
    "rh_i",
    "rh_ii",
    "wind_speed",
    "wind_direction",
    "cloud_cover",
)
STANDARD_COLUMNS = ("forecast_date", *BULLETIN_MEASURES, "warnings")

# Abbreviations that map to a standard column only when they match the entire header.
HEADER_ABBREVIATIONS = {
    "forecast_date": ("dt",),
    "rainfall": ("rf",),
    "tmax": ("t max",),
    "tmin": ("t min",),
    "rh_i": ("rh i", "rh1", "rh-i", "rh morning", "rh i (%)"),
    "rh_ii": ("rh ii", "rh2", "rh-ii", "rh evening", "rh ii (%)"),
    "wind_speed": ("wind (kmph)", "wnd spd"),
    "wind_direction": ("direction (degree)", "degree"),
}

# Patterns that map to a standard column on a partial header match. The first match takes precedence.
HEADER_PATTERNS = {
    "rainfall": "rain",
    "tmax": "tmax|^(?=.*max).*temp",
    "tmin": "tmin|^(?=.*min).*temp",
    "forecast_date": "^date",
    "wind_speed": "^(?=.*wind).*speed",
    "wind_direction": "^(?=.*wind).*(dir|degree)",
    "cloud_cover": "cloud",
    "warnings": "warn|remark|note",
}


def extract_weather_tables(grids: DataFrame) -> DataFrame:
    """Select and clean each bulletin's first weather grid on page 1, falling back to that page's first grid.

    The first non-empty row becomes ``header_cells``, and the remaining non-empty rows become ``body``.
    """

    def clean_cell(cell: Column) -> Column:
        return replace(normalize_whitespace(null_as_empty(cell)), lit("° C"), lit("°C"))

    def has_header(pattern: str) -> Column:
        return exists("header_cells", lambda cell: lower(cell).rlike(pattern))

    rows = transform("cells", lambda row: transform(row, clean_cell))
    non_empty_rows = F.filter(rows, lambda row: exists(row, lambda cell: cell != ""))
    is_weather = has_header("^date") & has_header("rain") & has_header("tmax|tmin|temp")
    tables = (
        grids.filter(col("page_no") == 1)
        .withColumn("rows", non_empty_rows)
        .withColumn("header_cells", flatten(F.slice("rows", 1, 1)))
        .withColumns(
            {"is_weather": is_weather, "body": F.slice("rows", 2, size("rows"))}
        )
        .select("doc_id", "table_no", "is_weather", "header_cells", "body")
    )
    return first_by(tables, ["doc_id"], [~col("is_weather"), "table_no"])


def with_column_names(tables: DataFrame) -> DataFrame:
    """Add ``headers``, with a struct of ``header_text``, ``column_name`` and ``is_standard`` per header cell."""
    abbreviation_map = {
        alias: name
        for name, aliases in HEADER_ABBREVIATIONS.items()
        for alias in aliases
    }

    def normalize_header(cell: Column) -> Column:
        return trim(regexp_replace(lower(cell), "[^a-z0-9%°()-]+", " "))

    def resolve_header(cell: Column, normalized: Column) -> Column:
        pattern_matches = (
            when(normalized.rlike(pattern), name)
            for name, pattern in HEADER_PATTERNS.items()
        )
        standard_name = coalesce(lookup(abbreviation_map, normalized), *pattern_matches)
        return struct(
            cell.alias("header_text"),
            coalesce(standard_name, empty_as_null(normalized), lit("col")).alias(
                "column_name"
            ),
            standard_name.isNotNull().alias("is_standard"),
        )

    headers = zip_with(
        "header_cells", transform("header_cells", normalize_header), resolve_header
    )
    return tables.withColumn("headers", headers)


def parse_forecast_rows(tables: DataFrame) -> DataFrame:
    """Parse weather tables into typed rows. Cells under unrecognized headers are kept in ``extras``."""

    def get_cell(name: str) -> Column:
        return get("cells", array_position("headers.column_name", name).cast("int") - 1)

    def format_extra(header: Column, text: Column) -> Column:
        is_extra = ~header["is_standard"] & (text != "")
        return when(is_extra, concat_ws("=", header["column_name"], text))

    rows = with_column_names(tables).select(
        "doc_id", "headers", posexplode("body").alias("index", "cells")
    )
    typed_rows = rows.select(
        "doc_id",
        (col("index") + 1).alias("row_no"),
        bulletin_date(get_cell("forecast_date")).alias("forecast_date"),
        *(bulletin_number(get_cell(name)).alias(name) for name in BULLETIN_MEASURES),
        empty_as_null(get_cell("warnings")).alias("warnings"),
        array_compact(zip_with("headers", "cells", format_extra)).alias("extras"),
    )
    has_value = expr(" OR ".join(f"{name} IS NOT NULL" for name in STANDARD_COLUMNS))
    return filter_without_pushdown(typed_rows, has_value | (size("extras") > 0))


def find_unusable_documents(grids: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the bulletins whose first-page table is missing or empty, with the reason in ``problem``."""
    header = col("header_cells")
    rejection_reason = when(header.isNull(), "no_grid").when(
        size(header) == 0, "empty_grid"
    )
    documents = grids.select("doc_id").distinct().join(tables, "doc_id", "left")
    return documents.select("doc_id", rejection_reason.alias("problem")).dropna()


def grid_records(grids: DataFrame, min_columns: int = 6) -> DataFrame:
    """Return the data rows of grids at least ``min_columns`` wide as ``field_values``, with header ``field_names``."""
    header = transform(get("cells", 0), null_as_empty)
    wide_grids = (
        grids.filter(size(get("cells", 0)) >= min_columns)
        .withColumn("header", header)
        .withColumn("field_names", array_distinct("header"))
        .withColumn(
            "places",
            transform("field_names", lambda name: array_position("header", name)),
        )
    )
    rows = wide_grids.select(
        "*", posexplode(F.slice("cells", 2, size("cells"))).alias("index", "row")
    )
    return rows.select(
        "doc_id",
        "page_no",
        "table_no",
        (col("index") + 1).alias("row_no"),
        "field_names",
        transform(
            "places", lambda position: get("row", position.cast("int") - 1)
        ).alias("field_values"),
    )
