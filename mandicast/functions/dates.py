"""Date parsing and formatting. All results are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    last_day,
    lit,
    sequence,
    substring_index,
    trunc,
    try_to_date,
    unix_seconds,
    when,
)

from mandicast.functions.text import ColumnOrName, as_column, trim_whitespace

SECONDS_PER_DAY = 86_400

# Date formats for each source, in the order they are tried.
PRICE_DATE_FORMATS = ("d MMM yyyy", "d-MMM-yyyy", "yyyy-M-d", "d/M/yyyy")
GENERAL_DATE_FORMATS = ("d-M-yyyy", "d/M/yyyy", "yyyy/M/d", "M/d/yyyy")
BULLETIN_DATE_FORMATS = ("d-M-yyyy", *PRICE_DATE_FORMATS)

_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}


def parse_date(text: ColumnOrName, *formats: str) -> Column:
    """Parse with the first format that matches the whole string and yields a valid date, or return null.

    A regex check runs first because Spark's parser throws and catches an exception on every failed parse.
    """
    text = as_column(text)
    return coalesce(
        *(
            when(text.rlike(_format_to_regex(fmt)), try_to_date(text, fmt))
            for fmt in formats
        )
    )


def price_date(text: ColumnOrName) -> Column:
    """Parse a price portal date, typically formatted like ``07 Aug 2025``."""
    return parse_date(trim_whitespace(text), *PRICE_DATE_FORMATS)


def trade_date(text: ColumnOrName) -> Column:
    """Parse a trade or futures feed date, e.g. ``2025-08-07``."""
    return parse_date(trim_whitespace(text), "yyyy-M-d")


def weather_date(text: ColumnOrName) -> Column:
    """Parse the local date of a weather timestamp like ``2025-08-07T00:00:00.000``, without time zone conversion."""
    return parse_date(substring_index(text, "T", 1), "yyyy-M-d")


def general_date(text: ColumnOrName) -> Column:
    """Parse a manually entered date, trying ISO, then day-first, then month-first formats."""
    text = trim_whitespace(text)
    return coalesce(weather_date(text), parse_date(text, *GENERAL_DATE_FORMATS))


def bulletin_date(text: ColumnOrName) -> Column:
    """Parse a date from a bulletin's forecast table."""
    return parse_date(trim_whitespace(text), *BULLETIN_DATE_FORMATS)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return trunc(date_col, "month")


def days_in_month(date_col: ColumnOrName) -> Column:
    """Return the number of days in the date's month."""
    return dayofmonth(last_day(date_col))


def date_spine(start: Column | date, end: Column | date) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null if the range is reversed."""
    start, end = lit(start), lit(end)
    return when(start <= end, sequence(start, end))


def month_folder(date_col: ColumnOrName) -> Column:
    """Return the landing directory for a date's downloads, e.g. ``2025/Aug``."""
    return date_format(date_col, "yyyy/MMM")


def day_file(date_col: ColumnOrName, suffix: Column | str = "") -> Column:
    """Return the download path for a date, e.g. ``2025/Aug/2025-08-07`` followed by ``suffix``."""
    return concat(date_format(date_col, "yyyy/MMM/yyyy-MM-dd"), lit(suffix))


def _format_to_regex(fmt: str) -> str:
    return (
        "^" + re.sub("y+|M+|d+", lambda match: _FIELD_PATTERNS[match[0]], fmt) + r"\z"
    )
