"""Numeric parsing of dirty text and price unit conversion. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from mandicast.functions.text import SPACE, ColumnOrName, as_column, trim_whitespace

# Stricter than a cast, which also accepts '1d', 'nan' and 'inf'.
_DECIMAL = rf"^{SPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){SPACE}*+\z"
# Fast path for the common case, which needs no cleaning and can't overflow.
_PLAIN_DIGITS = r"^\d{1,15}+(?:\.\d*+)?\z"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a single decimal number, with an optional sign and exponent, as a double."""
    return finite_or_null(regexp_extract(text, _DECIMAL, 1).try_cast("double"))


def price_number(text: ColumnOrName) -> Column:
    """Parse a price or quantity with optional thousands separators: ``2,425`` becomes 2425."""
    text = as_column(text)
    cleaned = parse_decimal(replace(text, lit(",")))
    return when(text.rlike(_PLAIN_DIGITS), text.try_cast("double")).otherwise(cleaned)


def station_number(text: ColumnOrName) -> Column:
    """Parse a station reading, ignoring its unit: ``12.5 mm`` becomes 12.5 and ``10-12`` becomes null."""
    return parse_decimal(regexp_replace(text, r"[^0-9.+-]", ""))


def bulletin_number(text: ColumnOrName) -> Column:
    """Extract the first number from a bulletin cell: ``10-12`` becomes 10."""
    return finite_or_null(
        regexp_extract(text, r"-?\d+(?:\.\d+)?", 0).try_cast("double")
    )


def to_price_per_quintal(price: ColumnOrName, unit: ColumnOrName) -> Column:
    """Convert a price per ``unit`` to a price per quintal (100 kg), or null if the unit isn't a known weight."""
    price = as_column(price)
    unit = lower(trim_whitespace(unit))
    return (
        when(unit.isin("quintal", "qui"), price)
        .when(unit == "kg", price * 100)
        .when(unit == "tonne", price / 10)
    )


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a number in fixed-point notation without trailing zeros, keeping at least one decimal place."""
    formatted = regexp_replace(format_string("%.20f", number), r"(\.\d+?)0*\z", "$1")
    return when(as_column(number).isNotNull(), formatted)
