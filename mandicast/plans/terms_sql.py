"""DuckDB SQL expressions for the cleaning rules.

The ``*_sql`` modules are reference implementations of the corresponding jobs, written for clarity rather than
scale. No job runs this SQL; the tests compare job output against it.
"""

from __future__ import annotations

from collections.abc import Iterable

from mandicast.functions.states import STATE_ALIASES

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

_DATE_FORMAT_PATTERNS = {
    "%d": r"\d{1,2}",
    "%m": r"\d{1,2}",
    "%b": "[A-Za-z]{3}",
    "%Y": r"\d{4}",
}


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every ``#``, and join the results."""
    return separator.join(template.replace("#", name) for name in names)


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def place_key(name: str) -> str:
    return rf"trim(regexp_replace(lower(nullif({name}, '')), '[^\p{{L}}\p{{N}}]+', '_', 'g'), '_')"


def state_key(name: str) -> str:
    expanded = f"replace(lower(coalesce({name}, '')), '&', ' and ')"
    normalized = f"trim(regexp_replace({expanded}, '{WHITESPACE_PATTERN}+', ' ', 'g'))"
    alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{canonical}'"
        for alias, canonical in STATE_ALIASES.items()
    )
    return f"CASE {normalized} {alias_cases} ELSE {normalized} END"


def parse_date(text: str, *date_formats: str) -> str:
    parse_exprs = []
    for date_format in date_formats:
        regex = date_format
        for directive, pattern in _DATE_FORMAT_PATTERNS.items():
            regex = regex.replace(directive, pattern)
        matches_format = (
            f"regexp_full_match({text}, '{regex}') AND NOT contains({text}, '0000')"
        )
        parse_exprs.append(
            f"CASE WHEN {matches_format} THEN try_strptime({text}, '{date_format}')::DATE END"
        )
    return f"coalesce({', '.join(parse_exprs)})"


def price_date(text: str) -> str:
    return parse_date(trim(text), "%d %b %Y", "%d-%b-%Y", "%Y-%m-%d", "%d/%m/%Y")


def trade_date(text: str) -> str:
    return parse_date(trim(text), "%Y-%m-%d")


def weather_date(text: str) -> str:
    return parse_date(f"split_part({text}, 'T', 1)", "%Y-%m-%d")


def finite_or_null(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def parse_decimal(text: str) -> str:
    is_numeric = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_numeric} THEN {finite_or_null(f'TRY_CAST({text} AS DOUBLE)')} END"


def price_number(text: str) -> str:
    return parse_decimal(trim(f"replace({text}, ',', '')"))


def price_per_quintal(price: str, unit: str) -> str:
    return f"""CASE lower({trim(unit)}) WHEN 'quintal' THEN {price} WHEN 'qui' THEN {price}
        WHEN 'kg' THEN {price} * 100 WHEN 'tonne' THEN {price} / 10 END"""


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def has_coordinates(lat: str, lon: str) -> str:
    return f"coalesce({lat} <> 0 AND {lon} <> 0, false)"


def distance_km(left: str, right: str) -> str:
    return f"""2 * 6371 * asin(least(1, sqrt(abs(pow(sin(radians({right}.lat - {left}.lat) / 2), 2)
        + cos(radians({left}.lat)) * cos(radians({right}.lat))
        * pow(sin(radians({right}.lon - {left}.lon) / 2), 2)))))"""


IDENTITY_KEYS = f"""{state_key("state_name")} AS state_key,
    coalesce({place_key("district_name")}, '') AS district_key,
    coalesce({place_key("market_name")}, '') AS market_key"""
