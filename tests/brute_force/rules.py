"""Scalar reference implementations of the data cleaning rules."""

import hashlib
import json
import math
import re
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal

INVALID = object()


class Number(str):
    """A JSON number that preserves its original text representation."""


def loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text, parse_float=Number, parse_int=Number, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return INVALID


def field(record, name):
    value = record.get(name) if isinstance(record, dict) else None
    return (
        None
        if value is None
        else str(value) if isinstance(value, str) else json.dumps(value)
    )


def sha256(*parts):
    return hashlib.sha256(
        b"".join(p if isinstance(p, bytes) else p.encode() for p in parts)
    ).hexdigest()


def trim_to_none(text):
    return (text or "").strip() or None


def place_key(name):
    return "_".join(re.findall(r"[^\W_]+", name.lower())) if name else None


def key_part(name):
    return re.sub("[^a-z0-9_]", "", "_".join(name.lower().split()))


def file_part(name):
    return re.sub("[^A-Za-z0-9._-]", "", "_".join(name.split()))


def parse_date(text, *formats):
    for fmt in formats:
        if (
            text
            and text.isascii()
            and sum(map(str.isspace, text)) == text.count(" ") == fmt.count(" ")
        ):
            try:
                return datetime.strptime(text, fmt).date()
            except ValueError:
                pass
    return None


def parse_iso_date(text):
    return parse_date(text, "%Y-%m-%d") if len(text or "") == 10 else None


def price_date(text):
    return parse_date(
        trim_to_none(text), "%d %b %Y", "%d-%b-%Y", "%Y-%m-%d", "%d/%m/%Y"
    )


def trade_date(text):
    return parse_date(trim_to_none(text), "%Y-%m-%d")


def weather_date(text):
    return parse_date((text or "").split("T")[0], "%Y-%m-%d")


def finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


def parse_decimal(text):
    try:
        return (
            finite_or_none(float(text)) if set(text) <= set("0123456789.eE+-") else None
        )
    except ValueError:
        return None


def price_number(text):
    return parse_decimal((text or "").replace(",", "").strip())


def station_number(text):
    return parse_decimal(
        "".join(char for char in text or "" if char in "0123456789.+-")
    )


def bulletin_number(text):
    match = re.search(r"-?[0-9]+(\.[0-9]+)?", text or "")
    return match and float(match[0])


def tile(coordinate):
    if finite_or_none(coordinate) is None:
        return None
    return (
        float(Decimal(repr(coordinate)).quantize(Decimal("0.001"), ROUND_HALF_EVEN))
        + 0.0
    )


def format_coordinate(coordinate):
    return None if coordinate is None else format(Decimal(repr(coordinate)), "f")


def pick(row, columns):
    return {name: row[name] for name in columns.split()}
