"""String trimming, key normalization and lookups. Whitespace always means Unicode whitespace."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    from_json,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    substring,
    trim,
    try_element_at,
    when,
)

ColumnOrName = Column | str

# Unicode's White_Space property, as a regex and as literal characters.
SPACE = r"\p{IsWhite_Space}"
SPACE_CHARACTERS = "".join(
    chr(code)
    for first, last in (
        (0x0009, 0x000D),
        (0x0020, 0x0020),
        (0x0085, 0x0085),
        (0x00A0, 0x00A0),
        (0x1680, 0x1680),
        (0x2000, 0x200A),
        (0x2028, 0x2029),
        (0x202F, 0x202F),
        (0x205F, 0x205F),
        (0x3000, 0x3000),
    )
    for code in range(first, last + 1)
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(SPACE_CHARACTERS))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse consecutive whitespace to a single space."""
    return trim(regexp_replace(text, SPACE + "+", " "))


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_as_empty(text: ColumnOrName) -> Column:
    """Replace nulls with an empty string."""
    return coalesce(text, lit(""))


def trimmed_or_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty.

    Most values start and end with visible ASCII, and checking for that is three times cheaper than trimming.
    """
    text = as_column(text)
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return when(is_trimmed, text).otherwise(empty_as_null(trim_whitespace(text)))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~null_as_empty(text).rlike(f"[^{SPACE}]")


def place_key(name: ColumnOrName) -> Column:
    """Build a Unicode-aware join key: ``' Rupa (F&V) '`` becomes ``rupa_f_v``. Empty names yield null."""
    slug = regexp_replace(lower(empty_as_null(name)), r"[^\p{L}\p{N}]+", "_")
    return btrim(slug, lit("_"))


def key_part(name: ColumnOrName) -> Column:
    """Build a lowercase ASCII slug for a location key: ``' Rupa (F&V) '`` becomes ``rupa_fv``."""
    return regexp_replace(_spaces_to_underscores(lower(name)), "[^a-z0-9_]", "")


def file_part(name: ColumnOrName) -> Column:
    """Build a case-preserving ASCII slug for a file name: ``' Rupa (F&V) '`` becomes ``Rupa_FV``."""
    return regexp_replace(_spaces_to_underscores(name), "[^A-Za-z0-9._-]", "")


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or dict as a single JSON literal, which Spark parses once during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup(
    mapping: Mapping[str, object], key: ColumnOrName, value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small constant map, returning null if it is missing."""
    return try_element_at(
        collection_literal(mapping, f"map<string,{value_type}>"), as_column(key)
    )


def _spaces_to_underscores(name: ColumnOrName) -> Column:
    return replace(normalize_whitespace(name), lit(" "), lit("_"))
