"""Extraction of tables, lists and links from machine-generated HTML.

The regexes target the non-nested tables with closed tags that the portals serve. They accept any
case, any attribute order and all three quoting styles, but are not a general-purpose HTML parser.
"""

from __future__ import annotations

import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    decode,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    unhex,
    when,
)

from mandicast.functions.text import (
    ColumnOrName,
    empty_as_null,
    lookup,
    normalize_whitespace,
)

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"(?:[\s/]*+[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+)"
_TAG_END = rf"{_ATTRIBUTE}*+[^>]*+>"
_ANY_TAG = rf"</?[A-Za-z][^\s/>]*+{_TAG_END}"
_HIDDEN = r"(?is)<!--.*?-->|<(script|style)(?=[\s>]).*?</\1\s*>"
_ENTITY_OR_TEXT = r"&#?\w+;|&|[^&]+"

# Spark scans a map literal linearly, so the most common entities come first.
_ENTITIES = {
    f"&{name}": html5[name] for name in ("amp;", "nbsp;", *html5) if name.endswith(";")
}


def strip_hidden_markup(page: ColumnOrName) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for markup."""
    return regexp_replace(page, _HIDDEN, "")


def find_table_by_class(page: ColumnOrName, class_name: str) -> Column:
    """Return the inner HTML of the first table with class ``class_name``, or null."""
    escaped = re.escape(class_name)
    quoted = (rf"{q}(?:[^{q}]*\s)?{escaped}(?:\s[^{q}]*)?{q}" for q in "\"'")
    return _find_first_element(
        page, "table", "class", "|".join([*quoted, rf"{escaped}(?=[\s>])"])
    )


def find_select_by_id(page: ColumnOrName, element_id: str) -> Column:
    """Return the inner HTML of the first ``select`` element with id ``element_id``, or null."""
    escaped = re.escape(element_id)
    return _find_first_element(
        page, "select", "id", rf"""(?:"{escaped}"|'{escaped}'|{escaped}(?=[\s>]))"""
    )


def extract_elements(markup: ColumnOrName, tag: str) -> Column:
    """Extract each ``tag`` element, from its start tag up to its end tag or the next ``tag`` element."""
    return regexp_extract_all(markup, lit(_element_pattern(tag)), 0)


def data_rows(table: ColumnOrName) -> Column:
    """Extract table rows with ``td`` cells as arrays of cell text. Empty cells become null."""

    def extract_cells(row: Column) -> Column:
        contents = regexp_extract_all(row, lit(_element_pattern("td")), 1)
        return transform(contents, lambda cell: normalize_whitespace(text_of(cell)))

    rows = F.filter(
        transform(extract_elements(table, "tr"), extract_cells),
        lambda row: size(row) > 0,
    )
    return transform(rows, lambda row: transform(row, empty_as_null))


def extract_attribute(element: ColumnOrName, name: str) -> Column:
    """Return a decoded attribute value from the element's start tag, or an empty string if it is missing."""
    pattern = rf"^<\w++{_ATTRIBUTE}*?[\s/]*+(?i:{name})\s*+=\s*+({_VALUE})"
    value = regexp_extract(element, pattern, 1)
    return unescape_html(regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2"))


def text_of(markup: ColumnOrName) -> Column:
    """Extract the text of an HTML fragment by stripping tags, then decoding entities."""
    return unescape_html(regexp_replace(markup, _ANY_TAG, ""))


def unescape_html(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass, leaving unknown entities unchanged."""
    tokens = regexp_extract_all(text, lit(_ENTITY_OR_TEXT), 0)
    decoded = array_join(transform(tokens, _decode_entity), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    hexadecimal = regexp_extract(piece, r"^&#[xX]0*(\p{XDigit}{1,6});", 1)
    decimal = regexp_extract(piece, r"^&#(\d+);", 1)
    code_point = (
        when(decimal == "", conv(hexadecimal, 16, 10))
        .otherwise(decimal)
        .try_cast("int")
    )
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    character = when(is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
    decoded = when(piece.startswith("&#"), character).when(
        piece.startswith("&"), lookup(_ENTITIES, piece)
    )
    return coalesce(decoded, piece)


def _element_pattern(tag: str, lookahead: str = "") -> str:
    tag_pattern = rf"(?i:{tag})(?=[\s/>])"
    return rf"(?s)<{tag_pattern}{lookahead}{_TAG_END}(.*?)(?=</?{tag_pattern}|\z)"


def _find_first_element(
    page: ColumnOrName, tag: str, attribute: str, value_pattern: str
) -> Column:
    lookahead = (
        rf"(?={_ATTRIBUTE}*?[\s/]*+(?i:{attribute})\s*+=\s*+(?:{value_pattern}))"
    )
    return get(
        regexp_extract_all(
            strip_hidden_markup(page), lit(_element_pattern(tag, lookahead)), 1
        ),
        0,
    )
