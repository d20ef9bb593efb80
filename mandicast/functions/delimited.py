"""Parsing of CSV text stored in a column.

Spark's CSV reader requires one schema for all files, whereas these files each have their own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from mandicast.functions.text import ColumnOrName

# A quoted field, with quotes escaped by doubling. The closing quote may be missing on a truncated line.
_QUOTED = '"((?:[^"]|"")*+)"?'


def header_line(text: ColumnOrName) -> Column:
    """Return the first line without its trailing LF or CRLF."""
    return regexp_replace(substring_index(text, "\n", 1), r"\r\z", "")


def data_lines(text: ColumnOrName) -> Column:
    """Return the non-empty lines after the header."""
    lines = split(text, r"\r?\n|\r\z")
    return array_remove(F.slice(lines, 2, size(lines)), "")


def cells(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(cell: Column) -> Column:
        quoted, trailing = (
            regexp_extract(cell, f"(?s)^{_QUOTED}(.*)", i) for i in (1, 2)
        )
        unescaped = concat(replace(quoted, lit('""'), lit('"')), trailing)
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    pattern = lit(f",((?:{_QUOTED})?[^,]*+)")
    return transform(regexp_extract_all(concat(lit(","), line), pattern, 1), unquote)
