"""URL query parameter handling and resolution of relative links against a base URL."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from mandicast.functions.text import ColumnOrName

# The five RFC 3986 components. Each includes its delimiter to distinguish empty from absent.
_COMPONENTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_COMPONENT_NAMES = ("scheme", "authority", "path", "query", "fragment")


def get_url_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the decoded value of the first query parameter called ``name``, or null if it is missing."""
    name_pattern = "".join(
        rf"(?:{re.escape(char)}|%(?i:{ord(char):02x}))" for char in name
    )
    pattern = (
        rf"(?s)^[^?#]*+\?(?:[^&#]*+&)*?{name_pattern}(?:=|(?=[&#]|\z))([^&#]*+).*+"
    )
    return _url_decode(get(regexp_extract_all(url, lit(pattern), 1), 0))


def parse_url_parameters(url: ColumnOrName) -> Column:
    """Parse the query string into an ordered array of structs with decoded ``name`` and ``value`` fields."""

    def parse_parameter(pair: Column) -> Column:
        return struct(
            _url_decode(substring_index(pair, "=", 1)).alias("name"),
            _url_decode(regexp_extract(pair, "(?s)=(.*)", 1)).alias("value"),
        )

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return transform(regexp_extract_all(query, lit("[^&]+"), 0), parse_parameter)


def build_url(base_url: str, parameters: Mapping[str, Column]) -> Column:
    """Append query parameters to ``base_url``, URL-encoding their values."""
    pairs = (
        concat(lit(f"{name}="), url_encode(value)) for name, value in parameters.items()
    )
    return concat(lit(f"{base_url}?"), concat_ws("&", *pairs))


def split_url(url: ColumnOrName) -> Column:
    """Split a URL into a struct of scheme, authority, path, query and fragment, which concatenate back to it."""
    groups = enumerate(_COMPONENT_NAMES, start=1)
    return struct(
        *(regexp_extract(url, _COMPONENTS, i).alias(name) for i, name in groups)
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` (RFC 3986, section 5.2). Both are structs from ``split_url``."""
    has_scheme = link["scheme"] != ""
    has_host = has_scheme | (link["authority"] != "")
    uses_base_path = ~has_host & (link["path"] == "")
    base_dir = when((base["authority"] != "") & (base["path"] == ""), "/").otherwise(
        regexp_extract(base["path"], "(?s)^.*/", 0)
    )
    merged_path = when(has_host | link["path"].startswith("/"), link["path"]).otherwise(
        concat(base_dir, link["path"])
    )
    return concat(
        when(has_scheme, link["scheme"]).otherwise(base["scheme"]),
        when(has_host, link["authority"]).otherwise(base["authority"]),
        when(uses_base_path, base["path"]).otherwise(_remove_dot_segments(merged_path)),
        when(uses_base_path & (link["query"] == ""), base["query"]).otherwise(
            link["query"]
        ),
        link["fragment"],
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_replace(acc, r"/?[^/]*\z", ""))
            .otherwise(concat(acc, segment))
        )

    # Leading dot segments are ignored, and a trailing one refers to a directory.
    path = regexp_replace(
        regexp_replace(path, r"^(\.\.?(/|\z))+", ""), r"/\.\.?\z", "$0/"
    )
    return aggregate(
        regexp_extract_all(path, lit("/[^/]*|[^/]+"), 0), lit(""), apply_segment
    )


def _url_decode(text: Column) -> Column:
    """Decode form-encoded text. A percent sign that does not start a valid escape is treated as a literal."""
    return url_decode(regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"))
