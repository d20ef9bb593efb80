"""Extraction of feed, period, date and location metadata from landing file paths."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring_index,
    translate,
    when,
)

from mandicast.feeds import FORECAST_SUFFIX
from mandicast.functions.dates import parse_date
from mandicast.functions.numbers import finite_or_null
from mandicast.functions.states import STATE_NAMES
from mandicast.functions.text import (
    ColumnOrName,
    as_column,
    empty_as_null,
    lookup,
    place_key,
)

LANDING_ROOT = "/landing/"
MIRROR_ROOT = "/mirror/"

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

MONTH_BY_FOLDER = {
    spelling: number
    for number, name in enumerate(MONTH_NAMES, start=1)
    for spelling in (name, name[:3], f"{number:02d}")
}
_COORDINATE = r"-?\d+\.\d+"
_STATE_BY_TOKENS = {name.lower().replace(" ", "_"): name for name in STATE_NAMES}
_STATE_AND_REST = rf"(?is)_({'|'.join(_STATE_BY_TOKENS)})(_.*)?\z"


def file_name(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def has_suffix(path: ColumnOrName, suffixes: Iterable[str]) -> Column:
    """Check whether the path has any of the case-sensitive suffixes, using filters that allow predicate pushdown."""
    suffixes = list(suffixes)
    if len(suffixes) < 2:
        return as_column(path).endswith(suffixes[0]) if suffixes else lit(False)
    return has_suffix(path, suffixes[::2]) | has_suffix(path, suffixes[1::2])


def feed_name(path: ColumnOrName) -> Column:
    """Return the directory directly under the landing root, or an empty string if there is none."""
    return regexp_extract(path, f"^{LANDING_ROOT}([^/]+)/", 1)


def folder_year(path: ColumnOrName) -> Column:
    """Return the year from the innermost directory with a four-digit name, or null."""
    return _innermost_folder(path, r"\d{4}").try_cast("int")


def folder_month(path: ColumnOrName) -> Column:
    """Return the month number from the innermost directory named like ``August``, ``aug`` or ``08``, or null."""
    folder = _innermost_folder(path, "|".join(MONTH_BY_FOLDER))
    return lookup(MONTH_BY_FOLDER, lower(folder), "int")


def name_date(name: ColumnOrName) -> Column:
    """Parse the first date in a file name, e.g. ``2025-08-07``, ``2025_08_07`` or ``20250807``."""
    date_str = regexp_extract(name, r"\d{4}[-_]?[01]\d[-_]?[0-3]\d", 0)
    return parse_date(translate(date_str, "-_", ""), "yyyyMMdd")


def parse_filename_geography(name: ColumnOrName) -> dict[str, Column]:
    """Parse location columns from a weather file name: ``country_state_district_place_lat_lon_hash.json``.

    Only states are matched against known names, so a two-word district is parsed as district and place.
    This is harmless downstream because weather is joined to markets by coordinates.
    """
    stem = regexp_replace(name, r"\.[A-Za-z]+(\.gz)?\z", "")
    state = lookup(_STATE_BY_TOKENS, lower(regexp_extract(stem, _STATE_AND_REST, 1)))
    after_state = regexp_extract(stem, _STATE_AND_REST, 2)
    tokens = split(when(state.isNull(), stem).otherwise(after_state), "_")
    district = get(tokens, 1)
    place = get(tokens, 2)
    coordinates = regexp_extract_all(stem, lit(_COORDINATE), 0)
    lat, lon = (
        when(size(coordinates) > 1, get(coordinates, i).cast("double")) for i in (0, 1)
    )
    preferred_name = coalesce(empty_as_null(place), empty_as_null(district), stem)
    return {
        "country": substring_index(stem, "_", 1),
        "state_name": state,
        "district_name": district,
        "place_name_raw": place,
        "place_name_norm": place_key(preferred_name),
        "lat": finite_or_null(lat),
        "lon": finite_or_null(lon),
    }


def to_safe_filename(name: Column) -> Column:
    """Replace an unsafe weather file name with a hashed one, preserving its coordinates and forecast suffix."""
    coordinates = F.slice(
        regexp_extract_all(file_name(name), lit(_COORDINATE), 0), 1, 2
    )
    suffix = when(name.endswith(FORECAST_SUFFIX), FORECAST_SUFFIX).otherwise(".json")
    fallback_name = concat(concat_ws("_", md5(name), coordinates), suffix)
    return when(name.rlike(r"^[\w.-]{1,240}\z"), name).otherwise(fallback_name)


def _innermost_folder(path: ColumnOrName, pattern: str) -> Column:
    return regexp_extract(path, f"(?is)^.*/({pattern})/", 1)
