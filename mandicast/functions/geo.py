"""Coordinates and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    bround,
    coalesce,
    concat,
    concat_ws,
    cos,
    lit,
    radians,
    sha2,
    sin,
    sqrt,
    substring,
)

from mandicast.functions.numbers import plain_decimal
from mandicast.functions.text import (
    ColumnOrName,
    as_column,
    empty_as_null,
    key_part,
    null_as_empty,
)

EARTH_RADIUS_KM = 6371.0
TILE_DECIMALS = 3


def is_located(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that both coordinates are non-null and non-zero. Geocoders return zero when there is no match."""
    return coalesce((as_column(lat) != 0) & (as_column(lon) != 0), lit(False))


def tile(coordinate: ColumnOrName) -> Column:
    """Round a coordinate to a grid of tiles about 100 m wide."""
    return bround(coordinate, TILE_DECIMALS)


def distance_km(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""

    def haversine(start_deg: ColumnOrName, end_deg: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end_deg) - as_column(start_deg)) / 2), 2)

    cos_lat_product = cos(radians(lat)) * cos(radians(other_lat))
    hav_angle = haversine(lat, other_lat) + cos_lat_product * haversine(lon, other_lon)
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(hav_angle)), sqrt(F.abs(1 - hav_angle)))
    )


def position_km(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, which avoid grid edge cases at the poles and date line."""
    lat, lon = radians(lat), radians(lon)
    axis_distance = EARTH_RADIUS_KM * cos(lat)
    return (
        axis_distance * cos(lon),
        axis_distance * sin(lon),
        EARTH_RADIUS_KM * sin(lat),
    )


def location_key() -> Column:
    """Build the key used to name a market's weather files: ``country_state_district_market_lat_lon_hash``."""

    def normalize_name(column: str, fallback: str = "unknown") -> Column:
        return key_part(coalesce(empty_as_null(column), lit(fallback)))

    lat = plain_decimal(tile("lat"))
    lon = plain_decimal(tile("lon"))
    digest = sha2(concat(null_as_empty("resolved_name"), lat, lon), 256)
    return concat_ws(
        "_",
        normalize_name("country_code", "in"),
        normalize_name("state_name"),
        normalize_name("district_name"),
        normalize_name("market_name"),
        lat,
        lon,
        substring(digest, 1, 8),
    )
