"""Market master data: identity keys, upserts, duplicate detection and weather point matching."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    current_timestamp,
    explode,
    floor,
    lit,
    struct,
    when,
    zip_with,
)

from mandicast.functions.geo import is_located, position_km
from mandicast.functions.hashing import stable_id
from mandicast.functions.states import state_key
from mandicast.functions.text import (
    collection_literal,
    null_as_empty,
    place_key,
    trim_whitespace,
)
from mandicast.operators.components import connected_components
from mandicast.operators.frames import first_by, filter_without_pushdown, skew_join
from mandicast.operators.geocoding import PLACE_COLUMNS
from mandicast.operators.nearest import find_nearest_sites
from mandicast.session import checkpointed

IDENTITY_COLUMNS = ("state_key", "district_key", "market_key")

WEATHER_RADIUS_KM = 25.0
SAME_NAME_RADIUS_KM = 10.0

_LOCATION_COLUMNS = ("lat", "lon", "resolved_name", "country_code")


def with_identity_keys(places: DataFrame) -> DataFrame:
    """Add ``IDENTITY_COLUMNS``, the normalized keys shared by all spellings of a market."""
    return places.withColumns(
        {
            "state_key": state_key("state_name"),
            "district_key": null_as_empty(place_key("district_name")),
            "market_key": null_as_empty(place_key("market_name")),
        }
    )


def get_canonical_market_ids(markets: DataFrame) -> DataFrame:
    """Return the ``market_id`` of each identity, taking the smallest if there are duplicates."""
    return (
        with_identity_keys(markets)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.min("market_id").alias("market_id"))
    )


def merge_master(markets: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Upsert geocoded reporting places into the market master, returning one row per identity.

    ``action`` is ``kept`` for an existing market, ``located`` if it gains coordinates, and
    ``inserted`` for a new market, whose ID is derived only from its identity keys.
    """
    existing = first_by(
        with_identity_keys(markets), IDENTITY_COLUMNS, ["market_id"]
    ).select(
        *IDENTITY_COLUMNS,
        struct("market_id", *PLACE_COLUMNS, *_LOCATION_COLUMNS, "created_at").alias(
            "known"
        ),
    )
    reported_places = with_identity_keys(geocoded).withColumnsRenamed(
        {"latitude": "lat", "longitude": "lon"}
    )
    valid_places = filter_without_pushdown(
        reported_places, ~array_contains(array(*IDENTITY_COLUMNS), "")
    )
    is_resolved_by_name = col("resolution_strategy").eqNullSafe("name")
    incoming = first_by(
        valid_places,
        IDENTITY_COLUMNS,
        [~is_located(), ~is_resolved_by_name, *PLACE_COLUMNS],
    ).select(
        *IDENTITY_COLUMNS,
        struct(
            *(trim_whitespace(name).alias(name) for name in PLACE_COLUMNS),
            *(when(is_located(), col(name)).alias(name) for name in _LOCATION_COLUMNS),
        ).alias("found"),
    )

    is_new = col("known").isNull()
    gains_location = ~is_located("known.lat", "known.lon") & is_located(
        "found.lat", "found.lon"
    )

    def merge_column(name: str, use_incoming: Column) -> Column:
        return (
            when(use_incoming, col("found")[name])
            .otherwise(col("known")[name])
            .alias(name)
        )

    return existing.join(incoming, list(IDENTITY_COLUMNS), "full").select(
        *IDENTITY_COLUMNS,
        coalesce(
            "known.market_id", concat(lit("N"), stable_id(*IDENTITY_COLUMNS))
        ).alias("market_id"),
        col("known.market_id").alias("kept_market_id"),
        *(merge_column(name, is_new) for name in PLACE_COLUMNS),
        *(merge_column(name, is_new | gains_location) for name in _LOCATION_COLUMNS),
        when(is_new, current_timestamp())
        .otherwise(col("known.created_at"))
        .alias("created_at"),
        when(is_new, "inserted")
        .when(gains_location, "located")
        .otherwise("kept")
        .alias("action"),
    )


def find_nearest_markets(
    readings: DataFrame, markets: DataFrame, radius_km: float = WEATHER_RADIUS_KM
) -> DataFrame:
    """Match each distinct point in ``readings`` to its nearest market within the radius, keeping ties.

    Markets that share their district's coordinates are searched as a single site.
    """
    points = readings.select("lat", "lon").dropna().distinct()
    market_sites = markets.filter(is_located()).select(
        col("lat").alias("site_lat"), col("lon").alias("site_lon"), "market_id"
    )
    nearest = find_nearest_sites(
        points, market_sites.drop("market_id").distinct(), radius_km
    )
    return nearest.join(market_sites, ["site_lat", "site_lon"]).select(
        "lat", "lon", "market_id", "distance_km"
    )


def find_duplicate_groups(
    markets: DataFrame, radius_km: float = SAME_NAME_RADIUS_KM
) -> DataFrame:
    """Group duplicate markets, linked transitively by equal identity keys or the same name within the radius.

    Returns each ``market_id`` with its group's smallest ID as ``canonical_market_id``, and the ``group_size``.
    """
    keyed = checkpointed(
        with_identity_keys(markets).select("market_id", *IDENTITY_COLUMNS, "lat", "lon")
    )
    identity_edges = _with_group_representative(keyed, *IDENTITY_COLUMNS).select(
        "market_id", "leader"
    )
    components = connected_components(
        identity_edges.union(_build_same_name_edges(keyed, radius_km))
    )

    members = keyed.join(
        components.toDF("market_id", "root"), "market_id", "left"
    ).select("market_id", coalesce("root", "market_id").alias("canonical_market_id"))
    duplicate_counts = (
        components.groupBy("root").count().toDF("canonical_market_id", "others")
    )
    group_size = (coalesce("others", lit(0)) + 1).alias("group_size")
    return skew_join(members, duplicate_counts, ["canonical_market_id"], "left").select(
        *members.columns, group_size
    )


def _with_group_representative(markets: DataFrame, *key_columns: str) -> DataFrame:
    representatives = markets.groupBy(*key_columns).agg(
        F.min("market_id").alias("leader")
    )
    return skew_join(markets, representatives, key_columns)


def _build_same_name_edges(markets: DataFrame, radius_km: float) -> DataFrame:
    """Build enough edges to connect same-name markets within the radius, without enumerating all pairs.

    Markets are bucketed into 3D grid cells small enough that any two in a cell are within the radius.
    Same-name markets in a cell link to one representative. Two cells are linked if a market in one
    has a same-name market within the radius in the other.
    """
    cell_size_km = 0.99 * radius_km / math.sqrt(3)
    cell = array(*(floor(coord / cell_size_km) for coord in position_km("lat", "lon")))
    bucketed = markets.filter(is_located() & (col("market_key") != "")).withColumn(
        "cube", cell
    )
    cell_members = checkpointed(
        _with_group_representative(bucketed, "market_key", "cube")
    )

    # The radius spans less than two cells. Use half of the offsets so each pair of cells is checked once.
    offsets = [
        offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    cells = cell_members.filter(col("market_id") == col("leader")).select(
        "market_key", "cube", "leader"
    )
    neighbours = (
        cells.withColumn(
            "step", explode(collection_literal(offsets, "array<array<int>>"))
        )
        .withColumn(
            "cube", zip_with("cube", "step", lambda index, delta: index + delta)
        )
        .join(cells.withColumnRenamed("leader", "neighbour"), ["market_key", "cube"])
        .select("leader", "neighbour")
    )
    points = cell_members.select("leader", "lat", "lon").distinct()
    sites = points.toDF("neighbour", "site_lat", "site_lon")
    cross_cell_matches = find_nearest_sites(
        points.join(neighbours, "leader"), sites, radius_km, on=["neighbour"]
    )
    return cell_members.select("market_id", "leader").union(
        cross_cell_matches.select("leader", "neighbour")
    )
