"""Exact geospatial nearest-neighbour join that avoids a cross join of points and sites.

Sites are bucketed into a 3D grid, and each point searches at most eight cells that cover its radius.
While any cell is too dense, the grid is subdivided and cells that cannot contain a point's nearest
site are pruned. This keeps the cost near linear even if most sites are clustered in one town.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sqrt,
)

from mandicast.functions.geo import distance_km, position_km

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
# For a radius of tens of km, cells at this depth are a few centimetres wide.
_MAX_DEPTH = 10
# Distances within a micrometre of each other differ only by floating-point error.
_TIE_TOLERANCE_KM = 1e-9


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    on: Sequence[str] = (),
    max_sites_per_cell: int = 64,
) -> DataFrame:
    """Join each point to its nearest site within the radius and add ``distance_km``, keeping ties.

    ``points`` must be distinct rows with ``lat`` and ``lon``, and ``sites`` distinct rows with
    ``site_lat`` and ``site_lon``. ``on`` lists additional equi-join keys.
    The grid is subdivided until no cell exceeds ``max_sites_per_cell``, up to ``_MAX_DEPTH`` levels.
    """
    output_columns = [
        *points.columns,
        *(name for name in sites.columns if name not in on),
    ]
    point_window = Window.partitionBy(*points.columns)
    sites = sites.withColumns(dict(zip(_AXES, position_km("site_lat", "site_lon"))))
    points = points.withColumns(dict(zip(_AXES, position_km("lat", "lon"))))

    cell_size_km = 2.0 * radius_km
    corners = product((-radius_km, radius_km), repeat=len(_AXES))
    search_cells = array_distinct(
        array(*(_grid_cell(cell_size_km, corner) for corner in corners))
    )
    candidates = points.withColumn("cube", explode(search_cells))
    for _ in range(_MAX_DEPTH):
        if (
            sites.groupBy(*on, _grid_cell(cell_size_km))
            .count()
            .filter(col("count") > max_sites_per_cell)
            .isEmpty()
        ):
            break
        boxes = _bounding_boxes(sites, on, cell_size_km)
        # Every box contains a site, so its farthest corner gives an upper bound on the nearest distance.
        upper_bound = least(
            F.min(_distance_to_box(_max_axis_distance)).over(point_window),
            lit(radius_km),
        )
        candidates = (
            candidates.join(boxes, [*on, "cube"])
            .withColumn("reach", upper_bound)
            .filter(
                _distance_to_box(_min_axis_distance)
                <= col("reach") + 2 * _TIE_TOLERANCE_KM
            )
            .select(*points.columns, col("part").alias("cube"))
        )
        cell_size_km /= _SPLITS_PER_AXIS

    return (
        candidates.join(
            sites.withColumn("cube", _grid_cell(cell_size_km)).drop(*_AXES),
            [*on, "cube"],
        )
        .select(
            *output_columns,
            distance_km("lat", "lon", "site_lat", "site_lon").alias("distance_km"),
        )
        .filter(col("distance_km") <= radius_km)
        .withColumn("least", F.min("distance_km").over(point_window))
        .filter(col("distance_km") <= col("least") + _TIE_TOLERANCE_KM)
        .drop("least")
    )


def _grid_cell(
    cell_size_km: float, offset_km: Sequence[float] = (0.0, 0.0, 0.0)
) -> Column:
    """Return the grid cell containing the position ``x``, ``y``, ``z`` shifted by ``offset_km``."""
    indexes = (
        f"floor(({axis} + {offset}D) / {cell_size_km}D) AS {axis}"
        for axis, offset in zip(_AXES, offset_km)
    )
    return expr(f"struct({', '.join(indexes)})")


def _bounding_boxes(
    sites: DataFrame, on: Sequence[str], cell_size_km: float
) -> DataFrame:
    """Return the bounding box of the sites in each non-empty subcell (``part``) of each cell (``cube``)."""
    subcells = sites.groupBy(
        *on,
        _grid_cell(cell_size_km).alias("cube"),
        _grid_cell(cell_size_km / _SPLITS_PER_AXIS).alias("part"),
    )
    return subcells.agg(
        *(F.min(axis).alias(f"{axis}_low") for axis in _AXES),
        *(F.max(axis).alias(f"{axis}_high") for axis in _AXES),
    )


def _distance_to_box(axis_distance_func: Callable[[Column, Column], Column]) -> Column:
    axis_distances = (
        axis_distance_func(col(f"{a}_low") - col(a), col(a) - col(f"{a}_high"))
        for a in _AXES
    )
    return sqrt(sum(F.pow(distance, 2) for distance in axis_distances))


def _min_axis_distance(below: Column, above: Column) -> Column:
    return greatest(below, above, lit(0.0))


def _max_axis_distance(below: Column, above: Column) -> Column:
    return greatest(F.abs(below), F.abs(above))
