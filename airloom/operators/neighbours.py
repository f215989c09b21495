"""Exact geospatial k-nearest-neighbour search that avoids all-pairs comparisons in dense areas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    explode,
    floor,
    get,
    lag,
    least,
    lit,
    log2,
    sequence,
    transform,
)

from airloom.functions.geo import AXES, distance_km, grid_cell, to_cartesian, z_order
from airloom.functions.numbers import round_for_comparison
from airloom.operators.frames import keep_first_with_rank, keep_first
from airloom.operators.row_windows import SLICE, slice_by_range
from airloom.sources.scratch import materialize

# Distances are compared at millimetre precision, so pad the search radius to include ties.
_TOLERANCE_KM = 2e-6


def nearest_neighbours(locations: DataFrame, k: int, max_km: float) -> DataFrame:
    """Find the `k` nearest neighbours within `max_km` for each `id` and `place`.

    Returns `id`, `rank`, `neighbour_id` and `distance_km`, breaking ties by lowest id. Each
    location gets an upper bound on its search radius and is looked up in a grid of matching
    resolution, so dense and sparse areas examine a similarly small number of candidates.
    """
    # Add one for the self-match. Among ids at the same location, only the lowest can be neighbours.
    limit = k + 1
    candidates = keep_first(locations, ["place"], ["id"], limit)
    candidates = materialize(_with_search_radius(candidates, k, max_km))

    by_distance = [round_for_comparison("distance_km"), "neighbour_id"]
    pairs = _find_pairs_within_radius(candidates).filter(
        round_for_comparison("distance_km") <= max_km
    )
    nearest = keep_first(pairs, ["place"], by_distance, limit)
    neighbours = locations.join(materialize(nearest), "place").filter(
        col("id") != col("neighbour_id")
    )
    return keep_first_with_rank(neighbours, ["id"], by_distance, k).select(
        "id", "rank", "neighbour_id", "distance_km"
    )


def _with_search_radius(candidates: DataFrame, k: int, max_km: float) -> DataFrame:
    """Add a search `radius`. Any `k` other points bound it; Z-order neighbours bound it tightly."""
    with_z_order = candidates.withColumn("_curve", z_order(col("place")))
    curve_window = Window.partitionBy(SLICE).orderBy("_curve", "id")
    adjacent = [
        lag("place", offset).over(curve_window) for offset in range(-k, k + 1) if offset
    ]
    distances = transform("_beside", lambda other: distance_km(col("place"), other))
    radius = least(get(array_sort(distances), k - 1), lit(max_km)) + _TOLERANCE_KM
    return (
        slice_by_range(with_z_order, ["_curve", "id"])
        .withColumn("_beside", array(*adjacent))
        .select("id", "place", radius.alias("radius"))
    )


def _find_pairs_within_radius(candidates: DataFrame) -> DataFrame:
    """Join each distinct location to the candidates within its search radius."""
    point = col("_point")
    radius = col("radius")
    cell_size = F.pow(2.0, "_grid")
    queries = (
        candidates.groupBy("place")
        .agg(F.min(radius).alias("radius"))
        .withColumns(
            {
                "_point": to_cartesian(col("place")),
                "_grid": _grid_level_for_radius(radius),
            }
        )
    )
    for axis in AXES:
        first, last = (
            floor((point[axis] + offset) / cell_size) for offset in (-radius, radius)
        )
        queries = queries.withColumn(axis, explode(sequence(first, last)))

    # There is at most one grid level per power of two from the tolerance to the maximum distance.
    grid_levels = [
        level
        for (level,) in candidates.select(_grid_level_for_radius(radius))
        .distinct()
        .collect()
    ]
    spatial_index = (
        candidates.withColumn("_point", to_cartesian(col("place")))
        .withColumn("_grid", explode(lit(grid_levels).cast("array<bigint>")))
        .withColumn("_cube", grid_cell(point, cell_size))
        .select("_grid", "_cube.*", "id", "place")
        .withColumnsRenamed({"id": "neighbour_id", "place": "_there"})
    )
    return (
        queries.join(spatial_index, ["_grid", *AXES])
        .withColumn("distance_km", distance_km(col("place"), col("_there")))
        .filter(col("distance_km") <= radius)
        .select("place", "neighbour_id", "distance_km")
    )


def _grid_level_for_radius(radius: Column) -> Column:
    """Return the finest grid level whose cell size (2**level km) is at least `radius`."""
    return ceil(log2(radius))
