"""Single-linkage clustering of locations, without enumerating every edge.

Space is divided into cubes small enough that all points in a cube are within the distance
threshold, so one edge is enough to connect two cubes. Usually a sample point from each confirms an
edge, or their bounding boxes rule one out; only unresolved pairs are subdivided and checked again.
"""

import math
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    shiftright,
    sqrt,
    struct,
)

from airloom.functions.geo import AXES, distance_km, grid_cell, to_cartesian
from airloom.functions.numbers import round_for_comparison
from airloom.operators.components import connected_components
from airloom.operators.frames import ensure_parallelism
from airloom.sources.scratch import materialize

# Distances are compared to the millimetre, and a box smaller than a micrometre counts as a point.
_TOLERANCE_KM = 1e-6
_POINT_KM = 1e-9
_PARTS_PER_AXIS = 4


def single_linkage_clusters(locations: DataFrame, threshold_km: float) -> DataFrame:
    """Assign each `id` a cluster label `group`, linking `place` values within `threshold_km`."""
    side_km = 0.99 * threshold_km / math.sqrt(3)
    points = locations.withColumn("point", to_cartesian(col("place")))
    cubes = materialize(_summarize_grid_cubes(points, side_km))
    components = connected_components(
        _linked_cubes(points, cubes, side_km, threshold_km)
    )
    cube_labels = cubes.join(
        components, col("lowest_id") == col("node"), "left"
    ).select("cube", coalesce("component", "lowest_id").alias("group"))
    cube_assignments = points.select(
        "id", grid_cell(col("point"), side_km).alias("cube")
    )
    return cube_assignments.join(materialize(cube_labels), "cube").select("id", "group")


def _summarize_grid_cubes(points: DataFrame, side_km: float) -> DataFrame:
    """Return the non-empty grid cubes, each with a bounding `box` and a sample location."""
    point = col("point")
    corners = (
        struct(*(aggregate(point[axis]).alias(axis) for axis in AXES)).alias(corner)
        for corner, aggregate in (("low", F.min), ("high", F.max))
    )
    box = struct(*corners, F.min("place").alias("sample"))
    return points.groupBy(
        grid_cell(point, side_km).alias("cube"),
        grid_cell(point, side_km * _PARTS_PER_AXIS).alias("parent"),
    ).agg(F.min("id").alias("lowest_id"), box.alias("box"))


def _linked_cubes(
    points: DataFrame, cubes: DataFrame, side_km: float, threshold_km: float
) -> DataFrame:
    """Return the edges (`a`, `b`) between cubes, identifying each cube by its lowest id."""
    box_a, box_b = col("box_a"), col("box_b")
    is_candidate = _box_distance(box_a, box_b) <= threshold_km + _TOLERANCE_KM
    is_linked = (
        round_for_comparison(distance_km(box_a["sample"], box_b["sample"]))
        <= threshold_km
    )
    can_be_split = greatest(_max_box_extent(box_a), _max_box_extent(box_b)) > _POINT_KM

    pairs = materialize(_find_adjacent_cubes(cubes).filter(is_candidate))
    edges = pairs.filter(is_linked).select("a", "b")
    for depth in count(1):
        unresolved_pairs = pairs.filter(can_be_split).join(
            edges, ["a", "b"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return edges
        subcubes = _summarize_grid_cubes(points, side_km / _PARTS_PER_AXIS**depth)
        pairs_split_on_a = _subdivide_pairs(unresolved_pairs, "a", subcubes).filter(
            is_candidate
        )
        pairs = materialize(
            _subdivide_pairs(pairs_split_on_a, "b", subcubes).filter(is_candidate)
        )
        edges = edges.unionByName(pairs.filter(is_linked).select("a", "b"))


def _find_adjacent_cubes(cubes: DataFrame) -> DataFrame:
    """Pair cubes in the same or adjacent 2x2x2 blocks, since an edge spans less than two cubes."""

    def build_endpoint_columns(endpoint: str, offset: Column) -> list[Column]:
        block = (
            shiftright(col("cube")[axis], 1) + offset[i] for i, axis in enumerate(AXES)
        )
        return [
            array(*block).alias("_block"),
            col("lowest_id").alias(endpoint),
            col("cube").alias(f"cube_{endpoint}"),
            col("box").alias(f"box_{endpoint}"),
        ]

    offsets = lit([list(offset) for offset in product((-1, 0, 1), repeat=len(AXES))])
    exploded_df = ensure_parallelism(cubes, "lowest_id").withColumn(
        "_shift", explode(offsets)
    )
    left_df = exploded_df.select(build_endpoint_columns("a", col("_shift")))
    # Spark's size estimate misses the 27x explode, so without the hint it would broadcast that side.
    right_df = cubes.select(build_endpoint_columns("b", lit([0] * len(AXES)))).hint(
        "shuffle_hash"
    )
    return left_df.join(right_df, "_block").filter(col("a") < col("b")).drop("_block")


def _subdivide_pairs(pairs: DataFrame, endpoint: str, subcubes: DataFrame) -> DataFrame:
    """Expand each pair into one row per subcube of the given endpoint."""
    cube_column = f"cube_{endpoint}"
    box_column = f"box_{endpoint}"
    children = subcubes.select(
        "parent", col("cube").alias(cube_column), col("box").alias(box_column)
    )
    return (
        pairs.drop(box_column)
        .withColumnRenamed(cube_column, "parent")
        .join(children, "parent")
        .drop("parent")
    )


def _box_distance(box: Column, other: Column) -> Column:
    def axis_distance(axis: str) -> Column:
        gap_after = other["low"][axis] - box["high"][axis]
        gap_before = box["low"][axis] - other["high"][axis]
        return greatest(gap_after, gap_before, lit(0.0))

    return sqrt(sum(F.pow(axis_distance(axis), 2) for axis in AXES))


def _max_box_extent(box: Column) -> Column:
    return greatest(*(box["high"][axis] - box["low"][axis] for axis in AXES))
