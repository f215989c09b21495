"""Geospatial expressions. Coordinates are structs of `latitude` and `longitude`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    conv,
    cos,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_CURVE_BITS = 30


def has_valid_coordinates(coords: Column) -> Column:
    """Check that coordinates are in range and not the (0, 0) placeholder for unknown locations."""
    latitude = coords["latitude"]
    longitude = coords["longitude"]
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def distance_km(origin: Column, destination: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(destination[axis] - origin[axis]) / 2), 2)

    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def to_cartesian(coords: Column) -> Column:
    """Convert to Earth-centred Cartesian coordinates, in kilometres.

    A grid over these has no discontinuity at the antimeridian and no distortion at the poles, and
    the Euclidean distance never exceeds the great-circle distance.
    """
    latitude = radians(coords["latitude"])
    longitude = radians(coords["longitude"])
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return struct(
        (xy_radius * cos(longitude)).alias("x"),
        (xy_radius * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    )


def grid_cell(point: Column, cell_size_km: Column | float) -> Column:
    """Return the 3D grid cell that contains a Cartesian point."""
    return struct(*(floor(point[axis] / cell_size_km).alias(axis) for axis in AXES))


def z_order(coords: Column) -> Column:
    """Compute the Z-order (Morton) code. Locations with close codes are usually close together."""

    def spread_bits(axis: str, offset: int) -> Column:
        quantized = floor((coords[axis] + offset) / 360 * (2**_CURVE_BITS - 1))
        return conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits("latitude", 90) * 2 + spread_bits("longitude", 180)
