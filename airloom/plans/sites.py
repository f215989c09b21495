"""Spatial analysis of stations: nearest neighbours, neighbour agreement and co-located sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from airloom.functions.geo import has_valid_coordinates
from airloom.functions.numbers import correlation
from airloom.operators.chains import single_linkage_clusters
from airloom.operators.neighbours import nearest_neighbours
from airloom.plans.hourly import hourly_ozone
from airloom.plans.network import Network
from airloom.sources.scratch import materialize

NEIGHBOURS = 3
NEIGHBOUR_MAX_KM = 50.0
SITE_LINK_KM = 1.0
MIN_SHARED_HOURS = 24


def find_neighbours(
    stations: DataFrame, k: int = NEIGHBOURS, max_km: float = NEIGHBOUR_MAX_KM
) -> DataFrame:
    """Find up to `k` nearest neighbours within `max_km` of each station with valid coordinates."""
    neighbours = nearest_neighbours(_station_coordinates(stations), k, max_km)
    return neighbours.withColumnRenamed("id", "location_id")


def compare_with_neighbours(network: Network) -> DataFrame:
    """Compare each station's hourly ozone with each neighbour's over their overlapping hours."""
    pairs = materialize(
        find_neighbours(network.stations).select("location_id", "neighbour_id")
    )
    hourly = materialize(hourly_ozone(network))
    neighbour_hourly = hourly.withColumnsRenamed(
        {"location_id": "neighbour_id", "mean": "their_mean"}
    )
    return (
        hourly.join(pairs, "location_id")
        .join(neighbour_hourly, ["neighbour_id", "hour"])
        .groupBy("location_id", "neighbour_id")
        .agg(
            count("*").alias("shared_hours"),
            avg("mean").alias("station_mean"),
            avg("their_mean").alias("neighbour_mean"),
            avg(F.abs(col("mean") - col("their_mean"))).alias("mean_abs_difference"),
            correlation("mean", "their_mean").alias("correlation"),
        )
        .filter(col("shared_hours") >= MIN_SHARED_HOURS)
    )


def group_into_sites(stations: DataFrame, link_km: float = SITE_LINK_KM) -> DataFrame:
    """Group stations into sites by single-linkage clustering; `site_id` is the lowest member id."""
    clusters = materialize(
        single_linkage_clusters(_station_coordinates(stations), link_km)
    )
    sites = clusters.groupBy("group").agg(
        F.min("id").alias("site_id"), count("*").alias("site_size")
    )
    without_coordinates = stations.filter(
        ~has_valid_coordinates(col("coordinates"))
    ).select("id", col("id").alias("site_id"), lit(1).alias("site_size"))
    with_coordinates = clusters.join(materialize(sites), "group").drop("group")
    return with_coordinates.unionByName(without_coordinates).withColumnRenamed(
        "id", "location_id"
    )


def _station_coordinates(stations: DataFrame) -> DataFrame:
    coordinates = col("coordinates")
    return stations.filter(has_valid_coordinates(coordinates)).select(
        "id", coordinates.alias("place")
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within 50 km, as fallbacks for missing data."""
    return find_neighbours(Network.from_folder(spark, data_dir).stations)


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's ozone with that of its neighbours to detect faulty instruments."""
    return compare_with_neighbours(Network.from_folder(spark, data_dir))


def colocated_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations within 1 km of each other into sites to avoid double counting."""
    return group_into_sites(Network.from_folder(spark, data_dir).stations)
