"""Clustering of stations by their diurnal ozone profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    col,
    count,
    lit,
    transform,
    when,
    zip_with,
)

from airloom.functions.air_index import is_ozone
from airloom.plans.network import Network
from airloom.plans.summary import mean_from_aggregates, aggregate_by_station
from airloom.sources.scratch import materialize

PATTERN_COUNT = 4

_HOURS = range(24)
_MAX_ITERATIONS = 1000
_MAX_ATTEMPTS = 20


def ozone_profiles(network: Network) -> DataFrame:
    """Compute mean positive ozone per station and local hour, normalized by the 24-hour average.

    Stations missing any of the 24 hours are excluded.
    """
    positive_ozone = network.readings().filter(is_ozone() & (col("value") > 0))
    hourly_stats = aggregate_by_station(
        positive_ozone, network.listing(), [F.hour("datetime_local").alias("hour")]
    )
    means = array(*(F.max(when(col("hour") == hour, col("mean"))) for hour in _HOURS))
    return (
        hourly_stats.dropna(subset="hour")
        .withColumn("mean", mean_from_aggregates())
        .groupBy("location_id")
        .agg(
            means.alias("means"), avg("mean").alias("level"), count("*").alias("hours")
        )
        .filter(col("hours") == len(_HOURS))
        .withColumn("profile", transform("means", lambda mean: mean / col("level")))
        .select("location_id", "profile")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = PATTERN_COUNT
) -> DataFrame:
    """Cluster profiles with k-means, using each cluster's lowest `location_id` as its id."""
    assignments = _assign_clusters(materialize(profiles), num_clusters)
    centroid = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    centroids = assignments.groupBy("cluster").agg(
        F.min("location_id").alias("cluster_id"), centroid.alias("centre")
    )
    squared_diffs = zip_with("profile", "centre", lambda x, y: F.pow(x - y, 2))
    return assignments.join(materialize(centroids), "cluster").select(
        "location_id",
        array_max("profile").alias("peak_ratio"),
        "cluster_id",
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
            "squared_distance"
        ),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means, retrying with a new seed if it does not converge or leaves a cluster empty."""
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", col("profile"))
    points = profiles.withColumn("features", array_to_vector("profile"))
    for attempt in range(_MAX_ATTEMPTS):
        k_means = KMeans(
            k=num_clusters,
            predictionCol="cluster",
            initSteps=2 + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=1e-7,
            seed=attempt,
        )
        model = k_means.fit(points)
        has_converged = model.summary.numIter < _MAX_ITERATIONS
        if (
            has_converged
            and sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        ):
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"k-means found no {num_clusters} stable clusters in {_MAX_ATTEMPTS} attempts"
    )


def diurnal_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stations into four clusters by their diurnal ozone profile."""
    return cluster_profiles(ozone_profiles(Network.from_folder(spark, data_dir)))
