"""Compare stations over a lookback period, per request or across the whole network."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from airloom.functions.air_index import index_category
from airloom.functions.numbers import round_for_comparison
from airloom.functions.times import DAY, HOUR, between_micros
from airloom.operators.frames import create_small_df
from airloom.operators.lookback import lookback_statistics
from airloom.operators.row_windows import slice_by_range, with_position
from airloom.operators.slicing import Slicing
from airloom.plans.network import (
    POLLUTANT,
    Network,
    deduplicate_within_groups,
    reading_time,
)
from airloom.plans.summary import mean_from_aggregates, aggregate_by_station
from airloom.sources.inputs import read_input
from airloom.sources.schemas import INPUT_TABLE_SCHEMAS
from airloom.sources.scratch import materialize

DEFAULT_PERIOD_HOURS = 24

_PERIOD_KEY = ["name_holder", "until", "hours"]


def answer_comparison_requests(network: Network, requests: DataFrame) -> DataFrame:
    """Return statistics, category and rank for each request and station name that has readings.

    Readings are aggregated across all parameters and all stations sharing a name, from
    `period_hours` before the request through the request time. Rank 1 is the most polluted.
    """
    names = network.station_names()
    requested_names = explode_requested_names(requests)
    valid_requests = materialize(
        requested_names.join(names, "location_name").filter(col("hours") >= 0)
    )
    sensors = materialize(_requested_sensors_with_spans(network, names, valid_requests))

    bounds = sensors.agg(
        F.min("first_asked"), F.max("last_asked"), zeroifnull(F.max("hours"))
    )
    *time_range, max_hours = bounds.first()
    network = network.only_measurements(between_micros("datetime_utc", *time_range))
    request_times = valid_requests.withColumn("datetime_utc", timestamp_micros("until"))
    slicing = network.group_slicing(sensors, "name_holder", request_times)
    readings = _get_requested_readings(network, sensors, slicing)

    statistics = materialize(
        lookback_statistics(readings, valid_requests, slicing, max_hours)
    )
    return rank_stations(valid_requests.join(statistics, _PERIOD_KEY))


def explode_requested_names(requests: DataFrame) -> DataFrame:
    """Return one row per request and distinct name, with its time (`until`) and period (`hours`)."""
    return requests.select(
        "request_id",
        explode(array_distinct("locations")).alias("location_name"),
        unix_micros("requested_at").alias("until"),
        _period_hours().cast("bigint").alias("hours"),
    )


def rank_stations(statistics: DataFrame) -> DataFrame:
    """Rank each request's station names by descending mean and select the report columns."""
    rounded_mean = round_for_comparison("mean")
    rank_window = Window.partitionBy("request_id").orderBy(
        rounded_mean.desc(), "location_name"
    )
    return statistics.select(
        "request_id",
        "location_name",
        col("mean").alias("avg_pollution"),
        col("maximum").alias("peak_pollution"),
        col("minimum").alias("min_pollution"),
        col("deviation").alias("variability"),
        index_category(rounded_mean).alias("aqi_category"),
        row_number().over(rank_window).alias("rank"),
    )


def summarize_comparisons(requests: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Return one row per request: the number of names compared, the most polluted and cleanest."""
    extremes = comparisons.groupBy("request_id").agg(
        F.max("rank").alias("locations_compared"),
        min_by("location_name", "rank").alias("most_polluted"),
        max_by("location_name", "rank").alias("cleanest"),
    )
    return (
        requests.select("request_id", _period_hours().alias("period_hours"))
        .join(extremes, "request_id", "left")
        .fillna({"locations_compared": 0})
    )


def compare(
    network: Network,
    names: Sequence[str],
    period_hours: int = DEFAULT_PERIOD_HOURS,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Compare the named stations as of `at`, which defaults to now."""
    request = (1, at or dt.datetime.now(dt.UTC), list(names), period_hours)
    spark = network.stations.sparkSession
    requests = create_small_df(
        spark, [request], INPUT_TABLE_SCHEMAS["comparison_requests"]
    )
    filtered_network = network.only_stations(col("name").isin(*names))
    return (
        answer_comparison_requests(filtered_network, requests)
        .drop("request_id")
        .orderBy("rank")
    )


def rank_network(
    network: Network, period_hours: int = DEFAULT_PERIOD_HOURS
) -> DataFrame:
    """Rank all stations per pollutant by descending mean, network-wide and within each country.

    The period ends at the network's latest reading.
    """
    end_time = network.deliveries().agg(zeroifnull(F.max(reading_time()))).first()[0]
    start_time = end_time - period_hours * HOUR
    recent = network.only_measurements(
        between_micros("datetime_utc", start_time, end_time)
    )
    station_stats = aggregate_by_station(
        recent.readings(), network.listing("country_code"), POLLUTANT
    ).select(
        "location_id",
        *POLLUTANT,
        "country_code",
        col("record_count").alias("reading_count"),
        mean_from_aggregates().alias("avg_pollution"),
        col("max_value").alias("peak_pollution"),
    )
    order_by = [round_for_comparison("avg_pollution").desc(), "location_id"]
    ranked = slice_by_range(materialize(station_stats), [*POLLUTANT, *order_by])
    ranked = with_position(ranked, POLLUTANT, order_by, "network_rank")
    ranked = with_position(
        ranked, [*POLLUTANT, "country_code"], order_by, "country_rank"
    )
    return ranked.select(*station_stats.columns, "network_rank", "country_rank")


def _period_hours() -> Column:
    return coalesce("period_hours", lit(DEFAULT_PERIOD_HOURS))


def _requested_sensors_with_spans(
    network: Network, names: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the sensors of each requested name, with the time range covering its requests."""
    time_ranges = requests.groupBy("name_holder").agg(
        F.min(col("until") - col("hours") * HOUR).alias("first_asked"),
        F.max("until").alias("last_asked"),
        F.max("hours").alias("hours"),
    )
    station_sensors = network.listing("location_name").join(names, "location_name")
    sensors = station_sensors.select("sensor_id", "name_holder").join(
        time_ranges, "name_holder"
    )
    return sensors.withColumn("member", monotonically_increasing_id())


def _get_requested_readings(
    network: Network, sensors: DataFrame, slicing: Slicing
) -> DataFrame:
    """Return each sensor's readings in its requested time range, filtering before deduplication."""
    is_in_range = reading_time().between(col("first_asked"), col("last_asked"))
    deliveries = network.partly_merged_with(slicing, sensors).rows.filter(is_in_range)
    if "record_id" not in deliveries.columns:
        return deliveries
    bucketed = slicing.with_cell(deliveries, "_cell", DAY)
    return deduplicate_within_groups(
        bucketed, ["member", "_cell"], network.measurements.count()
    )


def compare_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged comparison request."""
    requests = read_input(spark, data_dir, "comparison_requests")
    return answer_comparison_requests(Network.from_folder(spark, data_dir), requests)


def comparison_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least polluted locations for every logged comparison request."""
    requests = read_input(spark, data_dir, "comparison_requests")
    return summarize_comparisons(requests, compare_stations(spark, data_dir))


def station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations, per pollutant, over the last 24 hours."""
    return rank_network(Network.from_folder(spark, data_dir))
