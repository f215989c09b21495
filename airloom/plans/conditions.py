"""The current-conditions report: a station's latest reading with its AQI and health advice."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, struct, when

from airloom.functions.air_index import index_columns, is_ozone
from airloom.operators.as_of import as_of_join
from airloom.operators.frames import create_small_df
from airloom.plans.network import READING_KEY, Network
from airloom.plans.summary import STATION_DETAIL_COLUMNS
from airloom.sources.inputs import read_input
from airloom.sources.schemas import INPUT_TABLE_SCHEMAS
from airloom.sources.scratch import materialize

# Identifies a request's subject: a single station, or all stations that share that station's name.
_SUBJECT_KEY = ["name_holder", "is_shared"]


def answer_condition_requests(network: Network, requests: DataFrame) -> DataFrame:
    """Return one row per request, with its station's latest reading as of the request time.

    A nonzero `location_id` selects one station; otherwise `location_name` selects all stations with
    that name. `status` is 'bad_request' if neither is given and 'no_data' if there is no reading.
    """
    names = network.station_names()
    resolved_requests = materialize(_with_subject(requests, names))
    request_times = resolved_requests.dropna(subset="name_holder").select(
        *_SUBJECT_KEY, "datetime_utc"
    )
    subjects = request_times.select(*_SUBJECT_KEY).distinct()
    sensors = materialize(
        _get_subject_sensors(network, names).join(subjects, _SUBJECT_KEY)
    )

    slicing = network.group_slicing(sensors, "name_holder", request_times)
    history = (
        network.partly_merged(slicing).drop("location_id").join(sensors, "sensor_id")
    )
    history = history.withColumn("reading", _precedence_key(history))
    latest_readings = as_of_join(
        request_times.distinct(), history, _SUBJECT_KEY, ["reading"], slicing
    )
    enriched = latest_readings.withColumn(
        "location_id", col("reading.location_id")
    ).join(network.station_details(*STATION_DETAIL_COLUMNS), "location_id")
    return format_conditions_report(
        resolved_requests.join(enriched, request_times.columns, "left")
    )


def conditions_at(
    network: Network,
    location_name: str | None = None,
    location_id: int | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Return the one-row report for a single station as of `at`, which defaults to now."""
    request = (1, at or dt.datetime.now(dt.UTC), location_name, location_id)
    spark = network.stations.sparkSession
    requests = create_small_df(
        spark, [request], INPUT_TABLE_SCHEMAS["condition_requests"]
    )
    is_requested = (col("id") == location_id) | (col("name") == location_name)
    return answer_condition_requests(
        network.only_stations(is_requested), requests
    ).drop("request_id")


def _precedence_key(history: DataFrame) -> Column:
    """Build a key whose max is the latest time, then lowest sensor and station, then last record."""
    return struct(
        "datetime_utc",
        bitwise_not("sensor_id").alias("_sensor_order"),
        bitwise_not("location_id").alias("_station_order"),
        *({"record_id"} & set(history.columns)),
        *("location_id", "datetime_local", "parameter", "value", "unit"),
    )


def _with_subject(requests: DataFrame, names: DataFrame) -> DataFrame:
    has_id = coalesce(col("location_id") != 0, lit(False))
    has_name = coalesce(col("location_name") != "", lit(False))
    subject_id = when(has_id, col("location_id")).when(has_name, col("name_holder"))
    return requests.join(names, "location_name", "left").select(
        "request_id",
        (has_id | has_name).alias("is_well_formed"),
        subject_id.alias("name_holder"),
        (~has_id & col("is_shared")).alias("is_shared"),
        col("requested_at").alias("datetime_utc"),
    )


def _get_subject_sensors(network: Network, names: DataFrame) -> DataFrame:
    """Return the sensors of every subject, each with the station that lists it."""
    station_sensors = network.listing().withColumns(
        {"name_holder": col("location_id"), "is_shared": lit(False)}
    )
    shared_name_sensors = network.listing("location_name").join(
        names.filter("is_shared"), "location_name"
    )
    return station_sensors.unionByName(shared_name_sensors.drop("location_name"))


def format_conditions_report(
    df: DataFrame, times: Sequence[str] = ("datetime_local",)
) -> DataFrame:
    """Select the report columns from requests joined to their station and `reading`, if any."""
    status = (
        when(~col("is_well_formed"), "bad_request")
        .when(col("reading").isNull(), "no_data")
        .otherwise("ok")
    )
    return df.select(
        "request_id",
        status.alias("status"),
        "location_id",
        "location_name",
        "city",
        "country_code",
        *(f"reading.{time_col}" for time_col in times),
        col("reading.parameter").alias("pollutant"),
        col("reading.value").alias("concentration"),
        "reading.unit",
        *index_columns(col("reading.value")),
        "latitude",
        "longitude",
    )


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged current-conditions request."""
    requests = read_input(spark, data_dir, "condition_requests")
    return answer_condition_requests(Network.from_folder(spark, data_dir), requests)


def ozone_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ozone reading with its air quality index, category and health advice."""
    ozone = Network.from_folder(spark, data_dir).readings().filter(is_ozone())
    return ozone.select(*READING_KEY, "value", *index_columns(col("value")))
