"""Serve current-conditions and comparison requests from the tables written by the refresh.

Conditions use only the latest-readings table. Comparisons read only the date partitions of the
enriched table that overlap the requested periods. No raw tables are read.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from airloom.functions.numbers import floor_div
from airloom.functions.times import HOUR, micros_to_date, to_unix_micros, between_micros
from airloom.operators.frames import create_small_df, keep_first
from airloom.operators.lookback import partial_statistics, merge_partial_statistics
from airloom.plans import comparison, conditions
from airloom.plans.network import reading_time
from airloom.plans.refresh import build_refreshed_warehouse
from airloom.plans.summary import STATION_DETAIL_COLUMNS
from airloom.sources.inputs import read_input, read_pages
from airloom.sources.schemas import INPUT_TABLE_SCHEMAS
from airloom.sources.scratch import materialize
from airloom.sources.warehouse import Warehouse


def lookup_latest_conditions(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return one row per conditions request with the latest stored reading of matching stations.

    Stations are matched as in `answer_condition_requests`; the request timestamp is ignored.
    """
    latest = warehouse.latest_readings.read()
    join_keys = array(
        _entity_label("id", "location_id"), _entity_label("name", "location_name")
    )
    candidates = latest.withColumn("subject", explode(join_keys)).dropna(
        subset="subject"
    )
    latest_per_key = keep_first(
        candidates, ["subject"], [desc("datetime_utc"), "sensor_id", "location_id"]
    )
    reading = struct("datetime_utc", "datetime_local", "parameter", "value", "unit")
    lookup = latest_per_key.select(
        "subject", "location_id", *STATION_DETAIL_COLUMNS, reading.alias("reading")
    )

    request_key = when(
        col("location_id") != 0, _entity_label("id", "location_id")
    ).when(col("location_name") != "", _entity_label("name", "location_name"))
    keyed_requests = requests.select(
        "request_id",
        request_key.alias("subject"),
        request_key.isNotNull().alias("is_well_formed"),
    )
    joined = keyed_requests.join(materialize(lookup), "subject", "left")
    return conditions.format_conditions_report(
        joined, times=("datetime_utc", "datetime_local")
    )


def get_current_conditions(
    warehouse: Warehouse,
    location_name: str | None = None,
    location_id: int | None = None,
) -> DataFrame:
    """Return the current conditions for a single station as one row."""
    schema = "request_id bigint, location_name string, location_id bigint"
    request = create_small_df(
        warehouse.spark, [(1, location_name, location_id)], schema
    )
    return lookup_latest_conditions(warehouse, request).drop("request_id")


def compare_from_enriched(
    warehouse: Warehouse,
    requests: DataFrame,
    now_micros: int,
    end_micros: int | None = None,
) -> DataFrame:
    """Return one row per request and station name with readings, like `answer_comparison_requests`.

    Each period starts `period_hours` before `now_micros` and ends at `end_micros` (unbounded by
    default). Both are Unix microseconds. Readings are pre-aggregated into hourly buckets before
    being joined to the periods.
    """
    requested_names = materialize(comparison.explode_requested_names(requests))
    (max_hours,) = requested_names.agg(zeroifnull(F.max("hours"))).first()
    start_micros = now_micros - max_hours * HOUR
    end_date = None if end_micros is None else micros_to_date(end_micros)
    readings = warehouse.enriched_measurements.read(
        micros_to_date(start_micros), end_date
    )
    hours_ago = -floor_div(reading_time() - now_micros, HOUR)
    hourly_stats = (
        readings.filter(between_micros("datetime_utc", start_micros, end_micros))
        .groupBy("location_name", hours_ago.alias("hours_ago"))
        .agg(partial_statistics().alias("piece"))
    )
    period_keys = ["location_name", "hours"]
    joined = (
        requested_names.select(*period_keys)
        .distinct()
        .join(hourly_stats, "location_name")
    )
    in_period = joined.filter(col("hours_ago") <= col("hours")).select(
        *period_keys, "piece.*"
    )
    return comparison.rank_stations(
        requested_names.join(
            materialize(merge_partial_statistics(in_period, period_keys)), period_keys
        )
    )


def compare_stations_over_period(
    warehouse: Warehouse,
    station_names: Sequence[str],
    period_hours: int = comparison.DEFAULT_PERIOD_HOURS,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Compare the given stations over a single period ending at `at` (default: now)."""
    end = at or dt.datetime.now(dt.UTC)
    request = (1, end, list(station_names), period_hours)
    requests = create_small_df(
        warehouse.spark, [request], INPUT_TABLE_SCHEMAS["comparison_requests"]
    )
    rankings = compare_from_enriched(
        warehouse, requests, to_unix_micros(end), to_unix_micros(end)
    )
    return rankings.drop("request_id").orderBy("rank")


def _entity_label(prefix: str, column: str) -> Column:
    return concat(lit(f"{prefix} "), col(column).cast("string"))


def serve_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new warehouse and serve all conditions requests from its latest readings."""
    requests = read_input(spark, data_dir, "condition_requests")
    return lookup_latest_conditions(
        build_refreshed_warehouse(spark, data_dir), requests
    )


def serve_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new warehouse and return the ranking and summary for each comparison request.

    Periods look back from the latest measurement fetch time. A request with no matching readings
    returns a single row with `status` 'no_data'.
    """
    requests = read_input(spark, data_dir, "comparison_requests")
    pages = read_pages(spark, data_dir, "measurement")
    (now_micros,) = pages.agg(unix_micros(F.max("fetched_at"))).first()
    eligible_requests = requests.limit(0) if now_micros is None else requests
    rankings = compare_from_enriched(
        build_refreshed_warehouse(spark, data_dir), eligible_requests, now_micros or 0
    )
    return (
        comparison.summarize_comparisons(requests, rankings)
        .join(rankings, "request_id", "left")
        .select(
            "request_id",
            when(col("rank").isNull(), "no_data").otherwise("ok").alias("status"),
            "period_hours",
            "locations_compared",
            *rankings.drop("request_id").columns,
            "most_polluted",
            "cleanest",
        )
    )
