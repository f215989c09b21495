"""Summary tables: daily statistics and latest readings per station and pollutant.

Readings are pre-aggregated per sensor before the station join, so a hot sensor contributes only
one row per day to the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, signum, when, zeroifnull

from airloom.functions.air_index import health_risk
from airloom.functions.numbers import round_to_whole
from airloom.operators.frames import keep_first
from airloom.operators.sieve import filter_by_keys
from airloom.plans.network import POLLUTANT, SERIES, Network
from airloom.sources.scratch import materialize, scratch_scope
from airloom.sources.warehouse import Warehouse

STATION_DETAIL_COLUMNS = (
    "location_name",
    "city",
    "country_code",
    "latitude",
    "longitude",
)
SUMMARY_GROUP_KEYS = (
    "location_id",
    *STATION_DETAIL_COLUMNS,
    *POLLUTANT,
    "measurement_date",
)
LATEST_KEY = ("location_id", "parameter")
LATEST_COLUMNS = (
    "location_name",
    "location_id",
    "city",
    "country_code",
    "parameter",
    "value",
    "unit",
    "datetime_local",
    "latitude",
    "longitude",
    "sensor_id",
    "datetime_utc",
)

# Values below the first threshold are scaled to integer millionths without a slow decimal cast.
# Values from the second upward do not fit the decimal type, so they are summed separately,
# scaled down to prevent overflow.
_QUICK_BELOW, _EXACT_BELOW = 1e9, 1e21
_LARGE_VALUE_SCALE = 2.0**64


def local_date() -> Column:
    """Return the date of a reading in its station's local time."""
    return col("datetime_local").cast("date").alias("measurement_date")


def partial_aggregates() -> list[Column]:
    """Return partial aggregates of `value` that `merge_aggregates` can combine across groups."""
    value, abs_value = col("value"), F.abs("value")
    millionths = when(
        abs_value < _QUICK_BELOW, round_to_whole(value * 1e6).cast("bigint")
    ).when(
        abs_value < _EXACT_BELOW,
        (value.cast("decimal(28, 6)") * 10**6).cast("decimal(28, 0)"),
    )
    return [
        F.count("*").alias("record_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("value_sum"),
        F.sum(millionths.otherwise(0)).alias("millionths"),
        F.sum(when(abs_value >= _EXACT_BELOW, value / _LARGE_VALUE_SCALE)).alias(
            "huge_sum"
        ),
    ]


def merge_aggregates() -> list[Column]:
    """Return expressions that roll up rows of `partial_aggregates` to a coarser grain."""
    return [
        F.sum("record_count").alias("record_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("value_sum").alias("value_sum"),
        F.sum("millionths").alias("millionths"),
        F.sum("huge_sum").alias("huge_sum"),
    ]


def mean_from_aggregates() -> Column:
    """Compute the unrounded mean from the aggregated sum and count."""
    return col("value_sum") / col("record_count")


def aggregate_by_station(
    readings: DataFrame,
    sensor_lookup: DataFrame,
    group_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Compute `partial_aggregates` per station and `group_cols`.

    A left join keeps readings from unmatched sensors, grouped under a null station.
    """
    per_sensor = readings.groupBy("sensor_id", *group_cols).agg(*partial_aggregates())
    keys = [
        *sensor_lookup.drop("sensor_id").columns,
        *readings.select(*group_cols).columns,
    ]
    return (
        per_sensor.join(sensor_lookup, "sensor_id", how)
        .groupBy(*keys)
        .agg(*merge_aggregates())
    )


def format_daily_summary(daily_aggregates: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the daily summary columns from aggregates grouped by `SUMMARY_GROUP_KEYS`."""
    return daily_aggregates.select(
        "location_id",
        "location_name",
        "city",
        "country_code",
        *POLLUTANT,
        "measurement_date",
        _rounded_mean().alias("avg_value"),
        "max_value",
        "min_value",
        "record_count",
        "latitude",
        "longitude",
        health_risk(col("max_value")).alias("health_risk"),
        *extra_cols,
    )


def build_daily_summary(network: Network) -> DataFrame:
    """Build a network's daily summary. Unmatched readings are grouped under a null station."""
    group_cols = [*POLLUTANT, local_date()]
    sensor_lookup = network.listing(*STATION_DETAIL_COLUMNS)
    return format_daily_summary(
        aggregate_by_station(network.readings(), sensor_lookup, group_cols, "left")
    )


def summarize_enriched(enriched: DataFrame, network: Network) -> DataFrame:
    """Build the daily summary from enriched readings, joining station details after aggregation."""
    daily_aggregates = enriched.groupBy(*SERIES, local_date()).agg(
        *partial_aggregates()
    )
    return format_daily_summary(
        daily_aggregates.join(
            network.station_details(*STATION_DETAIL_COLUMNS), "location_id", "left"
        )
    )


def filter_to_latest_timestamps(readings: DataFrame, id_col: str) -> DataFrame:
    """Keep each sensor's or station's readings at the latest timestamp of any of its parameters.

    The timestamps come from an aggregation, so only these few rows need sorting to find the latest.
    """
    max_timestamps = readings.groupBy(id_col, "parameter").agg(
        F.max("datetime_utc").alias("datetime_utc")
    )
    latest_keys = materialize(max_timestamps.drop("parameter").distinct())
    return filter_by_keys(readings, latest_keys)


def find_latest(network: Network) -> DataFrame:
    """Return the latest reading per station and parameter; the lowest sensor id breaks ties."""
    order_by = [desc("datetime_utc"), "sensor_id"]
    per_sensor = keep_first(network.readings(), ["sensor_id", "parameter"], order_by)
    with_station = per_sensor.drop("location_id").join(
        network.listing(*STATION_DETAIL_COLUMNS), "sensor_id"
    )
    return keep_first(with_station, LATEST_KEY, order_by).select(*LATEST_COLUMNS)


def find_latest_from_enriched(enriched: DataFrame, network: Network) -> DataFrame:
    """Like `find_latest`, for enriched readings. Joins station details only to the latest rows."""
    reading_cols = [
        name for name in LATEST_COLUMNS if name not in STATION_DETAIL_COLUMNS
    ]
    candidates = filter_to_latest_timestamps(
        enriched.select(*reading_cols), "location_id"
    )
    latest = keep_first(candidates, LATEST_KEY, [desc("datetime_utc"), "sensor_id"])
    return latest.join(
        network.station_details(*STATION_DETAIL_COLUMNS), "location_id"
    ).select(*LATEST_COLUMNS)


def _rounded_mean() -> Column:
    """Compute the mean to two decimals, rounding half away from zero, independent of row order.

    Means of two-decimal readings often fall exactly on a rounding tie, where floating-point error
    would determine the result. To avoid this, integer millionths are summed and divided as
    decimals.
    """
    millionths = col("millionths")
    count = col("record_count")
    offset_sum = F.abs(millionths) + count * 5_000
    abs_mean = ((offset_sum - offset_sum % (count * 10_000)) / (count * 10**6)).cast(
        "double"
    )
    return (
        signum(millionths) * abs_mean
        + zeroifnull("huge_sum") / count * _LARGE_VALUE_SCALE
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary: statistics and a risk band per station, pollutant and local day."""
    warehouse = Warehouse.scratch(spark)
    summary = build_daily_summary(Network.from_folder(spark, data_dir))
    return warehouse.overwrite(warehouse.daily_summary, summary)


def summary_schema_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a legacy-schema summary, keeping its `value_range` column for existing readers."""
    warehouse = Warehouse.scratch(spark)
    with scratch_scope(spark):
        summary = materialize(build_daily_summary(Network.from_folder(spark, data_dir)))
        legacy_summary = summary.drop(
            "latitude", "longitude", "health_risk"
        ).withColumn("value_range", col("max_value") - col("min_value"))
        warehouse.daily_summary.overwrite(legacy_summary)
        return warehouse.overwrite(warehouse.daily_summary, summary)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of the latest reading per station and pollutant."""
    warehouse = Warehouse.scratch(spark)
    latest = find_latest(Network.from_folder(spark, data_dir))
    return warehouse.overwrite(warehouse.latest_readings, latest)
