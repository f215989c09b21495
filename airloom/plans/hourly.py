"""Tables aggregated by UTC hour.

Readings are averaged per hour first, so window functions process one row per hour regardless of
a sensor's reporting frequency.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from airloom.functions.air_index import (
    MASS_UNIT,
    index_category,
    is_ozone,
    matches_pollutant,
)
from airloom.functions.numbers import round_for_comparison
from airloom.functions.times import HOUR, period_index, period_start, utc_date
from airloom.plans.network import POLLUTANT, Network
from airloom.plans.summary import mean_from_aggregates, aggregate_by_station

# Pollutant matrix columns and the unit required for each.
MATRIX_UNITS = {
    "o3": MASS_UNIT,
    "no2": MASS_UNIT,
    "pm25": MASS_UNIT,
    "pm10": MASS_UNIT,
    "so2": MASS_UNIT,
    "co": MASS_UNIT,
    "temperature": "c",
    "relativehumidity": "%",
}
OZONE_WINDOW_HOURS = 8
OZONE_WINDOW_MIN_HOURS = 6
MAX_INTERPOLATED_HOURS = 3

# Fill gaps in chunks of this size to bound the array size, even if a gap spans centuries.
_HOURS_PER_CHUNK = 10_000


def hourly_ozone(network: Network) -> DataFrame:
    """Return `mean` ozone per station and `hour` index, for hours with ozone readings."""
    hourly = aggregate_by_station(
        network.readings().filter(is_ozone()), network.listing(), [_hour_index()]
    )
    return hourly.select("location_id", "hour", mean_from_aggregates().alias("mean"))


def pollutant_matrix(network: Network) -> DataFrame:
    """Pivot readings to one row per station and hour, with a column for each parameter's mean."""
    conditions = {
        parameter: matches_pollutant(parameter, unit)
        for parameter, unit in MATRIX_UNITS.items()
    }
    total, count = col("total"), col("count")
    means = (
        (F.sum(when(condition, total)) / F.sum(when(condition, count))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        network.readings()
        .filter(reduce(or_, conditions.values()))
        .groupBy("sensor_id", *POLLUTANT, _hour_index())
        .agg(F.sum("value").alias("total"), F.count("*").alias("count"))
        .join(network.listing(), "sensor_id")
        .groupBy("location_id", period_start(col("hour"), HOUR).alias("hour_utc"))
        .agg(*means, F.sum(count).alias("reading_count"))
    )


def compute_daily_max_8h_ozone(hourly: DataFrame) -> DataFrame:
    """Return the maximum valid eight-hour mean of `hourly_ozone` per station and UTC date."""
    station_window = Window.partitionBy("location_id").orderBy("hour")
    window = station_window.rangeBetween(1 - OZONE_WINDOW_HOURS, 0)
    is_valid = F.count("*").over(window) >= OZONE_WINDOW_MIN_HOURS
    return (
        hourly.withColumn("_window_mean", when(is_valid, avg("mean").over(window)))
        .filter(col("_window_mean").isNotNull())
        .groupBy(
            "location_id", utc_date(period_start(col("hour"), HOUR)).alias("utc_date")
        )
        .agg(
            F.count("*").alias("window_count"),
            F.max("_window_mean").alias("max_8h_mean"),
        )
        .withColumn("category", index_category(round_for_comparison("max_8h_mean")))
    )


def resample_hourly(
    readings: DataFrame, max_gap_hours: int = MAX_INTERPOLATED_HOURS
) -> DataFrame:
    """Resample each sensor's history to hourly rows; interpolate short gaps, leave others null."""
    window = Window.partitionBy("sensor_id").orderBy("hour")
    start = col("_first")
    step = col("_step")
    steps = col("_steps")
    mean = col("mean")
    is_observed = step == 0
    is_short_gap = steps <= max_gap_hours + 1
    interpolated = mean + (col("_next_mean") - mean) * step / steps
    fill = (
        when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return (
        readings.groupBy("sensor_id", _hour_index())
        .agg(F.count("*").alias("count"), avg("value").alias("mean"))
        .withColumns(
            {
                "_steps": coalesce(lead("hour").over(window) - col("hour"), lit(1)),
                "_next_mean": lead("mean").over(window),
            }
        )
        .withColumn(
            "_first", explode(sequence(lit(0), steps - 1, lit(_HOURS_PER_CHUNK)))
        )
        .withColumn(
            "_step",
            explode(sequence(start, least(start + _HOURS_PER_CHUNK, steps) - 1)),
        )
        .select(
            "sensor_id",
            period_start(col("hour") + step, HOUR).alias("hour_utc"),
            when(is_observed, col("count")).otherwise(0).alias("reading_count"),
            when(is_observed, mean).when(is_short_gap, interpolated).alias("value"),
            fill.alias("fill"),
        )
    )


def _hour_index() -> Column:
    return period_index("datetime_utc", HOUR).alias("hour")


def hourly_pollutant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's hourly pollutant and weather means in wide format."""
    return pollutant_matrix(Network.from_folder(spark, data_dir))


def ozone_8h_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each station-day by its maximum eight-hour ozone mean, not a single peak."""
    return compute_daily_max_8h_ozone(
        hourly_ozone(Network.from_folder(spark, data_dir))
    )


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's readings to exactly one row per hour."""
    return resample_hourly(Network.from_folder(spark, data_dir).readings())
