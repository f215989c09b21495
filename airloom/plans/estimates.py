"""Approximate dashboard metrics computed from sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from airloom.functions.times import utc_date
from airloom.plans.network import POLLUTANT, READING_KEY, Network
from airloom.sources.warehouse import SUMMARY, Warehouse

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2_000

# Log2 of the HyperLogLog register count; distinct counts have a standard error of about 0.6%.
_SKETCH_LG_K = 15


def monthly_percentiles(network: Network) -> DataFrame:
    """Compute approximate `PERCENTILES` per country, pollutant and UTC month."""
    month = trunc(utc_date("datetime_utc"), "month").alias("month_start")
    estimates = percentile_approx(
        "value", list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        network.station_readings("country_code")
        .groupBy("country_code", *POLLUTANT, month)
        .agg(count("*").alias("record_count"), estimates.alias("_estimates"))
        .withColumns(
            {name: col("_estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("_estimates")
    )


def sketch_days(deliveries: DataFrame) -> DataFrame:
    """Return one row per UTC day, with mergeable HLL sketches of its sensors and readings."""
    return deliveries.groupBy(utc_date("datetime_utc").alias("day")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("sensor_id", _SKETCH_LG_K).alias("sensors"),
        hll_sketch_agg(xxhash64(*READING_KEY), _SKETCH_LG_K).alias("readings"),
    )


def estimate_activity(sketches: DataFrame) -> DataFrame:
    """Estimate active sensors and distinct readings per day and month from daily sketches."""

    def estimate_by_period(grain: str, period_start: Column) -> DataFrame:
        return sketches.groupBy(
            lit(grain).alias("grain"), period_start.alias("period_start")
        ).agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sensors")).alias("sensor_estimate"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("reading_estimate"),
        )

    return estimate_by_period("day", col("day")).unionByName(
        estimate_by_period("month", trunc("day", "month"))
    )


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly pollution percentiles per country and pollutant."""
    return monthly_percentiles(Network.from_folder(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches to a table and estimate daily and monthly activity from them."""
    table = Warehouse.scratch(spark).table(SUMMARY, "daily_sketches")
    table.overwrite(sketch_days(Network.from_folder(spark, data_dir).deliveries()))
    return estimate_activity(table.read())
