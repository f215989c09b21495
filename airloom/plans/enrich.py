"""The enriched table: every reading with its station, sensor and coverage details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airloom.functions.times import utc_date
from airloom.operators.bundles import bundle, unbundle
from airloom.operators.frames import keep_first
from airloom.plans.metadata import entries_with_coverage
from airloom.plans.network import (
    POLLUTANT,
    READING_COLUMNS,
    READING_KEY,
    STATION_DETAILS,
    Network,
)
from airloom.sources.scratch import materialize, scratch_scope
from airloom.sources.tables import AppendOnlyLog, Table, select_with_partition_column
from airloom.sources.warehouse import Warehouse

SENSOR_DETAILS = ("sensor_name", "parameter_display_name", "percent_coverage")
ENRICHED_COLUMNS = (
    "datetime_utc",
    "datetime_local",
    "value",
    "unit",
    "parameter",
    "location_id",
    *STATION_DETAILS,
    "sensor_id",
    *SENSOR_DETAILS,
)


def sensor_details(network: Network) -> DataFrame:
    """Return details for each (sensor, station) pair, from its first entry in the sensor list.

    Materialize the result before joining it to readings. Spark then broadcasts it if it is small,
    and otherwise uses a plain shuffle join in which AQE can split skewed partitions.
    """
    entries = entries_with_coverage(network).filter(col("sensor_id").isNotNull())
    first_entries = keep_first(entries, ["sensor_id", "location_id"], ["entry_pos"])
    columns = ("sensor_id", "location_id", *STATION_DETAILS, *SENSOR_DETAILS)
    return first_entries.withColumnRenamed("locality", "city").select(*columns)


def attach_details(
    readings: DataFrame,
    details: DataFrame,
    target: Table | AppendOnlyLog | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Left join details, giving one row per reading and station, or one with nulls if unmatched.

    Given a `target` and an approximate `row_count`, the rows are repartitioned for writing to it.
    Details are several times larger than a reading, so readings are bundled by sensor-day and share
    one copy of the details during the shuffle.
    """
    dated_readings = readings.drop("location_id").withColumn(
        "_day", utc_date("datetime_utc")
    )
    daily_bundles = bundle(dated_readings, ["sensor_id", *POLLUTANT, "_day"]).drop(
        "_day"
    )
    daily_bundles = daily_bundles.join(details, "sensor_id", "left")
    return unbundle(
        target.deal(daily_bundles, row_count, "location_id", *READING_KEY)
        if target
        else daily_bundles
    )


def enrich(network: Network, table: Table | None = None) -> DataFrame:
    """Return the enriched readings, repartitioned for writing to `table` if one is given."""
    details = materialize(sensor_details(network))
    readings = network.readings().select(*READING_COLUMNS)
    enriched = attach_details(readings, details, table, network.measurements.count())
    return select_with_partition_column(enriched, ENRICHED_COLUMNS)


def store_enriched(warehouse: Warehouse, network: Network) -> DataFrame:
    """Overwrite the enriched table and return its rows."""
    table = warehouse.enriched_measurements
    with scratch_scope(warehouse.spark):
        return warehouse.overwrite(table, enrich(network, table))


def enriched_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched table from the stored measurements, stations and sensors."""
    return store_enriched(
        Warehouse.scratch(spark), Network.from_folder(spark, data_dir)
    )
