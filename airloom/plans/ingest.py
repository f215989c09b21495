"""Ingest landed pages into the raw tables.

Each load parses its pages once, reports counts, and upserts the latest record per key into its
table. Loads are idempotent: reloading the same pages changes no rows.
"""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, lit, when, zeroifnull

from airloom.functions.times import utc_date, between_utc_dates
from airloom.operators.frames import keep_first
from airloom.operators.upsert import ACTION
from airloom.plans.metadata import sensors_to_fetch
from airloom.plans.network import (
    READING_COLUMNS,
    READING_KEY,
    Network,
    get_latest_deliveries,
    deduplicate_for_store,
)
from airloom.plans.scans import count_by_sensor
from airloom.sources import pages
from airloom.sources.inputs import read_input, read_pages
from airloom.sources.pages import RECORD_KEY
from airloom.sources.scratch import materialize, scratch_scope
from airloom.sources.tables import (
    PARTITION_COLUMN,
    AppendOnlyLog,
    Table,
    select_with_partition_column,
)
from airloom.sources.warehouse import RAW, Warehouse

# Raw measurements carry their source page and position for lineage; both are null if imported.
RAW_COLUMNS = (*READING_COLUMNS, *RECORD_KEY)

LOOKBACK_DAYS = 7
BACKFILL_FROM = dt.date(2025, 10, 15)
BACKFILL_TO = dt.date(2025, 11, 5)

_REJECTS_SCHEMA = """
    page_id bigint, record_pos int, sensor_id bigint, reason string,
    fetched_at timestamp_ltz, raw_content string
"""

logger = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The result of a load: the merged table with each row's `action`, and the load metrics."""

    rows: DataFrame
    report: dict[str, int]


def import_stations(warehouse: Warehouse, network: Network) -> None:
    """Initialize the raw station table from historical data if it does not exist."""
    if not warehouse.stations.exists():
        warehouse.stations.overwrite(network.stations)


def import_sensors(warehouse: Warehouse, network: Network) -> None:
    """Initialize the raw sensor table from historical data if it does not exist."""
    if not warehouse.sensors.exists():
        warehouse.sensors.overwrite(network.sensors.dropDuplicates(["id"]))


def import_measurements(warehouse: Warehouse, network: Network) -> None:
    """Initialize the raw measurement table from historical deliveries if it does not exist."""
    if not warehouse.measurements.exists():
        lineage = {
            "page_id": lit(None).cast("bigint"),
            "record_pos": lit(None).cast("int"),
        }
        readings = network.readings_for(warehouse.measurements).withColumns(lineage)
        warehouse.measurements.overwrite(
            select_with_partition_column(readings, RAW_COLUMNS)
        )


def load_stations(warehouse: Warehouse, station_pages: DataFrame) -> LoadResult:
    """Parse station pages and upsert the stations by ID."""
    return _load_by_id(warehouse.stations, pages.parse_station_pages(station_pages))


def load_sensors(warehouse: Warehouse, sensor_pages: DataFrame) -> LoadResult:
    """Parse sensor pages and upsert the sensors listed by the stored stations."""
    sensor_ids = sensors_to_fetch(Network.from_warehouse(warehouse))
    matched = pages.parse_sensor_pages(sensor_pages).join(
        sensor_ids, "sensor_id", "left_semi"
    )
    return _load_by_id(warehouse.sensors, matched)


def load_measurements(
    warehouse: Warehouse,
    measurement_pages: DataFrame,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> LoadResult:
    """Load valid measurements for the stored sensors within an inclusive UTC date range.

    Either bound may be omitted. If both are, the range is the last `LOOKBACK_DAYS` days up to the
    latest page. Only days with incoming records are rewritten; rejects are quarantined.
    """
    if not (date_from or date_to) and (date_to := last_fetch_date(measurement_pages)):
        date_from = date_to - dt.timedelta(days=LOOKBACK_DAYS)
    sensor_ids = warehouse.sensors.read().select(col("id").alias("sensor_id"))
    matched = pages.parse_measurement_pages(measurement_pages).join(
        sensor_ids, "sensor_id", "left_semi"
    )
    in_range = between_utc_dates("datetime_utc", date_from, date_to)

    with scratch_scope(warehouse.spark):
        parsed = materialize(matched)
        valid_records = parsed.filter(pages.is_usable_measurement() & in_range)
        latest = keep_first(valid_records, READING_KEY, pages.newest_first())
        latest = materialize(latest.select(*RAW_COLUMNS))
        report = {**_count_sensors(parsed), "records_loaded": latest.count()}
        quarantine(warehouse, parsed)
        merged = warehouse.measurements.merge(latest, READING_KEY)
    _log_report(warehouse.measurements, report)
    return LoadResult(merged, report)


def quarantine(warehouse: Warehouse, parsed: DataFrame) -> AppendOnlyLog:
    """Log each invalid measurement page or record once, with its rejection reason and content."""
    rejects = warehouse.log(
        RAW, "rejected_measurements", _REJECTS_SCHEMA, utc_date("fetched_at")
    )
    invalid_records = parsed.dropna(subset="problem").withColumnRenamed(
        "problem", "reason"
    )
    rejects.append_new(invalid_records, RECORD_KEY)
    return rejects


def last_fetch_date(df: DataFrame) -> dt.date | None:
    """Return the UTC date of the latest `fetched_at`, or None if there are no rows."""
    return df.agg(utc_date(F.max("fetched_at"))).first()[0]


def split_last_load(measurements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split measurements into earlier loads and rows fetched on the latest UTC date."""
    is_last_load = between_utc_dates("fetched_at", last_fetch_date(measurements), None)
    return measurements.filter(~is_last_load), measurements.filter(is_last_load)


def deduplicate_measurements(
    measurements: DataFrame, table: Table | None = None
) -> DataFrame:
    """Return the latest row per sensor and timestamp, without validation.

    Rows with a null timestamp are kept, once per `record_id`. If `table` is given, the same
    shuffle also repartitions the rows for writing to it.
    """
    fallback_key = when(col("datetime_utc").isNull(), col("record_id"))
    keyed = measurements.withColumn("_own_key", fallback_key)
    keys = [*READING_KEY, "_own_key"]
    latest = (
        deduplicate_for_store(table, keyed, keys)
        if table
        else get_latest_deliveries(keyed, keys)
    )
    return select_with_partition_column(latest, ["record_id", *READING_COLUMNS])


def _load_by_id(table: Table, parsed: DataFrame) -> LoadResult:
    has_id = col("record.id").isNotNull()
    with scratch_scope(table.spark):
        parsed = materialize(parsed)
        counts = parsed.agg(
            count_if(pages.is_first_row_of_page()).alias("pages"),
            count_if(pages.is_unreadable_page()).alias("unreadable_pages"),
            count_if(has_id).alias("records"),
            count_if(pages.is_record() & ~has_id).alias("records_without_id"),
        )
        report = counts.first().asDict()
        records = parsed.filter(has_id).select(*RECORD_KEY, "record.*")
        latest = keep_first(records, ["id"], pages.newest_first()).drop(*RECORD_KEY)
        merged = table.merge(materialize(latest), ["id"])
    _log_report(table, report)
    return LoadResult(merged, report)


def _count_sensors(parsed: DataFrame) -> dict[str, int]:
    counts = count_by_sensor(parsed).agg(
        zeroifnull(F.sum("page_count")).alias("pages"),
        zeroifnull(F.sum("failed_pages")).alias("unreadable_pages"),
        count_if("succeeded").alias("succeeded_sensors"),
        count_if("failed").alias("failed_sensors"),
    )
    return counts.first().asDict()


def _log_report(table: Table, report: dict[str, int]) -> None:
    level = logging.WARNING if report["unreadable_pages"] else logging.INFO
    logger.log(level, "loaded %s: %s", table.path, report)


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert station pages into the station table and return the merge action per station."""
    warehouse = Warehouse.scratch(spark)
    import_stations(warehouse, Network.from_folder(spark, data_dir))
    return load_stations(warehouse, read_pages(spark, data_dir, "station")).rows.select(
        "id",
        "name",
        "locality",
        "timezone",
        col("country.code").alias("country_code"),
        col("provider.name").alias("provider_name"),
        "is_mobile",
        "is_monitor",
        "coordinates.latitude",
        "coordinates.longitude",
        zeroifnull(array_size("sensors")).alias("sensor_count"),
        zeroifnull(array_size("instruments")).alias("instrument_count"),
        zeroifnull(array_size("licenses")).alias("license_count"),
        "datetime_first_utc",
        "datetime_last_utc",
        ACTION,
    )


def ingest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sensor pages into the sensor table and return the merge action per sensor."""
    warehouse = Warehouse.scratch(spark)
    network = Network.from_folder(spark, data_dir)
    import_stations(warehouse, network)
    import_sensors(warehouse, network)
    return load_sensors(warehouse, read_pages(spark, data_dir, "sensor")).rows.select(
        "id",
        "name",
        col("parameter.name").alias("parameter_name"),
        col("parameter.units").alias("parameter_units"),
        "coverage.expected_count",
        "coverage.observed_count",
        "coverage.percent_coverage",
        col("latest.value").alias("latest_value"),
        col("datetime_last.utc").alias("last_utc_text"),
        ACTION,
    )


def ingest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load: upsert the last seven days of page data into the measurement table."""
    warehouse = Warehouse.scratch(spark)
    network = Network.from_folder(spark, data_dir)
    import_sensors(warehouse, network)
    import_measurements(warehouse, network)
    result = load_measurements(warehouse, read_pages(spark, data_dir, "measurement"))
    return result.rows.select(*READING_COLUMNS, ACTION)


def backfill_measurements(
    spark: SparkSession,
    data_dir: str,
    date_from: dt.date | None = BACKFILL_FROM,
    date_to: dt.date | None = BACKFILL_TO,
) -> DataFrame:
    """Run the initial load: create the raw measurement table from the pages for a date range."""
    warehouse = Warehouse.scratch(spark)
    import_sensors(warehouse, Network.from_folder(spark, data_dir))
    load_measurements(
        warehouse, read_pages(spark, data_dir, "measurement"), date_from, date_to
    )
    return warehouse.measurements.read().select(*READING_COLUMNS)


def rejected_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid measurement pages and records."""
    parsed = pages.parse_measurement_pages(read_pages(spark, data_dir, "measurement"))
    rejects = quarantine(Warehouse.scratch(spark), parsed).read()
    return rejects.select(*RECORD_KEY, "sensor_id", "reason")


def merge_measurement_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earlier flat loads, upsert the latest one, and return the merge action per row."""
    earlier_loads, latest_load = split_last_load(
        read_input(spark, data_dir, "measurements")
    )
    table = Warehouse.scratch(spark).measurements
    table.overwrite(deduplicate_measurements(earlier_loads, table))
    return table.merge(
        materialize(
            deduplicate_measurements(latest_load, table).drop(PARTITION_COLUMN)
        ),
        READING_KEY,
    )
