"""Queries over landed pages without loading them: flattened records, counts and archiving."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_if, octet_length, sha2, size

from airloom.functions.times import parse_instant, parse_wall_clock, utc_date
from airloom.plans.network import READING_COLUMNS
from airloom.sources import pages
from airloom.sources.inputs import read_pages
from airloom.sources.landing import REQUESTED_ID_COLUMNS
from airloom.sources.pages import RECORD_KEY
from airloom.sources.warehouse import Warehouse


def flatten_station_pages(station_pages: DataFrame) -> DataFrame:
    """Flatten each station record to one row, reducing nested arrays to comma-separated ids."""

    def concat_ids(array_field: str) -> Column:
        return array_join(col(f"record.{array_field}.id").cast("array<string>"), ",")

    records = pages.parse_station_pages(station_pages).filter(pages.is_record())
    return records.select(
        *RECORD_KEY,
        "record.id",
        "record.name",
        "record.locality",
        "record.timezone",
        col("record.country.code").alias("country_code"),
        col("record.owner.name").alias("owner_name"),
        col("record.provider.name").alias("provider_name"),
        "record.is_mobile",
        "record.is_monitor",
        "record.coordinates.latitude",
        "record.coordinates.longitude",
        "record.distance",
        concat_ids("sensors").alias("sensor_ids"),
        concat_ids("instruments").alias("instrument_ids"),
        concat_ids("licenses").alias("license_ids"),
        size("record.bounds").alias("bounds_count"),
        "record.datetime_first_utc",
        "record.datetime_last_utc",
    )


def flatten_sensor_pages(sensor_pages: DataFrame) -> DataFrame:
    """Flatten each sensor record to one row of coverage, latest value and lifetime statistics."""
    records = pages.parse_sensor_pages(sensor_pages).filter(pages.is_record())
    return records.select(
        *RECORD_KEY,
        "record.id",
        "record.name",
        col("record.parameter.name").alias("parameter_name"),
        col("record.parameter.units").alias("parameter_units"),
        col("record.parameter.display_name").alias("parameter_display_name"),
        "record.coverage.expected_count",
        "record.coverage.observed_count",
        "record.coverage.percent_complete",
        "record.coverage.percent_coverage",
        parse_instant(col("record.datetime_first.utc")).alias("datetime_first"),
        parse_instant(col("record.datetime_last.utc")).alias("datetime_last"),
        parse_wall_clock(col("record.latest.datetime.local")).alias("latest_local"),
        col("record.latest.value").alias("latest_value"),
        col("record.summary.min").alias("summary_min"),
        col("record.summary.max").alias("summary_max"),
        col("record.summary.avg").alias("summary_avg"),
    )


def count_by_sensor(parsed: DataFrame, *group_cols: Column) -> DataFrame:
    """Count parsed measurement pages and records per sensor and any additional `group_cols`.

    A sensor is `succeeded` if it has a valid record and `failed` if it has an unreadable page;
    both or neither can be true.
    """
    return (
        parsed.groupBy(*group_cols, "sensor_id")
        .agg(
            count_if(pages.is_first_row_of_page()).alias("page_count"),
            count_if(pages.is_unreadable_page()).alias("failed_pages"),
            count_if(pages.is_record()).alias("record_count"),
            count_if(pages.is_usable_measurement()).alias("valid_count"),
        )
        .withColumns(
            {"succeeded": col("valid_count") > 0, "failed": col("failed_pages") > 0}
        )
    )


def scan_station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed station records, regardless of the source JSON structure."""
    return flatten_station_pages(read_pages(spark, data_dir, "station"))


def scan_sensor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed sensor records, regardless of the source JSON structure."""
    return flatten_sensor_pages(read_pages(spark, data_dir, "sensor"))


def scan_measurement_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per measurement record, with null for unparseable fields."""
    parsed = pages.parse_measurement_pages(read_pages(spark, data_dir, "measurement"))
    return parsed.filter(pages.is_record()).select(*RECORD_KEY, *READING_COLUMNS)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page and measurement counts per load date and sensor."""
    parsed = pages.parse_measurement_pages(read_pages(spark, data_dir, "measurement"))
    return count_by_sensor(parsed, utc_date("fetched_at").alias("load_date"))


def archive_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a new landing directory and return a manifest with checksums."""
    landing = Warehouse.scratch(spark).landing
    landing.add(
        **{kind: read_pages(spark, data_dir, kind) for kind in REQUESTED_ID_COLUMNS}
    )
    return landing.read().select(
        "kind",
        "page_id",
        "requested_id",
        "load_date",
        "fetched_at",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )
