"""Streaming ingestion into the raw measurement table and the enriched log."""

from pyspark.sql import DataFrame, SparkSession

from airloom.functions.times import utc_date
from airloom.operators.frames import in_range_of, null_safe_join
from airloom.plans.enrich import attach_details, sensor_details
from airloom.plans.ingest import RAW_COLUMNS
from airloom.plans.network import (
    READING_COLUMNS,
    READING_KEY,
    Network,
    get_latest_deliveries,
    filter_valid_deliveries,
)
from airloom.sources import pages
from airloom.sources.inputs import stream_input
from airloom.sources.scratch import materialize
from airloom.sources.warehouse import ENRICHED, Warehouse
from airloom.streaming.runner import process_available

_LOG_KEY = ("record_id", "location_id")
_LOG_SCHEMA = """
    record_id bigint, sensor_id bigint, datetime_utc timestamp_ltz, datetime_local timestamp_ntz,
    parameter string, unit string, value double,
    location_id bigint, location_name string, city string, country_code string,
    percent_coverage double
"""


class IncrementalMeasurements:
    """Upserts micro-batches of pages into the raw measurement table.

    Existing and incoming rows are deduplicated by highest page ID and record position, so a
    late-arriving older page does not overwrite a newer record.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.measurements
        self._warehouse = warehouse

    def update(self, measurement_pages: DataFrame) -> None:
        """Upsert the valid records from a batch of pages, rewriting only affected partitions."""
        parsed_df = pages.parse_measurement_pages(measurement_pages)
        valid_df = parsed_df.filter(pages.is_usable_measurement()).select(*RAW_COLUMNS)
        self.table.keep_best(materialize(valid_df), READING_KEY, pages.newest_first())
        self._warehouse.publish(self.table)


class EnrichedLog:
    """Logs each valid delivery once per station listing its sensor. Corrections are new rows."""

    def __init__(self, warehouse: Warehouse, network: Network):
        self.table = warehouse.log(
            ENRICHED, "delivery_log", _LOG_SCHEMA, utc_date("datetime_utc")
        )
        self._details = materialize(sensor_details(network))

    def update(self, measurements: DataFrame) -> None:
        """Enrich and append the deliveries that are not already in the log."""
        deliveries = filter_valid_deliveries(measurements).drop(
            "location_id", "fetched_at"
        )
        deduped_df = get_latest_deliveries(
            deliveries, [*READING_KEY, *deliveries.columns]
        )
        if self.table.exists():
            # Record IDs increase over time, so a range filter skips most of the log's files.
            existing_df = self.table.read(near=deliveries).filter(
                in_range_of(deliveries, "record_id")
            )
            enriched = attach_details(deduped_df, self._details)
            enriched = null_safe_join(
                enriched, existing_df.select(*_LOG_KEY), _LOG_KEY, "left_anti"
            )
        else:
            enriched = attach_details(
                deduped_df, self._details, self.table, deliveries.count()
            )
        self.table.append(enriched)


def stream_ingest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge measurement pages into the raw table as they land, and return the table."""
    stream = stream_input(spark, data_dir, "measurement_pages")
    return process_available(
        stream, IncrementalMeasurements(Warehouse.scratch(spark))
    ).select(*READING_COLUMNS)


def stream_enriched_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming measurements with station details, and return the enriched log."""
    sink = EnrichedLog(Warehouse.scratch(spark), Network.from_folder(spark, data_dir))
    return process_available(stream_input(spark, data_dir, "measurements"), sink)
