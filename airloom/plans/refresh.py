"""The scheduled refresh pipeline, from landed pages to the daily summary."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airloom.plans import ingest
from airloom.plans.enrich import store_enriched
from airloom.plans.network import Network
from airloom.plans.summary import find_latest_from_enriched, summarize_enriched
from airloom.sources.files import CommitLog
from airloom.sources.inputs import read_pages
from airloom.sources.landing import REQUESTED_ID_COLUMNS
from airloom.sources.warehouse import ENRICHED, RAW, STATE, SUMMARY, Warehouse


def import_network(warehouse: Warehouse, network: Network) -> None:
    """Bootstrap any missing raw tables from historical data."""
    ingest.import_stations(warehouse, network)
    ingest.import_sensors(warehouse, network)
    ingest.import_measurements(warehouse, network)


def refresh(
    warehouse: Warehouse,
    station_pages: DataFrame,
    sensor_pages: DataFrame,
    measurement_pages: DataFrame,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
) -> DataFrame:
    """Load the pages, rebuild the enriched table and both summaries, and return the daily summary.

    Each stage reads the previous stage's stored output: the upserted stations determine which
    sensor pages are loaded, and the upserted sensors determine which measurement pages are loaded.
    Each stage is atomic and idempotent, so an interrupted refresh can simply be rerun. See
    `load_measurements` for `date_from` and `date_to`.
    """
    for namespace in (RAW, ENRICHED, SUMMARY):
        warehouse.create_namespace(namespace)
    ingest.load_stations(warehouse, station_pages)
    ingest.load_sensors(warehouse, sensor_pages)
    ingest.load_measurements(warehouse, measurement_pages, date_from, date_to)
    for table in (warehouse.stations, warehouse.sensors, warehouse.measurements):
        warehouse.publish(table)
    network = Network.from_warehouse(warehouse)
    enriched = store_enriched(warehouse, network)
    warehouse.overwrite(
        warehouse.latest_readings, find_latest_from_enriched(enriched, network)
    )
    return warehouse.overwrite(
        warehouse.daily_summary, summarize_enriched(enriched, network)
    )


def refresh_from_landing(warehouse: Warehouse) -> None:
    """Refresh incrementally from the earliest load date with new pages since the last run."""
    refresh_log = CommitLog(warehouse.spark, warehouse.path(STATE, "refreshes"))
    last_commit = refresh_log.last_number()
    landed_counts = warehouse.landing.file_counts()
    loaded_counts = refresh_log.read(last_commit) if last_commit else {}
    changed_dates = (
        dt.date.fromisoformat(date)
        for date, _ in landed_counts.items() - loaded_counts.items()
    )
    since = min(changed_dates, default=dt.date.max)
    refresh(
        warehouse,
        *(warehouse.landing.pages(kind, since) for kind in REQUESTED_ID_COLUMNS)
    )
    refresh_log.add(last_commit + 1, landed_counts)


def build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Bootstrap a new warehouse from a folder's stored tables, then load the folder's pages."""
    warehouse = Warehouse.scratch(spark)
    import_network(warehouse, Network.from_folder(spark, data_dir))
    refresh(
        warehouse, *(read_pages(spark, data_dir, kind) for kind in REQUESTED_ID_COLUMNS)
    )
    return warehouse


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new warehouse bootstrapped from the stored tables and return its daily summary."""
    return build_refreshed_warehouse(spark, data_dir).daily_summary.read()
