"""Check that loads are idempotent and can be split into batches or restarted."""

import datetime as dt
from itertools import count

import pytest

from airloom.plans import ingest, ingest_sql, refresh, refresh_sql
from airloom.plans.network import Network
from airloom.sources.inputs import read_pages
from airloom.sources.landing import REQUESTED_ID_COLUMNS
from airloom.sources.pages import RECORD_KEY
from airloom.sources.tables import Table
from airloom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_sql
from tests.stopping import Stopped, FailingWarehouse


def refresh_with_stops(spark, data_dir):
    """Retry the refresh until it completes, injecting a failure after 0, 1, 2, ... writes."""
    warehouse = FailingWarehouse.scratch(spark)
    refresh.import_network(warehouse, Network.from_folder(spark, data_dir))
    pages = [read_pages(spark, data_dir, kind) for kind in REQUESTED_ID_COLUMNS]
    for warehouse.changes_left in count():
        try:
            return refresh.refresh(warehouse, *pages)
        except Stopped:
            continue


def backfill_in_pieces(spark, data_dir):
    warehouse = Warehouse.scratch(spark)
    pages = read_pages(spark, data_dir, "measurement")
    ingest.import_sensors(warehouse, Network.from_folder(spark, data_dir))
    ingest.load_measurements(
        warehouse, pages, dt.date(2025, 10, 28), ingest.BACKFILL_TO
    )
    ingest.load_measurements(
        warehouse, pages, ingest.BACKFILL_FROM, dt.date(2025, 11, 1)
    )
    return warehouse.measurements.read()


@pytest.mark.result_of(backfill_in_pieces, "awkward")
def test_overlapping_backfills_match_full_range_load(result, data_sets):
    expected = run_sql(ingest_sql.BACKFILLED_MEASUREMENTS, data_sets["awkward"].folder)
    assert_same_rows(result.drop_columns(RECORD_KEY), expected)
    assert result.select(RECORD_KEY).drop_null().num_rows == result.num_rows > 0


def test_load_reports_sensor_counts_for_open_ended_date_range(
    spark, warehouse, awkward_network, data_sets
):
    pages = read_pages(spark, data_sets["awkward"].folder, "measurement")
    ingest.import_sensors(warehouse, awkward_network)
    load = ingest.load_measurements(warehouse, pages, date_to=dt.date(2025, 10, 13))
    assert load.report == {
        "pages": 11,
        "unreadable_pages": 5,
        "succeeded_sensors": 1,
        "failed_sensors": 1,
        "records_loaded": 4,
    }


def test_station_load_is_idempotent_and_preserves_nested_columns(
    spark, warehouse, awkward_network, data_sets
):
    def collect_sorted(table: Table):
        return table.read().orderBy("id").collect()

    pages = read_pages(spark, data_sets["awkward"].folder, "station")
    report = ingest.load_stations(warehouse, pages).report
    initial_rows = collect_sorted(warehouse.stations)
    ingest.load_stations(warehouse, pages)
    ingest.load_stations(warehouse, pages.filter("body IS NULL"))
    assert (report["unreadable_pages"], report["records_without_id"]) == (5, 1)
    assert (collect_sorted(warehouse.stations), warehouse.stations.version()) == (
        initial_rows,
        2,
    )
    assert warehouse.stations.read().dtypes == awkward_network.stations.dtypes


@pytest.mark.result_of(refresh_with_stops, "tiny")
def test_refresh_can_restart_after_failure_at_any_stage(result, data_sets):
    assert_same_rows(
        result, run_sql(refresh_sql.REFRESHED_SUMMARY, data_sets["tiny"].folder)
    )
