"""Tests for the daily pipeline and the serving queries that read its output tables."""

import datetime as dt
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import col

from airloom.forecast import cycle, scoring
from airloom.forecast.examples import TRAIN, Examples
from airloom.forecast.store import ModelStore
from airloom.plans import comparison, serving, summary
from airloom.plans.network import Network
from airloom.plans.refresh import import_network
from airloom.sources.tables import Table
from airloom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.made_up import HOURS, response_body, at, make_df, api_measurement
from tests.stopping import Stopped, FailingWarehouse

FIRST, SECOND = at(HOURS + 6), at(HOURS + 30)


def make_pages(spark):
    """Build synthetic API pages: a reading on day 1, its correction and a new reading on day 2."""
    records_by_day = [[(HOURS, 77.0)], [(HOURS, 78.0), (HOURS + 1, 79.0)]]
    measurement_pages = [
        (
            page_id,
            11,
            fetched_at,
            response_body([api_measurement(*record) for record in records]),
            1,
        )
        for page_id, (fetched_at, records) in enumerate(
            zip((FIRST, SECOND), records_by_day)
        )
    ]
    empty_dfs = (
        make_df(spark, [], f"{entity}_pages") for entity in ("station", "sensor")
    )
    return *empty_dfs, make_df(spark, measurement_pages, "measurement_pages")


@pytest.fixture(scope="module")
def after_two_days(spark, data_sets):
    """Run two days; day 1 fails twice after saving its model and is rerun after day 2."""
    warehouse = FailingWarehouse.scratch(spark)
    import_network(warehouse, Network.from_folder(spark, data_sets["awkward"].folder))
    for warehouse.changes_left in count(4):
        try:
            cycle.run_daily_pipeline(warehouse, FIRST.date(), *make_pages(spark))
            break
        except Stopped:
            assert len(ModelStore(warehouse).versions()) == 1
    warehouse.changes_left = np.inf
    for day in (SECOND, FIRST):
        cycle.run_daily_pipeline(warehouse, day.date(), *make_pages(spark))
    return warehouse


def test_each_run_logs_forecasts_exactly_once(after_two_days):
    store = ModelStore(after_two_days)
    assert list(map(store.stage, store.versions())) == ["Archived", "Production"]
    log_df = (
        after_two_days.forecast_log.read()
        .where("location_id = 1")
        .orderBy("predicted_at")
    )
    actual = (
        log_df.select("predicted_at", "model_version", "value").toArrow().to_pylist()
    )
    run_times = (day.replace(hour=8) for day in (FIRST, SECOND))
    assert [tuple(row.values()) for row in actual] == list(
        zip(run_times, (1, 2), (77.0, 79.0))
    )
    for table in (after_two_days.forecasts, scoring.alert_log(after_two_days)):
        lineage_df = table.read().select("model_version", "predicted_at")
        assert lineage_df.count() == lineage_df.dropna().count() > 0


def test_enriched_and_raw_tables_produce_same_results(after_two_days):
    network = Network.from_warehouse(after_two_days)
    store = ModelStore(after_two_days)
    examples = Examples.of_ozone(network)
    assert_same_rows(
        Examples.of_enriched(after_two_days.enriched_measurements.read()).rows,
        examples.rows,
    )
    assert_same_rows(
        after_two_days.latest_readings.read(), summary.find_latest(network)
    )
    forecasts_df = scoring.forecast_stations(network, store)
    last_run_df = after_two_days.forecast_log.read().where(
        col("train_count") == examples.counts[TRAIN]
    )
    assert_same_rows(
        last_run_df.where("model_version = 2").select(*forecasts_df.columns),
        forecasts_df,
    )


def test_serving_queries_scan_only_required_partitions(after_two_days, monkeypatch):
    network = Network.from_warehouse(after_two_days)
    as_of = at(HOURS - 30)
    names = [name for (name,) in network.stations.select("name").dropna().collect()]
    expected = comparison.compare(network, names, at=as_of).toArrow()
    scanned_paths, original_scan = [], Table._scan

    def scan_spy(table, schema, folders):
        folders = list(folders)
        scanned_paths.extend(f"{table.path}/{folder}" for folder in folders)
        return original_scan(table, schema, folders)

    monkeypatch.setattr(Table, "_scan", scan_spy)
    assert (
        serving.get_current_conditions(after_two_days, location_id=1)
        .first()
        .concentration
        == 79.0
    )
    assert "/summary/latest_readings/" in scanned_paths.pop() and not scanned_paths
    assert_same_rows(
        serving.compare_stations_over_period(after_two_days, names, at=as_of), expected
    )
    assert all("/enriched/measurements/" in path for path in scanned_paths)
    expected_dates = [str(as_of.date() - dt.timedelta(days)) for days in (1, 0)]
    assert sorted(path.rpartition("=")[2] for path in scanned_paths) == expected_dates


def test_run_without_examples_writes_no_model_or_forecasts(spark, data_sets):
    warehouse = Warehouse.scratch(spark)
    import_network(warehouse, Network.from_folder(spark, data_sets["empty"].folder))
    cycle.run_daily_pipeline(warehouse, FIRST.date(), *make_pages(spark))
    assert not ModelStore(warehouse).versions() and not warehouse.forecast_log.exists()


@pytest.mark.result_of(cycle.daily_forecast_cycle, "tiny")
def test_sample_pages_produce_two_runs(result):
    runs = result.to_pandas().groupby(["predicted_at", "model_version"]).location_id
    assert [(predicted_at.hour, version) for predicted_at, version in runs.groups] == [
        (8, 1),
        (8, 2),
    ]
    assert runs.count().equals(runs.nunique())
