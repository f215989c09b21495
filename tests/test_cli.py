"""End-to-end tests of the daily warehouse workflow through the CLI."""

import json

import pytest

from airloom.cli import main
from airloom.plans import refresh_sql
from airloom.sources.warehouse import SUMMARY, Warehouse
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import HOURS, response_body, at, api_measurement

STATION_NAME_WITH_QUOTES = 'L\'Alta "centro"'


@pytest.fixture(scope="module")
def refreshed(spark, data_sets, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    data_dir = data_sets["awkward"].folder
    for command in (["import", data_dir], ["land", data_dir], ["refresh"]):
        main(["--warehouse", root, *command])
    return Warehouse(spark, root)


@pytest.fixture
def run(refreshed, capsys):
    def run_command(*command):
        main(["--warehouse", refreshed.root, *command])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_refresh_writes_daily_summary(refreshed, data_sets):
    expected = run_sql(refresh_sql.REFRESHED_SUMMARY, data_sets["awkward"].folder)
    assert_same_rows(refreshed.daily_summary.read(), expected)


def test_second_refresh_does_not_reload_pages(run, refreshed):
    versions_before = refreshed.stations.version(), refreshed.measurements.version()
    run("refresh")
    assert (
        refreshed.stations.version(),
        refreshed.measurements.version(),
    ) == versions_before


def test_conditions_looks_up_station_by_id_or_name(run):
    (conditions,) = run("conditions", "--id", "1", "--at", at(HOURS - 11.5).isoformat())
    assert (conditions["concentration"], conditions["category"]) == (181.0, "Unhealthy")
    assert run("conditions", STATION_NAME_WITH_QUOTES)[0]["city"] == "Hill"
    assert run("conditions", "Atlantis")[0]["status"] == "no_data"


def test_compare_ranks_stations(run):
    ranking = run(
        "compare",
        STATION_NAME_WITH_QUOTES,
        "New",
        "Twin",
        "--hours",
        "48",
        "--at",
        at(HOURS).isoformat(),
    )
    assert [(row["rank"], row["location_name"]) for row in ranking] == [
        (1, STATION_NAME_WITH_QUOTES),
        (2, "New"),
    ]


def test_train_forecast_and_roll_back_model_version(run, refreshed):
    run("forecast")
    run("train", "--model", "linear", "--station", STATION_NAME_WITH_QUOTES)
    (forecast,) = run("forecast", "--station", STATION_NAME_WITH_QUOTES)
    versions = run("models", "--promote", "1")
    assert (
        forecast["lower_bound"]
        < forecast["predicted_max_o3_24h"]
        < forecast["upper_bound"]
    )
    assert refreshed.forecasts.read().count() >= 2
    stages = [(version["kind"], version["stage"]) for version in versions]
    assert stages == [("additive", "Production"), ("linear", "Archived")]
    with pytest.raises(SystemExit, match="no model version 9"):
        run("models", "--promote", "9")


def test_follow_and_report_write_output_tables(run, refreshed, data_sets):
    run("follow", "latest_readings", data_sets["awkward"].folder)
    run("report", "latest_readings")
    assert refreshed.table(SUMMARY, "running_latest_readings").read().count() > 0
    assert refreshed.latest_readings.read().count() > 0


def test_bootstraps_warehouse_from_json_page_files(warehouse, tmp_path):
    records = {
        "station/1": {"id": 1, "name": "First", "sensors": [{"id": 2}]},
        "sensor/2": {"id": 2},
        "measurement/2": api_measurement(0, 61.5),
    }
    for folder, record in records.items():
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "1.json").write_text(response_body(record))
    main(["--warehouse", warehouse.root, "land", str(tmp_path), "--json-files"])
    main(["--warehouse", warehouse.root, "refresh", "--date-from", "2025-01-01"])
    summary_df = warehouse.daily_summary.read().select(
        "location_name", "avg_value", "health_risk"
    )
    assert summary_df.collect() == [("First", 61.5, "Moderate")]
