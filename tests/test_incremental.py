"""Check that incremental updates process only the affected data, using synthetic readings."""

import re
from itertools import permutations

import pytest

from airloom.functions.air_index import MASS_UNIT
from airloom.operators.upsert import upsert_parts
from airloom.plans import summary
from airloom.plans.incremental import RunningDailySummary
from airloom.plans.network import READING_KEY, Network
from airloom.sources.scratch import materialize
from airloom.streaming import loads, monitors, summaries
from tests.made_up import response_body, at, make_df, api_measurement

LATE_DAY = 40

INCREMENTAL_TABLES = {
    "days": RunningDailySummary,
    "windows": summaries.IncrementalSlidingStatistics,
    "alerts": lambda warehouse, _: monitors.IncrementalOzoneAlerts(warehouse),
    "sessions": lambda warehouse, _: monitors.IncrementalSessions(warehouse),
}


def deliveries(spark, readings, first_record=0):
    """Build a DataFrame of ozone measurements from (sensor, hour, value) tuples."""
    rows = [
        (
            record_id,
            sensor,
            None,
            "o3",
            value,
            MASS_UNIT,
            at(hour),
            at(hour).replace(tzinfo=None),
        )
        for record_id, (sensor, hour, value) in enumerate(readings, first_record)
    ]
    return make_df(spark, rows, "measurements")


def partition_dates(paths):
    return {path.rpartition("=")[2] for path in paths}


@pytest.mark.parametrize("name", INCREMENTAL_TABLES)
def test_late_reading_rewrites_only_affected_partitions(
    name, spark, warehouse, awkward_network
):
    history = [
        (sensor, 24 * day + hour, value)
        for sensor in (11, 21)
        for day in range(0, 100, 5)
        for hour, value in ((10, 150.0), (12, 50.0))
    ]
    incremental = INCREMENTAL_TABLES[name](warehouse, awkward_network)
    incremental.update(deliveries(spark, history))
    tables = (incremental.table, incremental._digests.table)
    before = [set(table.folders()) for table in tables]
    incremental.update(
        deliveries(spark, [(21, 24 * LATE_DAY + 11, 190.0)], first_record=1000)
    )

    day_before, day = (str(at(24 * days).date()) for days in (LATE_DAY - 1, LATE_DAY))
    result_dates, digest_dates = (
        partition_dates(old ^ set(new.folders())) for old, new in zip(before, tables)
    )
    assert digest_dates == {day}
    assert result_dates == ({day_before, day} if name == "windows" else {day})


def test_correction_merges_two_alerts_across_weeks(spark, warehouse):
    incremental = monitors.IncrementalOzoneAlerts(warehouse)
    values = {
        0: 150.0,
        1: 50.0,
        2: 120.0,
        3: 160.0,
        200: 120.0,
        400: 90.0,
        600: 170.0,
        800: 80.0,
    }
    incremental.update(
        deliveries(spark, [(21, *reading) for reading in values.items()])
    )
    incremental.update(deliveries(spark, [(21, 400, 130.0)], first_record=1000))
    alerts = incremental.table.read().orderBy("opened_at").toArrow().to_pylist()
    expected = [(21, at(0), at(1), 1, 150.0), (21, at(3), at(800), 4, 170.0)]
    assert [tuple(alert.values()) for alert in alerts] == expected


def test_streamed_record_rewrites_one_partition_and_is_visible_in_sql(spark, warehouse):
    def make_page(page_id, hours):
        body = response_body([api_measurement(hour, 1.0) for hour in hours])
        return make_df(spark, [(page_id, 7, at(0), body, 1)], "measurement_pages")

    incremental = loads.IncrementalMeasurements(warehouse)
    incremental.update(make_page(1, [0, 24, 48]))
    before = set(incremental.table.folders())
    incremental.update(make_page(2, [25]))
    assert partition_dates(before ^ set(incremental.table.folders())) == {
        str(at(24).date())
    }
    assert spark.table("airloom_raw.measurements").count() == 4


def test_upsert_does_not_shuffle_target_for_small_source(awkward_network, capsys):
    target = awkward_network.measurements
    for part in upsert_parts(target, materialize(target.limit(1)), READING_KEY):
        part.explain()
    assert not re.search("Exchange (hash|range)partitioning", capsys.readouterr().out)


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ((1e15, 0.03, -1e15), 0.01),
        ((1e303, 0.03, -1e303), 0.01),
        ((1.5e308, 1.5e308), 1.5e308),
        ((1e303,), 1e303),
        ((123456789012.34, 123456789012.35), 123456789012.35),
        ((-0.01, -0.02), -0.02),
        ((0.0049996, 0.005), 0.01),
    ],
)
def test_daily_mean_is_exact_regardless_of_row_order(
    spark, awkward_network, values, mean
):
    orderings = list(permutations(values))
    readings = [
        (21, 24 * day + hour, value)
        for day, ordering in enumerate(orderings)
        for hour, value in enumerate(ordering)
    ]
    network = Network.of(
        stations=awkward_network.stations, measurements=deliveries(spark, readings)
    )
    assert [
        row.avg_value for row in summary.build_daily_summary(network).collect()
    ] == [mean] * len(orderings)
