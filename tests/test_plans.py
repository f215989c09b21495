"""Physical plan checks for scalability: shuffles, pruning, pushdown and skew handling."""

import re

import pytest

from airloom.plans import conditions, enrich, features, quality, scans, summary
from airloom.plans.network import Network, filter_valid_deliveries
from tests.made_up import FAST_SENSOR


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffles(plan):
    return re.findall(
        r"Arguments: (?:hash|range)partitioning|Arguments: SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        features.feature_table,
        features.lag_features,
        quality.reading_spikes,
        conditions.ozone_aqi,
    ],
)
def test_deduplication_and_windows_share_one_shuffle(query, plan_of, data_sets):
    assert len(find_shuffles(plan_of(query(*data_sets["tiny"])))) == 1


def test_skewed_sensor_is_deduplicated_before_shuffle(plan_of, data_sets):
    network = Network.from_folder(*data_sets["awkward"])
    assert (FAST_SENSOR,) in network.sensor_slicing().widths.select(
        "sensor_id"
    ).collect()
    for df in (network.readings(), network.partly_merged(network.station_slicing())):
        assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan_of(df))


def test_scans_prune_unused_columns(plan_of, awkward_network):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: .*", plan_of(summary.build_daily_summary(awkward_network))
        )
    )
    assert "sensors:array<struct<id:bigint>>" in read_schemas
    assert not re.search("fetched_at|licenses|location_id", read_schemas)


def test_station_filter_pushes_sensor_id_range_down_to_scan(plan_of, awkward_network):
    filtered_network = awkward_network.only_stations(
        awkward_network.stations["id"] == 3
    )
    plan = plan_of(filter_valid_deliveries(filtered_network.measurements))
    assert "GreaterThanOrEqual(sensor_id,31), LessThanOrEqual(sensor_id,32)" in plan
    assert {row.sensor_id for row in filtered_network.measurements.collect()} == {
        31,
        32,
    }


@pytest.mark.parametrize("join", [enrich.enrich, Network.station_readings])
def test_aqe_splits_skewed_join_when_broadcast_is_disabled(
    join, spark, data_sets, plan_of
):
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 16,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    joined_df = join(Network.from_folder(session, data_sets["awkward"].folder))
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        scans.scan_station_pages,
        scans.scan_measurement_pages,
        conditions.current_conditions,
        features.clock_window_features,
        features.station_wide_features,
    ],
)
def test_plan_has_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    query, plan_of, data_sets
):
    plan = plan_of(query(*data_sets["awkward"]))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)
