"""Check that large tables use few shuffles and bounded task sizes, using synthetic readings."""

import re

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id, when

from airloom.forecast.baseline import predict_persistence
from airloom.forecast.examples import TRAIN, TRAINING_COLUMNS, Examples, split_by_time
from airloom.forecast.trees import fit_trees
from airloom.forecast.weather import _filter_sensors_by_pollutant
from airloom.functions.air_index import MASS_UNIT
from airloom.operators.bundles import BUNDLE_ROWS, bundle, unbundle
from airloom.operators.lookback import lookback_statistics
from airloom.operators.sieve import filter_by_keys
from airloom.operators.sizing import TASK_MEGABYTES_SETTING
from airloom.operators.slicing import HOT_ROWS_SETTING, Slicing
from airloom.operators.upsert import upsert
from airloom.plans.comparison import compare
from airloom.plans.enrich import store_enriched
from airloom.plans.features import (
    RATES,
    add_calendar,
    build_feature_table,
    with_features,
)
from airloom.plans.incremental import RunningDailySummary
from airloom.plans.ingest import (
    import_measurements,
    merge_measurement_loads,
    deduplicate_measurements,
)
from airloom.plans.network import READING_KEY, Network, reading_time
from airloom.plans.sites import group_into_sites
from airloom.plans.summary import find_latest_from_enriched
from airloom.sources.scratch import materialize
from airloom.sources.warehouse import Warehouse
from airloom.streaming.forecasts import IncrementalForecasts
from airloom.streaming.loads import EnrichedLog
from airloom.streaming.monitors import IncrementalOzoneAlerts, IncrementalSessions
from airloom.streaming.summaries import (
    IncrementalLatestReadings,
    IncrementalSlidingStatistics,
)
from tests.comparing import assert_same_rows
from tests.made_up import at, make_df
from tests.stopping import Stopped

SENSOR, HOURS = 21, 72
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
SORT_BEFORE_SHUFFLE = r"WindowGroupLimit .*Partial\n.*Sort .*\n(?!.*Exchange)"
BLOOM_FILTER_BEFORE_SHUFFLE = (
    r"Exchange hashpartitioning.*\n(.*Project.*\n)?.*BroadcastHashJoin.*_bits"
)


def delivery(record_id, hour, value, parameter="o3", sensor=SENSOR):
    timestamps = (
        (None, None) if hour is None else (at(hour), at(hour).replace(tzinfo=None))
    )
    return record_id, sensor, None, parameter, value, MASS_UNIT, *timestamps


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def store(session, tmp_path):
    return Warehouse(session, tmp_path / "warehouse")


@pytest.fixture
def network(session, data_sets):
    """Return a network whose hourly values arrive as 999 and are corrected to the hour index."""
    rows = [delivery(hour, hour, 999.0) for hour in range(HOURS)]
    rows += [delivery(HOURS + hour, hour, float(hour)) for hour in range(HOURS)]
    base = Network.from_folder(session, data_sets["awkward"].folder)
    measurements = make_df(session, rows, "measurements")
    return Network.of(
        stations=base.stations, sensors=base.sensors, measurements=measurements
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch, plan_of):
    """Capture Parquet write plans and return a lookup by path substring and required columns."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        writes.append((path, set(writer._df.columns), plan_of(writer._df)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda substring, *required: [
        plan
        for path, columns, plan in writes
        if substring in path and columns >= set(required)
    ]


def shuffle_partition_counts(plan):
    """Return the partition count of each shuffle in the plan, last shuffle first."""
    return [
        int(count)
        for count in re.findall(r"Exchange \w+partitioning\(.*, (\d+)\), ", plan)
    ]


def test_import_deduplicates_and_partitions_in_one_shuffle(store, network, written):
    import_measurements(store, network)
    (plan,) = written("raw/measurements")
    assert len(shuffle_partition_counts(plan)) == plan.count("Sort ") == 1
    assert sorted(row.value for row in store.measurements.read().collect()) == list(
        range(HOURS)
    )


def test_enrichment_columns_are_shuffled_once_per_bundle(store, network, written):
    assert store_enriched(store, network).count() == HOURS
    (plan,) = written("enriched/measurements")
    assert plan.index("Generate inline") < plan.index("Exchange")


def test_bundles_have_bounded_size_and_round_trip(session):
    long_run = [(1, "a", float(i)) for i in range(BUNDLE_ROWS + 1)]
    other_rows = [(1, None, None), (1, None, 2.0), (None, None, 2.0), (1, "a", 0.0)]
    df = make_df(
        session, long_run + other_rows, "id bigint, kind string, value double"
    ).coalesce(1)
    bundles = bundle(df, ["id", "kind"])
    assert bundles.count() == 5
    assert unbundle(bundles).collect() == df.collect()


def test_unskewed_deliveries_are_not_sorted_before_shuffle(network, plan_of):
    assert not re.search(SORT_BEFORE_SHUFFLE, plan_of(network.readings()))


def test_lookback_aggregation_uses_bounded_task_size(session, network, plan_of):
    session.conf.set(TASK_MEGABYTES_SETTING, "0.0008")
    readings = materialize(network.readings())
    periods = readings.select(
        "sensor_id", reading_time().alias("until"), lit(24).alias("hours")
    )
    stats = lookback_statistics(
        readings, periods, Slicing("sensor_id", reading_time()), 24
    )
    assert plan_of(stats).count("REPARTITION_BY_NUM") == 2
    assert sorted(stats.select("maximum", "minimum").collect()) == [
        (hour, max(0, hour - 24)) for hour in range(HOURS)
    ]


def test_large_source_is_upserted_in_one_shuffle(session, store, written):
    session.conf.set(HOT_ROWS_SETTING, 2)
    old = [
        delivery(1, 0, 1.0),
        delivery(2, 1, 2.0),
        delivery(3, None, 3.0),
        delivery(4, 99, 4.0),
    ]
    new = [delivery(5, 0, None), delivery(6, 30, 6.0), delivery(3, None, 7.0)]
    target, source = (make_df(session, rows, "measurements") for rows in (old, new))
    store.measurements.overwrite(target)
    merged = store.measurements.merge(source, READING_KEY)
    assert len(shuffle_partition_counts(written("raw/measurements")[-1])) == 1
    assert "Join" not in written("raw/measurements")[-1]
    assert_same_rows(merged, upsert(target, source, READING_KEY))


def test_only_latest_enriched_rows_are_sorted(network, plan_of):
    latest = find_latest_from_enriched(network.station_readings(), network)
    assert "LeftSemi" in plan_of(latest)
    assert [row.value for row in latest.collect()] == [HOURS - 1]


def test_alert_detection_uses_bounded_task_size(session, store, written):
    session.conf.set(TASK_MEGABYTES_SETTING, "0.0002")
    values = [50.0, 50.0, 150.0, 120.0, 50.0, 50.0, 50.0, 160.0]
    rows = [delivery(hour, hour, value) for hour, value in enumerate(values)]
    incremental = IncrementalOzoneAlerts(store)
    incremental.update(make_df(session, rows, "measurements"))
    assert shuffle_partition_counts(written("", "carried_length")[0])[0] > 4
    alerts = incremental.table.read().select("peak_value", "reading_count")
    assert sorted(alerts.collect()) == [(150.0, 2), (160.0, 1)]


def test_batch_is_written_once(store, network, written):
    RunningDailySummary(store, network).update(network.measurements)
    (plan,) = written("", "record_id")
    assert len(shuffle_partition_counts(plan)) == 1


def test_feature_partition_count_scales_with_reading_count(session, network, plan_of):
    session.conf.set(TASK_MEGABYTES_SETTING, "0.002")
    half = network.only_measurements(col("record_id") < HOURS)
    (half_count,), (full_count,) = (
        shuffle_partition_counts(plan_of(build_feature_table(net)))
        for net in (half, network)
    )
    assert full_count >= 1.8 * half_count


def test_flat_load_is_deduplicated_and_partitioned_in_one_shuffle(
    session, store, written
):
    rows = [
        delivery(1, 0, 1.0),
        delivery(2, 0, None),
        *(delivery(n, None, 3.0) for n in (3, 3, 4)),
    ]
    table = store.measurements
    table.overwrite(
        deduplicate_measurements(make_df(session, rows, "measurements"), table)
    )
    assert len(shuffle_partition_counts(*written("raw/measurements"))) == 1
    assert sorted(row.record_id for row in table.read().collect()) == [2, 3, 4]


def test_forecasts_log_deliveries_without_intermediate_copy(store, network, written):
    IncrementalForecasts(store, network)._digests.absorb(network.measurements)
    assert written("", "record_id") == written("forecasts_deliveries")


def test_panes_are_exploded_into_windows_after_shuffle(store, network, written):
    IncrementalSlidingStatistics(store, network).update(network.measurements)
    (plan,) = written("summary/sliding_statistics")
    assert plan.index("Generate explode(sequence") < plan.index(
        "Exchange hashpartitioning"
    )


def test_sessions_count_deduplicated_reports_without_extra_shuffle(
    store, network, written
):
    incremental = IncrementalSessions(store)
    incremental.update(network.measurements)
    assert "distinct" not in written("sessions_digests")[0]
    assert [row.report_count for row in incremental.table.read().collect()] == [HOURS]


def test_enriched_log_shuffles_bundles_and_keeps_corrections(store, network, written):
    log = EnrichedLog(store, network)
    log.update(network.measurements.union(network.measurements))
    (plan,) = written("delivery_log")
    assert plan.index("Generate inline") < plan.index("Exchange")
    assert sorted(row.record_id for row in log.table.read().collect()) == list(
        range(2 * HOURS)
    )


def test_tree_training_uses_bounded_partition_size(session, network, monkeypatch):
    def raise_with_partition_sizes(_, df):
        raise Stopped(df.groupBy(spark_partition_id()).count().toPandas()["count"])

    train_df = network.measurements.coalesce(1).withColumn("split", lit(TRAIN))
    session.conf.set(TASK_MEGABYTES_SETTING, "0.003")
    monkeypatch.setattr(GBTRegressor, "fit", raise_with_partition_sizes)
    with pytest.raises(Stopped) as exc_info:
        fit_trees(Examples(train_df, ("value",)))
    (partition_sizes,) = exc_info.value.args
    assert partition_sizes.sum() == 2 * HOURS > 3 * partition_sizes.max()


def test_daily_totals_are_computed_from_sorted_log(session, store, network, written):
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    RunningDailySummary(store, network).update(network.measurements)
    assert "daily_summary_deliveries" in written("daily_summary_digests")[0]


def test_weather_sensor_filter_keeps_all_corrections(session, network):
    rows = [
        delivery(1, 0, 1.0, "temperature"),
        delivery(2, 0, 2.0),
        delivery(3, 0, 3.0, sensor=11),
    ]
    mixed = Network.of(
        stations=network.stations, measurements=make_df(session, rows, "measurements")
    )
    filtered = _filter_sensors_by_pollutant(mixed, col("parameter") == "temperature")
    assert [row.record_id for row in filtered.readings().collect()] == [2]


def test_site_grouping_does_not_broadcast_neighbouring_cells(network, written):
    group_into_sites(network.stations.where("id = 2"))
    assert "Broadcast" not in written("", "box_a", "box_b")[0]


def test_hot_sensor_deliveries_are_repartitioned_before_sort(session, network, plan_of):
    session.conf.set(HOT_ROWS_SETTING, 20)
    merged = network.partly_merged(network.sensor_slicing())
    assert not re.search(
        SORT_BEFORE_SHUFFLE, re.sub(r".*- Project .*\n", "", plan_of(merged))
    )
    assert sorted(row.value for row in merged.collect()) == list(range(HOURS))


def test_only_latest_deliveries_in_batch_are_sorted(store, network, written):
    incremental = IncrementalLatestReadings(store, network)
    incremental.update(network.measurements)
    assert "LeftSemi" in written("", "record_id")[0]
    assert [row.value for row in incremental.table.read().collect()] == [HOURS - 1]


def test_lookback_partition_count_scales_with_period_count(session, network, plan_of):
    session.conf.set(TASK_MEGABYTES_SETTING, "0.1")
    readings = materialize(network.readings())
    slicing = Slicing("sensor_id", reading_time())

    def max_partition_count(n_periods):
        periods = session.range(n_periods).selectExpr(
            f"{SENSOR} sensor_id", "id until", "24 hours"
        )
        return max(
            shuffle_partition_counts(
                plan_of(lookback_statistics(readings, periods, slicing, 24))
            )
        )

    assert max_partition_count(4000) >= 1.8 * max_partition_count(2000)


def test_comparison_sorts_only_requested_deliveries(session, network, written):
    session.conf.set(BROADCAST_SETTING, "1k")
    station = network.stations.where("id = 2").withColumn("name", lit("Quay"))
    with_duplicate = Network.of(
        stations=station.union(station), measurements=network.measurements
    )
    (row,) = compare(with_duplicate, ["Quay"], 1, at(5)).collect()
    assert (row.avg_pollution, row.variability) == pytest.approx((4.5, (1 / 3) ** 0.5))
    (plan,) = written("", "_at", "value")
    assert plan.rindex("WindowGroupLimit") < plan.index("ShuffledHashJoin")


def test_high_frequency_sensor_is_imported_in_one_shuffle(
    session, store, network, written
):
    session.conf.set(HOT_ROWS_SETTING, 20)
    import_measurements(store, network)
    assert len(shuffle_partition_counts(*written("raw/measurements"))) == 1
    assert sorted(row.value for row in store.measurements.read().collect()) == list(
        range(HOURS)
    )


def test_hot_reading_key_is_deduplicated_before_range_partitioning(
    session, store, written
):
    session.conf.set(HOT_ROWS_SETTING, 20)
    rows = [delivery(record_id, 0, float(record_id)) for record_id in range(30)]
    import_measurements(
        store, Network.of(measurements=make_df(session, rows, "measurements"))
    )
    (plan,) = written("raw/measurements")
    assert plan.index("Exchange rangepartitioning") < plan.rindex("WindowGroupLimit")
    assert [row.value for row in store.measurements.read().collect()] == [29]


@pytest.mark.parametrize("words", [1, 1000])
def test_filter_by_keys_matches_semi_join_for_any_bloom_filter_size(
    session, monkeypatch, words
):
    monkeypatch.setattr("airloom.operators.sieve._MOST_WORDS", words)
    df = session.range(-500, 500).selectExpr("nullif(id div 2, 0) a", "id % 3 b", "id")
    keys_df = df.where("id % 7 = 0").selectExpr("int(a) a", "b")
    assert_same_rows(filter_by_keys(df, keys_df), df.join(keys_df, ["a", "b"], "semi"))


def test_incremental_batch_does_not_shuffle_unaffected_deliveries(
    session, store, network, written
):
    session.conf.set(BROADCAST_SETTING, -1)
    incremental = RunningDailySummary(store, network)
    incremental.update(network.measurements)
    batch = make_df(
        session, [delivery(-1, 9, 5.0), delivery(1000, 1, 50.0)], "measurements"
    )
    summary_df = incremental.update_and_count(batch).orderBy("measurement_date")
    assert summary_df.select("max_value", "new_readings").collect() == [
        (50, 1),
        (47, 0),
        (71, 0),
    ]
    assert re.search(BLOOM_FILTER_BEFORE_SHUFFLE, written("", "record_id")[-1])


def test_hot_sensor_latest_load_is_partitioned_in_one_shuffle(
    session, network, tmp_path, written
):
    session.conf.set(HOT_ROWS_SETTING, 20)
    fetched_at = when(col("record_id") < HOURS, at(100)).otherwise(at(200))
    loads = network.measurements.withColumn("fetched_at", fetched_at)
    loads.write.save(f"{tmp_path}/measurements.parquet")
    merged = merge_measurement_loads(session, str(tmp_path)).select("value", "action")
    assert sorted(merged.collect()) == [(hour, "updated") for hour in range(HOURS)]
    shuffle_types = [
        re.findall(r"Exchange (\w+)partitioning", plan)
        for plan in written("", "record_id")
    ]
    assert shuffle_types == [["range"]] * 3


def test_examples_are_stored_compactly_and_round_trip(network, written):
    features_df = add_calendar(with_features(network))
    examples = split_by_time(features_df, TRAINING_COLUMNS)
    assert written("", "lag_1h") and not any(written("", rate) for rate in RATES)
    assert all(file.endswith(".zstd.parquet") for file in examples.inputFiles())
    expected, stored = (
        sorted(df.select(*TRAINING_COLUMNS).collect()) for df in (features_df, examples)
    )
    assert stored == expected and len(stored) == HOURS


def test_initial_summary_is_aggregated_and_partitioned_in_one_shuffle(
    store, network, written
):
    incremental = RunningDailySummary(store, network)
    incremental.update(network.measurements)
    assert len(shuffle_partition_counts(*written("running_daily_summary"))) == 1
    summary_df = incremental.table.read().select("avg_value", "record_count")
    assert sorted(summary_df.collect()) == [(11.5, 24), (35.5, 24), (59.5, 24)]


def test_large_station_table_does_not_trigger_sort_merge_join(
    session, network, plan_of, written
):
    session.conf.set(HOT_ROWS_SETTING, 20)
    session.conf.set(BROADCAST_SETTING, "8k")
    stations = session.range(20_000).selectExpr("id", "array(struct(id)) sensors")
    large_network = Network.of(
        stations=materialize(stations), measurements=network.measurements
    )
    predictions = predict_persistence(large_network)
    join_pattern = r"BroadcastHashJoin \[sensor_id.*Inner, BuildRight.*\n.*Project.*\n.*Filter \(rank"
    assert re.search(join_pattern, plan_of(predictions))
    assert "SortMergeJoin" not in plan_of(predictions)
    assert "LeftAnti" not in written("", "_needed_by")[0]
    assert sorted(predictions.select("predicted", "actual").collect()) == [
        (hour, min(hour + 24, HOURS - 1)) for hour in range(HOURS - 1)
    ]


def test_older_deliveries_are_filtered_before_shuffle(session, store, network, written):
    session.conf.set(BROADCAST_SETTING, -1)
    incremental = IncrementalLatestReadings(store, network)
    incremental.update(network.measurements)
    assert re.search(BLOOM_FILTER_BEFORE_SHUFFLE, written("", "record_id")[0])
    assert [row.value for row in incremental.table.read().collect()] == [HOURS - 1]
