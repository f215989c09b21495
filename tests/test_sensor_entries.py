"""Test the join of sensor list entries to coverage, using synthetic stations and sensors."""

from pyspark.sql.functions import array, col, explode, get, lit, sequence

from airloom.plans.metadata import entries_with_coverage
from airloom.plans.network import Network


def test_coverage_join_preserves_placeholder_entries_without_duplicates(
    strained, data_sets
):
    network = Network.from_folder(strained, data_sets["tiny"].folder)
    entry = col("sensors")[0]
    sensor_array = array(
        *(entry.withField("id", lit(id_).cast("long")) for id_ in (0, None, 7, 8))
    )
    base_station_df = network.stations.filter(get("sensors", 0).isNotNull()).limit(1)
    stations_df = base_station_df.withColumn("sensors", sensor_array).withColumn(
        "id", explode(sequence(lit(1), lit(600)))
    )
    base_sensor_df = network.sensors.dropna(subset="coverage").limit(1)
    sensors_df = base_sensor_df.withColumn("id", explode(lit([0, 0, 7]))).withColumn(
        "coverage", col("coverage").withField("observed_count", col("id") + 1)
    )
    entries_df = entries_with_coverage(
        Network.of(stations=stations_df, sensors=sensors_df)
    )
    actual = entries_df.groupBy("sensor_id", "observed_count").count().collect()
    assert set(map(tuple, actual)) == {
        (0, 1, 600),
        (None, None, 600),
        (7, 8, 600),
        (8, None, 600),
    }
