"""Streaming summaries: daily summary, latest readings and sliding-window statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, sequence, unix_date

from airloom.functions.times import DAY, HOUR, period_index, period_start, utc_date
from airloom.operators.frames import keep_first
from airloom.plans import summary
from airloom.plans.digests import SENSOR_DAY, SensorDayDigests
from airloom.plans.incremental import RunningDailySummary
from airloom.plans.network import POLLUTANT, SERIES, Network, filter_valid_deliveries
from airloom.sources.inputs import stream_input
from airloom.sources.scratch import materialize
from airloom.sources.warehouse import SUMMARY, Warehouse
from airloom.streaming.runner import process_available

# Each one-day window consists of non-overlapping panes. The slide interval is one pane.
PANE = 6 * HOUR
PANES_PER_DAY = DAY // PANE


class IncrementalLatestReadings:
    """Maintain the latest reading per station and parameter. Older readings never overwrite it."""

    def __init__(self, warehouse: Warehouse, network: Network):
        self.table = warehouse.table(SUMMARY, "running_latest_readings")
        self._listing = network.listing(*summary.STATION_DETAIL_COLUMNS)

    def update(self, measurements: DataFrame) -> None:
        """Upsert each sensor's latest valid record if it supersedes the stored reading."""
        latest_first = [desc("datetime_utc"), "sensor_id", desc("record_id")]
        latest = summary.filter_to_latest_timestamps(
            filter_valid_deliveries(measurements), "sensor_id"
        )
        per_sensor = keep_first(latest, ["sensor_id", "parameter"], latest_first)
        enriched = per_sensor.drop("location_id").join(self._listing, "sensor_id")
        candidates = materialize(enriched.select(*summary.LATEST_COLUMNS, "record_id"))
        self.table.keep_best(candidates, summary.LATEST_KEY, latest_first)


class IncrementalSlidingStatistics:
    """Maintain per-series statistics over 24-hour windows that slide every six hours."""

    def __init__(self, warehouse: Warehouse, network: Network):
        self.table = warehouse.table(
            SUMMARY, "sliding_statistics", utc_date("window_start")
        )
        self._digests = SensorDayDigests(
            warehouse, "sliding_statistics", _aggregate_panes
        )
        self._listing = network.listing()

    def update(self, measurements: DataFrame) -> None:
        """Recompute the windows that overlap each station's affected UTC days."""
        sensor_days = self._digests.absorb(measurements).sensor_days
        digests = self._digests.table
        if not self.table.exists():
            self.table.overwrite(
                _aggregate_windows(digests.read().join(self._listing, "sensor_id"))
            )
            return
        day = col("utc_date")
        key = ["location_id", "window_start"]
        day_panes = _explode_panes(unix_date(day).cast("bigint") * PANES_PER_DAY)
        affected_panes = sensor_days.join(self._listing, "sensor_id").withColumn(
            "pane", day_panes
        )
        window_keys = materialize(
            _assign_panes_to_windows(affected_panes).select(*key).distinct()
        )
        dates_to_read = sensor_days.select(
            explode(array(day - 1, day, day + 1)).alias("utc_date")
        )
        sensors = self._listing.join(window_keys, "location_id", "semi")
        windows = _aggregate_windows(
            digests.read_near(dates_to_read).join(sensors, "sensor_id")
        )
        self.table.replace_groups(windows.join(window_keys, key, "semi"), window_keys)


def _aggregate_panes(days: Network) -> DataFrame:
    pane = period_index("datetime_utc", PANE).alias("pane")
    return (
        days.readings()
        .groupBy(*SENSOR_DAY, *POLLUTANT, pane)
        .agg(*summary.partial_aggregates())
    )


def _explode_panes(first_pane: Column) -> Column:
    return explode(sequence(first_pane, first_pane + PANES_PER_DAY - 1))


def _assign_panes_to_windows(panes: DataFrame) -> DataFrame:
    exploded = panes.withColumn(
        "_first_pane", _explode_panes(col("pane") - PANES_PER_DAY + 1)
    )
    return exploded.withColumn("window_start", period_start(col("_first_pane"), PANE))


def _aggregate_windows(panes: DataFrame) -> DataFrame:
    # Shuffle before exploding panes into windows. The time range bounds the panes per sensor.
    return (
        _assign_panes_to_windows(panes.repartition(*SERIES))
        .groupBy(*SERIES, "window_start")
        .agg(*summary.merge_aggregates())
        .select(
            *SERIES,
            "window_start",
            col("record_count").alias("reading_count"),
            summary.mean_from_aggregates().alias("avg_pollution"),
            col("max_value").alias("peak_pollution"),
            col("min_value").alias("min_pollution"),
        )
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summary from streamed readings and corrections, and return it."""
    sink = RunningDailySummary(
        Warehouse.scratch(spark), Network.from_folder(spark, data_dir)
    )
    return process_available(stream_input(spark, data_dir, "measurements"), sink)


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the measurement stream and return the latest reading per station and pollutant."""
    sink = IncrementalLatestReadings(
        Warehouse.scratch(spark), Network.from_folder(spark, data_dir)
    )
    latest = process_available(stream_input(spark, data_dir, "measurements"), sink)
    return latest.select(*summary.LATEST_COLUMNS)


def stream_sliding_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update 24-hour statistics per station and pollutant, and return all windows."""
    network = Network.from_folder(spark, data_dir)
    sink = IncrementalSlidingStatistics(Warehouse.scratch(spark), network)
    return process_available(stream_input(spark, data_dir, "measurements"), sink)
