"""A network's three raw tables and the derived views that most jobs build on."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    desc,
    explode,
    pmod,
    spark_partition_id,
    unix_micros,
    xxhash64,
)

from airloom.functions.numbers import is_finite
from airloom.functions.times import HOUR, period_index, utc_date
from airloom.operators.frames import in_range_of, keep_first
from airloom.operators.sizing import deal, join_without_sort
from airloom.operators.slicing import HotKeys, Slicing, get_hot_key_threshold, look_up
from airloom.sources.inputs import read_input
from airloom.sources.scratch import materialize
from airloom.sources.tables import PARTITION_COLUMN, AppendOnlyLog, Table
from airloom.sources.warehouse import Warehouse

READING_KEY = ("sensor_id", "datetime_utc")
READING_COLUMNS = (
    "sensor_id",
    "location_id",
    "parameter",
    "value",
    "unit",
    "datetime_utc",
    "datetime_local",
)
POLLUTANT = ("parameter", "unit")
SERIES = ("location_id", *POLLUTANT)
SERIES_ORDER = ("datetime_utc", "sensor_id")

# Maps output column names to their source fields in the station table.
STATION_DETAILS = {
    "location_name": "name",
    "city": "locality",
    "country_code": "country.code",
    "latitude": "coordinates.latitude",
    "longitude": "coordinates.longitude",
    "timezone": "timezone",
}

# Hash buckets per hot sensor. A bucket's row count bounds the delivery count of any reading in it.
_NUM_BUCKETS = 4096


def filter_valid_deliveries(measurements: DataFrame) -> DataFrame:
    """Keep the rows that have a sensor id, a UTC timestamp and a finite value."""
    has_key = F.col("sensor_id").isNotNull() & F.col("datetime_utc").isNotNull()
    return measurements.filter(has_key & is_finite("value"))


def get_latest_deliveries(
    deliveries: DataFrame, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return the latest delivery per sensor and timestamp, even for heavily duplicated readings.

    `keys` can include columns beyond sensor and timestamp. Each partition is sorted in key order.
    """
    row_count, hot_keys = _count_and_find_hot_keys(deliveries)
    df = (
        _deduplicate_hot_sensors(deliveries, hot_keys.keys, keys)
        if hot_keys
        else deliveries
    )
    by_day = deal(
        df.withColumn("_day", utc_date("datetime_utc")), row_count, "sensor_id", "_day"
    )
    return _keep_latest_per_key(by_day, ["sensor_id", "_day", *keys]).drop("_day")


def deduplicate_for_store(
    store: Table | AppendOnlyLog,
    deliveries: DataFrame,
    keys: Sequence[str] = READING_KEY,
) -> DataFrame:
    """Deduplicate like `get_latest_deliveries`, reusing the write shuffle of a table or log.

    That shuffle already spreads a hot sensor across tasks. It cannot split the deliveries of one
    reading, so only sensors with heavily duplicated readings are deduplicated beforehand.
    """
    row_count, hot_keys = _count_and_find_hot_keys(deliveries)
    if (
        hot_keys
        and not (
            skewed_sensors := _find_heavily_duplicated_sensors(
                deliveries, hot_keys.keys, keys
            )
        ).isEmpty()
    ):
        deliveries = _deduplicate_hot_sensors(deliveries, skewed_sensors, keys)
    return _keep_latest_per_key(
        store.deal(deliveries, row_count, *keys), [PARTITION_COLUMN, *keys]
    )


def deduplicate_within_groups(
    deliveries: DataFrame, group_cols: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Deduplicate like `get_latest_deliveries`, partitioning by `group_cols` for the next step.

    Each group goes to one task and must contain all deliveries of its readings. Input without a
    `record_id` is already deduplicated. The estimated `row_count`, if known, sets the task count.
    """
    if "record_id" not in deliveries.columns:
        return deal(deliveries, row_count, *group_cols) if row_count else deliveries
    return _keep_latest_per_key(
        deal(deliveries, row_count, *group_cols), [*group_cols, *READING_KEY]
    )


def reading_time() -> Column:
    """Return the reading timestamp in epoch microseconds, used as the slicing axis."""
    return unix_micros("datetime_utc")


class ListedDeliveries(NamedTuple):
    """Deliveries joined to a listing, plus a subset that contains all hot-key rows."""

    rows: DataFrame
    hot: DataFrame | None


class Network:
    """Lazily loaded `stations`, `sensors` and `measurements` tables of a network."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Network":
        """Create a network from a folder's input tables. Measurements are not yet deduplicated."""
        return cls(partial(read_input, spark, data_dir))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "Network":
        """Create a network from a warehouse's raw tables. Measurements are already deduplicated."""
        return cls(lambda name: getattr(warehouse, name).read())

    @classmethod
    def of(cls, **tables: DataFrame) -> "Network":
        """Create a network from DataFrames keyed by table name."""
        return cls(tables.__getitem__)

    @cached_property
    def stations(self) -> DataFrame:
        """One row per station, with the list of its sensors."""
        return self._open_table("stations")

    @cached_property
    def sensors(self) -> DataFrame:
        """Sensor metadata from the provider. May contain duplicate rows."""
        return self._open_table("sensors")

    @cached_property
    def measurements(self) -> DataFrame:
        """The measurements, which include duplicates and corrections if `record_id` is present."""
        return self._open_table("measurements")

    def only_stations(self, condition: Column) -> "Network":
        """Filter the network to the matching stations and their sensors' measurements."""
        stations = self.stations.filter(condition)
        sensors = materialize(
            Network.of(stations=stations).listing().select("sensor_id")
        )
        # Stored measurements are sorted by sensor, so an id range filter skips most files.
        in_range = in_range_of(sensors, "sensor_id")
        measurements = look_up(
            self.measurements.filter(in_range), sensors, "sensor_id", "semi"
        )
        return self._with(stations=stations, measurements=measurements)

    def only_measurements(self, condition: Column) -> "Network":
        """Filter the network's measurements by a condition on sensor and UTC timestamp."""
        return self._with(measurements=self.measurements.filter(condition))

    def deliveries(self) -> DataFrame:
        """Return the valid measurements."""
        return filter_valid_deliveries(self.measurements)

    def readings(self) -> DataFrame:
        """Return the latest valid delivery per sensor and timestamp."""
        deliveries = self.deliveries()
        return (
            get_latest_deliveries(deliveries)
            if "record_id" in deliveries.columns
            else deliveries
        )

    def readings_for(self, store: Table | AppendOnlyLog) -> DataFrame:
        """Return the readings to write to a table or log, deduplicated without an extra shuffle."""
        deliveries = self.deliveries()
        return (
            deduplicate_for_store(store, deliveries)
            if "record_id" in deliveries.columns
            else deliveries
        )

    def partly_merged(self, slicing: Slicing) -> DataFrame:
        """Deduplicate the deliveries of a slicing's hot keys and pass the rest through.

        The result can be partitioned by key or cell, where `deduplicate_within_groups` removes the
        remaining duplicates.
        """
        deliveries = self.deliveries()
        if "record_id" not in deliveries.columns or not slicing.has_hot_keys():
            return deliveries
        return _deduplicate_hot_sensors(deliveries, slicing.sources, READING_KEY)

    def partly_merged_with(
        self, slicing: Slicing, listing: DataFrame
    ) -> ListedDeliveries:
        """Deduplicate like `partly_merged`, then join to a materialized `listing` on `sensor_id`.

        Hot-key sensors are joined to their own small subset of the listing. Spark can broadcast it
        even when the full listing is too large, so no task gets all readings of a hot sensor.
        """
        deliveries = self.deliveries().drop("location_id")
        if not slicing.has_hot_keys():
            return ListedDeliveries(
                join_without_sort(deliveries, listing, "sensor_id"), None
            )
        hot_rows, other_rows = _split_by_sensors(deliveries, slicing.sources)
        if "record_id" in deliveries.columns:
            hot_rows = _deduplicate_by_hour(hot_rows, READING_KEY)
        hot_listing = materialize(listing.join(slicing.sources, "sensor_id", "semi"))
        hot_rows = join_without_sort(hot_rows, hot_listing, "sensor_id")
        return ListedDeliveries(
            join_without_sort(other_rows, listing, "sensor_id").unionByName(hot_rows),
            hot_rows,
        )

    def readings_by_cell(self, at_most: int | None = None) -> DataFrame:
        """Return the readings partitioned by sensor and `cell`. See `Slicing.with_cell`."""
        slicing = self.sensor_slicing()
        with_cells = slicing.with_cell(self.partly_merged(slicing), "cell", at_most)
        return deduplicate_within_groups(
            with_cells, ["sensor_id", "cell"], self.measurements.count()
        )

    def station_details(self, *detail_cols: str) -> DataFrame:
        """Return each `location_id` with the requested `STATION_DETAILS` columns."""
        return self.stations.select(*_station_columns(detail_cols))

    def station_names(self) -> DataFrame:
        """Return each `location_name` with its lowest station id (`name_holder`) and `is_shared`.

        Names can be thousands of characters long, so shuffles use that id as a surrogate key.
        """
        named_stations = self.station_details("location_name").dropna()
        return materialize(
            named_stations.groupBy("location_name").agg(
                F.min("location_id").alias("name_holder"),
                (count("*") > 1).alias("is_shared"),
            )
        )

    def listing(self, *detail_cols: str) -> DataFrame:
        """Return the sensor-to-station mapping, with one row per `sensor_id` and `location_id`."""
        sensor_id = explode(array_distinct("sensors.id")).alias("sensor_id")
        return self.stations.select(sensor_id, *_station_columns(detail_cols)).dropna(
            subset="sensor_id"
        )

    def station_readings(self, *detail_cols: str) -> DataFrame:
        """Join each reading to every station that lists its sensor.

        The measurement's own `location_id` is ignored because it is often missing or wrong.
        """
        return (
            self.readings()
            .drop("location_id")
            .join(self.listing(*detail_cols), "sensor_id")
        )

    def sensor_slicing(self) -> Slicing:
        """Compute the time slices for the readings of hot sensors."""
        return Slicing.measure(self.measurements, "sensor_id", reading_time())

    def station_slicing(self) -> Slicing:
        """Compute the time slices for the readings of hot stations."""
        return self.group_slicing(self.listing(), "location_id")

    def group_slicing(
        self, members: DataFrame, key: str, requests: DataFrame | None = None
    ) -> Slicing:
        """Compute the time slices for hot sensor groups from their readings and any `requests`."""
        members, time = members.select("sensor_id", key), reading_time()

        def compute_group_stats(
            aggregate: Callable[[DataFrame, str], DataFrame], df: DataFrame
        ) -> DataFrame:
            stats = (
                aggregate(df, "sensor_id").join(members, "sensor_id").drop("sensor_id")
            )
            return (
                stats
                if requests is None
                else stats.unionByName(aggregate(requests, key))
            )

        counts = compute_group_stats(
            lambda df, col: df.groupBy(col).count(), self.measurements
        )
        hot_keys = HotKeys.find(counts, key)
        if not hot_keys:
            return Slicing(key, time)
        sensors = materialize(
            members.join(hot_keys.keys, key, "semi").select("sensor_id")
        )
        hot_rows = look_up(self.deliveries(), sensors, "sensor_id", "semi")
        density = compute_group_stats(partial(hot_keys.density, axis=time), hot_rows)
        return Slicing.of(hot_keys, density, time, sensors)

    def _with(self, **tables: DataFrame) -> "Network":
        return Network(
            lambda name: tables[name] if name in tables else getattr(self, name)
        )


def _keep_latest_per_key(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    return keep_first(deliveries, list(dict.fromkeys(keys)), [desc("record_id")])


def _count_and_find_hot_keys(deliveries: DataFrame) -> tuple[int, HotKeys | None]:
    return HotKeys.count_and_find(deliveries.groupBy("sensor_id").count(), "sensor_id")


def _find_heavily_duplicated_sensors(
    deliveries: DataFrame, sensors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `sensors` where one reading's delivery count may exceed the hot-key threshold."""
    sensor_deliveries = look_up(deliveries, sensors, "sensor_id", "semi")
    bucket_counts = sensor_deliveries.groupBy(
        "sensor_id", pmod(xxhash64(*keys), _NUM_BUCKETS)
    ).count()
    hot_buckets = bucket_counts.filter(
        F.col("count") > get_hot_key_threshold(deliveries.sparkSession)
    )
    return materialize(hot_buckets.select("sensor_id").distinct())


def _deduplicate_hot_sensors(
    deliveries: DataFrame, sensors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate the deliveries of the given sensors and pass the rest through."""
    hot_rows, other_rows = _split_by_sensors(deliveries, sensors)
    return other_rows.unionByName(_deduplicate_by_hour(hot_rows, keys))


def _split_by_sensors(deliveries: DataFrame, sensors: DataFrame) -> list[DataFrame]:
    return [look_up(deliveries, sensors, "sensor_id", how) for how in ("semi", "anti")]


def _deduplicate_by_hour(hot_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate without shuffling all deliveries of a reading to one task.

    This requires a sort before the shuffle. A scan task can read far more rows than it can sort,
    so its rows are first repartitioned by hour.
    """
    by_hour = hot_rows.repartition(
        spark_partition_id(), "sensor_id", period_index("datetime_utc", HOUR)
    )
    return _keep_latest_per_key(by_hour, keys)


def _station_columns(detail_cols: tuple[str, ...]) -> list[Column]:
    aliased_cols = (F.col(STATION_DETAILS[name]).alias(name) for name in detail_cols)
    return [F.col("id").alias("location_id"), *aliased_cols]
