"""Station and sensor metadata: sensor mappings, change history and conflicts with the readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from airloom.functions.times import parse_instant
from airloom.operators.row_windows import apply_row_window
from airloom.operators.slicing import Slicing
from airloom.plans.network import Network
from airloom.sources.inputs import read_pages
from airloom.sources.pages import RECORD_KEY, parse_station_pages
from airloom.sources.scratch import materialize

# Any number of stations can list the placeholder ids null and 0, so salt them to avoid join skew.
_PLACEHOLDER_SLICES = 256


def sensors_to_fetch(network: Network) -> DataFrame:
    """Return the listing without placeholder id 0, which cannot be requested from the source."""
    return network.listing().filter(col("sensor_id") != 0)


def fetch_list(network: Network) -> DataFrame:
    """Return each sensor to fetch with its station count and an `is_stored` flag."""
    by_sensor = sensors_to_fetch(network).groupBy("sensor_id")
    return _with_is_stored(
        by_sensor.agg(count("*").alias("station_count")), network.sensors
    )


def sensor_entries(stations: DataFrame) -> DataFrame:
    """Explode each station's sensor list into one row per entry, with a 1-based `entry_pos`."""
    return stations.select("*", posexplode("sensors").alias("_index", "entry")).select(
        col("id").alias("location_id"),
        (col("_index") + 1).alias("entry_pos"),
        col("name").alias("location_name"),
        "locality",
        "timezone",
        col("country.code").alias("country_code"),
        "coordinates.latitude",
        "coordinates.longitude",
        col("entry.id").alias("sensor_id"),
        col("entry.name").alias("sensor_name"),
        col("entry.parameter.id").alias("parameter_id"),
        col("entry.parameter.name").alias("parameter_name"),
        col("entry.parameter.units").alias("parameter_units"),
        col("entry.parameter.display_name").alias("parameter_display_name"),
    )


def sensor_coverage(sensors: DataFrame) -> DataFrame:
    """Return one row per sensor with its provider-reported coverage and lifetime."""
    return sensors.select(
        col("id").alias("sensor_id"),
        "coverage.percent_coverage",
        "coverage.observed_count",
        "coverage.expected_count",
        parse_instant(col("datetime_first.utc")).alias("datetime_first"),
        parse_instant(col("datetime_last.utc")).alias("datetime_last"),
    ).dropDuplicates(["sensor_id"])


def entries_with_coverage(network: Network) -> DataFrame:
    """Left join sensor list entries to their coverage, which is null for unknown sensors."""
    entries = sensor_entries(network.stations)
    coverage = sensor_coverage(network.sensors)
    num_salts = when(zeroifnull("sensor_id") == 0, _PLACEHOLDER_SLICES).otherwise(1)
    salted_entries = entries.withColumn(
        "slice", pmod(F.hash("location_id", "entry_pos"), num_salts)
    )
    salted_coverage = coverage.withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_entries.join(salted_coverage, ["sensor_id", "slice"], "left").select(
        *entries.columns, *coverage.drop("sensor_id").columns
    )


def find_station_changes(stations: DataFrame, station_pages: DataFrame) -> DataFrame:
    """Return the station records that differ from their previous version, and what changed.

    A station's first record is compared with its stored row, or flagged as new if there is none.
    """
    parsed = parse_station_pages(station_pages).select(
        *RECORD_KEY, "fetched_at", "record.*"
    )
    records = parsed.select(
        *RECORD_KEY, "id", "fetched_at", _tracked_fields().alias("now")
    )
    records = materialize(records).dropna(subset="id")
    with_previous = apply_row_window(
        records,
        ["id"],
        RECORD_KEY,
        Slicing.measure(records, "id", col("page_id")),
        lambda df, window: df.withColumn("earlier", lag("now").over(window)),
        preceding=1,
    )
    stored = stations.select("id", _tracked_fields().alias("stored"))
    current = col("now")
    previous = coalesce("earlier", "stored")
    previous_sensors = coalesce(previous["sensors"], array())

    def has_changed(field: str) -> Column:
        return previous.isNotNull() & ~current[field].eqNullSafe(previous[field])

    changes = with_previous.join(stored, "id", "left").select(
        *RECORD_KEY,
        "id",
        "now.name",
        "fetched_at",
        previous.isNull().alias("is_new"),
        has_changed("name").alias("renamed"),
        has_changed("position").alias("moved"),
        size(array_except(current["sensors"], previous_sensors)).alias("sensors_added"),
        size(array_except(previous_sensors, current["sensors"])).alias(
            "sensors_removed"
        ),
    )
    return changes.filter(
        "is_new OR renamed OR moved OR sensors_added + sensors_removed > 0"
    )


def find_conflicts(network: Network) -> DataFrame:
    """Find conflicts between readings and metadata, with one row per sensor and `problem`.

    Enrichment can leave readings without a station, duplicated or without coverage. Readings may
    also reference a station that does not list their sensor.
    """
    listing = network.listing()
    reading_stats = (
        network.readings()
        .groupBy("sensor_id", "location_id")
        .agg(
            count("*").alias("reading_count"),
            F.min("datetime_utc").alias("first_utc"),
            F.max("datetime_utc").alias("last_utc"),
        )
    )
    is_station_mismatch = col("location_id").isNotNull() & col("_is_listed").isNull()

    def summarize_where(condition: Column) -> Column:
        return struct(
            F.sum(when(condition, col("reading_count"))).alias("reading_count"),
            F.min(when(condition, col("first_utc"))).alias("first_utc"),
            F.max(when(condition, col("last_utc"))).alias("last_utc"),
        )

    station_counts = listing.groupBy("sensor_id").agg(count("*").alias("station_count"))
    sensor_stats = (
        reading_stats.join(
            listing.withColumn("_is_listed", lit(True)), listing.columns, "left"
        )
        .groupBy("sensor_id")
        .agg(
            summarize_where(lit(True)).alias("all"),
            summarize_where(is_station_mismatch).alias("disagreeing"),
        )
        .join(station_counts, "sensor_id", "left")
        .fillna({"station_count": 0})
    )
    station_count = col("station_count")
    has_mismatch = col("disagreeing.reading_count") > 0
    checks = (
        ("unlisted", station_count == 0, "all"),
        ("shared", station_count > 1, "all"),
        ("no_sensor_row", ~col("is_stored"), "all"),
        ("other_station", (station_count > 0) & has_mismatch, "disagreeing"),
    )
    check_results = (
        struct(
            lit(name).alias("problem"),
            condition.alias("applies"),
            col(stats_col).alias("extent"),
        )
        for name, condition, stats_col in checks
    )
    return (
        _with_is_stored(sensor_stats, network.sensors)
        .select("sensor_id", "station_count", inline(array(*check_results)))
        .filter("applies")
        .select("sensor_id", "problem", "station_count", "extent.*")
    )


def _tracked_fields() -> Column:
    return struct(
        "name",
        struct("locality", "coordinates.latitude", "coordinates.longitude").alias(
            "position"
        ),
        array_compact("sensors.id").alias("sensors"),
    )


def _with_is_stored(df: DataFrame, sensors: DataFrame) -> DataFrame:
    stored = sensors.select(col("id").alias("sensor_id"), lit(True).alias("is_stored"))
    return df.join(stored.distinct(), "sensor_id", "left").fillna({"is_stored": False})


def sensor_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sensors that the next load must request from the source."""
    return fetch_list(Network.from_folder(spark, data_dir))


def sensor_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stations' sensor lists and add each sensor's coverage."""
    return entries_with_coverage(Network.from_folder(spark, data_dir))


def station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history lost on upsert: new, renamed or moved stations and sensor list changes."""
    stations = Network.from_folder(spark, data_dir).stations
    return find_station_changes(stations, read_pages(spark, data_dir, "station"))


def metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors whose metadata is inconsistent with their readings."""
    return find_conflicts(Network.from_folder(spark, data_dir))
