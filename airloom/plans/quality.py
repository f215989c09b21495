"""Data quality checks: completeness, arrival delays and sensor anomalies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    max_by,
    shiftright,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from airloom.functions.numbers import ceil_percent, round_for_comparison
from airloom.functions.times import HOUR, SECOND, period_index, utc_date
from airloom.operators.moving import add_moving_statistics
from airloom.operators.quantiles import order_statistics
from airloom.operators.runs import find_equal_value_runs
from airloom.plans.ingest import LOOKBACK_DAYS
from airloom.plans.metadata import sensor_coverage
from airloom.plans.network import POLLUTANT, READING_KEY, SERIES, Network, reading_time
from airloom.plans.series import apply_sensor_window
from airloom.sources.scratch import materialize

MIN_STUCK_READINGS = 12
SPIKE_LOOKBACK_READINGS = 24
SPIKE_Z_SCORE = 5

# A reading's deliveries are compared in blocks of 2 ** _RECORD_BLOCK_BITS record ids.
_RECORD_BLOCK_BITS = 20


def profile_series(network: Network) -> DataFrame:
    """Profile each series' size, time range and suspicious values, including unlisted sensors."""
    metrics = {
        "record_count": (count("*"), F.sum),
        "sensor_count": (lit(1), F.sum),
        "first_utc": (F.min("datetime_utc"), F.min),
        "last_utc": (F.max("datetime_utc"), F.max),
        "first_local": (F.min("datetime_local"), F.min),
        "last_local": (F.max("datetime_local"), F.max),
        "zero_count": (count_if(col("value") == 0), F.sum),
        "negative_count": (count_if(col("value") < 0), F.sum),
    }
    return (
        network.readings()
        .groupBy("sensor_id", *POLLUTANT)
        .agg(*(sensor_agg.alias(name) for name, (sensor_agg, _) in metrics.items()))
        .join(network.listing(), "sensor_id", "left")
        .groupBy(*SERIES)
        .agg(*(combine(name).alias(name) for name, (_, combine) in metrics.items()))
    )


def audit_coverage(network: Network) -> DataFrame:
    """Compare each stored sensor's reported coverage to the percentage of hours with a reading."""
    deliveries = network.deliveries().withColumn(
        "hour", period_index("datetime_utc", HOUR)
    )
    observed = deliveries.groupBy("sensor_id").agg(
        count_distinct("hour").alias("observed_hours"),
        (F.max("hour") - F.min("hour") + 1).alias("expected_hours"),
    )
    return (
        sensor_coverage(network.sensors)
        .select("sensor_id", col("percent_coverage").alias("claimed_percent"))
        .join(observed, "sensor_id", "left")
        .withColumn(
            "observed_percent", 100 * col("observed_hours") / col("expected_hours")
        )
        .fillna({"observed_hours": 0, "expected_hours": 0})
    )


def find_revisions(deliveries: DataFrame) -> DataFrame:
    """Find readings whose value changed between deliveries, with their first and final values."""
    is_revised = (F.min("value") < F.max("value")).alias("varies")
    revised_keys = materialize(
        deliveries.groupBy(*READING_KEY).agg(is_revised).filter("varies")
    )
    delivery = struct("record_id", "value", "fetched_at")
    # Joining on the plain key columns would leave all deliveries of a reading in one task.
    join_key = struct(*READING_KEY).alias("_reading")
    partial_histories = (
        deliveries.select("*", join_key)
        .join(revised_keys.select(join_key), "_reading", "left_semi")
        .select(*READING_KEY, "record_id", "value", "fetched_at")
        .distinct()
        .withColumns({"first": delivery, "final": delivery})
        .withColumns({"delivery_count": lit(1), "change_count": lit(0)})
        .withColumn("_block", shiftright("record_id", _RECORD_BLOCK_BITS))
    )
    block_histories = _merge_partial_histories(
        partial_histories, [*READING_KEY, "_block"]
    )
    return _merge_partial_histories(block_histories, READING_KEY).select(
        *READING_KEY,
        "delivery_count",
        "change_count",
        col("first.value").alias("first_value"),
        col("final.value").alias("final_value"),
        col("first.fetched_at").alias("first_fetched_at"),
        col("final.fetched_at").alias("final_fetched_at"),
    )


def compute_arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Compute exact quantiles of the hours from event time to first arrival, per load date."""
    arrivals = deliveries.groupBy(*READING_KEY).agg(
        F.min("fetched_at").alias("arrived_at")
    )
    days_late = datediff(utc_date("arrived_at"), utc_date("datetime_utc"))
    delays = arrivals.select(
        utc_date("arrived_at").alias("load_date"),
        ((unix_micros("arrived_at") - reading_time()) / HOUR).alias("hours"),
        (days_late > LOOKBACK_DAYS).alias("is_beyond"),
    )
    delays = materialize(delays)
    counts = delays.groupBy("load_date").agg(
        count("*").alias("reading_count"),
        count_if("is_beyond").alias("beyond_lookback"),
    )
    ranks = {
        "median_hours": lambda size: ceil_percent(size, 50),
        "p99_hours": lambda size: ceil_percent(size, 99),
        "max_hours": lambda size: size,
    }
    return counts.join(
        order_statistics(delays, ["load_date"], "hours", ranks), "load_date"
    )


def find_gaps(network: Network) -> DataFrame:
    """Find reading intervals that exceed both one hour and the sensor's most frequent interval."""

    def add_previous_timestamp(readings: DataFrame, window: WindowSpec) -> DataFrame:
        return readings.withColumn("previous", lag("datetime_utc").over(window))

    step = col("step")
    steps = apply_sensor_window(network, add_previous_timestamp, preceding=1).dropna(
        subset="previous"
    )
    # Short intervals are only counted; long ones keep their own rows because they may be gaps.
    step_counts = materialize(
        steps.withColumn("step", reading_time() - unix_micros("previous"))
        .groupBy(
            "sensor_id", "step", when(step > HOUR, col("previous")).alias("gap_start")
        )
        .count()
    )
    modal_steps = (
        step_counts.groupBy("sensor_id", "step")
        .agg(F.sum("count").alias("count"))
        .groupBy("sensor_id")
        .agg(max_by(step, struct("count", -step)).alias("usual"))
    )
    gaps = (
        step_counts.filter(step > HOUR)
        .join(modal_steps, "sensor_id")
        .filter(step > col("usual"))
    )
    return gaps.select(
        "sensor_id",
        "gap_start",
        timestamp_micros(unix_micros("gap_start") + step).alias("gap_end"),
        (step / SECOND).alias("gap_seconds"),
        (col("usual") / SECOND).alias("usual_step_seconds"),
    )


def find_stuck_runs(
    network: Network, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find runs where a sensor reported the same value at least `min_readings` times in a row."""
    return find_equal_value_runs(
        network.readings_by_cell(), "sensor_id", min_readings
    ).select(
        "sensor_id",
        col("start").alias("run_start"),
        col("end").alias("run_end"),
        "value",
        col("length").alias("reading_count"),
    )


def find_spikes(network: Network, z_score: float = SPIKE_Z_SCORE) -> DataFrame:
    """Find readings over `z_score` standard deviations from the mean of the sensor's prior 24."""
    scored = apply_sensor_window(
        network, with_z_score, preceding=SPIKE_LOOKBACK_READINGS
    )
    spikes = scored.filter(is_spike(z_score))
    return spikes.select(*READING_KEY, "value", "prior_mean", "prior_std", "z_score")


def with_z_score(readings: DataFrame, window: WindowSpec) -> DataFrame:
    """Add a `z_score` based on the prior 24 readings; null if there are fewer or all are equal."""
    stat_specs = {name: (name, SPIKE_LOOKBACK_READINGS) for name in ("mean", "std")}
    prior_stats = {f"prior_{name}": lag(name).over(window) for name in stat_specs}
    has_history = lag("value", SPIKE_LOOKBACK_READINGS).over(window).isNotNull()
    with_moving_stats = add_moving_statistics(readings, window, stat_specs)
    score = try_divide(col("value") - col("prior_mean"), "prior_std")
    with_prior_stats = with_moving_stats.withColumns(
        {**prior_stats, "has_history": has_history}
    )
    return with_prior_stats.withColumn("z_score", when(col("has_history"), score))


def is_spike(z_score: float = SPIKE_Z_SCORE) -> Column:
    """Check whether the absolute `z_score` exceeds the threshold by more than rounding error."""
    return (F.abs("z_score") > z_score) & (
        round_for_comparison(F.abs("z_score")) > z_score
    )


def _merge_partial_histories(histories: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive partial delivery histories, counting value changes at their boundaries."""
    previous_value = lag("final.value").over(
        Window.partitionBy(*keys).orderBy("first.record_id")
    )
    return (
        histories.withColumn("_changed", col("first.value") != previous_value)
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("final").alias("final"),
            F.sum("delivery_count").alias("delivery_count"),
            (F.sum("change_count") + count_if("_changed")).alias("change_count"),
        )
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' size and time range to show what training data is available."""
    return profile_series(Network.from_folder(spark, data_dir))


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare provider-reported coverage with the hours actually received."""
    return audit_coverage(Network.from_folder(spark, data_dir))


def measurement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that the source corrected in later loads."""
    return find_revisions(Network.from_folder(spark, data_dir).deliveries())


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-arrival delays to check whether the daily lookback window is long enough."""
    return compute_arrival_delays(Network.from_folder(spark, data_dir).deliveries())


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensor outages, where row-based windows no longer correspond to hours."""
    return find_gaps(Network.from_folder(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a sensor kept reporting the same value."""
    return find_stuck_runs(Network.from_folder(spark, data_dir))


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers from each sensor's recent range, which would distort daily maxima."""
    return find_spikes(Network.from_folder(spark, data_dir))
