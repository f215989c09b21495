"""Per-reading features and the target for the forecast model.

Lags and rolling windows are row-based. They are named in hours because most sensors report hourly;
`clock_window_features` is the time-based counterpart.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    exists,
    lead,
    struct,
    try_divide,
    when,
)

from airloom.functions.calendar import calendar_fields, cyclic_encodings
from airloom.operators.clock_windows import clock_windows
from airloom.operators.frames import keep_first_with_rank, keep_first
from airloom.operators.moving import STATISTICS, add_moving_statistics
from airloom.operators.row_windows import WindowStep
from airloom.plans.enrich import ENRICHED_COLUMNS, sensor_details
from airloom.plans.network import POLLUTANT, READING_KEY, SERIES, SERIES_ORDER, Network
from airloom.plans.series import apply_enriched_windows, apply_station_windows

# Lag offsets, rolling window sizes and rate-of-change offsets, all in rows.
LAG_ROWS = {
    "lag_1h": 1,
    "lag_2h": 2,
    "lag_3h": 3,
    "lag_6h": 6,
    "lag_12h": 12,
    "lag_24h": 24,
    "lag_1d_same_hour": 24,
    "lag_7d_same_hour": 168,
}
ROLLING_ROWS = {
    "mean": (3, 6, 12, 24),
    "max": (3, 12, 24),
    "min": (3, 12),
    "std": (12, 24),
}
RATE_ROWS = (1, 3, 24)

ROLLING = {
    f"rolling_{statistic}_{size}h": (statistic, size)
    for statistic, sizes in ROLLING_ROWS.items()
    for size in sizes
}
RATES = {f"rate_change_{offset}h": f"lag_{offset}h" for offset in RATE_ROWS}
HISTORY_FEATURES = (*LAG_ROWS, *ROLLING, *RATES)
DATE_FEATURES = ("year", "month", "day", "hour", "day_of_week", "week_of_year")
FLAG_FEATURES = ("is_weekend", "is_rush_hour", "season")
CYCLIC_FEATURES = tuple(
    f"{cycle}_{axis}"
    for cycle in ("hour", "month", "day_of_week")
    for axis in ("sin", "cos")
)
MODEL_INPUTS = ("value", *CYCLIC_FEATURES, *FLAG_FEATURES, *HISTORY_FEATURES)

HISTORY_ROWS = max(LAG_ROWS.values())
HORIZON_ROWS = 24
TARGET = "target_max_next_24h"
ROW_KEY = ("location_id", *READING_KEY)

_FEATURE_BASE_COLUMNS = (*ROW_KEY, *POLLUTANT, "value")


def add_lags(readings: DataFrame, window: WindowSpec) -> DataFrame:
    """Add lag and rate-of-change features. A rate is null if its lagged value is 0."""
    lags = {
        name: F.lag("value", offset).over(window) for name, offset in LAG_ROWS.items()
    }
    return readings.withColumns(lags).withColumns(_rate_of_change_columns())


def derivable_features(columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions for columns that can be derived from the others instead of stored."""
    return {
        name: rate
        for name, rate in _rate_of_change_columns().items()
        if {name, "value", RATES[name]}.issubset(columns)
    }


def add_rolling(readings: DataFrame, window: WindowSpec) -> DataFrame:
    """Add rolling mean, max, min and standard deviation features."""
    return add_moving_statistics(readings, window, ROLLING)


def add_target(readings: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the target: the maximum of the next 24 values, or fewer near the end of a series.

    `horizon_rows` counts those values, and `horizon_end` is the timestamp of the 24th.
    """
    forward_window = window.rowsBetween(1, HORIZON_ROWS)
    return readings.withColumns(
        {
            TARGET: F.max("value").over(forward_window),
            "horizon_rows": count("*").over(forward_window).cast("int"),
            "horizon_end": lead("datetime_utc", HORIZON_ROWS).over(window),
        }
    )


ALL_STEPS = (add_target, add_lags, add_rolling)


def enriched_with_features(enriched: DataFrame) -> DataFrame:
    """Return the enriched readings that have a station, with the target and window features."""
    return apply_enriched_windows(enriched, ALL_STEPS, HISTORY_ROWS, HORIZON_ROWS)


def with_features(
    network: Network,
    steps: Sequence[WindowStep] = ALL_STEPS,
    series: Sequence[str] = SERIES,
    listing: DataFrame | None = None,
    pollutants: Column | None = None,
) -> DataFrame:
    """Return each reading once per station that lists its sensor, with the columns from `steps`.

    See `apply_station_windows` for the other arguments.
    """
    return apply_station_windows(
        network, steps, HISTORY_ROWS, HORIZON_ROWS, series, listing, pollutants
    )


def add_calendar(readings: DataFrame) -> DataFrame:
    """Add the 15 calendar features derived from local time; all are null if it is missing."""
    local_time = col("datetime_local")
    return readings.withColumns(
        calendar_fields(local_time) | cyclic_encodings(local_time)
    )


def recent_station_readings(
    network: Network, pollutants: Column | None = None
) -> DataFrame:
    """Return the readings that `latest_inputs` needs, limiting rows per sensor before the join."""
    readings = (
        network.readings()
        if pollutants is None
        else network.readings().filter(pollutants)
    )
    partition_keys = ["sensor_id", *POLLUTANT]
    recent = keep_first(
        readings, partition_keys, [desc("datetime_utc")], HISTORY_ROWS + 1
    )
    return recent.drop("location_id").join(network.listing(), "sensor_id")


def latest_inputs(station_readings: DataFrame) -> DataFrame:
    """Return the latest reading of each series with its model inputs and an `is_complete` flag.

    Each task emits only the latest rows of a series, enough to cover the longest lag.
    """
    newest_first = [desc(name) for name in SERIES_ORDER]
    recent = keep_first_with_rank(
        station_readings, SERIES, newest_first, HISTORY_ROWS + 1
    )
    row_offset = col("rank") - 1
    value = col("value")

    def value_at_offset(offset: int, column: Column) -> Column:
        return F.max(when(row_offset == offset, column))

    reading_columns = ("sensor_id", "datetime_utc", "datetime_local", "value")
    latest = recent.groupBy(*SERIES).agg(
        *(value_at_offset(0, col(name)).alias(name) for name in reading_columns),
        *(
            value_at_offset(offset, value).alias(name)
            for name, offset in LAG_ROWS.items()
        ),
        *(
            STATISTICS[statistic](when(row_offset < size, value)).alias(name)
            for name, (statistic, size) in ROLLING.items()
        ),
    )
    is_complete = ~exists(array(*MODEL_INPUTS), lambda feature: feature.isNull())
    return (
        add_calendar(latest)
        .withColumns(_rate_of_change_columns())
        .select(*SERIES, *READING_KEY, *MODEL_INPUTS, is_complete.alias("is_complete"))
    )


def build_feature_table(network: Network) -> DataFrame:
    """Return every enriched reading of a listed sensor, with its 37 features and the target."""
    features = (*DATE_FEATURES, *FLAG_FEATURES, *HISTORY_FEATURES, *CYCLIC_FEATURES)
    # Pack the details into a struct so the shuffle, sorts and windows copy them as a single field.
    details = sensor_details(network)
    ids = ("sensor_id", "location_id")
    listing = details.select(
        *ids, struct(*details.drop(*ids).columns).alias("_details")
    )
    features_df = add_calendar(with_features(network, listing=listing))
    return features_df.select("*", "_details.*").select(
        *ENRICHED_COLUMNS, *features, TARGET
    )


def _rate_of_change_columns() -> dict[str, Column]:
    return {
        name: try_divide(col("value") - col(lag), lag) for name, lag in RATES.items()
    }


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar fields, flags and cyclic encodings from each reading's local time."""
    readings = Network.from_folder(spark, data_dir).readings()
    return add_calendar(readings.select(*READING_KEY, "datetime_local"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rate-of-change features for each reading within its series."""
    features_df = with_features(Network.from_folder(spark, data_dir), [add_lags])
    return features_df.select(*_FEATURE_BASE_COLUMNS, *LAG_ROWS, *RATES)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling mean, max, min and standard deviation for each reading within its series."""
    features_df = with_features(Network.from_folder(spark, data_dir), [add_rolling])
    return features_df.select(*_FEATURE_BASE_COLUMNS, *ROLLING)


def forward_max_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's forecast target: the maximum of the next 24 readings."""
    features_df = with_features(Network.from_folder(spark, data_dir), [add_target])
    return features_df.select(*_FEATURE_BASE_COLUMNS, TARGET, "horizon_rows")


def station_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window features partitioned by station only, across all measured parameters."""
    features_df = with_features(
        Network.from_folder(spark, data_dir), series=["location_id"]
    )
    return features_df.select(*_FEATURE_BASE_COLUMNS, *HISTORY_FEATURES, TARGET)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full feature table."""
    return build_feature_table(Network.from_folder(spark, data_dir))


def clock_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags, rolling statistics and the target per sensor using time-based windows."""
    network = Network.from_folder(spark, data_dir)
    return clock_windows(network.readings(), network.sensor_slicing())


def latest_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest vector of 32 model inputs for each series, ready for scoring."""
    return latest_inputs(recent_station_readings(Network.from_folder(spark, data_dir)))
