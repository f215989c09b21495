"""Window functions over each sensor's or station's readings, using a single shuffle.

Duplicate and corrected records are deduplicated in the same tasks that compute the windows. Only
hot keys are deduplicated beforehand, because their slice boundaries depend on exact row counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec

from airloom.operators.row_windows import WindowStep, apply_row_window, slice_columns
from airloom.operators.slicing import Slicing
from airloom.plans.network import (
    SERIES,
    SERIES_ORDER,
    Network,
    deduplicate_within_groups,
    reading_time,
)
from airloom.sources.scratch import materialize


def apply_sensor_window(
    network: Network, step: WindowStep, preceding: int, following: int = 0
) -> DataFrame:
    """Apply a window step per sensor. Its frame must fit in `preceding` and `following` rows."""
    slicing = network.sensor_slicing()
    df = network.partly_merged(slicing)
    combined_step = _with_deduplication(
        [step], slicing.key, network.measurements.count()
    )
    frame_bounds = {"preceding": preceding, "following": following}
    return apply_row_window(
        df, ["sensor_id"], ["datetime_utc"], slicing, combined_step, **frame_bounds
    )


def apply_station_windows(
    network: Network,
    steps: Sequence[WindowStep],
    preceding: int,
    following: int,
    partition_cols: Sequence[str] = SERIES,
    sensor_lookup: DataFrame | None = None,
    pollutant_filter: Column | None = None,
) -> DataFrame:
    """Apply window steps to each station's time series, partitioned by `partition_cols`.

    The steps' combined frame must fit in `preceding` and `following` rows. A custom
    `sensor_lookup` replaces the network's default listing and can add columns.
    `pollutant_filter` is a predicate on parameter and unit that selects the series.
    """
    sensor_lookup = network.listing() if sensor_lookup is None else sensor_lookup
    if pollutant_filter is not None:
        # A correction can change the pollutant, so drop only whole sensors before deduplicating.
        matching_sensors = (
            network.measurements.filter(pollutant_filter).select("sensor_id").distinct()
        )
        sensor_lookup = sensor_lookup.join(matching_sensors, "sensor_id")
        steps = [lambda readings, _: readings.filter(pollutant_filter), *steps]
    sensor_lookup = materialize(sensor_lookup)

    slicing = network.group_slicing(sensor_lookup, "location_id")
    df, hot_key_rows = network.partly_merged_with(slicing, sensor_lookup)
    combined_step = _with_deduplication(
        steps, slicing.key, network.measurements.count()
    )
    frame_bounds = {"preceding": preceding, "following": following}
    return apply_row_window(
        df,
        partition_cols,
        SERIES_ORDER,
        slicing,
        combined_step,
        hot=hot_key_rows,
        **frame_bounds
    )


def apply_enriched_windows(
    enriched: DataFrame, steps: Sequence[WindowStep], preceding: int, following: int
) -> DataFrame:
    """Like `apply_station_windows`, for deduplicated readings already joined to their station."""
    df = enriched.dropna(subset="location_id")
    slicing = Slicing.measure(df, "location_id", reading_time())
    combined_step = _with_deduplication(steps, slicing.key, df.count())
    return apply_row_window(
        df,
        SERIES,
        SERIES_ORDER,
        slicing,
        combined_step,
        preceding=preceding,
        following=following,
    )


def _with_deduplication(
    steps: Sequence[WindowStep], key: str, row_count: int
) -> WindowStep:
    def deduplicate_and_apply(df: DataFrame, window: WindowSpec) -> DataFrame:
        df = deduplicate_within_groups(df, [key, *slice_columns(df)], row_count)
        for step in steps:
            df = step(df, window)
        return df

    return deduplicate_and_apply
