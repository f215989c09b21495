"""Rolling 24-hour windows computed in linear time, regardless of sampling rate.

Spark recomputes a sliding frame for every row, which is quadratic for a sensor that reports every
second. Instead, each window is assembled from the end of one cell, any full cells in between, and
the start of another cell, all of which are running aggregates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from airloom.functions.numbers import floor_div
from airloom.functions.times import DAY, HOUR
from airloom.operators.frames import frame_before_current_row, frame_through_current_row
from airloom.operators.slicing import WIDTH, Slicing
from airloom.sources.scratch import materialize

# Each reading is replicated at these time offsets, with its value in the named column.
_TIME_SHIFTS = {
    "value": 0,
    "value_1h_ago": HOUR,
    "value_24h_ago": DAY,
    "_value_in_24h": -DAY,
}


def clock_windows(readings: DataFrame, slicing: Slicing) -> DataFrame:
    """Compute time-based lags and windows, given at most one `value` per key and `datetime_utc`.

    Each reading gets the values exactly 1 and 24 hours earlier, the count, mean and maximum of the
    trailing 24 hours (including the reading itself), and the maximum of the following 24 hours.
    """
    key = slicing.key
    cell_window = Window.partitionBy(key, "_cell")
    running_window = frame_through_current_row(cell_window.orderBy("_at"))
    following_window = frame_before_current_row(cell_window.orderBy(desc("_at")))

    def build_trailing_partials(
        aggregate: Callable[[str], Column], cell_total_column: str
    ) -> list[Column]:
        boundary_partials = [
            aggregate("value_24h_ago").over(following_window),
            aggregate("value").over(running_window),
        ]
        return [*boundary_partials, col(cell_total_column)]

    count = sum(map(zeroifnull, build_trailing_partials(F.count, "_count_behind")))
    total = sum(map(zeroifnull, build_trailing_partials(F.sum, "_sum_behind")))
    leading_maxima = [
        F.max("value").over(following_window),
        F.max("_value_in_24h").over(running_window),
        col("_max_ahead"),
    ]
    return (
        _align_shifted_readings(
            readings, slicing, materialize(_nearby_cell_totals(readings, slicing))
        )
        .select(
            key,
            timestamp_micros("_at").alias("datetime_utc"),
            "value",
            "value_1h_ago",
            "value_24h_ago",
            count.alias("count_24h"),
            try_divide(total, count).alias("mean_24h"),
            greatest(*build_trailing_partials(F.max, "_max_behind")).alias("max_24h"),
            greatest(*leading_maxima).alias("max_next_24h"),
        )
        .filter(col("value").isNotNull())
    )


def _align_shifted_readings(
    readings: DataFrame, slicing: Slicing, cell_totals: DataFrame
) -> DataFrame:
    """Return one row per key and timestamp that has an original or time-shifted reading."""
    key = slicing.key
    cell_columns = [name for name in cell_totals.columns if name not in (key, "_cell")]
    shifted_values = (
        F.max(when(col("_delay") == delay, col("value"))).alias(name)
        for name, delay in _TIME_SHIFTS.items()
    )
    return (
        slicing.with_width(readings, at_most=DAY)
        .withColumn("_delay", explode(lit(list(_TIME_SHIFTS.values()))))
        .withColumn("_at", slicing.axis + col("_delay"))
        .withColumn("_cell", floor_div(col("_at"), col(WIDTH)))
        .repartition(key, "_cell")
        .groupBy(key, "_cell", "_at")
        .agg(*shifted_values)
        .join(cell_totals, [key, "_cell"], "left")
        .select(key, "_cell", "_at", *_TIME_SHIFTS, *cell_columns)
    )


def _nearby_cell_totals(readings: DataFrame, slicing: Slicing) -> DataFrame:
    """For each cell shorter than a day, aggregate the cells less than a day before and after it."""
    width = col(WIDTH)
    cell = floor_div(slicing.axis, width)
    cells = (
        slicing.with_width(readings)
        .filter(width < DAY)
        .groupBy(slicing.key, cell.alias("_cell"), (cell * width).alias("_start"))
        .agg(
            F.count("*").alias("count"),
            F.sum("value").alias("sum"),
            F.max("value").alias("max"),
        )
    )
    key_window = Window.partitionBy(slicing.key).orderBy("_start")
    trailing_window = key_window.rangeBetween(1 - DAY, -1)
    leading_window = key_window.rangeBetween(1, DAY - 1)
    return cells.select(
        slicing.key,
        "_cell",
        F.sum("count").over(trailing_window).alias("_count_behind"),
        F.sum("sum").over(trailing_window).alias("_sum_behind"),
        F.max("max").over(trailing_window).alias("_max_behind"),
        F.max("max").over(leading_window).alias("_max_ahead"),
    )
