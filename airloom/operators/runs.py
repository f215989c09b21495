"""Gaps-and-islands operators: equal-value runs, reporting intervals and exceedance episodes.

A run can span its entire series, so partial runs are first computed per cell. Only those that touch
a cell boundary are then shuffled together and merged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    unix_micros,
    when,
)

from airloom.operators.frames import frame_before_current_row, frame_through_current_row


def find_equal_value_runs(readings: DataFrame, key: str, min_length: int) -> DataFrame:
    """Return `start`, `end`, `value` and `length` for each run of `min_length`+ equal values.

    `readings` needs a `cell` column that increases with time or is null for all rows of a key.
    """
    cell_window = Window.partitionBy(key, "cell").orderBy("datetime_utc")
    value_changed = ~col("value").eqNullSafe(lag("value").over(cell_window))
    at_boundary = col("cell").isNotNull() & ((col("_run") == 1) | col("_ends_cell"))
    flags = {
        "_changes": value_changed,
        "_ends_cell": lead("value").over(cell_window).isNull(),
    }
    partial_runs = (
        readings.withColumns(flags)
        .withColumn(
            "_run", count_if("_changes").over(frame_through_current_row(cell_window))
        )
        # Most readings differ from the previous one. Single-row runs matter only at cell boundaries.
        .withColumn(
            "_alone", col("_changes") & lead("_changes", 1, True).over(cell_window)
        )
        .filter(at_boundary | ~col("_alone") | lit(min_length <= 1))
        .groupBy(key, "cell", "_run")
        .agg(
            F.min("datetime_utc").alias("start"),
            F.max("datetime_utc").alias("end"),
            F.max("value").alias("value"),
            count("*").alias("length"),
            F.max("_ends_cell").alias("_ends_cell"),
        )
        .filter(at_boundary | (col("length") >= min_length))
        .withColumn("_apart", when(~at_boundary, col("start")))
    )

    boundary_window = Window.partitionBy(key, "_apart").orderBy("start")
    continues_run = (col("_run") == 1) & col("value").eqNullSafe(
        lag("value").over(boundary_window)
    )
    return (
        partial_runs.withColumn("_begins", ~continues_run)
        .withColumn(
            "_joined",
            count_if("_begins").over(frame_through_current_row(boundary_window)),
        )
        .groupBy(key, "_apart", "_joined")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("value").alias("value"),
            F.sum("length").alias("length"),
        )
        .filter(col("length") >= min_length)
        .drop("_apart", "_joined")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge disjoint intervals (`start`, `end`, `length`) at most `max_gap` microseconds apart."""
    window = Window.partitionBy(*keys).orderBy("start")
    gap = unix_micros("start") - unix_micros(lag("end").over(window))
    return (
        intervals.withColumn("_begins", gap > max_gap)
        .withColumn(
            "_joined", count_if("_begins").over(frame_through_current_row(window))
        )
        .groupBy(*keys, "_joined")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("length").alias("length"),
        )
        .drop("_joined")
    )


def summarize_partial_episodes(
    readings: DataFrame,
    cell_keys: Sequence[str],
    open_threshold: float,
    close_threshold: float,
) -> DataFrame:
    """Aggregate each cell's readings into partial episodes for `merge_partial_episodes`.

    An episode opens on a value above `open_threshold` and closes on the next value at or below
    `close_threshold`. A partial episode ends at a closing value (inclusive) or the end of its cell.
    """
    value = col("value")
    timestamp = col("datetime_utc")
    opens = value > open_threshold
    closes = value <= close_threshold
    cell_window = Window.partitionBy(*cell_keys).orderBy(timestamp)
    is_open = last(when(opens | closes, opens), ignorenulls=True).over(
        frame_through_current_row(cell_window)
    )
    partial_id = count_if(closes).over(frame_before_current_row(cell_window))
    # Most readings are closing values that follow another one. They affect no episode, so drop them.
    is_redundant = closes & ~opens & lag(closes, 1, False).over(cell_window)
    return (
        readings.withColumns(
            {"_piece": partial_id, "_is_open": is_open, "_is_idle": is_redundant}
        )
        .filter(~col("_is_idle"))
        .groupBy(*cell_keys, "_piece")
        .agg(
            F.min(timestamp).alias("start"),
            F.min(when(opens, timestamp)).alias("opened_at"),
            F.max(when(closes, timestamp)).alias("closed_at"),
            count_if("_is_open").alias("own_length"),
            count_if(~closes).alias("carried_length"),
            F.max(value).alias("peak"),
        )
        .withColumn("at_edge", (col("_piece") == 0) | col("closed_at").isNull())
        .filter(col("at_edge") | col("opened_at").isNotNull())
        .drop("_piece")
    )


def merge_partial_episodes(partials: DataFrame, key: str) -> DataFrame:
    """Return each merged episode's `opened_at`, `closed_at` (null if open), `length` and `peak`."""
    boundary_window = Window.partitionBy(key, "_apart").orderBy("start")
    episode_window = Window.partitionBy(key, "_apart", "_spell").orderBy("start")
    already_open = count("opened_at").over(frame_before_current_row(episode_window)) > 0
    length = when(already_open, col("carried_length")).otherwise(col("own_length"))
    return (
        partials.withColumn("_apart", when(~col("at_edge"), col("start")))
        .withColumn(
            "_spell", count("closed_at").over(frame_before_current_row(boundary_window))
        )
        .withColumn("length", length)
        .groupBy(key, "_apart", "_spell")
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.max("closed_at").alias("closed_at"),
            F.sum("length").alias("length"),
            F.max("peak").alias("peak"),
        )
        .filter(col("opened_at").isNotNull())
        .drop("_apart", "_spell")
    )
