"""Skew-tolerant, row-based window functions for series of any length."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from airloom.functions.numbers import floor_div
from airloom.operators.frames import (
    frame_before_current_row,
    null_safe_join,
    frame_through_current_row,
)
from airloom.operators.slicing import Slicing
from airloom.sources.scratch import materialize

# A row's slice index within its series, increasing in sort order; null for an unsplit series.
# The column exists only if at least one series was split.
SLICE = "_slice"

# A transform that adds columns to a DataFrame using the given per-series window.
WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


def apply_row_window(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    slicing: Slicing,
    step: WindowStep,
    *,
    preceding: int = 0,
    following: int = 0,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Apply a window `step` that reads at most `preceding` rows back and `following` rows ahead.

    Equivalent to one window partition per series, but hot series are split into slices. Each slice
    also receives copies of the adjacent cells that its frames overlap and drops them afterwards,
    so the data is still shuffled only once. `series` must include the slicing key and `order` must
    start with the slicing axis. If given, `hot` must be a subset of `df` containing all hot-key
    rows; only that subset is scanned to count the rows per cell.
    """
    if not slicing.has_hot_keys():
        return step(df, Window.partitionBy(*series).orderBy(*order))

    df = slicing.with_cell(df, "_cell")
    rows_to_count = df if hot is None else slicing.with_cell(hot, "_cell")
    cell_counts = rows_to_count.dropna(subset="_cell").groupBy(*series, "_cell").count()
    assignments = materialize(
        _assign_cells_to_slices(
            cell_counts, series, slicing.slice_rows, preceding, following
        )
    )
    return (
        null_safe_join(df, assignments, [*series, "_cell"], "left")
        .withColumn(SLICE, explode_outer("_needed_by"))
        .transform(step, Window.partitionBy(*series, SLICE).orderBy(*order))
        .filter(col(SLICE).eqNullSafe(col("_home")))
        .drop("_cell", "_home", "_needed_by")
    )


def slice_columns(df: DataFrame) -> list[str]:
    """Return `[SLICE]` if `df` has that column, otherwise an empty list."""
    return [SLICE] if SLICE in df.columns else []


def _assign_cells_to_slices(
    cell_counts: DataFrame,
    series: Sequence[str],
    rows_per_slice: int,
    preceding: int,
    following: int,
) -> DataFrame:
    """Map each cell to its owning slice and to all slices that need its rows."""
    series_window = Window.partitionBy(*series)
    by_cell = series_window.orderBy("_cell")
    end_offset = F.sum("count").over(frame_through_current_row(by_cell))
    assigned_cells = (
        cell_counts.withColumns(
            {"_start": end_offset - col("count"), "_end": end_offset}
        )
        .withColumn("_home", floor_div(col("_start"), rows_per_slice))
        .withColumn("_home_before", lag("_home").over(by_cell))
        .withColumn("_home_after", lead("_home").over(by_cell))
    )
    target_slices = [array("_home")]
    if following:
        # An earlier cell needs this one if its successor starts fewer than `following` rows back.
        lookback_window = series_window.orderBy("_start").rangeBetween(1 - following, 0)
        target_slices.append(collect_set("_home_before").over(lookback_window))
    if preceding:
        lookahead_window = series_window.orderBy("_end").rangeBetween(0, preceding - 1)
        target_slices.append(collect_set("_home_after").over(lookahead_window))
    return assigned_cells.select(
        *series,
        "_cell",
        "_home",
        array_distinct(concat(*target_slices)).alias("_needed_by"),
    )


def slice_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` and use the partition id as `SLICE`, for data with no time axis."""
    return df.repartitionByRange(*order).withColumn(SLICE, spark_partition_id())


def with_position(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[Column | str],
    position_col: str = "row_position",
    total_col: str = "series_rows",
) -> DataFrame:
    """Add the 1-based row number (`position_col`) and row count (`total_col`) for each series.

    Rows are numbered within their `SLICE`, so only the slice sizes are shuffled to a single task.
    The result is backed by a materialized table, so it is cheap to reuse.
    """
    slice_window = Window.partitionBy(*series, *slice_columns(df)).orderBy(*order)
    full_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(slice_window).cast("bigint")
    slice_size = count("*").over(full_frame)
    numbered = df.withColumns({position_col: row_number, total_col: slice_size})
    if not slice_columns(df):
        return materialize(numbered, compact=True)

    # The window emits a slice's rows consecutively, so this difference is constant within a slice.
    slice_id = monotonically_increasing_id() - col(position_col)
    numbered = materialize(numbered.withColumn("_slice_id", slice_id), compact=True)
    series_window = Window.partitionBy(*series)
    offsets = numbered.filter(col(SLICE).isNotNull() & (col(position_col) == 1)).select(
        "_slice_id",
        F.sum(total_col)
        .over(frame_before_current_row(series_window.orderBy(SLICE)))
        .alias("_rows_before"),
        F.sum(total_col).over(series_window).alias("_rows_in_all"),
    )
    return (
        numbered.join(materialize(offsets), "_slice_id", "left")
        .withColumn(position_col, col(position_col) + coalesce("_rows_before", lit(0)))
        .withColumn(total_col, coalesce("_rows_in_all", total_col))
        .drop("_slice_id", "_rows_before", "_rows_in_all")
    )
