"""Statistics over many lookback periods, without a range join between periods and readings.

A popular station is queried often and may also report often, so the output of such a join grows
quadratically. Instead, each period is covered by a few partial aggregates: running aggregates
within its two boundary cells (each at most an hour wide), and blocks of 1, 16, 256 or more full
cells, which are pre-aggregated once for all periods.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from airloom.functions.numbers import floor_div
from airloom.functions.times import DAY, HOUR
from airloom.operators.sizing import deal
from airloom.operators.slicing import WIDTH, Slicing
from airloom.sources.scratch import materialize

_FAN_OUT = 16

# During aggregation, one block uses about as much memory as this many points.
_POINTS_PER_BLOCK = 4


def lookback_statistics(
    readings: DataFrame, periods: DataFrame, slicing: Slicing, max_hours: int
) -> DataFrame:
    """Compute the `mean`, `minimum`, `maximum` and sample stddev (`deviation`) of `value`.

    A period is defined by a key, an end time `until` in microseconds and a lookback of `hours` (at
    most `max_hours`). Both bounds are inclusive. Returns one row per distinct non-empty period.
    """
    key = slicing.key
    points = materialize(readings.select(key, slicing.axis.alias("_at"), "value"))
    slicing = replace(slicing, axis=col("_at"))
    max_endpoints = 2 * periods.count()
    periods = periods.filter(col("hours") >= 0).select(key, "until", "hours").distinct()
    intervals = periods.withColumn("_since", col("until") - col("hours") * HOUR)
    blocks = _aggregate_full_blocks(points, intervals, slicing, max_hours * HOUR)
    partials = _aggregate_boundary_cells(
        points, intervals, slicing, max_endpoints
    ).unionByName(blocks)
    return merge_partial_statistics(
        partials.select(key, "until", "hours", "piece.*"), [key, "until", "hours"]
    )


def partial_statistics(window: WindowSpec | None = None) -> Column:
    """Build a struct of partial aggregates of `value`, for `merge_partial_statistics` to merge."""
    aggregates = {
        "n": count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    return struct(
        *(
            (aggregate("value").over(window) if window else aggregate("value")).alias(
                name
            )
            for name, aggregate in aggregates.items()
        )
    )


def _aggregate_boundary_cells(
    points: DataFrame, intervals: DataFrame, slicing: Slicing, max_endpoints: int
) -> DataFrame:
    """Aggregate the parts of each period that fall in its first and last cells.

    A zero-hour period instead yields a single partial aggregate for its exact timestamp.
    """
    bounds = array_distinct(array("_since", "until"))
    endpoints = slicing.with_cell(
        intervals.withColumn("_at", explode(bounds)), "_cell", HOUR
    )
    cell_window = Window.partitionBy(slicing.key, "_cell")

    def running_statistics(order: Column) -> Column:
        return partial_statistics(
            cell_window.orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
        )

    boundary_stats = (
        when(
            col("hours") == 0,
            partial_statistics(Window.partitionBy(slicing.key, "_cell", "_at")),
        )
        .when(col("_at") == col("until"), running_statistics(asc("_at")))
        .otherwise(running_statistics(desc("_at")))
    )
    cell_keys = [slicing.key, "_cell"]
    boundary_points = slicing.with_cell(points, "_cell", HOUR).join(
        endpoints, cell_keys, "left_semi"
    )
    combined = boundary_points.unionByName(endpoints, allowMissingColumns=True)
    # A task buffers its rows once for each of the three windows, which also double the row width.
    return (
        deal(combined, 6 * (points.count() + max_endpoints), *cell_keys)
        .select(slicing.key, "until", "hours", boundary_stats.alias("piece"))
        .filter(col("until").isNotNull() & (col("piece.n") > 0))
    )


def _aggregate_full_blocks(
    points: DataFrame, intervals: DataFrame, slicing: Slicing, max_duration: int
) -> DataFrame:
    """Aggregate the largest blocks that lie strictly between each period's first and last cells.

    For each block size, select the interior blocks that share a parent with either endpoint.
    Larger blocks cover the remainder.
    """
    key, block_size = slicing.key, col("_size")
    max_cells = max_duration // slicing.narrowest(at_most=HOUR)
    block_sizes = [1]
    while block_sizes[-1] * _FAN_OUT < max_cells:
        block_sizes.append(block_sizes[-1] * _FAN_OUT)

    def explode_block_sizes(df: DataFrame) -> DataFrame:
        exploded = slicing.with_width(df, HOUR).withColumn(
            "_size", explode(lit(block_sizes))
        )
        return exploded.filter(block_size < floor_div(lit(max_duration), col(WIDTH)))

    def block_index(time_col: str) -> Column:
        return floor_div(col(time_col), col(WIDTH) * block_size)

    first = col("_first")
    last = col("_last")
    block = col("_block")
    # Repartition first: there can be one block per point, too many for a scan task's memory.
    estimated_rows = _POINTS_PER_BLOCK * points.count()
    partitioned_points = deal(
        slicing.with_cell(points, "_cell", DAY), estimated_rows, key, "_cell"
    )
    blocks = (
        explode_block_sizes(partitioned_points)
        .groupBy(key, "_size", block_index("_at").alias("_block"))
        .agg(partial_statistics().alias("piece"))
        .withColumn("_parent", floor_div(block, _FAN_OUT))
    )
    parents = array_distinct(
        array(floor_div(first, _FAN_OUT), floor_div(last, _FAN_OUT))
    )
    # Force a sort-merge join: Spark underestimates the exploded periods and would broadcast them.
    return (
        explode_block_sizes(intervals)
        .withColumns({"_first": block_index("_since"), "_last": block_index("until")})
        .filter(last - first > 1)
        .withColumn("_parent", explode(parents))
        .join(blocks.hint("merge"), [key, "_size", "_parent"])
        .filter((first < block) & (block < last))
        .select(key, "until", "hours", "piece")
    )


def merge_partial_statistics(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial aggregates around their pooled mean to avoid catastrophic cancellation."""
    n = col("n")
    group_window = Window.partitionBy(*keys)
    pooled_mean = F.sum(n * col("mean")).over(group_window) / F.sum(n).over(
        group_window
    )
    sum_sq_dev = F.sum(n * (col("variance") + F.pow(col("mean") - col("_common"), 2)))
    has_variance = F.min("low") < F.max("high")
    return (
        partials.withColumn("_common", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.max("_common").alias("mean"),
            F.min("low").alias("minimum"),
            F.max("high").alias("maximum"),
            when(has_variance, sqrt(sum_sq_dev / (F.sum(n) - 1)))
            .otherwise(0.0)
            .alias("deviation"),
        )
    )
