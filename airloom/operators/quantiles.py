"""Exact order statistics for groups that may be too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, row_number, when

from airloom.functions.numbers import magnitude_bucket
from airloom.operators.frames import null_safe_join, frame_through_current_row
from airloom.operators.slicing import Slicing, get_hot_key_threshold
from airloom.sources.scratch import materialize

# Maps a group's size to a 1-based position in its sorted values.
Position = Callable[[Column], Column]

# Bucket resolutions, coarse to fine. The finest buckets hold at most about 2M distinct doubles.
_RESOLUTIONS = (2**8, 2**20, 2**32)


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return one row per group with the value at each named position.

    A histogram locates the bucket containing each position, and oversized buckets are subdivided.
    Only the distinct values in the final buckets are sorted. `df` is scanned more than once and
    must not contain null or NaN values.
    """
    parent_keys = [*keys, "_before"]
    end, count = col("_end"), col("count")

    def contains_position(position: Position) -> Column:
        return position(col("_total")).between(end - count + 1, end)

    def find_target_buckets(candidates: DataFrame, bucket_col: str) -> DataFrame:
        parent_window = Window.partitionBy(*parent_keys)
        running_count = F.sum(count).over(
            frame_through_current_row(parent_window.orderBy(bucket_col))
        )
        total = coalesce("_total", F.sum(count).over(parent_window))
        buckets = candidates.groupBy(*parent_keys, "_total", bucket_col).count()
        bucket_ranges = buckets.withColumns(
            {"_end": col("_before") + running_count, "_total": total}
        )
        return bucket_ranges.filter(
            reduce(or_, map(contains_position, positions.values()))
        )

    initial_cols = {"_before": lit(0), "_total": lit(None).cast("bigint")}
    df = df.select(*keys, value_col).withColumns(initial_cols)
    for resolution in _RESOLUTIONS:
        df = df.withColumn("_bucket", magnitude_bucket(col(value_col), resolution))
        target_buckets = materialize(find_target_buckets(df, "_bucket"))
        df = null_safe_join(
            df.drop("_total"), target_buckets, [*parent_keys, "_bucket"]
        )
        df = df.select(*keys, value_col, (end - count).alias("_before"), "_total")
        if target_buckets.filter(
            count > get_hot_key_threshold(df.sparkSession)
        ).isEmpty():
            break
    position_aggs = (
        F.max(when(contains_position(position), col(value_col))).alias(name)
        for name, position in positions.items()
    )
    return find_target_buckets(df, value_col).groupBy(*keys).agg(*position_aggs)


def summarize_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregates: Sequence[Column],
    quantiles: Mapping[str, float],
    slicing: Slicing,
) -> DataFrame:
    """Compute `aggregates` and exact, linearly interpolated `quantiles` for each group.

    Groups are sorted directly, except for the hot keys in `slicing`, which use `order_statistics`.
    """
    positions = {
        f"_{name}_{side}": _quantile_position(probability, round_func)
        for name, probability in quantiles.items()
        for side, round_func in (("below", floor), ("above", ceil))
    }
    group_aggs = [*aggregates, F.count("*").alias("_size")]

    group_window = Window.partitionBy(*keys).orderBy(value_col)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_aggs = (
        F.max(when(col("_rank") == position(col("_total")), col(value_col))).alias(name)
        for name, position in positions.items()
    )
    groups = (
        slicing.ordinary(df)
        .withColumns(
            {
                "_rank": row_number().over(group_window),
                "_total": F.count("*").over(full_frame),
            }
        )
        .groupBy(*keys)
        .agg(*group_aggs, *position_aggs)
    )
    if slicing.has_hot_keys():
        hot_df = materialize(slicing.hot(df).select(*keys, value_col))
        hot_order_stats = order_statistics(hot_df, keys, value_col, positions)
        groups = groups.unionByName(
            null_safe_join(
                hot_df.groupBy(*keys).agg(*group_aggs), hot_order_stats, keys
            )
        )
    interpolated = {
        name: _interpolate(name, probability) for name, probability in quantiles.items()
    }
    return groups.withColumns(interpolated).drop("_size", *positions)


def _quantile_position(
    probability: float, round_func: Callable[[Column], Column]
) -> Position:
    return lambda size: round_func(probability * (size - 1)) + 1


def _interpolate(name: str, probability: float) -> Column:
    lower = col(f"_{name}_below")
    upper = col(f"_{name}_above")
    return lower + (upper - lower) * (probability * (col("_size") - 1) % 1)
