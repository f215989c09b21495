"""Mitigate data skew by splitting the rows of hot keys into time buckets (cells).

A window sends all rows of a key to one task, and adaptive query execution (AQE) cannot split them.
Time-series operators therefore partition by key and cell. Hot keys are detected by counting rows
per key, and their cells are sized from their reporting rate. Other keys are not split. Hot keys are
materialized as a lookup table and joined in, so query plans do not grow with their number.

Slicing only affects how work is distributed: every operator returns the same result with any
slicing. It can therefore be computed from raw rows, before validation, deduplication or joins.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    bitwise_not,
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from airloom.functions.numbers import floor_div
from airloom.functions.times import DAY, HOUR, MINUTE, SECOND
from airloom.sources.scratch import materialize

# A hot key must exceed this row count, which is about one second of work for a task.
HOT_ROWS_SETTING = "spark.airloom.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000

# It must also exceed this fraction of the average partition's row count.
HOT_SHARE_OF_PARTITION = 1 / 8

MIN_SLICES_PER_KEY = 4
CELLS_PER_SLICE = 8

# Each width divides the next, so cells that fit within an hour or a day never cross its boundary.
CELL_WIDTHS = (
    *(10**power for power in range(6)),
    *(count * SECOND for count in (1, 5, 15)),
    *(count * MINUTE for count in (1, 5, 15)),
    *(count * HOUR for count in (1, 3, 12)),
    *(count * DAY for count in (1, 4, 16, 64)),
)

WIDTH = "_width"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never split."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def look_up(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join `df` to a lookup table of keys, which Spark broadcasts if it is small enough.

    If it is not broadcast, the next window must not reuse the join's shuffle, which puts each hot
    key in one partition. Joining on the key's bitwise complement leaves AQE free to split it.
    """
    complements = lookup_df.withColumn("_complement", bitwise_not(key)).drop(key)
    join_condition = bitwise_not(key) == col("_complement")
    return df.join(complements, join_condition, how).drop("_complement")


@dataclass(frozen=True)
class HotKeys:
    """A materialized table of the keys to split, and the target row count per slice."""

    keys: DataFrame
    slice_rows: int

    @classmethod
    def find(cls, counts: DataFrame, key: str) -> "HotKeys | None":
        """Return the keys whose total `count` is too large for one task, or None if none are."""
        return cls.count_and_find(counts, key)[1]

    @classmethod
    def count_and_find(
        cls, counts: DataFrame, key: str
    ) -> "tuple[int, HotKeys | None]":
        """Return the total row count across all keys and the result of `find`."""
        spark, count = counts.sparkSession, col("count")
        totals = counts.dropna(subset=key).groupBy(key).agg(F.sum(count).alias("count"))
        total_rows, max_rows = totals.agg(
            zeroifnull(F.sum(count)), zeroifnull(F.max(count))
        ).first()
        rows_per_partition = total_rows / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        threshold = max(
            get_hot_key_threshold(spark),
            int(rows_per_partition * HOT_SHARE_OF_PARTITION),
        )
        if max_rows <= threshold:
            return total_rows, None
        keys = materialize(totals.filter(count > threshold).select(key))
        return total_rows, cls(keys, max(1, threshold // MIN_SLICES_PER_KEY))

    def density(self, df: DataFrame, key: str, axis: Column) -> DataFrame:
        """Estimate each key's peak daily `density`, in rows per unit of the axis.

        Only distinct axis values are counted, since rows with the same value cannot be split.
        """
        daily_stats = df.groupBy(key, floor_div(axis, DAY)).agg(
            approx_count_distinct(axis, rsd=0.1).alias("count"),
            (F.max(axis) - F.min(axis) + 1).alias("span"),
        )
        exceeds_cell_size = col("count") * CELLS_PER_SLICE > self.slice_rows
        density = col("count") / when(exceeds_cell_size, col("span")).otherwise(DAY)
        return daily_stats.groupBy(key).agg(F.max(density).alias("density"))


@dataclass(frozen=True)
class Slicing:
    """The cell width of each hot key, stored in `widths` (None if there are no hot keys).

    `key` names a non-null integer column and `axis` is an integer expression that orders each key's
    rows, usually in microseconds. If the key is only available after a join, `sources` lists the
    pre-join ids that cover all rows of the hot keys.
    """

    key: str
    axis: Column
    widths: DataFrame | None = None
    slice_rows: int = DEFAULT_HOT_ROWS
    sources: DataFrame | None = None

    @classmethod
    def measure(cls, df: DataFrame, key: str, axis: Column) -> "Slicing":
        """Detect the hot keys in `df` and choose a cell width for each."""
        hot_keys = HotKeys.find(df.groupBy(key).count(), key)
        if not hot_keys:
            return cls(key, axis)
        density = hot_keys.density(look_up(df, hot_keys.keys, key, "semi"), key, axis)
        return cls.of(hot_keys, density, axis, hot_keys.keys)

    @classmethod
    def of(
        cls, hot_keys: HotKeys, density: DataFrame, axis: Column, sources: DataFrame
    ) -> "Slicing":
        """Choose cell widths from the `density` of the hot keys, summed per key."""
        (key,) = hot_keys.keys.columns
        ideal_width = try_divide(
            lit(hot_keys.slice_rows / CELLS_PER_SLICE), F.sum("density")
        )
        candidates = lit(list(CELL_WIDTHS))
        eligible = F.filter(
            candidates, lambda width: width <= greatest("_ideal", candidates[0])
        )
        ideal_widths = (
            density.join(hot_keys.keys, key, "semi")
            .groupBy(key)
            .agg(ideal_width.alias("_ideal"))
        )
        widths = materialize(ideal_widths.select(key, array_max(eligible).alias(WIDTH)))
        return cls(key, axis, widths, hot_keys.slice_rows, sources)

    def has_hot_keys(self) -> bool:
        """Return whether any key is split."""
        return self.widths is not None

    def hot(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        if not self.has_hot_keys():
            return df.limit(0)
        return look_up(df, self.widths, self.key, "semi")

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return look_up(df, self.widths, self.key, "anti") if self.has_hot_keys() else df

    def narrowest(self, at_most: int) -> int:
        """Return the minimum width that `with_width` assigns."""
        min_width = (
            self.widths.agg(F.min(WIDTH)).first()[0] if self.has_hot_keys() else None
        )
        return min(min_width or at_most, at_most)

    def with_width(self, df: DataFrame, at_most: int | None = None) -> DataFrame:
        """Add each key's cell `WIDTH`. Keys that are not hot get `at_most` (null by default)."""
        max_width = lit(at_most).cast("bigint")
        if not self.has_hot_keys():
            return df.withColumn(WIDTH, max_width)
        joined = look_up(df, self.widths, self.key, "left")
        return joined.select(*df.columns, least(WIDTH, max_width).alias(WIDTH))

    def with_cell(
        self, df: DataFrame, output_col: str, at_most: int | None = None
    ) -> DataFrame:
        """Add each row's cell index, which increases along the axis; null if the width is null."""
        cell_index = floor_div(self.axis, col(WIDTH))
        return (
            self.with_width(df, at_most).withColumn(output_col, cell_index).drop(WIDTH)
        )
