"""Shared DataFrame helpers used by the other operators."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, xxhash64
from pyspark.sql.types import StructType


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` rows for each key, sorted by `order`.

    Spark applies the limit per task before the shuffle, so no task receives all rows of a hot key.
    """
    return keep_first_with_rank(df, keys, order, limit).drop("rank")


def keep_first_with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Like `keep_first`, but include a 1-based `rank` column."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def on_dates_of(df: DataFrame, date_col: str) -> Column:
    """Build a predicate matching the distinct values of `date_col` in `df`, including null.

    Dates have low enough cardinality to collect, and an IN list supports predicate pushdown.
    """
    dates = (
        df.select(date_col).distinct().select(col(date_col).cast("string")).collect()
    )
    literals = ", ".join(f"DATE '{day}'" for (day,) in dates if day)
    predicate = expr(f"`{date_col}` IN ({literals})") if literals else lit(False)
    return predicate | col(date_col).isNull() if (None,) in dates else predicate


def in_range_of(df: DataFrame, column: str) -> Column:
    """Build a predicate from an integer column's min and max in `df`, so scans can skip files."""
    return col(column).between(*df.agg(F.min(column), F.max(column)).first())


def row_hash(df: DataFrame) -> Column:
    """Return a row hash for repartitioning.

    Double columns are excluded: a retried task may round their sums differently, which would send
    its rows to different partitions than the first attempt.
    """
    return xxhash64(
        lit(0), *(name for name, dtype in df.dtypes if "double" not in dtype)
    )


def frame_through_current_row(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows plus the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def frame_before_current_row(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key if `df` has fewer partitions than there are cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() < cores else df


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    )
    return spark.range(0).select(*columns).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model weights."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    columns = [pa.array(column) for column in zip(*rows, strict=True)]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )
