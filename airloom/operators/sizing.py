"""Shuffle partition sizing based on row counts.

Adaptive query execution sizes partitions by compressed bytes. Readings compress so well that a task
would have to sort ten times that size and spill to disk.
"""

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import DataType, StringType, StructType

# Approximate memory budget for the rows of one task.
TASK_MEGABYTES_SETTING = "spark.airloom.taskMegabytes"
DEFAULT_TASK_MEGABYTES = 256

_ROW_BYTES, _TEXT_BYTES, _NUMBER_BYTES = 32, 24, 8


def estimate_task_count(df: DataFrame, row_count: int) -> int | None:
    """Estimate the tasks for `row_count` rows of this schema, or None if one per core is enough."""
    spark = df.sparkSession
    task_mb = float(spark.conf.get(TASK_MEGABYTES_SETTING, str(DEFAULT_TASK_MEGABYTES)))
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(
        row_count * _estimate_type_bytes(df.schema) / (task_mb * 2**20 * cores)
    )
    return waves * cores if waves > 1 else None


def deal(df: DataFrame, row_count: int, *keys: Column | str) -> DataFrame:
    """Hash-partition `df` by `keys`, with enough partitions for about `row_count` rows."""
    num_tasks = estimate_task_count(df, row_count)
    return df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)


def repartition_by_key_range(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Range-partition `df` by `keys`, with enough partitions for about `row_count` rows."""
    num_tasks = estimate_task_count(df, row_count)
    return (
        df.repartitionByRange(num_tasks, *keys)
        if num_tasks
        else df.repartitionByRange(*keys)
    )


def join_without_sort(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Join `df` to a much smaller, materialized lookup table without buffering the large side.

    If the lookup table is too large to broadcast, use a shuffle hash join instead of sort-merge.
    """
    files = lookup_df.select("_metadata.file_path", "_metadata.file_size").distinct()
    (lookup_bytes,) = files.agg(zeroifnull(F.sum("file_size"))).first()
    threshold = _parse_bytes(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return df.join(
        lookup_df if lookup_bytes <= threshold else lookup_df.hint("shuffle_hash"),
        join_key,
    )


def _parse_bytes(setting: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _estimate_type_bytes(dtype: DataType) -> int:
    if isinstance(dtype, StructType):
        return _ROW_BYTES + sum(_estimate_type_bytes(field.dataType) for field in dtype)
    return _TEXT_BYTES if isinstance(dtype, StringType) else _NUMBER_BYTES
