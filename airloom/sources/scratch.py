"""Scratch storage for intermediate results, in the shared `spark.checkpoint.dir` directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from airloom.sources.files import ScratchDirectory, unique_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Larger Parquet dictionaries don't fit in the CPU cache and slow down reads of computed columns.
_DICTIONARY_BYTES = 16 * 1024

_active_scope: ContextVar[str | None] = ContextVar(
    "airloom_scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file://{_local_temp_dir().name}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return unique_path(_active_scope.get() or get_checkpoint_dir(spark))


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    The result survives executor loss and truncates the lineage. Spark also gets its actual size and
    broadcasts it in a join only if it is below the session's broadcast threshold. `compact` enables
    zstd compression, which saves space but is slightly slower.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    writer = df.write.option("parquet.dictionary.page.size", _DICTIONARY_BYTES)
    (writer.option("compression", "zstd") if compact else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for the enclosed block and delete it on exit.

    DataFrames materialized inside the block cannot be used after it exits.
    """
    scratch_dir = ScratchDirectory(spark, get_checkpoint_dir(spark))
    token = _active_scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _active_scope.reset(token)
        scratch_dir.remove()


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="airloom-", ignore_cleanup_errors=True)
