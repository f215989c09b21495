"""Readers for input tables, each a `<name>.parquet` file or directory with a declared schema."""

import re

from pyspark.sql import DataFrame, SparkSession

from airloom.sources.files import Directory
from airloom.sources.schemas import INPUT_TABLE_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the input table of station, sensor or measurement pages."""
    return read_input(spark, data_dir, f"{kind}_pages")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Copied files keep their original modification time and must not be skipped as too old.
    reader = reader.option("maxFileAge", "36500d")
    path = f"{data_dir}/{name}.parquet"
    if not Directory(spark, path).exists():
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)
