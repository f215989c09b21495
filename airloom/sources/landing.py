"""Landing zone for unmodified pages, stored as JSON Lines partitioned by kind and load date."""

import datetime as dt
from collections import Counter
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from airloom.functions.json_fields import UNLIMITED_PARSER_OPTIONS
from airloom.functions.times import utc_date
from airloom.operators.frames import create_empty_df, on_dates_of
from airloom.sources.files import Directory, configure_append
from airloom.sources.schemas import INPUT_TABLE_SCHEMAS

# Maps each page kind to the column holding the ID requested from the source.
REQUESTED_ID_COLUMNS = {
    "station": "location_id",
    "sensor": "sensor_id",
    "measurement": "sensor_id",
}

_SCHEMA = """
    page_id bigint, requested_id bigint, page_no int, fetched_at timestamp_ltz, body string,
    kind string, load_date date
"""
_JSON_OPTIONS = UNLIMITED_PARSER_OPTIONS | {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}
_PAGE_FILE_PATTERN = r"/(\d+)/(\d+)\.json$"


class LandingZone:
    """A landing directory, partitioned as `kind=<kind>/load_date=<date>/*.json`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Directory(spark, path)

    def read(self) -> DataFrame:
        """Read all pages with partition columns `kind` and `load_date`. Fails on corrupt files."""
        if not self._folder.names():
            return create_empty_df(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).options(**_JSON_OPTIONS).json(self.path)

    def pages(self, kind: str, since: dt.date | None = None) -> DataFrame:
        """Read pages of one kind in their input schema, optionally from load date `since` on."""
        pages = self.read().filter(col("kind") == kind)
        if since:
            pages = pages.filter(col("load_date") >= since)
        columns = StructType.fromDDL(INPUT_TABLE_SCHEMAS[f"{kind}_pages"]).names
        return pages.withColumnRenamed(
            "requested_id", REQUESTED_ID_COLUMNS[kind]
        ).select(*columns)

    def file_counts(self) -> dict[str, int]:
        """Count files per load date. A date's count increases whenever pages are added to it."""
        counts = Counter()
        for kind_dir in self._folder.names():
            for date_dir in Directory(self.spark, f"{self.path}/{kind_dir}").names():
                files = Directory(
                    self.spark, f"{self.path}/{kind_dir}/{date_dir}"
                ).names()
                counts[date_dir.removeprefix("load_date=")] += len(files)
        return dict(counts)

    def add(self, **pages_by_kind: DataFrame) -> None:
        """Append only pages that are not already stored, so reruns are idempotent."""
        page_dfs = (
            pages.withColumns(
                {"kind": lit(kind), "requested_id": col(REQUESTED_ID_COLUMNS[kind])}
            )
            for kind, pages in pages_by_kind.items()
        )
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        empty_df = create_empty_df(self.spark, _SCHEMA)
        new_pages = reduce(union_by_name, page_dfs, empty_df).select(*empty_df.columns)
        new_pages = new_pages.withColumn("load_date", utc_date("fetched_at"))
        if self._folder.names():
            existing_df = self.read().filter(on_dates_of(new_pages, "load_date"))
            new_pages = new_pages.join(
                existing_df, ["kind", "load_date", "page_id"], "left_anti"
            )
        writer = configure_append(new_pages.write).partitionBy("kind", "load_date")
        writer.options(**_JSON_OPTIONS).json(self.path)


def read_page_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read downloaded pages stored one per file as `<requested id>/<page id>.json`."""

    def extract_path_id(group: int) -> Column:
        return regexp_extract(
            "_metadata.file_path", _PAGE_FILE_PATTERN, group
        ).try_cast("bigint")

    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files.select(
        extract_path_id(2).alias("page_id"),
        extract_path_id(1).alias(REQUESTED_ID_COLUMNS[kind]),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    ).filter(col("page_id").isNotNull())
