"""Parquet storage: versioned tables with atomic commits, and append-only logs.

Spark cannot merge into a Parquet table or overwrite one that it is reading. Each table change is
therefore written to a new directory, then committed with a JSON manifest listing the new version's
directories. Readers see either the old or the new snapshot, and an interrupted write leaves the
table unchanged. A table or log supports only one writer at a time.
"""

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trunc
from pyspark.sql.types import StringType, StructType

from airloom.operators.frames import (
    null_safe_join,
    keep_first,
    create_empty_df,
    row_hash,
)
from airloom.operators.sizing import repartition_by_key_range
from airloom.operators.slicing import get_hot_key_threshold
from airloom.operators.upsert import (
    ACTION,
    INSERTED,
    KEPT,
    upsert_with_shuffle,
    upsert_parts,
    with_action,
)
from airloom.sources.files import Directory, CommitLog, configure_append, unique_path

# Partition granularity for new tables: "day", "week" or "month".
PERIOD_SETTING = "spark.airloom.tablePeriod"
DEFAULT_PERIOD = "day"
_PERIOD_DAYS = {"day": 1, "week": 7, "month": 31}

# Start date of a row's partition. Only DataFrames already repartitioned by `deal` have this column.
PARTITION_COLUMN = "starting"

# Default partition for rows with a null date and for all rows of an unpartitioned table.
_NULL_DATE_PARTITION = "9999-12-31"

# Maps the existing rows of the affected partitions to (retained rows or None, new rows).
_ChangeFn = Callable[[DataFrame], tuple[DataFrame | None, DataFrame]]


class _PartitionSpec(NamedTuple):
    """Storage layout: partitioned by `date` truncated to `period`, and sorted by `order`."""

    date: Column
    period: str
    order: Sequence[str]

    def folders_of(self, df: DataFrame) -> set[str]:
        """Return the partition names for `df`. Collects at most one row per calendar period."""
        start_dates = df.select(self._start().alias(PARTITION_COLUMN)).distinct()
        partition_values = start_dates.select(
            col(PARTITION_COLUMN).cast("string")
        ).collect()
        return {f"{PARTITION_COLUMN}={value}" for (value,) in partition_values}

    def deal(self, df: DataFrame, row_count: int, *keys: str) -> DataFrame:
        """Repartition `df` for writing. See `Table.deal`."""
        return repartition_by_key_range(
            self._labelled(df), row_count, PARTITION_COLUMN, *keys
        )

    def writer(
        self, df: DataFrame, retained_df: DataFrame | None = None
    ) -> DataFrameWriter:
        """Return a writer for evenly sized files that each span few dates, even with date skew.

        `retained_df` and the output of `deal` already have this layout and are not reshuffled.
        """
        if PARTITION_COLUMN not in df.columns:
            df = self._labelled(
                df.repartitionByRange(self.date, *self.order, row_hash(df))
            )
        df = df if retained_df is None else self._labelled(retained_df).unionByName(df)
        sorted_df = df.sortWithinPartitions(PARTITION_COLUMN, *self.order)
        return sorted_df.write.option("compression", "zstd").partitionBy(
            PARTITION_COLUMN
        )

    def overlaps(
        self, partition: str, start: dt.date | None, end: dt.date | None
    ) -> bool:
        """Return whether a partition may overlap an inclusive date range. None means unbounded."""
        partition_start = dt.date.fromisoformat(partition.rpartition("=")[2])
        meets_lower_bound = (
            not start or (start - partition_start).days < _PERIOD_DAYS[self.period]
        )
        return meets_lower_bound and (not end or partition_start <= end)

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, self._start())

    def _start(self) -> Column:
        start = self.date if self.period == "day" else trunc(self.date, self.period)
        return coalesce(start, lit(_NULL_DATE_PARTITION).cast("date"))


class _Snapshot(NamedTuple):
    number: int
    schema: StructType
    period: str
    folders: dict[str, str]


class Table:
    """A versioned table. If partitioned by `date`, changes rewrite only the affected partitions.

    Rows with the same key must have the same date. Within a date, rows are sorted by `order` to
    enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._date = date
        self._order = order
        self._versions = CommitLog(spark, f"{path}/versions")

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._versions.last_number()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version() > 0

    def schema(self) -> StructType:
        """Return the schema of the current snapshot."""
        return self._current().schema

    def folders(self) -> list[str]:
        """Return the current snapshot's directories relative to the table. Others are obsolete."""
        return sorted(self._current().folders.values())

    def read(
        self, start: dt.date | None = None, end: dt.date | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to an inclusive date range.

        Partitions outside the range are pruned. Later commits don't affect the result.
        """
        _, schema, period, partitions = self._current()
        if not (start or end):
            return self._scan(schema, partitions.values())
        selected = (
            name
            for name in partitions
            if self._filing(period).overlaps(name, start, end)
        )
        df = self._scan(schema, map(partitions.get, selected))
        bounds = (
            lit(str(day)).cast("date") if day else self._date for day in (start, end)
        )
        return df.filter(self._date.between(*bounds))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the current partitions that the rows of `df` map to."""
        _, schema, period, paths = self._current()
        return self._scan(
            schema, map(paths.get, paths.keys() & self._touched(df, period))
        )

    def deal(self, df: DataFrame, row_count: int, *keys: str) -> DataFrame:
        """Add `PARTITION_COLUMN` and repartition `df` for a write of about `row_count` rows.

        Rows with the same key are colocated in one task. Downstream operations on those keys share
        this shuffle with the write, as long as they preserve the partition column.
        """
        return self._filing(self._new_period()).deal(df, row_count, *keys)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows, adding new columns and filling columns missing from `df` with null."""
        version = self.version()
        period = self._new_period()
        if version:
            df = df.unionByName(
                create_empty_df(self.spark, self.schema()), allowMissingColumns=True
            )
        partitions = self._write(df, period)
        self._commit(
            _Snapshot(version + 1, df.drop(PARTITION_COLUMN).schema, period, partitions)
        )

    def merge(self, source: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `source`, creating the table if needed, and return all rows with their `action`.

        An empty source leaves the table unchanged. As with the other write methods, the input
        should be materialized so that Spark can broadcast it when small and avoid shuffling the
        target. A large source is merged in the same shuffle that repartitions rows for the write.
        """
        if not self.exists():
            self.overwrite(source)
            return with_action(self.read(), INSERTED)
        # The action column is in the new files but not in the schema, so readers never see it.
        new_paths = self._rewrite(
            source, lambda target: self._upserted(target, source, keys)
        )
        unchanged = with_action(
            self._scan(self.schema(), set(self.folders()) - new_paths), KEPT
        )
        return unchanged.unionByName(
            self._scan(self.schema().add(ACTION, StringType()), new_paths)
        )

    def replace_groups(self, df: DataFrame, group_keys: DataFrame) -> None:
        """Delete rows that match a row of `group_keys` on all its columns, and insert `df`."""

        def replace_matching(existing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            return (
                null_safe_join(existing_df, group_keys, group_keys.columns, "anti"),
                df,
            )

        if self.exists():
            self._rewrite(group_keys, replace_matching)
        else:
            self.overwrite(df)

    def keep_best(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> None:
        """Merge `df` with the existing rows, keeping the first row per key according to `order`."""

        def deduplicate(existing_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            unmatched_df, matched_df = (
                null_safe_join(existing_df, df.select(*keys), keys, how)
                for how in ("anti", "semi")
            )
            return unmatched_df, keep_first(matched_df.unionByName(df), keys, order)

        if self.exists():
            self._rewrite(df, deduplicate)
        else:
            self.overwrite(keep_first(df, keys, order))

    def _upserted(
        self, target: DataFrame, source: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame | None, DataFrame]:
        if self._date is None or source.count() <= get_hot_key_threshold(self.spark):
            return upsert_parts(target, source, keys)
        return None, upsert_with_shuffle(
            target, source, keys, self._filing(self._current().period).deal
        )

    def _new_period(self) -> str:
        period = self.spark.conf.get(PERIOD_SETTING, DEFAULT_PERIOD)
        if period not in _PERIOD_DAYS:
            raise ValueError(
                f"{PERIOD_SETTING} must be month, week or day, not {period!r}"
            )
        return period

    def _rewrite(self, near: DataFrame, change_fn: _ChangeFn) -> set[str]:
        """Rewrite the partitions that the rows of `near` map to, and return their new paths."""
        version, schema, period, partitions = self._current()
        affected = self._touched(near, period)
        if not affected:
            return set()
        existing_df = self._scan(
            schema, map(partitions.get, partitions.keys() & affected)
        )
        retained_df, new_df = change_fn(existing_df)
        rewritten = self._write(new_df, period, retained_df)
        if unexpected := rewritten.keys() - affected:
            raise ValueError(
                f"rows lie outside the changed periods: {sorted(unexpected)}"
            )
        unchanged = {name: partitions[name] for name in partitions.keys() - affected}
        self._commit(_Snapshot(version + 1, schema, period, unchanged | rewritten))
        return set(rewritten.values())

    def _touched(self, df: DataFrame, period: str) -> set[str]:
        if self._date is None:
            return set() if df.isEmpty() else {_NULL_DATE_PARTITION}
        return self._filing(period).folders_of(df)

    def _filing(self, period: str) -> _PartitionSpec:
        return _PartitionSpec(self._date, period, self._order)

    def _write(
        self, df: DataFrame, period: str, retained_df: DataFrame | None = None
    ) -> dict[str, str]:
        data_dir = unique_path("data")
        path = f"{self.path}/{data_dir}"
        if self._date is None:
            (df if retained_df is None else retained_df.unionByName(df)).write.parquet(
                path
            )
            return {_NULL_DATE_PARTITION: data_dir}
        self._filing(period).writer(df, retained_df).parquet(path)
        return {
            name: f"{data_dir}/{name}" for name in Directory(self.spark, path).names()
        }

    def _scan(self, schema: StructType, partition_dirs: Iterable[str]) -> DataFrame:
        return _read_partitions(self.spark, self.path, partition_dirs, schema)

    def _current(self) -> _Snapshot:
        version = self.version()
        if not version:
            raise FileNotFoundError(f"there is no table at {self.path}")
        manifest = self._versions.read(version)
        return _Snapshot(
            **manifest | {"schema": StructType.fromJson(manifest["schema"])}
        )

    def _commit(self, snapshot: _Snapshot) -> None:
        """Commit a snapshot. Fails if another writer has already committed the same version."""
        manifest = snapshot._asdict() | {"schema": snapshot.schema.jsonValue()}
        self._versions.add(snapshot.number, manifest)


class AppendOnlyLog:
    """An unversioned, append-only Parquet dataset partitioned by day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date: Column,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._filing = _PartitionSpec(date, "day", order)
        self._folder = Directory(spark, path)

    def exists(self) -> bool:
        """Return whether the log has any rows."""
        return bool(self._folder.names())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole log, or only the partitions that the rows of `near` map to."""
        partitions = set(self._folder.names())
        if partitions and near is not None:
            partitions &= self._filing.folders_of(near)
        return _read_partitions(self.spark, self.path, partitions, self._schema)

    def deal(self, df: DataFrame, row_count: int, *keys: str) -> DataFrame:
        """Repartition `df` for appending. See `Table.deal`."""
        return self._filing.deal(df, row_count, *keys)

    def append(self, df: DataFrame) -> None:
        """Append rows. This is not atomic, so an interrupted run may leave a partial write."""
        writer = self._filing.writer(
            select_with_partition_column(df, self._schema.names)
        )
        configure_append(writer).parquet(self.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the log, so reruns are idempotent."""
        self.append(
            null_safe_join(df, self.read(near=df).select(*keys), keys, "left_anti")
        )


def select_with_partition_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns`, plus `PARTITION_COLUMN` if present."""
    return df.select(*columns, *({PARTITION_COLUMN} & set(df.columns)))


def _read_partitions(
    spark: SparkSession, root: str, partition_dirs: Iterable[str], schema: StructType
) -> DataFrame:
    paths = [f"{root}/{partition_dir}" for partition_dir in sorted(partition_dirs)]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )
