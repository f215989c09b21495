"""Per-sensor streaming monitors: ozone alerts and reporting sessions."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, unix_date, unix_micros

from airloom.functions.air_index import ALERT_THRESHOLD, GOOD_UPPER_BOUND, is_ozone
from airloom.functions.times import DAY, HOUR, period_index, period_start, utc_date
from airloom.operators.frames import in_range_of
from airloom.operators.runs import (
    merge_partial_episodes,
    merge_intervals,
    summarize_partial_episodes,
)
from airloom.plans.digests import SENSOR_DAY, SensorDayDigests
from airloom.plans.network import Network
from airloom.sources.inputs import stream_input
from airloom.sources.scratch import materialize
from airloom.sources.tables import Table
from airloom.sources.warehouse import SUMMARY, Warehouse
from airloom.streaming.runner import process_available

MAX_SESSION_GAP = 3 * HOUR


class _IncrementalIntervals(ABC):
    """Base class for tables of per-sensor time intervals, partitioned by UTC start date.

    An update recomputes each sensor from its earliest affected day, or from the start of the
    interval that extends into that day. Only changed rows are replaced.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        start: str,
        digest: Callable[[Network], DataFrame],
    ):
        self.table = warehouse.table(SUMMARY, name, utc_date(start), ["sensor_id"])
        self._digests = SensorDayDigests(warehouse, name, digest)
        self._start = start

    def update(self, measurements: DataFrame) -> None:
        """Recompute the intervals that may be affected by a batch of measurements."""
        sensor_days = self._digests.absorb(measurements).sensor_days
        if not self.table.exists():
            self.table.overwrite(self._joined(self._digests.table.read()))
            return
        restart_times = materialize(self._restarts(sensor_days))
        (first_day,) = restart_times.agg(utc_date(F.min("restart"))).first()
        if first_day is None:
            return

        def read_since_restart(table: Table, timestamp: Column) -> DataFrame:
            sensor_rows = table.read(first_day).join(restart_times, "sensor_id")
            return sensor_rows.filter(timestamp >= col("restart")).drop("restart")

        recomputed = materialize(
            self._joined(read_since_restart(self._digests.table, self._piece_time()))
        )
        stored = read_since_restart(self.table, col(self._start))
        key = ["sensor_id", self._start]
        row_counts = stored.unionByName(recomputed).groupBy(*stored.columns).count()
        changed_keys = materialize(row_counts.filter(col("count") == 1).select(*key))
        self.table.replace_groups(
            recomputed.join(changed_keys, key, "semi"), changed_keys
        )

    def _restarts(self, sensor_days: DataFrame) -> DataFrame:
        midnight = period_start(unix_date(F.min("utc_date")).cast("bigint"), DAY)
        affected = materialize(
            sensor_days.groupBy("sensor_id").agg(midnight.alias("restart"))
        )
        stored = self.table.read().filter(in_range_of(affected, "sensor_id"))
        ongoing = stored.join(affected, "sensor_id").filter(
            self._reaches(col("restart"))
        )
        candidates = affected.union(ongoing.select("sensor_id", self._start))
        return candidates.groupBy("sensor_id").agg(F.min("restart").alias("restart"))

    @abstractmethod
    def _joined(self, partials: DataFrame) -> DataFrame:
        """Merge the partial intervals from the daily digests into output rows."""

    @abstractmethod
    def _reaches(self, timestamp: Column) -> Column:
        """Return whether readings at or after `timestamp` can affect a stored interval."""

    @abstractmethod
    def _piece_time(self) -> Column:
        """Return a digest row's timestamp, which must not precede the start of its interval."""


class IncrementalOzoneAlerts(_IncrementalIntervals):
    """Maintain alerts that open at unhealthy ozone levels and close only once levels are good.

    A late or corrected reading may shift, merge or retract alerts of any age.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "ozone_alerts", "opened_at", _partial_alerts)

    def _joined(self, partials: DataFrame) -> DataFrame:
        alerts = merge_partial_episodes(partials, "sensor_id")
        return alerts.withColumnsRenamed(
            {"length": "reading_count", "peak": "peak_value"}
        )

    def _reaches(self, timestamp: Column) -> Column:
        return col("closed_at").isNull() | (col("closed_at") >= timestamp)

    def _piece_time(self) -> Column:
        return coalesce("opened_at", "start")


class IncrementalSessions(_IncrementalIntervals):
    """Sessionize each sensor's reports with a maximum gap of three hours.

    A late report may merge two sessions.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse, "reporting_sessions", "session_start", _partial_sessions
        )

    def _joined(self, partials: DataFrame) -> DataFrame:
        renames = {
            "start": "session_start",
            "end": "session_end",
            "length": "report_count",
        }
        return merge_intervals(
            partials, ["sensor_id"], MAX_SESSION_GAP
        ).withColumnsRenamed(renames)

    def _reaches(self, timestamp: Column) -> Column:
        return unix_micros(timestamp) - unix_micros("session_end") <= MAX_SESSION_GAP

    def _piece_time(self) -> Column:
        return col("start")


def _partial_alerts(days: Network) -> DataFrame:
    ozone = days.readings_by_cell(at_most=DAY).filter(is_ozone())
    partials = summarize_partial_episodes(
        ozone, [*SENSOR_DAY, "cell"], ALERT_THRESHOLD, GOOD_UPPER_BOUND
    )
    return materialize(partials.drop("cell"))


def _partial_sessions(days: Network) -> DataFrame:
    """Sessionize each sensor-day using buckets of the maximum gap, which never span two sessions."""
    buckets = (
        days.readings()
        .groupBy(*SENSOR_DAY, period_index("datetime_utc", MAX_SESSION_GAP))
        .agg(
            F.min("datetime_utc").alias("start"),
            F.max("datetime_utc").alias("end"),
            count("*").alias("length"),
        )
    )
    return merge_intervals(buckets, SENSOR_DAY, MAX_SESSION_GAP)


def stream_ozone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update ozone alerts from the measurement stream and return all alerts."""
    sink = IncrementalOzoneAlerts(Warehouse.scratch(spark))
    return process_available(stream_input(spark, data_dir, "measurements"), sink)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the measurement stream by sensor and return all sessions."""
    sink = IncrementalSessions(Warehouse.scratch(spark))
    return process_available(stream_input(spark, data_dir, "measurements"), sink)
