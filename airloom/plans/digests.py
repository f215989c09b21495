"""Update results incrementally, per sensor-day, as late and corrected readings arrive.

A correction can lower a maximum or retract an alert, so results cannot be updated from the new rows
alone. All delivered records are therefore kept in an append-only log, and each sensor's UTC day is
aggregated into a few digest rows. New records trigger recomputation of only the affected
sensor-days, and results are built from the digests. State is stored in tables rather than in
memory, so there is no watermark and late data is never dropped.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airloom.functions.times import utc_date
from airloom.operators.frames import in_range_of
from airloom.operators.sieve import filter_by_keys
from airloom.plans.network import Network
from airloom.sources.scratch import materialize
from airloom.sources.warehouse import STATE, Warehouse

SENSOR_DAY = ("sensor_id", "utc_date")

_LOG_SCHEMA = """
    record_id bigint, sensor_id bigint, parameter string, value double, unit string,
    datetime_utc timestamp_ltz, datetime_local timestamp_ntz, utc_date date
"""


class AffectedSensorDays(NamedTuple):
    """The sensor-days affected by a batch of measurements, and all their logged records.

    `deliveries` includes superseded records, so it covers every group that may have changed.
    """

    sensor_days: DataFrame
    deliveries: DataFrame


class SensorDayDigests:
    """An append-only log of delivered records and the digests computed from it.

    `digest` receives a network whose measurements are complete sensor-days, including duplicates,
    with a `utc_date` column. It may return any DataFrame with the `SENSOR_DAY` columns. The log and
    the digests are both partitioned by date. `partition_by` selects a different date column for the
    digests, as a pair of its name and the expression that derives it from a logged record.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        digest: Callable[[Network], DataFrame],
        partition_by: tuple[str, Column] | None = None,
    ):
        sensor_key = ["sensor_id"]
        date_col = col("utc_date")
        self._filed_by = partition_by or ("utc_date", date_col)
        self.log = warehouse.log(
            STATE, f"{name}_deliveries", _LOG_SCHEMA, date_col, sensor_key
        )
        self.table = warehouse.table(
            STATE, f"{name}_digests", col(self._filed_by[0]), sensor_key
        )
        self._digest = digest

    def absorb(self, measurements: DataFrame) -> AffectedSensorDays:
        """Ingest measurements. Digest updates are idempotent, so replay after a restart is safe."""
        batch = Network.of(
            measurements=measurements.withColumn("utc_date", utc_date("datetime_utc"))
        )
        sensor_days = materialize(batch.deliveries().select(*SENSOR_DAY).distinct())
        has_history = self.log.exists()
        self.log.append(batch.readings_for(self.log))
        deliveries = self.deliveries_of(sensor_days) if has_history else self.log.read()
        # Rows without a `record_id` column are treated as already deduplicated.
        affected_network = Network.of(
            measurements=deliveries if has_history else deliveries.drop("record_id")
        )
        if self.table.exists():
            group_cols = dict.fromkeys([*SENSOR_DAY, self._filed_by[0]])
            groups = (
                deliveries.withColumn(*self._filed_by).select(*group_cols).distinct()
            )
            self.table.replace_groups(
                self._digest(affected_network), materialize(groups)
            )
        else:
            self.table.overwrite(self._digest(affected_network))
        return AffectedSensorDays(sensor_days, deliveries)

    def deliveries_of(self, sensor_days: DataFrame) -> DataFrame:
        """Read the logged records for the given sensor-days, skipping files for other dates."""
        candidates = self.log.read(near=sensor_days).filter(
            in_range_of(sensor_days, "sensor_id")
        )
        return materialize(filter_by_keys(candidates, sensor_days.select(*SENSOR_DAY)))
