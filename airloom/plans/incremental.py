"""A daily summary updated incrementally with each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airloom.operators.frames import null_safe_join
from airloom.plans import summary
from airloom.plans.digests import SENSOR_DAY, SensorDayDigests
from airloom.plans.ingest import split_last_load
from airloom.plans.network import POLLUTANT, SERIES, Network, get_latest_deliveries
from airloom.sources.scratch import materialize
from airloom.sources.tables import PARTITION_COLUMN
from airloom.sources.warehouse import SUMMARY, Warehouse

_STATION_DAY = ("location_id", "measurement_date")


class RunningDailySummary:
    """A persisted daily summary table whose updates recompute only the affected station-days."""

    def __init__(self, warehouse: Warehouse, network: Network):
        self.table = warehouse.table(
            SUMMARY, "running_daily_summary", col("measurement_date")
        )
        local_day = "measurement_date", summary.local_date()
        self._digests = SensorDayDigests(
            warehouse, "daily_summary", _daily_totals, local_day
        )
        self._listing = network.listing(*summary.STATION_DETAIL_COLUMNS)

    def update(self, measurements: DataFrame) -> DataFrame:
        """Apply new, late-arriving and corrected measurements; return the affected deliveries.

        Updates are idempotent and safe to retry after an interruption.
        """
        deliveries = self._digests.absorb(measurements).deliveries
        if self.table.exists():
            sensor_days = deliveries.select(
                "sensor_id", summary.local_date()
            ).distinct()
            days = materialize(
                self._at_stations(sensor_days).select(*_STATION_DAY).distinct()
            )
            digests = self._at_stations(self._digests.table.read_near(days))
            affected_digests = null_safe_join(digests, days, _STATION_DAY, "semi")
            self.table.replace_groups(_summarize(affected_digests), days)
        else:
            digests = self._digests.table.read()
            repartitioned = self.table.deal(
                self._at_stations(digests), digests.count(), *SERIES
            )
            self.table.overwrite(_summarize(repartitioned, PARTITION_COLUMN))
        return deliveries

    def update_and_count(self, batch: DataFrame) -> DataFrame:
        """Apply a batch and return the summary, counting the batch's readings in `new_readings`."""
        batch_ids = batch.select("record_id").distinct()
        # Deliveries below the batch's minimum ID are not in the batch and cannot supersede it.
        (min_record_id,) = batch.agg(F.min("record_id")).first()
        candidates = self.update(batch).filter(col("record_id") >= min_record_id)
        new_readings = get_latest_deliveries(candidates).join(batch_ids, "record_id")
        groups = [*POLLUTANT, summary.local_date()]
        join_keys = [*SERIES, "measurement_date"]
        counts = summary.aggregate_by_station(
            new_readings, self._listing, groups, "left"
        ).select(*join_keys, col("record_count").alias("new_readings"))
        return null_safe_join(self.table.read(), counts, join_keys, "left").fillna(
            {"new_readings": 0}
        )

    def _at_stations(self, df: DataFrame) -> DataFrame:
        return df.join(self._listing, "sensor_id", "left")


def _summarize(digests: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = digests.groupBy(*summary.SUMMARY_GROUP_KEYS, *extra_keys)
    return summary.format_daily_summary(
        grouped.agg(*summary.merge_aggregates()), *extra_keys
    )


def _daily_totals(days: Network) -> DataFrame:
    grouped = days.readings().groupBy(*SENSOR_DAY, *POLLUTANT, summary.local_date())
    return grouped.agg(*summary.partial_aggregates())


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary of earlier loads, then recompute the days affected by the latest load."""
    network = Network.from_folder(spark, data_dir)
    earlier_loads, latest_load = split_last_load(network.measurements)
    daily_summary = RunningDailySummary(Warehouse.scratch(spark), network)
    daily_summary.update(earlier_loads)
    return daily_summary.update_and_count(latest_load)
