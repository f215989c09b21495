"""Warehouse layout and catalog registration. Tables are stored at `<root>/<namespace>/<table>`."""

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from airloom.functions.times import utc_date
from airloom.sources.files import Directory
from airloom.sources.landing import LandingZone
from airloom.sources.scratch import scratch_path
from airloom.sources.tables import AppendOnlyLog, Table

RAW = "raw"
ENRICHED = "enriched"
SUMMARY = "summary"
FORECAST = "forecast"
STATE = "state"

# Spark replaces a view in two non-atomic steps, so concurrent replacements must be serialized.
_view_replace_lock = threading.Lock()


class Warehouse:
    """The tables of one network. Its namespaces are `<name>_<namespace>` in Spark's catalog."""

    def __init__(self, spark: SparkSession, root: str, name: str = "airloom"):
        self.spark = spark
        self.root = Directory(spark, root).absolute_path()
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory for a standalone run."""
        return cls(spark, scratch_path(spark), name="airloom_scratch")

    @property
    def landing(self) -> LandingZone:
        """The landing zone, which stores every page exactly as received."""
        return LandingZone(self.spark, f"{self.root}/landing")

    @property
    def stations(self) -> Table:
        """The latest source record for each station."""
        return self.table(RAW, "stations")

    @property
    def sensors(self) -> Table:
        """The latest source record for each sensor."""
        return self.table(RAW, "sensors")

    @property
    def measurements(self) -> Table:
        """One row per sensor and timestamp, partitioned by UTC date."""
        return self.table(RAW, "measurements", utc_date("datetime_utc"), ["sensor_id"])

    @property
    def enriched_measurements(self) -> Table:
        """Readings enriched with station, sensor and coverage details, partitioned by UTC date."""
        return self.table(
            ENRICHED, "measurements", utc_date("datetime_utc"), ["location_id"]
        )

    @property
    def daily_summary(self) -> Table:
        """One row per station, pollutant and local day."""
        return self.table(SUMMARY, "daily_summary")

    @property
    def latest_readings(self) -> Table:
        """One row per station and pollutant."""
        return self.table(SUMMARY, "latest_readings")

    @property
    def forecasts(self) -> Table:
        """The latest ozone forecast for each station."""
        return self.table(FORECAST, "next_day")

    @property
    def forecast_log(self) -> Table:
        """Forecasts from all daily runs, partitioned by run date."""
        return self.table(FORECAST, "log", utc_date("predicted_at"))

    def path(self, namespace: str, name: str) -> str:
        """Return the path of a table, log or model store."""
        return f"{self.root}/{namespace}/{name}"

    def table(
        self,
        namespace: str,
        name: str,
        date: Column | None = None,
        order: Sequence[str] = (),
    ) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.spark, self.path(namespace, name), date, order)

    def log(
        self,
        namespace: str,
        name: str,
        schema: str,
        date: Column,
        order: Sequence[str] = (),
    ) -> AppendOnlyLog:
        """Return a handle to an append-only log, which may be empty."""
        return AppendOnlyLog(
            self.spark, self.path(namespace, name), schema, date, order
        )

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table, publish the new version and return its rows."""
        table.overwrite(df)
        self.publish(table)
        return table.read()

    def create_namespace(self, namespace: str) -> str:
        """Create a namespace in Spark's catalog if it doesn't exist, and return its quoted name."""
        schema = _quote_identifier(f"{self.name}_{namespace}")
        location = f"{self.root}/{namespace}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
        return schema

    def publish(self, table: Table) -> None:
        """Create or replace a catalog view over the table's current snapshot for SQL readers."""
        namespace, name = table.path.split("/")[-2:]
        view = f"{self.create_namespace(namespace)}.{_quote_identifier(name)}"
        with _view_replace_lock:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS {_current_snapshot_sql(table)}"
            )


def _current_snapshot_sql(table: Table) -> str:
    if partition_dirs := table.folders():
        glob = _quote_identifier(table.path + "/{" + ",".join(partition_dirs) + "}")
        return f"SELECT {', '.join(map(_quote_identifier, table.schema().names))} FROM parquet.{glob}"
    nulls = (
        f"NULL::{f.dataType.simpleString()} AS {_quote_identifier(f.name)}"
        for f in table.schema()
    )
    return f"SELECT {', '.join(nulls)} LIMIT 0"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
