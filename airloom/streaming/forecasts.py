"""Refresh each station's ozone forecast as new readings arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from airloom.forecast import scoring
from airloom.functions.air_index import is_ozone
from airloom.operators.frames import frame_before_current_row
from airloom.plans.digests import SENSOR_DAY, SensorDayDigests
from airloom.plans.features import HISTORY_ROWS
from airloom.plans.network import Network
from airloom.sources.inputs import stream_input
from airloom.sources.scratch import materialize
from airloom.sources.warehouse import FORECAST, Warehouse
from airloom.streaming.runner import process_available

OUTPUT_COLUMNS = (
    "location_id",
    "datetime_utc",
    "value",
    "lag_7d_same_hour",
    "rolling_mean_24h",
    scoring.FORECAST_COLUMN,
)


class IncrementalForecasts:
    """Maintains each station's latest forecast using the production model loaded at startup.

    A correction can retract a reading, so keeping only the last N readings as state is not enough.
    Instead, daily counts determine how many days of the log each station's features require.
    """

    def __init__(self, warehouse: Warehouse, network: Network):
        self.table = warehouse.table(FORECAST, "running_forecasts")
        self._digests = SensorDayDigests(warehouse, "forecasts", _ozone_counts)
        self._network = network
        model_store = scoring.ensure_production_model(warehouse, network)
        version = model_store.production()
        self._model = version and model_store.load(version)

    def update(self, measurements: DataFrame) -> None:
        """Recompute or delete the forecasts of stations affected by these measurements."""
        changed = self._digests.absorb(measurements).sensor_days
        lookup = self._network.listing()
        affected = (
            lookup.join(changed, "sensor_id", "left_semi")
            .select("location_id")
            .distinct()
        )
        affected = materialize(affected)
        lookback_days = materialize(
            self._recent_days(lookup.join(affected, "location_id"))
        )
        history = Network.of(
            stations=self._network.stations.join(affected.toDF("id"), "id"),
            measurements=self._digests.deliveries_of(lookback_days),
        )
        forecasts = scoring.add_forecast(
            scoring.get_latest_ozone_inputs(history), self._model
        )
        self.table.replace_groups(forecasts.select(*OUTPUT_COLUMNS), affected)

    def _recent_days(self, station_sensors: DataFrame) -> DataFrame:
        """Return each station's latest sensor-days, with enough readings for all lag features."""
        sensor_days = self._digests.table.read().join(station_sensors, "sensor_id")
        later_days = frame_before_current_row(
            Window.partitionBy("location_id").orderBy(desc("utc_date"))
        )
        station_days = (
            sensor_days.groupBy("location_id", "utc_date")
            .agg(F.sum("count").alias("count"))
            .withColumn("_later", zeroifnull(F.sum("count").over(later_days)))
            .filter(col("_later") <= HISTORY_ROWS)
        )
        return sensor_days.join(station_days, ["location_id", "utc_date"]).select(
            *SENSOR_DAY
        )


def _ozone_counts(days: Network) -> DataFrame:
    return days.readings().filter(is_ozone()).groupBy(*SENSOR_DAY).count()


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model, score the measurement stream, and return each station's latest forecast."""
    sink = IncrementalForecasts(
        Warehouse.scratch(spark), Network.from_folder(spark, data_dir)
    )
    return process_available(stream_input(spark, data_dir, "measurements"), sink)
