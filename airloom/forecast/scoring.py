"""Daily scoring: per-station ozone maximum forecasts from the production model, and alerts."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from airloom.forecast.examples import Examples
from airloom.forecast.model import PREDICTED, Model
from airloom.forecast.store import ModelStore
from airloom.forecast.training import train
from airloom.functions.air_index import ALERT_THRESHOLD, index_category, is_ozone
from airloom.functions.times import utc_date
from airloom.plans.features import latest_inputs, recent_station_readings
from airloom.plans.network import Network
from airloom.sources.scratch import materialize, scratch_scope
from airloom.sources.tables import AppendOnlyLog
from airloom.sources.warehouse import FORECAST, Warehouse

FORECAST_COLUMN = "predicted_max_o3_24h"

# Half-width of the prediction interval, as a multiple of the test MAE.
INTERVAL_FACTOR = 1.96

_ALERT_SCHEMA = f"""
    location_id bigint, location_name string, datetime_utc timestamp_ltz,
    value double, current_category string, {FORECAST_COLUMN} double, predicted_category string,
    is_advance_warning boolean, model_version int, predicted_at timestamp_ltz
"""


def ensure_production_model(warehouse: Warehouse, network: Network) -> ModelStore:
    """Return the warehouse's model store, first training a production model if it has none."""
    store = ModelStore(warehouse)
    if store.production() is None:
        with scratch_scope(warehouse.spark):
            train(Examples.of_ozone(network), store)
    return store


def prediction_interval(
    prediction: Column, half_width: Column | float
) -> tuple[Column, Column]:
    """Return the interval bounds. The lower is clipped at 0, as concentrations are non-negative."""
    return greatest(prediction - half_width, lit(0.0)), prediction + half_width


def get_latest_ozone_inputs(network: Network) -> DataFrame:
    """Return the features of each station's latest ozone reading, dropping incomplete rows."""
    return latest_inputs(recent_station_readings(network, is_ozone())).filter(
        "is_complete"
    )


def add_forecast(features_df: DataFrame, model: Model | None) -> DataFrame:
    """Add the forecast column to unscaled feature rows. Return no rows if `model` is None."""
    if model is None:
        return features_df.withColumn(FORECAST_COLUMN, lit(None).cast("double")).limit(
            0
        )
    return model.score(features_df).withColumnRenamed(PREDICTED, FORECAST_COLUMN)


def add_production_forecast(features_df: DataFrame, store: ModelStore) -> DataFrame:
    """Apply `add_forecast` with the production model and add the prediction interval."""
    version = store.production()
    test_mae = lit(version and version.metrics["mae"]).cast("double")
    lower, upper = prediction_interval(col(FORECAST_COLUMN), INTERVAL_FACTOR * test_mae)
    scored_df = add_forecast(features_df, version and store.load(version))
    return scored_df.withColumns(
        {"lower_bound": lower, "upper_bound": upper, "test_mae": test_mae}
    )


def forecast_stations(network: Network, store: ModelStore) -> DataFrame:
    """Return each station's forecast and interval, or no rows if there is no production model."""
    return _forecast_with_station_names(
        get_latest_ozone_inputs(network),
        network.station_details("location_name"),
        store,
    )


def forecast_from_enriched(enriched_df: DataFrame, store: ModelStore) -> DataFrame:
    """Like `forecast_stations`, but computed from the enriched table."""
    ozone_df = enriched_df.filter(is_ozone() & col("location_id").isNotNull())
    names_df = ozone_df.select("location_id", "location_name").distinct()
    return _forecast_with_station_names(
        latest_inputs(ozone_df).filter("is_complete"), names_df, store
    )


def store_forecasts(warehouse: Warehouse, predicted_at: dt.datetime) -> DataFrame:
    """Score the enriched table, write the forecasts with their metadata, and raise alerts."""
    store = ModelStore(warehouse)
    forecasts_df = forecast_from_enriched(warehouse.enriched_measurements.read(), store)
    stored_df = warehouse.overwrite(
        warehouse.forecasts, _add_forecast_metadata(forecasts_df, store, predicted_at)
    )
    raise_alerts(warehouse, stored_df, predicted_at)
    return stored_df


def _add_forecast_metadata(
    forecasts_df: DataFrame, store: ModelStore, predicted_at: dt.datetime
) -> DataFrame:
    version = store.production()
    version_number = lit(version and version.number).cast("int")
    return forecasts_df.withColumns(
        {"model_version": version_number, "predicted_at": lit(predicted_at)}
    )


def _forecast_with_station_names(
    features_df: DataFrame, names_df: DataFrame, store: ModelStore
) -> DataFrame:
    scored_df = add_production_forecast(features_df, store)
    return scored_df.join(names_df, "location_id").select(
        "location_id",
        "location_name",
        "datetime_utc",
        "value",
        "unit",
        FORECAST_COLUMN,
        "lower_bound",
        "upper_bound",
        "test_mae",
    )


def classify_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the forecasts with their health categories and alert flags.

    An alert is an advance warning if the current reading does not yet exceed the threshold.
    """
    value = col("value")
    forecast = col(FORECAST_COLUMN)
    is_alert = forecast > ALERT_THRESHOLD
    return forecasts_df.select(
        "location_id",
        "location_name",
        "datetime_utc",
        value,
        index_category(value).alias("current_category"),
        forecast,
        index_category(forecast).alias("predicted_category"),
        is_alert.alias("is_alert"),
        (is_alert & (value <= ALERT_THRESHOLD)).alias("is_advance_warning"),
    )


def alert_log(warehouse: Warehouse) -> AppendOnlyLog:
    """Return the append-only alert log, which holds one alert per station and reading."""
    return warehouse.log(FORECAST, "alerts", _ALERT_SCHEMA, utc_date("datetime_utc"))


def raise_alerts(
    warehouse: Warehouse,
    forecasts_df: DataFrame,
    predicted_at: dt.datetime | None = None,
) -> DataFrame:
    """Classify the production model's forecasts and append new alerts to the alert log.

    `predicted_at` defaults to the current time. Returns all classified forecasts.
    """
    classified_df = materialize(classify_forecasts(forecasts_df))
    predicted_at = predicted_at or dt.datetime.now(dt.UTC)
    alerts_df = _add_forecast_metadata(
        classified_df.filter("is_alert"), ModelStore(warehouse), predicted_at
    )
    alert_log(warehouse).append_new(alerts_df, ["location_id", "datetime_utc"])
    return classified_df


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next-day ozone maximum, with an interval, from a saved model."""
    network = Network.from_folder(spark, data_dir)
    return forecast_stations(
        network, ensure_production_model(Warehouse.scratch(spark), network)
    )


def forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station's forecast and store an alert if it exceeds the threshold."""
    warehouse = Warehouse.scratch(spark)
    network = Network.from_folder(spark, data_dir)
    return raise_alerts(
        warehouse,
        forecast_stations(network, ensure_production_model(warehouse, network)),
    )
