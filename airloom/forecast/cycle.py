"""Daily pipeline: refresh the tables, retrain the model, and log every station's forecast."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airloom.forecast import scoring, training
from airloom.forecast.additive import fit_additive
from airloom.forecast.evaluation import RETRAINING_TIME
from airloom.forecast.examples import TRAIN, Examples
from airloom.forecast.model import FitResult
from airloom.forecast.store import ModelStore, ModelVersion
from airloom.functions.times import utc_date, between_utc_dates
from airloom.operators.frames import create_small_df, create_empty_df
from airloom.plans.network import Network
from airloom.plans.refresh import import_network, refresh
from airloom.sources.files import Directory
from airloom.sources.inputs import read_pages
from airloom.sources.landing import REQUESTED_ID_COLUMNS
from airloom.sources.scratch import scratch_scope
from airloom.sources.warehouse import STATE, Warehouse

_LOG_SCHEMA = f"""
    predicted_at timestamp_ltz, model_version int, train_count bigint,
    location_id bigint, location_name string, datetime_utc timestamp_ltz, value double, unit string,
    {scoring.FORECAST_COLUMN} double, lower_bound double, upper_bound double, test_mae double
"""


def run_daily_pipeline(
    warehouse: Warehouse,
    run_date: dt.date,
    station_pages: DataFrame,
    sensor_pages: DataFrame,
    measurement_pages: DataFrame,
) -> None:
    """Refresh from the pages fetched on a UTC date, then train and forecast on the stored data.

    Forecasts are timestamped 08:00 UTC. If there are no training examples, no model or forecasts
    are produced. The run is idempotent: an interrupted run can be retried, and rerunning a
    completed one is a no-op.
    """
    spark = warehouse.spark
    completed_runs = Directory(spark, warehouse.path(STATE, "daily_runs"))
    if completed_runs.has(f"{run_date}.json"):
        return
    page_dfs = (station_pages, sensor_pages, measurement_pages)
    date_filter = between_utc_dates("fetched_at", run_date, run_date)
    refresh(warehouse, *(df.filter(date_filter) for df in page_dfs))

    with scratch_scope(spark):
        version = _promote_model_for_date(run_date, warehouse)
        if version:
            predicted_at = dt.datetime.combine(run_date, RETRAINING_TIME)
            forecasts_df = scoring.store_forecasts(warehouse, predicted_at)
            with_train_count_df = forecasts_df.withColumn(
                "train_count", lit(version.counts[TRAIN]).cast("bigint")
            )
            run_key_df = create_small_df(
                spark, [(predicted_at,)], "predicted_at timestamp_ltz"
            )
            log_df = with_train_count_df.select(
                *create_empty_df(spark, _LOG_SCHEMA).columns
            )
            warehouse.forecast_log.replace_groups(log_df, run_key_df)
            warehouse.publish(warehouse.forecast_log)
    completed_runs.create_json(
        f"{run_date}.json", {"model_version": version and version.number}
    )


def _promote_model_for_date(
    run_date: dt.date, warehouse: Warehouse
) -> ModelVersion | None:
    """Promote the model for `run_date`, training it first unless an earlier attempt saved it."""
    store = ModelStore(warehouse)
    latest_version = store.newest()
    if latest_version and latest_version.parameters.get("run_date") == str(run_date):
        store.promote(latest_version)
        return latest_version
    examples = Examples.of_enriched(warehouse.enriched_measurements.read())
    if not examples.counts[TRAIN]:
        return None
    model, parameters = fit_additive(examples)
    return training.release_model(
        FitResult(model, parameters | {"run_date": str(run_date)}), examples, store
    )


def daily_forecast_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for each page fetch date and return the forecast log."""
    warehouse = Warehouse.scratch(spark)
    import_network(warehouse, Network.from_folder(spark, data_dir))
    page_dfs = [read_pages(spark, data_dir, kind) for kind in REQUESTED_ID_COLUMNS]
    fetch_dates_df = reduce(
        DataFrame.union, (df.select(utc_date("fetched_at")) for df in page_dfs)
    )
    for (run_date,) in sorted(fetch_dates_df.dropna().distinct().collect()):
        run_daily_pipeline(warehouse, run_date, *page_dfs)
    log_table = warehouse.forecast_log
    return (
        log_table.read() if log_table.exists() else create_empty_df(spark, _LOG_SCHEMA)
    )
