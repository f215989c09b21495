"""Baseline forecasts for benchmarking models: persistence and exponential smoothing."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from airloom.forecast import diagnostics
from airloom.functions.air_index import is_ozone
from airloom.functions.errors import error_metrics
from airloom.plans.dashboards import station_days
from airloom.plans.features import HORIZON_ROWS, TARGET, add_target, with_features
from airloom.plans.network import POLLUTANT, SERIES, Network

# The persistence forecast uses the maximum of the last 24 readings to predict that of the next 24.
PERSISTENCE_COLUMN = "rolling_max_24h"

SMOOTHING_FACTORS = tuple(tenths / 10 for tenths in range(1, 10))
MIN_SMOOTHED_DAYS = 3

# RMSE values within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9


def predict_persistence(
    network: Network, pollutants: Column | None = None
) -> DataFrame:
    """Return the `actual` and `predicted` maximum for every reading but the last in its series."""

    def add_prediction(readings_df: DataFrame, window: WindowSpec) -> DataFrame:
        trailing_window = window.rowsBetween(1 - HORIZON_ROWS, 0)
        return readings_df.withColumn("predicted", F.max("value").over(trailing_window))

    predictions_df = with_features(
        network, [add_target, add_prediction], pollutants=pollutants
    )
    return predictions_df.dropna(subset=TARGET).withColumnRenamed(TARGET, "actual")


def smooth_daily_maxima(daily_df: DataFrame) -> DataFrame:
    """Forecast each series' next daily maximum using the smoothing factor with the lowest RMSE.

    Each series is collected into an array, which stays small because it has one entry per day.
    """
    maxima = col("_days.max_value")

    def smooth(alpha: Column) -> Column:
        def update(state: Column, daily_max: Column) -> Column:
            error = daily_max - state["level"]
            return _smoothing_state(
                state["level"] + alpha * error, state["squares"] + error * error
            )

        def finish(state: Column) -> Column:
            rmse = sqrt(state["squares"] / (col("day_count") - 1))
            return struct(
                alpha.alias("alpha"), rmse.alias("rmse"), state["level"].alias("level")
            )

        return aggregate(maxima, _smoothing_state(maxima[0], lit(0.0)), update, finish)

    best_trials = F.filter(
        "_trials", lambda trial: trial["rmse"] <= col("_least") + _TIE_TOLERANCE
    )
    return (
        daily_df.groupBy(*SERIES)
        .agg(
            count("*").alias("day_count"),
            F.max("measurement_date").alias("last_date"),
            sort_array(collect_list(struct("measurement_date", "max_value"))).alias(
                "_days"
            ),
        )
        .filter(col("day_count") >= MIN_SMOOTHED_DAYS)
        .withColumn("_trials", transform(lit(list(SMOOTHING_FACTORS)), smooth))
        .withColumn("_least", array_min("_trials.rmse"))
        .withColumn("_best", best_trials[0])
        .select(*SERIES, "day_count", "last_date", "_best.*")
        .withColumnRenamed("level", "forecast_max")
    )


def _smoothing_state(level: Column, squared_error_sum: Column) -> Column:
    return struct(level.alias("level"), squared_error_sum.alias("squares"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, R-squared and MAPE of the persistence forecast for each series."""
    by_series = predict_persistence(Network.from_folder(spark, data_dir)).groupBy(
        *SERIES
    )
    metrics = error_metrics(col("actual"), col("predicted"))
    return by_series.agg(count("*").alias("case_count"), *metrics)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the persistence forecast's residuals in 50 equal-width bins per pollutant."""
    predictions_df = predict_persistence(Network.from_folder(spark, data_dir))
    return diagnostics.compute_residual_histogram(predictions_df, POLLUTANT)


def error_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the persistence forecast's MAE by pollutant and concentration range."""
    predictions_df = predict_persistence(Network.from_folder(spark, data_dir))
    return diagnostics.compute_error_by_range(predictions_df, POLLUTANT)


def warning_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the health category confusion matrix for the ozone persistence forecast."""
    predictions_df = predict_persistence(
        Network.from_folder(spark, data_dir), is_ozone()
    )
    return diagnostics.compute_confusion_matrix(predictions_df)


def smoothed_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next daily maximum with exponential smoothing, tuned per series."""
    return smooth_daily_maxima(station_days(Network.from_folder(spark, data_dir)))
