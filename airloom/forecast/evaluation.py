"""Evaluation of trained ozone models: feature importance, error analysis and backtesting."""

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, try_divide, when

from airloom.forecast import diagnostics
from airloom.forecast.additive import fit_additive
from airloom.forecast.baseline import PERSISTENCE_COLUMN
from airloom.forecast.examples import (
    TEST,
    TRAIN,
    VALIDATION,
    Examples,
    get_complete_rows,
)
from airloom.forecast.model import PREDICTED, ArrayModel, Model
from airloom.forecast.scoring import INTERVAL_FACTOR, prediction_interval
from airloom.forecast.training import (
    Fitter,
    make_training_experiment,
    compute_test_metrics,
    add_predictions,
    run_experiment,
)
from airloom.functions.air_index import is_ozone
from airloom.functions.numbers import ceil_percent
from airloom.functions.times import utc_date
from airloom.operators.frames import create_small_df
from airloom.operators.matrices import sum_over_batches
from airloom.operators.quantiles import order_statistics
from airloom.plans.features import MODEL_INPUTS, ROW_KEY, TARGET
from airloom.plans.network import POLLUTANT, Network
from airloom.sources.scratch import materialize, scratch_scope

TOP_FEATURES = 15
RECENT_POINTS = 500
TARGET_COVERAGE_PERCENT = 95

# Backtest cutoffs: the UTC retraining time and the offsets in days before the latest example's date.
RETRAINING_TIME = dt.time(8, tzinfo=dt.UTC)
BACKTEST_DAYS_BACK = (4, 3, 2)

_IMPORTANCE_SCHEMA = """
    feature string, test_count bigint, baseline_mae double, permuted_mae double,
    importance double, rank int, is_top boolean
"""
_COVERAGE_SCHEMA = """
    method string, validation_count bigint, test_count bigint,
    half_width double, covered_count bigint, coverage double
"""
_BACKTEST_SCHEMA = """
    cutoff timestamp_ltz, train_count bigint, test_count bigint,
    model_mae double, mean_mae double, persistence_mae double
"""


def rank_features(
    model: ArrayModel | None, examples: Examples, seed: int = 0
) -> DataFrame:
    """Rank features by permutation importance, measured as the increase in test MAE.

    The test examples are shuffled once, then each feature in turn is permuted by shifting it one
    row within each batch. This evaluates all features with a single shuffle and a single pass.
    """
    spark = examples.rows.sparkSession
    features = examples.features
    if model is None:
        return create_small_df(spark, [], _IMPORTANCE_SCHEMA)

    def sum_absolute_errors(batch: np.ndarray) -> np.ndarray:
        """Return the total absolute error, followed by its increase for each permuted feature."""
        actual, inputs = batch[:, 0], batch[:, 1:]
        baseline_errors = np.abs(actual - model.predict(inputs))
        batch_sums = [baseline_errors.sum()]
        permuted = inputs.copy(order="F")
        for feature_idx in range(inputs.shape[1]):
            permuted[:, feature_idx] = np.roll(inputs[:, feature_idx], 1)
            batch_sums.append(
                np.sum(np.abs(actual - model.predict(permuted)) - baseline_errors)
            )
            permuted[:, feature_idx] = inputs[:, feature_idx]
        return np.array(batch_sums)

    test_count = examples.counts[TEST]
    shuffled_df = examples.shuffled(TEST, seed=seed).select(TARGET, *features)
    error_sums = sum_over_batches(
        shuffled_df, sum_absolute_errors, (1 + len(features),)
    )
    baseline_mae, *importances = (error_sums / test_count).tolist()
    ranked = sorted(
        zip(features, importances, strict=True), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [
        (
            feature,
            test_count,
            baseline_mae,
            baseline_mae + importance,
            importance,
            rank,
            rank <= TOP_FEATURES,
        )
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_small_df(spark, rows, _IMPORTANCE_SCHEMA)


def last_test_points(
    model: Model | None, examples: Examples, num_points: int = RECENT_POINTS
) -> DataFrame:
    """Return each station's latest test predictions and actuals; `recency` 1 is the most recent."""
    recency = col("series_rows") - col("row_position") + 1
    recent_df = examples.split(TEST).filter(recency <= num_points)
    recent_df = recent_df.withColumn("recency", recency.cast("int"))
    return add_predictions(model, recent_df).select(
        *ROW_KEY, "recency", "actual", PREDICTED
    )


def bin_residuals(model: Model | None, examples: Examples) -> DataFrame:
    """Compute the histogram of a model's residuals on the test split."""
    return diagnostics.compute_residual_histogram(
        add_predictions(model, examples.split(TEST)), POLLUTANT
    )


def bin_errors_by_level(model: Model | None, examples: Examples) -> DataFrame:
    """Compute a model's test MAE in equal-width bins of the target."""
    return diagnostics.compute_error_by_range(
        add_predictions(model, examples.split(TEST)), POLLUTANT
    )


def measure_coverage(model: Model | None, examples: Examples) -> DataFrame:
    """Measure coverage of the MAE-based and validation-calibrated intervals on the test split."""
    counts, rows = examples.counts, []
    if model and counts[VALIDATION]:
        half_widths = {
            "mae": INTERVAL_FACTOR * compute_test_metrics(model, examples)["mae"],
            "calibrated": _calibrated_half_width(model, examples),
        }
        coverage_exprs = (
            count_if(
                col("actual").between(*prediction_interval(col(PREDICTED), half_width))
            )
            for half_width in half_widths.values()
        )
        covered_counts = (
            add_predictions(model, examples.split(TEST)).agg(*coverage_exprs).first()
        )
        rows = [
            (
                method,
                counts[VALIDATION],
                counts[TEST],
                half_width,
                covered,
                covered / counts[TEST],
            )
            for (method, half_width), covered in zip(
                half_widths.items(), covered_counts, strict=True
            )
        ]
    return create_small_df(examples.rows.sparkSession, rows, _COVERAGE_SCHEMA)


def blend_with_persistence(model: Model | None, examples: Examples) -> DataFrame:
    """Blend model and persistence forecasts on the test split, fitting the weight on validation."""
    persistence = col(PERSISTENCE_COLUMN)
    model_delta = col(PREDICTED) - persistence
    actual_delta = col("actual") - persistence
    least_squares = try_divide(
        F.sum(model_delta * actual_delta), F.sum(model_delta * model_delta)
    )
    (raw_weight,) = (
        add_predictions(model, examples.split(VALIDATION)).agg(least_squares).first()
    )
    weight = 1.0 if raw_weight is None else min(max(raw_weight, 0.0), 1.0)
    return add_predictions(model, examples.split(TEST)).select(
        *ROW_KEY,
        "actual",
        persistence.alias("persistence"),
        col(PREDICTED).alias("model_prediction"),
        lit(weight).alias("weight"),
        (weight * col(PREDICTED) + (1 - weight) * persistence).alias("blended"),
    )


def run_backtest(network: Network, fitter: Fitter = fit_additive) -> DataFrame:
    """Retrain at several recent daily cutoffs and evaluate each model on the next 24 hours.

    To prevent leakage, each model trains only on examples whose horizon ends before its cutoff.
    """
    spark = network.measurements.sparkSession
    with scratch_scope(spark):
        required_cols = ["datetime_utc", "horizon_end", TARGET, *MODEL_INPUTS]
        features_df = materialize(
            get_complete_rows(network, is_ozone()).select(*required_cols)
        )
        (last_date,) = features_df.agg(utc_date(F.max("datetime_utc"))).first()
        dates = (
            [last_date - dt.timedelta(days) for days in BACKTEST_DAYS_BACK]
            if last_date
            else []
        )
        cutoffs = [dt.datetime.combine(date, RETRAINING_TIME) for date in dates]
        results = [_backtest_cutoff(features_df, cutoff, fitter) for cutoff in cutoffs]
    return create_small_df(
        spark, [result for result in results if result], _BACKTEST_SCHEMA
    )


def _backtest_cutoff(
    features_df: DataFrame, cutoff: dt.datetime, fitter: Fitter
) -> tuple | None:
    event_time = col("datetime_utc")
    in_test_window = (event_time >= cutoff) & (
        event_time < cutoff + dt.timedelta(days=1)
    )
    split = when(col("horizon_end") < cutoff, TRAIN).when(in_test_window, TEST)
    examples = Examples(features_df.withColumn("split", split))
    if not (examples.counts[TRAIN] and examples.counts[TEST]):
        return None

    def compute_mae(forecast: Column | float) -> Column:
        return avg(F.abs(col(TARGET) - forecast))

    (train_mean,) = examples.split(TRAIN).agg(avg(TARGET)).first()
    predictions_df = fitter(examples).model.score(examples.split(TEST))
    maes = predictions_df.agg(
        *map(compute_mae, (col(PREDICTED), train_mean, col(PERSISTENCE_COLUMN)))
    ).first()
    return (cutoff, examples.counts[TRAIN], examples.counts[TEST], *maes)


def _calibrated_half_width(model: Model, examples: Examples) -> float:
    abs_error = F.abs(col("actual") - col(PREDICTED)).alias("error")
    rank_fns = {
        "half_width": lambda count: ceil_percent(count, TARGET_COVERAGE_PERCENT)
    }
    with scratch_scope(examples.rows.sparkSession):
        errors_df = materialize(
            add_predictions(model, examples.split(VALIDATION)).select(
                "split", abs_error
            )
        )
        return order_statistics(errors_df, ["split"], "error", rank_fns).first()[
            "half_width"
        ]


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by permutation importance and flag the top 15."""
    return run_experiment(spark, data_dir, make_training_experiment(rank_features))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last 500 test predictions and actuals for its forecast chart."""
    return run_experiment(spark, data_dir, make_training_experiment(last_test_points))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the prediction interval contains the actual maximum."""
    return run_experiment(spark, data_dir, make_training_experiment(measure_coverage))


def forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the trained model's forecast with the persistence forecast."""
    return run_experiment(
        spark, data_dir, make_training_experiment(blend_with_persistence)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining on three recent days."""
    return run_backtest(Network.from_folder(spark, data_dir))


def model_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trained model's test residuals in 50 equal-width bins."""
    return run_experiment(spark, data_dir, make_training_experiment(bin_residuals))


def model_error_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trained model's test MAE in nine ozone concentration ranges."""
    return run_experiment(
        spark, data_dir, make_training_experiment(bin_errors_by_level)
    )
