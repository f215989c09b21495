"""Check model fitting, early stopping and storage on synthetic data with a known linear target."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when, xxhash64

from airloom.forecast import layers, scoring, training
from airloom.forecast.additive import fit_additive
from airloom.forecast.evaluation import rank_features
from airloom.forecast.examples import TEST, TRAIN, VALIDATION, Examples
from airloom.forecast.linear import LinearModel
from airloom.forecast.model import EarlyStopping, FitResult
from airloom.forecast.per_station import fit_per_station, train_per_station
from airloom.forecast.recurrent import DEFAULT_SETTINGS, RecurrentModel, fit_recurrent
from airloom.forecast.scaling import RangeScaler
from airloom.forecast.store import ModelStore
from airloom.plans.features import TARGET
from airloom.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.made_up import at, make_df

FEATURES = ("signal", "noise", "constant")
FAST_SETTINGS = replace(DEFAULT_SETTINGS, max_epochs=4, batch_rows=16)


@pytest.fixture(scope="module")
def examples(spark):
    row_id = col("id")
    signal = pmod(xxhash64(row_id), 1000) / 10
    split = when(row_id < 2000, TRAIN).when(row_id < 2500, VALIDATION).otherwise(TEST)
    df = spark.range(3000, numPartitions=2).select(
        (row_id % 2).alias("location_id"),
        row_id.alias("sensor_id"),
        timestamp_seconds(row_id).alias("datetime_utc"),
        split.alias("split"),
        signal.alias("signal"),
        pmod(F.hash(row_id), 7).alias("noise"),
        lit(5.0).alias("constant"),
        (10 + 2 * signal).alias(TARGET),
    )
    return Examples(materialize(df), FEATURES)


@pytest.fixture
def store(warehouse):
    return ModelStore(warehouse)


@pytest.fixture
def exact_model():
    scaler = RangeScaler(list(FEATURES), [0.0, 0.0, 5.0], [100.0, 6.0, 5.0])
    return LinearModel(scaler, {"coefficients": np.array([10.0, 200.0, 0.0, 0.0])})


def perturb_examples(examples, condition):
    changes = {
        name: when(condition, -1e6).otherwise(col(name)) for name in ("signal", TARGET)
    }
    return Examples(examples.rows.withColumns(changes), FEATURES)


@pytest.mark.parametrize("kind", training.FITTERS)
def test_model_fits_target_and_predictions_match_after_reload(kind, examples, store):
    fit = (
        training.FITTERS | {"recurrent": partial(fit_recurrent, settings=FAST_SETTINGS)}
    )[kind](examples)
    version = training.release_model(fit, examples, store)
    assert (version.kind, version.features) == (kind, list(FEATURES))
    assert version.metrics["r2"] > 0.9
    test_df = examples.split(TEST)
    assert_same_rows(store.load(version).score(test_df), fit.model.score(test_df))


def test_no_leakage_from_test_split(examples):
    baseline = fit_additive(examples).model
    perturbed = fit_additive(perturb_examples(examples, col("split") == TEST)).model
    assert (
        perturbed.scaler
        == baseline.scaler
        == RangeScaler.fit(examples.split(TRAIN), FEATURES)
    )
    assert np.allclose(perturbed.weights["heights"], baseline.weights["heights"])


def test_per_station_model_ignores_other_stations(examples):
    is_selected = col("location_id") == 0
    baseline = fit_per_station(examples).filter(is_selected).first()
    perturbed = (
        fit_per_station(perturb_examples(examples, ~is_selected))
        .filter(is_selected)
        .first()
    )
    assert (perturbed.train_count, perturbed.low) == (1000, baseline.low)
    assert perturbed.slopes == pytest.approx(baseline.slopes)


def test_per_station_test_errors_are_stored(examples, warehouse):
    offset = when(col("split") == TEST, 100 + 200 * col("location_id")).otherwise(0)
    shifted = Examples(examples.rows.withColumn(TARGET, col(TARGET) + offset), FEATURES)
    train_per_station(shifted, warehouse)
    errors_df = warehouse.table("forecast", "station_model_errors").read()
    mae_by_station = dict(errors_df.select("location_id", "mae").collect())
    assert mae_by_station == pytest.approx({0: 100, 1: 300}, abs=1)


def test_unused_features_have_zero_importance(examples, exact_model):
    ranked = rank_features(exact_model, examples).collect()
    assert [row.feature for row in ranked] == ["signal", "constant", "noise"]
    # The mean absolute difference of two independent uniform samples is a third of the range.
    assert [row.importance for row in ranked] == [pytest.approx(200 / 3, rel=0.1), 0, 0]


def test_versions_can_be_staged_promoted_and_rolled_back(store, exact_model):
    first, second = (
        store.save(FitResult(exact_model, {}), {}, {"mae": 1.0}) for _ in range(2)
    )
    assert store.production() is None
    store.promote(second)
    third = store.save(FitResult(exact_model, {}), {}, {"mae": 1.0})
    assert list(map(store.stage, store.versions())) == [
        "Archived",
        "Production",
        "Staged",
    ]
    store.promote(first)
    assert (store.production(), store.stage(third)) == (first, "Archived")


def test_failed_save_leaves_production_model_usable(spark, store, exact_model):
    store.promote(store.save(FitResult(exact_model, {}), {}, {"mae": 10.0}))
    with pytest.raises(AttributeError):
        store.save(FitResult(replace(exact_model, weights=None), {}), {}, {})
    inputs = make_df(
        spark, [(2.0, 0, 5.0)], "signal double, noise int, constant double"
    )
    forecast = scoring.add_production_forecast(inputs, store).drop(*FEATURES).first()
    assert len(store.versions()) == 1
    assert tuple(forecast) == pytest.approx((14.0, 0.0, 14 + 19.6, 10.0))


def test_repeated_forecast_does_not_duplicate_alert(spark, warehouse):
    schema = f"""
        location_id bigint, location_name string, datetime_utc timestamp_ltz,
        value double, {scoring.FORECAST_COLUMN} double
    """
    forecasts = make_df(
        spark, [(1, "A", at(0), 9.0, 140.1), (2, "B", at(0), 200.0, 140.0)], schema
    )
    for _ in range(2):
        assert scoring.raise_alerts(warehouse, forecasts).count() == 2
    assert [
        row.location_id for row in scoring.alert_log(warehouse).read().collect()
    ] == [1]


def test_recurrent_fit_decays_learning_rate_and_stops_fifteen_epochs_after_best(
    examples,
):
    # Invert the target in the validation split so that validation loss soon stops improving.
    inverted = when(col("split") == VALIDATION, 220 - col(TARGET)).otherwise(
        col(TARGET)
    )
    history = fit_recurrent(
        Examples(examples.rows.withColumn(TARGET, inverted), FEATURES)
    ).parameters
    losses = history["validation_mse"]
    learning_rates = history["learning_rates"]
    assert len(losses) == history["best_step"] + 15 == np.argmin(losses) + 16
    assert learning_rates == sorted(learning_rates, reverse=True)
    assert learning_rates[-1] < learning_rates[history["best_step"]]


def test_examples_are_scaled_once_for_all_epochs(spark, examples, monkeypatch):
    scaled_count = spark.sparkContext.accumulator(0)
    network_inputs = RecurrentModel.network_inputs

    def network_inputs_spy(model, scaled):
        scaled_count.add(len(scaled))
        return network_inputs(model, scaled)

    monkeypatch.setattr(RecurrentModel, "network_inputs", network_inputs_spy)
    fit_recurrent(examples, FAST_SETTINGS)
    assert scaled_count.value == examples.counts[TRAIN] + examples.counts[VALIDATION]


def test_validation_loss_is_independent_of_partitions_per_task(examples, monkeypatch):
    settings = replace(FAST_SETTINGS, max_epochs=2, partition_rows=400)
    expected = fit_recurrent(examples, settings).parameters["validation_mse"]
    monkeypatch.setattr("airloom.forecast.recurrent._PARTITIONS_PER_TASK", 1)
    assert fit_recurrent(examples, settings).parameters[
        "validation_mse"
    ] == pytest.approx(expected)


def test_recurrent_input_scaling_is_strictly_increasing_for_outliers():
    model = RecurrentModel(None, {"usual_range": np.array([[0.0, 0.1]])})
    assert (
        np.diff(model.network_inputs(np.array([[-9, 0, 0.1, 1, 2, 99.0]]).T), axis=0)
        > 0
    ).all()


@pytest.mark.parametrize(
    ("losses", "steps_run", "best_step"),
    [
        ([5, 4, 4, 6, 1], 4, 2),
        ([5, 6, 4, 6, 3, 2, 1], 6, 6),
        ([100, 99.99, 99.98, 99.99, 100, 1], 5, 3),
        ([5, math.nan, 1], 1, 1),
    ],
)
def test_early_stopping(losses, steps_run, best_step):
    early_stopping = EarlyStopping(max_steps=6, patience=2)
    steps = enumerate(losses, start=1)
    while not early_stopping.is_done():
        step, loss = next(steps)
        early_stopping.record(loss, step)
    assert (len(early_stopping.losses), early_stopping.best()) == (steps_run, best_step)


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = layers.initialize_weights(4, rng)
    x, target = rng.random((16, 4)), rng.random(16)

    def loss_and_gradients(trial_weights):
        return layers.compute_loss_and_gradients(
            trial_weights, x, target, np.random.default_rng(1)
        )

    for name, gradient in loss_and_gradients(weights)[1].items():
        step = 1e-7 * rng.standard_normal(gradient.shape)
        loss_plus, _ = loss_and_gradients(weights | {name: weights[name] + step})
        loss_minus, _ = loss_and_gradients(weights | {name: weights[name] - step})
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4
        )
