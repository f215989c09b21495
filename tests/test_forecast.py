"""Evaluate the forecast jobs on held-out examples built independently in DuckDB."""

import math

import numpy as np
import pandas as pd
import pytest

from airloom.forecast import cycle, evaluation, per_station, scoring, training, weather
from airloom.forecast.examples_sql import OZONE_EXAMPLES
from airloom.forecast.recurrent import NetworkSettings, fit_recurrent
from airloom.forecast.scaling_sql import SCALED_EXAMPLES
from airloom.functions.air_index import MASS_UNIT
from airloom.plans.enrich_sql import ENRICHED_MEASUREMENTS
from airloom.plans.features import MODEL_INPUTS, ROW_KEY, TARGET
from airloom.plans.features_sql import LATEST_FEATURE_VECTORS
from airloom.streaming.forecasts import stream_forecast_scoring
from tests.comparing import run_sql

result_of = pytest.mark.result_of

PERSISTENCE = "rolling_max_24h"
POOLED_MODELS = [
    training.recurrent_forecast_network,
    training.boosted_tree_forecast,
    training.train_ozone_forecast,
    weather.weather_aware_forecast,
]
OTHER_JOBS = [
    training.linear_forecast_fit,
    training.training_history,
    training.promote_forecast_model,
    evaluation.permutation_importance,
    evaluation.recent_predictions,
    evaluation.interval_coverage,
    evaluation.forecast_ensemble,
    evaluation.forecast_backtest,
    evaluation.model_residual_histogram,
    evaluation.model_error_by_range,
    per_station.station_forecast_models,
    scoring.forecast_next_day,
    scoring.forecast_alerts,
    stream_forecast_scoring,
    cycle.daily_forecast_cycle,
]


def parametrize_queries(queries, data_set):
    cases = [
        pytest.param(q, marks=result_of(q, data_set), id=q.__name__) for q in queries
    ]
    return pytest.mark.parametrize("query", cases)


@pytest.fixture(scope="module")
def sample(data_sets):
    return lambda sql: run_sql(sql, data_sets["small"].folder).to_pandas()


@pytest.fixture(scope="module")
def splits(sample):
    examples_by_split = dict(list(sample(OZONE_EXAMPLES).groupby("split")))
    assert len(examples_by_split["train"]) >= 10_000
    return examples_by_split


@pytest.fixture(scope="module")
def ready_stations(sample):
    latest = sample(LATEST_FEATURE_VECTORS)
    is_ready = (
        latest.is_complete & (latest.parameter == "o3") & (latest.unit == MASS_UNIT)
    )
    return latest[is_ready].sort_values("location_id", ignore_index=True)


@pytest.fixture
def rows(result):
    return result.to_pandas()


def join_examples(predictions, splits):
    joined = predictions.merge(splits["test"], on=list(ROW_KEY), validate="one_to_one")
    assert len(joined) == len(predictions)
    assert (joined.actual == joined[TARGET]).all()
    return joined


def mae(errors):
    return np.abs(errors).mean(skipna=False)


def assert_beats_baselines(scored, forecast, splits):
    assert len(scored) == len(splits["test"])
    errors = scored.actual - forecast
    train_mean = splits["train"][TARGET].mean()
    assert mae(errors) <= 0.75 * mae(scored.actual - train_mean)
    assert np.linalg.norm(errors) < np.linalg.norm(scored.actual - scored[PERSISTENCE])


def network_in_four_partitions(spark, data_dir):
    def fit(examples):
        rows_per_partition = math.ceil(examples.counts["train"] / 4)
        return fit_recurrent(
            examples, NetworkSettings(partition_rows=rows_per_partition)
        )

    return training.run_experiment(
        spark, data_dir, training.make_training_experiment(training.residuals, fit)
    )


@parametrize_queries([network_in_four_partitions, *POOLED_MODELS], "small")
def test_models_beat_mean_and_persistence_baselines(query, rows, splits):
    scored = join_examples(rows, splits)
    assert_beats_baselines(scored, scored.predicted, splits)


@result_of(training.train_ozone_forecast, "small")
def test_residual_is_actual_minus_predicted(rows):
    assert np.allclose(rows.residual, rows.actual - rows.predicted)


@result_of(weather.weather_aware_forecast, "small")
def test_weather_features_use_latest_reading_within_three_hours(rows, sample):
    readings = sample(ENRICHED_MEASUREMENTS).dropna(subset="location_id")
    readings = readings.astype({"location_id": "int64"})
    readings = readings.sort_values(
        ["datetime_utc", "sensor_id"], ascending=[True, False]
    )
    for feature, (parameter, unit) in weather.WEATHER.items():
        joined = pd.merge_asof(
            rows.sort_values("datetime_utc"),
            readings[(readings.parameter == parameter) & (readings.unit == unit)],
            on="datetime_utc",
            by="location_id",
            tolerance=pd.Timedelta(hours=3),
        )
        assert joined.value.notna().any()
        assert joined[feature].equals(joined.value)


@result_of(training.linear_forecast_fit, "small")
def test_linear_weights_match_ridge_solution(rows, sample):
    train = sample(SCALED_EXAMPLES).query("split == 'train'")
    design_matrix = np.column_stack([np.ones(len(train)), train[list(MODEL_INPUTS)]])
    penalty = np.sqrt(0.001 * len(train)) * np.eye(33)[1:]
    weights, *_ = np.linalg.lstsq(
        np.vstack([design_matrix, penalty]), np.pad(train[TARGET], (0, 32))
    )
    expected = dict(zip(("intercept", *MODEL_INPUTS), weights, strict=True))
    assert rows.set_index("term").coefficient.to_dict() == pytest.approx(
        expected, abs=1e-6
    )
    assert set(rows.train_count) == {len(train)}


@result_of(training.training_history, "small")
def test_early_stopping_after_fifteen_rounds_without_improvement(rows, splits):
    history = rows.set_index("round_no").sort_index()
    best_round = history.validation_mse.idxmin()
    baseline_errors = splits["validation"][TARGET] - splits["train"][TARGET].mean()
    assert list(history.index) == list(range(1, min(best_round + 15, 100) + 1))
    assert list(history.index[history.is_best]) == [best_round]
    assert history.validation_mse[best_round] < (baseline_errors**2).mean()
    assert history.eval("0 < train_mae ** 2 <= train_mse").all()
    assert history.eval("0 < validation_mae ** 2 <= validation_mse").all()


@result_of(training.promote_forecast_model, "small")
def test_latest_version_is_promoted_and_both_versions_reload(rows, splits):
    assert rows.set_index("version").stage.to_dict() == {1: "Archived", 2: "Production"}
    assert list(rows.reloaded_mae) == pytest.approx(list(rows.test_mae))
    assert set(rows.feature_count) == {32}
    assert all(
        set(rows[f"{name}_count"]) == {len(split)} for name, split in splits.items()
    )


@result_of(evaluation.permutation_importance, "small")
def test_permutation_importance_ranks_all_features(rows, splits):
    ranked = rows.sort_values(["importance", "feature"], ascending=[False, True])
    assert sorted(ranked.feature) == sorted(MODEL_INPUTS)
    assert list(ranked["rank"]) == list(range(1, 33))
    assert list(ranked.is_top) == [True] * 15 + [False] * 17
    assert ranked.importance.iloc[0] > 0
    assert np.allclose(ranked.permuted_mae - ranked.baseline_mae, ranked.importance)
    assert set(ranked.test_count) == {len(splits["test"])}


@result_of(evaluation.recent_predictions, "small")
def test_recent_predictions_keeps_latest_rows_per_station(rows, splits):
    test = splits["test"].sort_values(["datetime_utc", "sensor_id"], ascending=False)
    test = test.assign(from_end=test.groupby("location_id").cumcount() + 1)
    recent = join_examples(rows, {"test": test})
    assert len(recent) == (test.from_end <= 500).sum() < len(test)
    assert (recent.recency == recent.from_end).all()


@result_of(evaluation.interval_coverage, "small")
def test_calibrated_interval_meets_minimum_coverage(rows, splits):
    assert sorted(rows.method) == ["calibrated", "mae"]
    assert rows.set_index("method").coverage["calibrated"] >= 0.85
    assert np.allclose(rows.coverage, rows.covered_count / len(splits["test"]))


@result_of(evaluation.forecast_ensemble, "small")
def test_blend_is_weighted_average_of_model_and_persistence(rows, splits):
    scored = join_examples(rows, splits)
    (weight,) = set(scored.weight)
    assert 0 <= weight <= 1
    expected = weight * scored.model_prediction + (1 - weight) * scored[PERSISTENCE]
    assert np.allclose(scored.blended, expected)
    assert_beats_baselines(scored, scored.blended, splits)


@result_of(evaluation.forecast_backtest, "small")
def test_backtest_trains_only_on_targets_known_before_cutoff(rows, splits, sample):
    ozone = sample(ENRICHED_MEASUREMENTS).query(
        f"parameter == 'o3' and unit == '{MASS_UNIT}'"
    )
    ozone = ozone.sort_values(["datetime_utc", "sensor_id"])[list(ROW_KEY)]
    ozone["known_at"] = ozone.groupby("location_id").datetime_utc.shift(-24)
    examples = pd.concat(splits.values()).merge(ozone)
    last_run_time = examples.datetime_utc.max().normalize() + pd.Timedelta(hours=8)
    assert sorted(last_run_time - rows.cutoff) == [
        pd.Timedelta(days=n) for n in (2, 3, 4)
    ]
    for fold in rows.itertuples():
        train = examples[examples.known_at < fold.cutoff]
        test = examples[(examples.datetime_utc - fold.cutoff).dt.days == 0]
        assert (fold.train_count, fold.test_count) == (len(train), len(test))
        assert fold.mean_mae == pytest.approx(mae(test[TARGET] - train[TARGET].mean()))
        assert fold.persistence_mae == pytest.approx(
            mae(test[TARGET] - test[PERSISTENCE])
        )
        assert fold.model_mae < fold.mean_mae


@result_of(per_station.station_forecast_models, "small")
def test_station_models_require_enough_history_and_beat_mean_baseline(rows, splits):
    scored = join_examples(rows, splits)
    train_counts = splits["train"].location_id.value_counts()
    assert len(scored) == splits["test"].location_id.map(train_counts).ge(100).sum()
    assert (scored.train_count == scored.location_id.map(train_counts)).all()
    baseline_errors = scored.actual - splits["train"][TARGET].mean()
    assert np.median(np.abs(scored.actual - scored.predicted)) < np.median(
        np.abs(baseline_errors)
    )


@result_of(evaluation.model_residual_histogram, "small")
def test_residual_histogram_counts_all_test_rows_in_fifty_bins(rows, splits):
    assert sorted(rows.bin) == list(range(50))
    assert rows.case_count.sum() == len(splits["test"])


@result_of(evaluation.model_error_by_range, "small")
def test_target_bins_include_all_values_except_maximum(rows, splits):
    target = splits["test"][TARGET]
    bin_counts, _ = np.histogram(
        target[target < target.max()], 9, (target.min(), target.max())
    )
    expected = {
        bin_index: count for bin_index, count in enumerate(bin_counts, start=1) if count
    }
    assert rows.set_index("bin").case_count.to_dict() == expected


@parametrize_queries(
    [scoring.forecast_next_day, scoring.forecast_alerts, stream_forecast_scoring],
    "small",
)
def test_forecasts_every_station_with_complete_features(query, rows, ready_stations):
    rows = rows.sort_values("location_id", ignore_index=True)
    common_columns = rows.columns.intersection(ready_stations.columns)
    pd.testing.assert_frame_equal(rows[common_columns], ready_stations[common_columns])
    assert np.isfinite(rows.predicted_max_o3_24h).all()


@result_of(scoring.forecast_next_day, "small")
def test_prediction_interval_is_derived_from_test_mae(rows):
    (test_mae,) = set(rows.test_mae)
    assert np.allclose(rows.upper_bound, rows.predicted_max_o3_24h + 1.96 * test_mae)
    assert np.allclose(
        rows.lower_bound, (rows.predicted_max_o3_24h - 1.96 * test_mae).clip(0)
    )


@result_of(scoring.forecast_alerts, "awkward")
def test_alerts_trigger_above_health_threshold(rows):
    assert rows.is_advance_warning.any()
    assert rows.is_alert.equals(rows.predicted_max_o3_24h > 140)
    assert rows.is_advance_warning.equals(rows.is_alert & (rows.value <= 140))


@parametrize_queries([*POOLED_MODELS, *OTHER_JOBS], "empty")
def test_returns_no_rows_without_examples(query, result):
    assert result.num_rows == 0
