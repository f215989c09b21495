"""Test model evaluation tables on small synthetic inputs with hand-computed expected values."""

import numpy as np
import pytest

from airloom.forecast import evaluation, scaling, scoring
from airloom.forecast.examples import TEST, VALIDATION, Examples
from airloom.forecast.examples_sql import OZONE_EXAMPLES
from airloom.forecast.linear import LinearModel
from airloom.forecast.scaling import RangeScaler
from airloom.plans.features import MODEL_INPUTS, TARGET
from airloom.sources.files import Directory
from airloom.sources.warehouse import FORECAST, Warehouse
from tests.comparing import run_sql
from tests.made_up import at, make_df

# This model returns the `guess` column unchanged as its prediction.
IDENTITY_MODEL = LinearModel(
    RangeScaler(["guess"], [0.0], [1.0]), {"coefficients": np.array([0.0, 1.0])}
)

SCHEMA = f"""
    split string, guess double, {TARGET} double, rolling_max_24h double,
    location_id bigint, sensor_id bigint, datetime_utc timestamp_ltz, parameter string, unit string
"""


def make_examples(spark, validation_rows, test_rows):
    rows = [(VALIDATION, *row) for row in validation_rows] + [
        (TEST, *row) for row in test_rows
    ]
    return Examples(make_df(spark, rows, SCHEMA), ("guess",))


def test_prediction_interval_half_widths_and_coverage(spark):
    examples = make_examples(
        spark, [(50, 50 + n) for n in range(1, 21)], [(50, 51), (50, 48), (50, 65)]
    )
    coverage_rows = evaluation.measure_coverage(IDENTITY_MODEL, examples).collect()
    assert {
        row.method: (row.half_width, row.covered_count) for row in coverage_rows
    } == {
        "mae": (pytest.approx(1.96 * 6), 2),
        "calibrated": (19, 3),
    }


@pytest.mark.parametrize(
    ("actuals", "weight"), [((13, 16), 0.3), ((40, 60), 1), ((0, 0), 0)]
)
def test_blend_weight_minimizes_validation_error(spark, actuals, weight):
    examples = make_examples(
        spark, [(20, actuals[0], 10), (30, actuals[1], 10)], [(200, 0, 100)]
    )
    (blend,) = evaluation.blend_with_persistence(IDENTITY_MODEL, examples).collect()
    assert (blend.weight, blend.blended) == pytest.approx((weight, 100 + 100 * weight))


def test_assigns_residuals_to_histogram_bins(spark):
    examples = make_examples(
        spark, [], [(100, 100 + error) for error in (-50, -49, -47, 1, 50)]
    )
    histogram_df = (
        evaluation.bin_residuals(IDENTITY_MODEL, examples)
        .where("case_count > 0")
        .orderBy("bin")
    )
    assert [row[2:] for row in histogram_df.collect()] == [
        (0, -50, -48, 2, -19),
        (1, -48, -46, 1, -19),
        (25, 0, 2, 1, -19),
        (49, 48, 50, 1, -19),
    ]


def test_averages_errors_by_target_range(spark):
    examples = make_examples(spark, [], [(2, 0), (5, 9), (52, 45), (0, 90)])
    binned_errors_df = evaluation.bin_errors_by_level(IDENTITY_MODEL, examples).orderBy(
        "bin"
    )
    assert [row[2:] for row in binned_errors_df.collect()] == [
        (1, 5, 2, 3),
        (5, 45, 1, 7),
    ]


def test_alerts_include_current_and_predicted_categories(spark):
    schema = f"""
        location_id bigint, value double, {scoring.FORECAST_COLUMN} double,
        datetime_utc timestamp_ltz, location_name string
    """
    forecasts_df = make_df(
        spark, [(1, 108, 170.5, at(0)), (2, 401, 140, at(0))], schema
    )
    classified_rows = (
        scoring.classify_forecasts(forecasts_df).orderBy("location_id").collect()
    )
    categories = [
        (row.current_category, row.predicted_category) for row in classified_rows
    ]
    assert categories == [("Good", "Unhealthy"), ("Hazardous", "Moderate")]


def test_saved_scaler_uses_train_split_min_and_max(data_sets, warehouse, monkeypatch):
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    scaling.minmax_scaled(*data_sets["tiny"])
    scaler = RangeScaler.load(
        Directory(warehouse.spark, warehouse.path(FORECAST, "ozone_scaler"))
    )
    examples = run_sql(OZONE_EXAMPLES, data_sets["tiny"].folder).to_pandas()
    train = examples.query("split == 'train'")[list(MODEL_INPUTS)]
    assert scaler.features == list(MODEL_INPUTS)
    assert [*scaler.low, *scaler.high] == pytest.approx([*train.min(), *train.max()])
