"""Tests for additive model scoring with column expressions, against hand-computed values."""

import math

import numpy as np
import pytest

from airloom.forecast.additive import AdditiveModel
from airloom.forecast.scaling import RangeScaler

# `level` has knots at 10, 20 and 30; `flag` has a duplicate knot; `constant` never varied in training.
MODEL = AdditiveModel(
    RangeScaler(["level", "flag", "constant"], [10.0, 0.0, 5.0], [30.0, 1.0, 5.0]),
    {
        "intercept": np.array(100.0),
        "knots": np.array([[0, 0.5, 1], [0, 0, 1], [0, 0, 0]]),
        "heights": np.array([[0, 4, -2], [0, 0, 1e-5], [0, 0, 0]]),
        "if_missing": np.array([7.0, -3.0, 0.0]),
    },
)

CASES = [
    ((15.0, 0, 5.0), 102),
    ((20.0, 1, 9.0), 104.00001),
    ((25.0, 0, -9.0), 101),
    ((-999.0, 0, 5.0), 100),
    ((math.inf, 0, 5.0), 98),
    ((math.nan, None, 5.0), 104),
    ((None, 0, None), 107),
]


def test_interpolates_linearly_between_knots_and_clamps_outside_range(spark, capsys):
    features, expected = zip(*CASES, strict=True)
    scored_df = MODEL.score(
        spark.createDataFrame(features, "level double, flag int, constant double")
    )
    assert [row.predicted for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-9
    )
    assert MODEL.predict(np.array(features, float)) == pytest.approx(expected, abs=1e-9)
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out
