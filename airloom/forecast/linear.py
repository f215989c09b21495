"""An interpretable linear forecast model, fitted from a Gram matrix computed in one pass."""

from operator import mul

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airloom.forecast.examples import TRAIN, Examples
from airloom.forecast.model import PREDICTED, ArrayModel, FitResult
from airloom.forecast.scaling import RangeScaler
from airloom.operators.matrices import sum_over_batches
from airloom.plans.features import TARGET

L2_PENALTY = 0.001


class LinearModel(ArrayModel):
    """A linear model whose `coefficients` hold the intercept, then one slope per scaled feature."""

    kind = "linear"

    def predict_scaled(self, scaled_features: np.ndarray) -> np.ndarray:
        intercept, *slopes = self.weights["coefficients"]
        return intercept + scaled_features @ slopes

    def score(self, df: DataFrame) -> DataFrame:
        intercept, *slopes = self.weights["coefficients"].tolist()
        terms = map(mul, self.scaler.columns(), slopes)
        return df.withColumn(PREDICTED, sum(terms, lit(intercept)))


def compute_gram_matrix(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of `[1, features, target]`, which is additive across batches."""
    augmented = np.column_stack([np.ones(len(target)), features, target])
    return augmented.T @ augmented


def solve_ridge(gram_matrix: np.ndarray, penalty: float) -> np.ndarray:
    """Return the intercept and slopes that minimise MSE + `penalty` * sum of squared slopes."""
    moments = gram_matrix / gram_matrix[0, 0]
    penalty_matrix = np.diag([0.0] + [penalty] * (len(gram_matrix) - 2))
    return np.linalg.solve(moments[:-1, :-1] + penalty_matrix, moments[:-1, -1])


def fit_linear(examples: Examples, penalty: float = L2_PENALTY) -> FitResult:
    """Fit ridge regression in closed form on the scaled training examples."""
    train_df = examples.split(TRAIN)
    scaler = RangeScaler.fit(train_df, examples.features)
    gram_matrix = sum_over_batches(
        train_df.select(TARGET, *examples.features),
        lambda batch: compute_gram_matrix(scaler.apply(batch[:, 1:]), batch[:, 0]),
        (len(examples.features) + 2,) * 2,
    )
    model = LinearModel(scaler, {"coefficients": solve_ridge(gram_matrix, penalty)})
    return FitResult(model, {"penalty": penalty})
