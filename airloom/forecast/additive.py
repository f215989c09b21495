"""The default forecast model: an additive model with one piecewise-linear curve per feature.

Knots are placed at quantiles of the training data. Each curve is constant beyond its outermost
knots, which limits the effect of outliers and error codes in the inputs. The model is linear in
the knot heights, so a single pass over the examples yields a Gram matrix that gives the squared
error for any coefficients. Optimization and early stopping therefore need no further passes. The
matrix is about 200 x 200 regardless of the number of examples.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from airloom.forecast.examples import TRAIN, VALIDATION, Examples
from airloom.forecast.model import PREDICTED, ArrayModel, EarlyStopping, FitResult
from airloom.forecast.scaling import RangeScaler, fit_with_quantiles
from airloom.functions.numbers import MIN_SPREAD
from airloom.operators.matrices import sum_over_batches
from airloom.plans.features import TARGET

KNOT_QUANTILES = (0.001, 0.02, 0.25, 0.5, 0.75, 0.9, 0.98, 0.999)
L2_PENALTY = 1e-3

_MEDIAN_KNOT = KNOT_QUANTILES.index(0.5)


class AdditiveModel(ArrayModel):
    """Additive model with an `intercept` and per-feature `knots`, `heights` and `if_missing`."""

    kind = "additive"

    def predict_scaled(self, scaled: np.ndarray) -> np.ndarray:
        predictions = np.full(len(scaled), self.weights["intercept"])
        curves = (self.weights[key] for key in ("knots", "heights", "if_missing"))
        for values, knots, heights, if_missing in zip(scaled.T, *curves, strict=True):
            predictions += np.where(
                np.isnan(values), if_missing, np.interp(values, knots, heights)
            )
        return predictions

    def score(self, df: DataFrame) -> DataFrame:
        knots = self.scaler.undo(self.weights["knots"].T).T
        heights = self.weights["heights"]
        if_missing = self.weights["if_missing"]
        curves = map(
            _interpolate_curve, self.scaler.features, knots, heights, if_missing
        )
        return df.withColumn(
            PREDICTED, sum(curves, lit(float(self.weights["intercept"])))
        )


def _interpolate_curve(
    feature: str, knots: np.ndarray, heights: np.ndarray, if_missing: float
) -> Column:
    """Build an expression that linearly interpolates a feature's curve between unscaled knots."""
    value = f"double(`{feature}`)"
    when_clauses = " ".join(
        f"WHEN {value} < {x1}D "
        f"THEN {y0}D + ({value} - {x0}D) * {(y1 - y0) / (x1 - x0)}D"
        for (x0, y0), (x1, y1) in pairwise(zip(knots, heights, strict=True))
        if x0 < x1
    )
    return expr(
        f"CASE WHEN {value} IS NULL OR isnan({value}) THEN {if_missing}D "
        f"WHEN {value} <= {knots[0]}D THEN {heights[0]}D {when_clauses} ELSE {heights[-1]}D END"
    )


@dataclass(frozen=True)
class _Basis:
    """The model's basis functions: an intercept, ramps between knots and missing indicators."""

    scaler: RangeScaler
    knots: np.ndarray

    @property
    def has_ramp(self) -> np.ndarray:
        return np.diff(self.knots) > MIN_SPREAD

    @property
    def size(self) -> int:
        return 1 + int(self.has_ramp.sum()) + len(self.knots)

    def expand(self, features: np.ndarray) -> np.ndarray:
        """Return the transposed design matrix: a row per basis function, a column per example."""
        scaled = np.ascontiguousarray(self.scaler.apply(features).T)
        is_missing = np.isnan(scaled)
        imputed = np.where(is_missing, self.knots[:, [_MEDIAN_KNOT]], scaled)
        feature_idx, knot_idx = np.nonzero(self.has_ramp)
        start = self.knots[feature_idx, knot_idx, None]
        end = self.knots[feature_idx, knot_idx + 1, None]
        ramps = imputed[feature_idx]
        ramps -= start
        ramps *= 1 / (end - start)
        return np.vstack(
            [np.ones(len(features)), ramps.clip(0, 1, out=ramps), is_missing]
        )

    def model(self, coefficients: np.ndarray) -> AdditiveModel:
        """Build an `AdditiveModel` from the basis coefficients."""
        increments = np.zeros_like(self.knots)
        increments[:, 1:][self.has_ramp] = coefficients[1 : -len(self.knots)]
        heights = increments.cumsum(axis=1)
        weights = {
            "intercept": np.array(coefficients[0]),
            "knots": self.knots,
            "heights": heights,
            "if_missing": heights[:, _MEDIAN_KNOT] + coefficients[-len(self.knots) :],
        }
        return AdditiveModel(self.scaler, weights)


class AdditiveOptimizer:
    """Conjugate gradient optimizer for the additive model. Requires a non-empty training split.

    Scaling, knots and coefficient updates use only the training split. Early stopping monitors
    the validation loss, or the training loss if the validation split is empty.
    """

    def __init__(self, examples: Examples, penalty: float = L2_PENALTY):
        self._examples = examples
        self._penalty = penalty
        self._basis = _Basis(*fit_with_quantiles(examples, KNOT_QUANTILES))
        size = self._basis.size + 1
        self._products = self._sum_by_split(lambda terms: terms @ terms.T, (size, size))
        self._path: list[np.ndarray] = []
        self.stopping = EarlyStopping()

        train_gram, validation_gram = self._products
        eval_gram = validation_gram if validation_gram[0, 0] else train_gram
        for coefficients in _conjugate_gradient_steps(train_gram, penalty):
            self.stopping.record(
                _mean_squared_error(eval_gram, coefficients), coefficients
            )
            if not self.stopping.diverged:
                self._path.append(coefficients)
            if self.stopping.is_done():
                break

    def fit(self) -> FitResult:
        """Return the model from the iteration with the lowest validation loss."""
        parameters = {"penalty": self._penalty, **self.stopping.summary()}
        return FitResult(self._basis.model(self.stopping.best()), parameters)

    def mean_squared_errors(self) -> np.ndarray:
        """Return the MSE per iteration, with one row for training and one for validation."""
        return np.array(
            [
                [_mean_squared_error(gram, c) for c in self._path]
                for gram in self._products
            ]
        )

    def mean_absolute_errors(self) -> np.ndarray:
        """Return the MAE, shaped like `mean_squared_errors`. Takes one extra pass in total."""
        residual_weights = np.array(
            [np.append(coefficients, -1) for coefficients in self._path]
        )
        error_sums = self._sum_by_split(
            lambda t: np.abs(residual_weights @ t).sum(axis=1), (len(residual_weights),)
        )
        return error_sums / self._products[:, 0, :1]

    def _sum_by_split(
        self, agg_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum `agg_fn` over batches of basis terms and targets, for training and for validation."""
        basis = self._basis

        def aggregate_batch(batch: np.ndarray) -> np.ndarray:
            terms = np.vstack([basis.expand(batch[:, 2:]), batch[:, 1]])
            is_train = batch[:, 0] == 1
            return np.stack(
                [agg_fn(terms.compress(mask, 1)) for mask in (is_train, ~is_train)]
            )

        columns = [
            (col("split") == TRAIN).alias("is_train"),
            TARGET,
            *self._examples.features,
        ]
        df = self._examples.split(TRAIN, VALIDATION).select(*columns)
        return sum_over_batches(df, aggregate_batch, (2, *shape))


def fit_additive(examples: Examples, penalty: float = L2_PENALTY) -> FitResult:
    """Fit the additive model in two passes over the examples."""
    return AdditiveOptimizer(examples, penalty).fit()


def _mean_squared_error(gram: np.ndarray, coefficients: np.ndarray) -> float:
    residual_weights = np.append(coefficients, -1)
    return float(np.maximum(residual_weights @ gram @ residual_weights / gram[0, 0], 0))


def _conjugate_gradient_steps(gram: np.ndarray, penalty: float) -> Iterator[np.ndarray]:
    """Yield the coefficients after each iteration of ridge regression on standardized terms."""
    moments = gram / gram[0, 0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    variances = np.diag(covariance)[:-1]
    stddevs = np.sqrt(np.where(variances > MIN_SPREAD, variances, np.inf))
    system_matrix = covariance[:-1, :-1] / np.outer(
        stddevs, stddevs
    ) + penalty * np.eye(len(stddevs))

    solution = np.zeros(len(stddevs))
    direction = residual = covariance[:-1, -1] / stddevs
    while True:
        if np.abs(residual).max() > MIN_SPREAD:
            matvec = system_matrix @ direction
            step_size = (residual @ residual) / (direction @ matvec)
            solution = solution + step_size * direction
            new_residual = residual - step_size * matvec
            direction = (
                new_residual
                + (new_residual @ new_residual) / (residual @ residual) * direction
            )
            residual = new_residual
        slopes = solution / stddevs
        yield np.append(means[-1] - means[:-1] @ slopes, slopes)
