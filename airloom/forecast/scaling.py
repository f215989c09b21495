"""Min-max feature scaling, fitted on the training split."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, zeroifnull

from airloom.forecast.examples import TRAIN, Examples
from airloom.operators.matrices import histograms
from airloom.plans.features import ROW_KEY, TARGET
from airloom.plans.network import Network
from airloom.sources.files import Directory
from airloom.sources.warehouse import FORECAST, Warehouse

# A feature with a smaller range is treated as constant: it is shifted to 0 but not rescaled.
MIN_RANGE = 1e-12

_SCALER_FILE = "scaler.json"


def compute_scale_divisors(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return each feature's min-max divisor: its range, or 1 if the feature is constant."""
    return np.where(high - low < MIN_RANGE, 1.0, high - low)


@dataclass(frozen=True)
class RangeScaler:
    """A min-max scaler that maps each feature's `low` to 0 and `high` to 1, without clipping."""

    features: list[str]
    low: list[float]
    high: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "RangeScaler":
        """Compute each feature's min and max in one pass. All-null features are left unscaled."""
        min_max_exprs = (
            array(*(zeroifnull(agg_fn(name)).cast("double") for name in features))
            for agg_fn in (F.min, F.max)
        )
        return cls(list(features), *train_df.agg(*min_max_exprs).first())

    @classmethod
    def load(cls, directory: Directory) -> "RangeScaler":
        """Load a saved scaler from a directory."""
        return cls(**directory.read_json(_SCALER_FILE))

    def save(self, directory: Directory) -> None:
        """Save the feature list and min/max values for scoring."""
        directory.create_json(_SCALER_FILE, asdict(self))

    def columns(self) -> list[Column]:
        """Return the scaled feature columns, aliased to their original names."""
        scaling_params = zip(
            self.features, self.low, self._divisors().tolist(), strict=True
        )
        return [
            ((col(name) - low) / divisor).alias(name)
            for name, low, divisor in scaling_params
        ]

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Scale a matrix that has one column per feature."""
        return (matrix - self.low) / self._divisors()

    def undo(self, scaled_features: np.ndarray) -> np.ndarray:
        """Invert `apply`, restoring the features to their original scale."""
        return scaled_features * self._divisors() + self.low

    def _divisors(self) -> np.ndarray:
        return compute_scale_divisors(np.array(self.low), np.array(self.high))


def fit_with_quantiles(
    examples: Examples, probabilities: Sequence[float]
) -> tuple[RangeScaler, np.ndarray]:
    """Fit a scaler and compute each feature's scaled approximate quantiles in the same pass."""
    feature_hists = histograms(examples.split(TRAIN).select(*examples.features))
    low = [float(hist.low[0]) for hist in feature_hists]
    high = [float(hist.high[-1]) for hist in feature_hists]
    scaler = RangeScaler(list(examples.features), low, high)
    return (
        scaler,
        scaler.apply(
            np.column_stack(
                [hist.near_quantiles(probabilities) for hist in feature_hists]
            )
        ).T,
    )


def minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale all ozone examples using only training statistics, and save the scaler for scoring."""
    examples = Examples.of_ozone(Network.from_folder(spark, data_dir))
    scaler = RangeScaler.fit(examples.split(TRAIN), examples.features)
    scaled_df = examples.rows.select(*ROW_KEY, "split", *scaler.columns(), TARGET)
    if not examples.counts[TRAIN]:
        return scaled_df.limit(0)
    scaler.save(
        Directory(spark, Warehouse.scratch(spark).path(FORECAST, "ozone_scaler"))
    )
    return scaled_df
