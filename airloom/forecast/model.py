"""Base classes and training utilities shared by all forecast models."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import Any, ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from airloom.forecast.scaling import RangeScaler
from airloom.operators.matrices import map_rows
from airloom.sources.files import Directory

PREDICTED = "predicted"
MAX_STEPS = 100
EARLY_STOPPING_PATIENCE = 15

_WEIGHTS_FILE = "weights.json"


class Model(ABC):
    """A fitted model together with its scaler, so that features are scaled exactly once."""

    kind: ClassVar[str]
    scaler: RangeScaler

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column to a DataFrame of unscaled features."""

    @abstractmethod
    def save(self, directory: Directory) -> None:
        """Write the model, its scaler and its feature list to a new directory."""

    @classmethod
    @abstractmethod
    def load(cls, directory: Directory) -> "Model":
        """Load a model written by `save`."""


@dataclass(frozen=True)
class ArrayModel(Model):
    """A model backed by NumPy arrays, which each task applies to its batches of rows."""

    scaler: RangeScaler
    weights: dict[str, np.ndarray]

    @abstractmethod
    def predict_scaled(self, scaled_features: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of scaled features."""

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of unscaled features."""
        return self.predict_scaled(self.scaler.apply(features))

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PREDICTED, map_rows(self.scaler.features, self.predict))

    def save(self, directory: Directory) -> None:
        self.scaler.save(directory)
        directory.create_json(
            _WEIGHTS_FILE, {name: w.tolist() for name, w in self.weights.items()}
        )

    @classmethod
    def load(cls, directory: Directory) -> "ArrayModel":
        weights = {
            name: np.array(w) for name, w in directory.read_json(_WEIGHTS_FILE).items()
        }
        return cls(RangeScaler.load(directory), weights)


class FitResult(NamedTuple):
    """A fitted model with the hyperparameters and training metrics to record."""

    model: Model
    parameters: dict[str, Any]


@dataclass
class EarlyStopping:
    """Tracks validation loss during iterative training and keeps the best state.

    Training stops `patience` steps after the lowest loss. Any improvement counts, however small.
    """

    max_steps: int = MAX_STEPS
    patience: int = EARLY_STOPPING_PATIENCE
    losses: list[float] = field(default_factory=list)
    best_step: int = 0
    best_state: Any = None
    diverged: bool = False

    @property
    def stale_steps(self) -> int:
        """The number of steps since the loss last improved."""
        return len(self.losses) - self.best_step

    def record(self, loss: float, state: Any) -> None:
        """Record the result of a step. A non-finite loss stops training and is not recorded."""
        if not math.isfinite(loss):
            self.diverged = True
            return
        if loss < min(self.losses, default=math.inf):
            self.best_step, self.best_state = len(self.losses) + 1, state
        self.losses.append(loss)

    def is_done(self) -> bool:
        """Return whether training should stop."""
        patience_exhausted = self.stale_steps >= self.patience
        return self.diverged or patience_exhausted or len(self.losses) >= self.max_steps

    def best(self) -> Any:
        """Return the state with the lowest loss."""
        if not self.losses:
            raise FloatingPointError("the loss was not finite after the first step")
        return self.best_state

    def summary(self) -> dict[str, int]:
        """Return the early stopping settings, the number of steps run and the best step."""
        return {
            "max_steps": self.max_steps,
            "patience": self.patience,
            "steps_run": len(self.losses),
            "best_step": self.best_step,
        }
