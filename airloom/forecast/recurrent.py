"""Distributed training of the two-layer recurrent network using federated averaging.

Training examples are randomly partitioned. In each epoch, every partition starts from the global
weights and runs Adam over its own rows; the results are then averaged, weighted by row count
(McMahan et al., AISTATS 2017). An epoch is thus an ordinary Spark job that holds one batch in
memory at a time and can retry failed tasks. The same job also computes the validation loss of its
starting weights. Examples are scaled once and cached as matrices in the network's input format.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, spark_partition_id, stddev_pop

from airloom.forecast import layers
from airloom.forecast.examples import TRAIN, VALIDATION, Examples
from airloom.forecast.model import (
    MAX_STEPS,
    EARLY_STOPPING_PATIENCE,
    ArrayModel,
    EarlyStopping,
    FitResult,
)
from airloom.forecast.scaling import (
    RangeScaler,
    compute_scale_divisors,
    fit_with_quantiles,
)
from airloom.operators.matrices import as_blocks, sum_over_blocks
from airloom.plans.features import TARGET

# A single outlier can widen a feature's range until the network can barely distinguish its typical
# values. Network inputs are therefore rescaled by the range between these quantiles.
CLIP_QUANTILES = (0.05, 0.95)

_ADAM_DECAYS = (0.9, 0.999)
_ADAM_EPSILON = 1e-7

# The momentum of an inactive unit decays into subnormal floats, which are very slow on CPUs.
# Momentum below this threshold no longer affects the weights, so it is flushed to zero.
_MIN_MOMENTUM = 1e-20

# Each task processes up to this many partitions sequentially and returns only their summed results.
_PARTITIONS_PER_TASK = 8

# Column indices in a block: partition ID, training flag, evaluation flag, target and features.
_PARTITION = 0
_LEARNED_FROM = 1
_JUDGES = 2
_TARGET = 3
_INPUTS = slice(4, None)


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for training the recurrent network.

    The learning rate is halved after every `plateau_epochs` epochs without improvement. The
    partition count is derived from `partition_rows`, so progress per epoch is independent of the
    Spark configuration and the dataset size.
    """

    max_epochs: int = MAX_STEPS
    patience: int = EARLY_STOPPING_PATIENCE
    learning_rate: float = 1e-3
    min_learning_rate: float = 1e-7
    plateau_epochs: int = 7
    batch_rows: int = 128
    partition_rows: int = 25_000
    seed: int = 0


DEFAULT_SETTINGS = NetworkSettings()


class RecurrentModel(ArrayModel):
    """A recurrent network with layer weights, a `usual_range` per feature and a `target_scale`."""

    kind = "recurrent"

    def predict_scaled(self, scaled_features: np.ndarray) -> np.ndarray:
        mean, std = self.weights["target_scale"]
        return (
            mean
            + std
            * layers.forward(self.weights, self.network_inputs(scaled_features))[0]
        )

    def network_inputs(self, scaled_features: np.ndarray) -> np.ndarray:
        """Transform scaled features into inputs for the first layer.

        The arcsinh transform is roughly linear within `usual_range` and logarithmic outside it, so
        outliers remain distinguishable.
        """
        low, high = self.weights["usual_range"].T
        return np.arcsinh(
            2 * (scaled_features - low) / compute_scale_divisors(low, high) - 1
        )

    def network_target(self, target: np.ndarray) -> np.ndarray:
        """Standardise the target to the scale of the output layer."""
        mean, std = self.weights["target_scale"]
        return (target - mean) / std


class _WeightSlice(NamedTuple):
    """The position and shape of one weight array in the flattened weight vector."""

    entries: slice
    shape: tuple[int, ...]


@dataclass(frozen=True)
class _Learner:
    """The model and optimiser state that a task needs to run an epoch.

    The rows of `state` are the flattened weights and Adam's first and second moment estimates.
    """

    scaler: RangeScaler
    fixed_weights: layers.Weights
    settings: NetworkSettings
    layout: dict[str, _WeightSlice]
    state: np.ndarray
    updates: float = 0.0

    def model(self) -> RecurrentModel:
        """Return a model with the current weights."""
        return RecurrentModel(
            self.scaler, self._by_name(self.state[0]) | self.fixed_weights
        )

    def prepared(self, rows: np.ndarray) -> np.ndarray:
        """Scale the target and features of a block of shuffled examples for the network."""
        model = self.model()
        inputs = model.network_inputs(self.scaler.apply(rows[:, _INPUTS]))
        return np.column_stack(
            [rows[:, :_TARGET], model.network_target(rows[:, _TARGET]), inputs]
        )

    def after_epoch(self, blocks_df: DataFrame) -> tuple["_Learner", float]:
        """Run one epoch; return the averaged learner and the validation loss before the update."""
        sums = sum_over_blocks(blocks_df, self._learn_each, (4 + self.state.size,))
        squared_errors, eval_count, train_count, weighted_updates = sums[:4].tolist()
        state = sums[4:].reshape(self.state.shape) / train_count
        return (
            replace(self, updates=weighted_updates / train_count, state=state),
            squared_errors / eval_count,
        )

    def _learn_each(self, blocks: Iterator[np.ndarray]) -> np.ndarray | int:
        partitions = groupby(blocks, lambda block: int(block[0, _PARTITION]))
        return sum(
            self._learn(partition_id, group) for partition_id, group in partitions
        )

    def _learn(self, partition_id: int, blocks: Iterator[np.ndarray]) -> np.ndarray:
        rng = np.random.default_rng(
            [self.settings.seed, round(self.updates), partition_id]
        )
        state = self.state.astype(np.float32)
        updates = self.updates
        state[1, np.abs(state[1]) < _MIN_MOMENTUM] = 0
        initial_weights = self._by_name(state[0].copy())
        weights = self._by_name(state[0])
        _, target_std = self.fixed_weights["target_scale"]
        squared_errors = eval_count = train_count = 0
        for block in blocks:
            train_rows, eval_rows = (
                block[block[:, flag] == 1] for flag in (_LEARNED_FROM, _JUDGES)
            )
            errors = (
                layers.forward(initial_weights, eval_rows[:, _INPUTS])[0]
                - eval_rows[:, _TARGET]
            )
            squared_errors += np.sum((target_std * errors.astype(np.float64)) ** 2)
            eval_count = eval_count + len(eval_rows)
            train_count = train_count + len(train_rows)
            inputs = train_rows[:, _INPUTS]
            target = train_rows[:, _TARGET]
            steps = max(1, round(len(train_rows) / self.settings.batch_rows))
            for batch_idx in filter(
                len, np.array_split(rng.permutation(len(train_rows)), steps)
            ):
                _, gradients = layers.compute_loss_and_gradients(
                    weights, inputs[batch_idx], target[batch_idx], rng
                )
                updates += 1
                self._adam_step(state, gradients, updates)
        totals = [squared_errors, eval_count, train_count, train_count * updates]
        return np.concatenate([totals, train_count * state.ravel().astype(np.float64)])

    def _adam_step(
        self, state: np.ndarray, gradients: layers.Weights, updates: float
    ) -> None:
        flat_gradient = np.zeros_like(state[0])
        for name, gradient in gradients.items():
            flat_gradient[self.layout[name].entries] = gradient.ravel()
        weights, first_moment, second_moment = state
        beta1, beta2 = _ADAM_DECAYS
        first_moment += (1 - beta1) * (flat_gradient - first_moment)
        second_moment += (1 - beta2) * (flat_gradient**2 - second_moment)
        bias_correction = (1 - beta2**updates) ** 0.5 / (1 - beta1**updates)
        step_size = self.settings.learning_rate * bias_correction
        weights -= step_size * first_moment / (np.sqrt(second_moment) + _ADAM_EPSILON)

    def _by_name(self, flat_weights: np.ndarray) -> layers.Weights:
        return {
            name: flat_weights[spec.entries].reshape(spec.shape)
            for name, spec in self.layout.items()
        }


def fit_recurrent(
    examples: Examples, settings: NetworkSettings = DEFAULT_SETTINGS
) -> FitResult:
    """Train until the validation loss stops improving, and keep the weights of the best epoch."""
    early_stopping = EarlyStopping(settings.max_epochs, settings.patience)
    learning_rates = []
    learner = _init_learner(examples, settings)
    num_partitions = math.ceil(examples.counts[TRAIN] / settings.partition_rows)
    num_cores = examples.rows.sparkSession.sparkContext.defaultParallelism
    # Unlike a written table, a cache preserves partitioning. Lost partitions recompute identically.
    cached_df = as_blocks(
        _shuffle_examples(examples, settings.seed, num_partitions), learner.prepared
    ).persist()
    try:
        # Materialise the cache first so that coalesce can group partitions by executor locality.
        cached_df.count()
        blocks_df = cached_df.coalesce(
            num_cores * math.ceil(num_partitions / (num_cores * _PARTITIONS_PER_TASK))
        )
        learner, _ = learner.after_epoch(blocks_df)
        while not early_stopping.is_done():
            learning_rates.append(learner.settings.learning_rate)
            learner = replace(
                learner,
                settings=_reduce_lr_on_plateau(learner.settings, early_stopping),
            )
            next_learner, loss = learner.after_epoch(blocks_df)
            early_stopping.record(loss, learner.model())
            learner = next_learner
    finally:
        cached_df.unpersist()

    history = {
        "validation_mse": early_stopping.losses,
        "learning_rates": learning_rates,
    }
    return FitResult(
        early_stopping.best(), asdict(settings) | early_stopping.summary() | history
    )


def _init_learner(examples: Examples, settings: NetworkSettings) -> _Learner:
    scaler, quantile_range = fit_with_quantiles(examples, CLIP_QUANTILES)
    mean, std = examples.split(TRAIN).agg(avg(TARGET), stddev_pop(TARGET)).first()
    weights = layers.initialize_weights(
        len(examples.features), np.random.default_rng(settings.seed)
    )
    flat_weights = np.concatenate([param.ravel() for param in weights.values()])
    end_offsets = accumulate(param.size for param in weights.values())
    layout = {
        name: _WeightSlice(slice(end - param.size, end), param.shape)
        for (name, param), end in zip(weights.items(), end_offsets, strict=True)
    }
    return _Learner(
        scaler=scaler,
        fixed_weights={
            "usual_range": quantile_range,
            "target_scale": np.array([mean, std or 1]),
        },
        settings=settings,
        layout=layout,
        state=np.stack(
            [flat_weights, np.zeros_like(flat_weights), np.zeros_like(flat_weights)]
        ),
    )


def _shuffle_examples(examples: Examples, seed: int, num_partitions: int) -> DataFrame:
    """Return shuffled rows with partition ID, training and evaluation flags, target and features.

    Evaluation uses the validation split, falling back to the training split if it is empty.
    """
    split = col("split")
    is_eval = split == (VALIDATION if examples.counts[VALIDATION] else TRAIN)
    flags = (split == TRAIN).alias("_learned_from"), is_eval.alias("_judges")
    shuffled_df = examples.shuffled(
        TRAIN, VALIDATION, seed=seed, partitions=num_partitions
    )
    partition_id = spark_partition_id().alias("_partition")
    return shuffled_df.select(partition_id, *flags, TARGET, *examples.features)


def _reduce_lr_on_plateau(
    settings: NetworkSettings, early_stopping: EarlyStopping
) -> NetworkSettings:
    epochs_since_best = early_stopping.stale_steps
    if not epochs_since_best or epochs_since_best % settings.plateau_epochs:
        return settings
    reduced_lr = max(settings.learning_rate / 2, settings.min_learning_rate)
    return replace(settings, learning_rate=reduced_lr)
