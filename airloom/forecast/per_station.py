"""A separate linear ozone forecast for every station.

A station's examples are never collected in one place. Each task aggregates its rows into partial
Gram matrices per station, which are then shuffled by station, merged and solved on the executors.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from airloom.forecast.examples import TEST, TRAIN, VALIDATION, Examples
from airloom.forecast.linear import solve_ridge, compute_gram_matrix
from airloom.forecast.model import PREDICTED
from airloom.forecast.scaling import compute_scale_divisors
from airloom.functions.errors import error_metrics
from airloom.operators.matrices import pack_columns, unpack_to_matrix
from airloom.plans.features import ROW_KEY, TARGET
from airloom.plans.network import Network
from airloom.sources.scratch import scratch_scope
from airloom.sources.warehouse import FORECAST, Warehouse

MIN_TRAIN_EXAMPLES = 100

# Each station uses the penalty that minimises its own validation error.
L2_PENALTIES = (0.003, 0.01, 0.03, 0.1, 0.3, 1.0)

_STATIONS_PER_BATCH = 256
_SUMS_SCHEMA = (
    "location_id bigint, products array<double>, low array<double>, high array<double>"
)
_MODELS_SCHEMA = """
    location_id bigint, train_count bigint, penalty double,
    low array<double>, divisors array<double>, intercept double, slopes array<double>
"""


class _Sums(NamedTuple):
    """A station's partial aggregate: train and validation Gram matrices, and train min/max."""

    location_id: int
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def plus(self, other: "_Sums") -> "_Sums":
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return _Sums(self.location_id, self.products + other.products, low, high)


def fit_per_station(examples: Examples) -> DataFrame:
    """Fit a scaler and ridge regression per station with enough training data, one row each."""
    input_cols = ("is_train", TARGET, *examples.features)
    return (
        examples.split(TRAIN, VALIDATION)
        .withColumn("is_train", col("split") == TRAIN)
        .select("location_id", pack_columns(input_cols).alias("inputs"))
        .sortWithinPartitions("location_id")
        .mapInArrow(partial(_compute_partial_sums, width=len(input_cols)), _SUMS_SCHEMA)
        .repartition("location_id")
        .sortWithinPartitions("location_id")
        .mapInArrow(_solve_stations, _MODELS_SCHEMA)
    )


def score_per_station(
    df: DataFrame, models_df: DataFrame, features: tuple[str, ...]
) -> DataFrame:
    """Add `train_count` and `predicted` from each station's model, dropping stations without one.

    Inputs are clipped to the station's training range, since a short history cannot support
    extrapolation.
    """
    terms = (
        f"slopes[{i}] * least(greatest((`{name}` - low[{i}]) / divisors[{i}], 0), 1)"
        for i, name in enumerate(features)
    )
    prediction = expr(" + ".join(["intercept", *terms])).alias(PREDICTED)
    return df.join(models_df, "location_id").select(
        *df.columns, "train_count", prediction
    )


def train_per_station(examples: Examples, warehouse: Warehouse) -> DataFrame:
    """Fit and store the stations' models and their test errors; return the test predictions."""
    models_df = warehouse.overwrite(
        warehouse.table(FORECAST, "station_models"),
        fit_per_station(examples).withColumn("features", lit(list(examples.features))),
    )
    scored_df = score_per_station(examples.split(TEST), models_df, examples.features)
    predictions_df = scored_df.select(
        *ROW_KEY, "train_count", col(TARGET).alias("actual"), PREDICTED
    )
    predictions_df = warehouse.overwrite(
        warehouse.table(FORECAST, "station_model_tests"), predictions_df
    )
    metrics_df = predictions_df.groupBy("location_id").agg(
        *error_metrics(col("actual"), col(PREDICTED))
    )
    warehouse.overwrite(warehouse.table(FORECAST, "station_model_errors"), metrics_df)
    return predictions_df


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    partial_sums = (
        sums for batch in batches for sums in _compute_batch_sums(batch, width)
    )
    return _to_batches(sums._asdict() for sums in _merge_sums_by_station(partial_sums))


def _solve_stations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_sums = (
        _Sums(location_id.as_py(), *(array.values.to_numpy() for array in arrays))
        for batch in batches
        for location_id, *arrays in zip(*batch.columns, strict=True)
    )
    return _to_batches(
        filter(None, map(_fit_station_model, _merge_sums_by_station(partial_sums)))
    )


def _compute_batch_sums(batch: pa.RecordBatch, width: int) -> Iterator[_Sums]:
    location_ids, offsets = np.unique(
        batch["location_id"].to_numpy(), return_index=True
    )
    rows_by_station = np.split(unpack_to_matrix(batch["inputs"], width), offsets[1:])
    for location_id, rows in zip(location_ids, rows_by_station, strict=True):
        train, validation = rows[rows[:, 0] == 1], rows[rows[:, 0] == 0]
        grams = [
            compute_gram_matrix(split[:, 2:], split[:, 1])
            for split in (train, validation)
        ]
        low = train[:, 2:].min(0, initial=np.inf)
        high = train[:, 2:].max(0, initial=-np.inf)
        yield _Sums(int(location_id), np.ravel(grams), low, high)


def _merge_sums_by_station(sorted_sums: Iterable[_Sums]) -> Iterator[_Sums]:
    return (
        reduce(_Sums.plus, group)
        for _, group in groupby(sorted_sums, attrgetter("location_id"))
    )


def _fit_station_model(sums: _Sums) -> dict | None:
    num_terms = len(sums.low) + 2
    unscaled_grams = sums.products.reshape(2, num_terms, num_terms)
    train_count = int(unscaled_grams[0, 0, 0])
    if train_count < MIN_TRAIN_EXAMPLES:
        return None

    # Scaling is linear in [1, features, target], so it can be applied to the Gram matrices.
    divisors = compute_scale_divisors(sums.low, sums.high)
    scaling_matrix = np.diag([1.0, *(1 / divisors), 1.0])
    scaling_matrix[1:-1, 0] = -sums.low / divisors
    train_gram, validation_gram = scaling_matrix @ unscaled_grams @ scaling_matrix.T

    def validation_error(penalty: float) -> float:
        residual_weights = np.append(solve_ridge(train_gram, penalty), -1)
        return residual_weights @ validation_gram @ residual_weights

    penalty = min(L2_PENALTIES, key=validation_error)
    coefficients = solve_ridge(train_gram, penalty)
    return {
        "location_id": sums.location_id,
        "train_count": train_count,
        "penalty": penalty,
        "low": sums.low,
        "divisors": divisors,
        "intercept": coefficients[0],
        "slopes": coefficients[1:],
    }


def _to_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(batch))
        for batch in batched(rows, _STATIONS_PER_BATCH)
    )


def station_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test a separate ozone forecast for every station with enough history."""
    warehouse = Warehouse.scratch(spark)
    network = Network.from_folder(spark, data_dir)
    with scratch_scope(spark):
        return train_per_station(Examples.of_ozone(network), warehouse)
