"""Apply NumPy functions to DataFrame partitions, one Arrow batch at a time."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

import airloom

# Pickle task functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(airloom)

# Target rows per matrix, small enough to fit in the CPU cache.
_MATRIX_ROWS = 1024

# Per-task arrays are split into chunks of this many entries; one task sums each chunk.
_CHUNK_ENTRIES = 2048
_CHUNK_SCHEMA = "start bigint, piece array<double>"

# Dropping a double's low bits keeps its sign, exponent and 5 mantissa bits (32 buckets each).
_BUCKET_BITS_DROPPED = 47
_BUCKET_SCHEMA = "column bigint, bucket bigint, low double, high double, count bigint"


class Histogram(NamedTuple):
    """The minimum, maximum and count of each bucket, in ascending order."""

    low: np.ndarray
    high: np.ndarray
    counts: np.ndarray

    def near_quantiles(self, probabilities: Sequence[float]) -> np.ndarray:
        """Approximate each quantile by the minimum of the bucket that contains it."""
        cumulative = self.counts.cumsum()
        return self.low[
            np.searchsorted(cumulative, np.multiply(probabilities, cumulative[-1]))
        ]


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack numeric columns into one array of doubles, which transfers to Python much faster."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def unpack_to_matrix(rows: pa.ListArray, width: int) -> np.ndarray:
    """Convert a batch of rows from `pack_columns` to a matrix, with nulls as NaN."""
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), width)


def map_rows(
    columns: Sequence[str], func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply `func` to `columns` as a vectorized UDF that maps a matrix to one double per row."""

    def apply(rows: pa.Array) -> pa.Array:
        return pa.array(func(unpack_to_matrix(rows, len(columns))), pa.float64())

    return arrow_udf(apply, "double")(pack_columns(columns))


def sum_over_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[np.ndarray]], np.ndarray | int],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `summarize` to each partition's matrices and sum the results, each of shape `shape`.

    The sum runs on the executors, so the driver receives one array regardless of the task count.
    """
    summarizer = _make_chunked_summarizer(
        lambda batches: summarize(_split_batches(batches)), shape
    )
    return _sum_chunks(_map_matrices(df, summarizer, _CHUNK_SCHEMA), shape)


def as_blocks(
    df: DataFrame, preprocess: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply `preprocess` to each batch and serialize the results, one float32 matrix per row.

    Intended for iterative algorithms: NumPy reads cached blocks with no per-row conversion.
    """

    def serialize(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for matrix in map(preprocess, _split_batches(batches)):
            entries = matrix.astype(np.float32).tobytes()
            yield pa.record_batch({"width": [matrix.shape[1]], "entries": [entries]})

    return _map_matrices(df, serialize, "width bigint, entries binary")


def sum_over_blocks(
    blocks: DataFrame,
    summarize: Callable[[Iterator[np.ndarray]], np.ndarray | int],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Like `sum_over_partitions`, but for matrices serialized by `as_blocks`."""
    summarizer = _make_chunked_summarizer(summarize, shape)

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for width, entries in zip(*batch.columns, strict=True):
                yield np.frombuffer(entries.as_buffer(), np.float32).reshape(
                    -1, width.as_py()
                )

    return _sum_chunks(
        blocks.mapInArrow(
            lambda batches: summarizer(deserialize(batches)), _CHUNK_SCHEMA
        ),
        shape,
    )


def sum_over_batches(
    df: DataFrame, summarize: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `summarize` to each batch of rows and sum the results, each of shape `shape`."""
    return sum_over_partitions(df, lambda batches: sum(map(summarize, batches)), shape)


def histograms(df: DataFrame) -> list[Histogram]:
    """Compute a histogram per column in a single pass, independent of partitioning and row order.

    Buckets are about 2% wide at every magnitude, so the range of doubles bounds their number and
    outliers don't reduce the resolution. A column with no values gets one empty bucket at 0.
    """
    buckets = (
        _map_matrices(df, _count_buckets, _BUCKET_SCHEMA)
        .groupBy("column", "bucket")
        .agg(F.min("low").alias("low"), F.max("high"), F.sum("count"))
        .drop("bucket")
    )
    collected = np.column_stack(buckets.toArrow().sort_by("low").columns)
    by_column = (
        collected[collected[:, 0] == index, 1:] for index in range(len(df.columns))
    )
    return [
        Histogram(*(stats.T if len(stats) else np.zeros((3, 1)))) for stats in by_column
    ]


def _make_chunked_summarizer(
    summarize: Callable[[Iterator[np.ndarray]], np.ndarray | int],
    shape: tuple[int, ...],
) -> Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]]:
    def summarize_partition(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        summary = (np.zeros(shape) + summarize(batches)).ravel()
        offsets = range(0, len(summary), _CHUNK_ENTRIES)
        chunks = [summary[offset : offset + _CHUNK_ENTRIES] for offset in offsets]
        yield pa.record_batch({"start": offsets, "piece": chunks})

    return summarize_partition


def _sum_chunks(chunks: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    elementwise_sum = vector_to_array(Summarizer.sum(array_to_vector("piece"))).alias(
        "piece"
    )
    sums = chunks.groupBy("start").agg(elementwise_sum)
    total = (
        sums.toArrow().sort_by("start")["piece"].combine_chunks().flatten().to_numpy()
    )
    return total.reshape(shape) if len(total) else np.zeros(shape)


def _map_matrices(
    df: DataFrame,
    func: Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    width = len(df.columns)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(unpack_to_matrix(batch[0], width) for batch in batches)

    return df.select(pack_columns(df.columns).alias("row")).mapInArrow(
        map_partition, schema
    )


def _split_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    for batch in filter(len, batches):
        yield from np.array_split(batch, max(1, len(batch) // _MATRIX_ROWS))


def _count_buckets(batches: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, column in enumerate(batch.T):
            values = np.sort(column[~np.isnan(column)])
            buckets, starts, counts = np.unique(
                values.view(np.int64) >> _BUCKET_BITS_DROPPED,
                return_index=True,
                return_counts=True,
            )
            stats = {
                "bucket": buckets,
                "low": values[starts],
                "high": values[starts + counts - 1],
            }
            yield pa.record_batch(
                {"column": np.full_like(counts, index), **stats, "count": counts}
            )
