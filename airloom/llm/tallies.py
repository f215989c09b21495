"""Sum values by 64-bit hash, shuffling about eight bytes per hash.

A corpus has about as many distinct n-grams as words, so one row per n-gram would be several times
larger than the text. Instead, each task pre-aggregates its batch and emits one row per hash range.
Most hashes occur once and have the same default values, which are omitted from the shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from airloom.llm.arrays import from_binary, segment_ids, run_offsets, to_binary

HASH_BUCKET_SCHEMA = "bucket int, plain binary, others binary, numbers binary"

HASHES_PER_BUCKET = 1_000_000


class HashPartitioner(NamedTuple):
    """Partitions hashes into equal ranges. `usual` holds the default values that most hashes have."""

    n_buckets: int
    usual: Sequence[float] = (1,)

    def deal(self, hashes: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        """Pack sorted hashes, each with a row of `numbers`, into one row per bucket."""
        buckets, offsets = bucket_runs(hashes, self.n_buckets)
        is_default = (numbers == self.usual).all(axis=1)
        nondefault_indices = np.flatnonzero(~is_default)
        nondefault_offsets = np.searchsorted(nondefault_indices, offsets)
        # Sort identical value rows together so that they compress to almost nothing.
        sort_key = numbers[nondefault_indices] @ np.sqrt(
            np.arange(len(self.usual)) + 1.5
        )
        nondefault_indices = nondefault_indices[
            np.lexsort([sort_key, segment_ids(np.diff(nondefault_offsets))])
        ]
        nondefault_values = numbers[nondefault_indices].astype(np.float64).ravel()
        return pa.record_batch(
            {
                "bucket": buckets,
                "plain": to_binary(hashes[is_default], offsets - nondefault_offsets),
                "others": to_binary(hashes[nondefault_indices], nondefault_offsets),
                "numbers": to_binary(
                    nondefault_values, nondefault_offsets * len(self.usual)
                ),
            }
        )

    def by_bucket(self, packed_df: DataFrame) -> GroupedData:
        """Group packed rows by bucket, with one task per bucket."""
        return packed_df.repartitionById(self.n_buckets, "bucket").groupBy("bucket")

    def gather(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack bucket rows into hashes, their values, and the source row index of each hash."""
        default_hashes, default_offsets = from_binary(table["plain"], np.uint64)
        nondefault_hashes, nondefault_offsets = from_binary(table["others"], np.uint64)
        default_values = np.broadcast_to(
            self.usual, (len(default_hashes), len(self.usual))
        )
        nondefault_values = from_binary(table["numbers"], np.float64)[0].reshape(
            -1, len(self.usual)
        )
        return (
            np.concatenate([default_hashes, nondefault_hashes]),
            np.concatenate([default_values, nondefault_values]),
            np.concatenate(
                [
                    segment_ids(np.diff(default_offsets)),
                    segment_ids(np.diff(nondefault_offsets)),
                ]
            ),
        )


def bucket_count(n_hashes: float) -> int:
    """Return the number of buckets needed for an estimated hash count."""
    return int(n_hashes // HASHES_PER_BUCKET) + 1


def bucket_runs(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the non-empty buckets and their offsets into the sorted hashes."""
    buckets = ((hashes >> 32) * n_buckets >> 32).astype(np.int32)
    offsets = run_offsets(buckets)
    return buckets[offsets[:-1]], offsets


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them."""
    # Sorting values is much faster than argsort, so pack each index into the low bits of its hash.
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=hashes.dtype)
    )
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        corrected_order = np.argsort(sorted_hashes, kind="stable")
        order = order[corrected_order]
        sorted_hashes = sorted_hashes[corrected_order]
    offsets = run_offsets(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = segment_ids(np.diff(offsets))
    return sorted_hashes[offsets[:-1]], inverse
