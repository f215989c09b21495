"""A lookup table from 64-bit hashes to count vectors, stored as memory-mapped sorted arrays.

Each shard file holds one hash range and identifies its hashes by 48-bit keys. N-gram counts have
low cardinality, so they are dictionary-encoded: each hash stores an index into the distinct rows.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airloom.llm.arrays import combine_hashes
from airloom.llm.tallies import bucket_runs, distinct
from airloom.llm.task_files import map_or_read_file, new_file

# Maximum number of shard files a task keeps memory-mapped per table.
_MAX_MAPPED_FILES = 1024

_INTERPOLATIONS = 2
_BINARY_SEARCH_STEPS = (16, 8, 4, 2, 1)


class _Shard(NamedTuple):
    high: np.ndarray
    low: np.ndarray
    row_numbers: np.ndarray
    rows: np.ndarray

    def rows_of(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the row for each key, falling back to the last row for missing keys."""
        last = len(self.high) - 1
        idx = _interpolation_search(self.high, high)
        is_high_match = self.high.take(idx) == high
        is_match = is_high_match & (self.low.take(idx) == low)
        pending = np.flatnonzero(is_high_match ^ is_match)
        while len(pending := pending[idx[pending] < last]):
            idx[pending] += 1
            pending = pending[self.high[idx[pending]] == high[pending]]
            is_match[pending] = self.low[idx[pending]] == low[pending]
            pending = pending[~is_match[pending]]
        return self.rows.take(
            np.where(is_match, self.row_numbers.take(idx), np.int64(-1)), axis=0
        )


def _interpolation_search(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return insertion points like `searchsorted`, clipped to the last valid index.

    Hashes are uniformly distributed, so interpolation finds nearly all with few random reads.
    """
    last, density = len(keys) - 1, len(keys) / 2**32
    targets = queries * density
    idx = targets.astype(np.int64)
    for _ in range(_INTERPOLATIONS):
        idx += (targets - keys.take(idx, mode="clip") * density).astype(np.int64)
    idx -= _BINARY_SEARCH_STEPS[0]
    for step in _BINARY_SEARCH_STEPS:
        idx += step * (keys.take(idx + step, mode="clip") < queries)
    idx = (idx + 1).clip(0, last)
    missed = np.flatnonzero(
        (keys.take(idx) < queries) | (keys.take(idx - 1) >= queries)
    )
    idx[missed] = np.searchsorted(keys[:last], queries[missed])
    return idx


class HashTable(NamedTuple):
    """Table metadata: directory, shard count, counts per hash, and the shards with no file."""

    folder: str
    n_shards: int
    width: int
    empty_shards: frozenset[int] = frozenset()

    def write(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write all hashes of one shard with their count vectors. `hashes` must be sorted."""
        digests = np.zeros(len(hashes), np.uint64)
        for column in counts.T:
            digests = combine_hashes(digests, column.astype(np.uint64))
        unique_digests, row_indices = distinct(digests)
        rows = np.empty((len(unique_digests), self.width), np.int64)
        rows[row_indices] = counts
        downcast_indices = row_indices.astype(np.min_scalar_type(len(rows)))
        arrays = _Shard(*self.keys(hashes), downcast_indices, rows.ravel())._asdict()
        columns = {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
        batch = pa.record_batch(columns)
        with new_file(self.folder, f"{shard}.arrow") as file:
            with pa.ipc.new_file(file, batch.schema) as writer:
                writer.write(batch)

    def keys(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's position in its range as a 32-bit fraction, and its low 16 bits."""
        scaled_high = (hashes >> 32) * self.n_shards << 32
        position = scaled_high + (hashes & 0xFFFFFFFF) * self.n_shards
        position[position < scaled_high] = 2**64 - 1
        return (position >> 32).astype(np.uint32), hashes.astype(np.uint16)


class TableReader:
    """A per-task table reader that memory-maps shard files lazily.

    `transform` is applied once per file to convert count vectors into the values the task needs.
    """

    def __init__(
        self, table: HashTable, transform: Callable[[np.ndarray], np.ndarray] = np.copy
    ):
        self._table = table
        self._derive = transform
        self._absent = transform(np.zeros((1, table.width), np.int64))
        self._mapped: dict[int, _Shard] = {}

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the transformed row for each hash. Missing hashes default to zero counts."""
        unique_hashes, inverse = distinct(hashes)
        high, low = self._table.keys(unique_hashes)
        rows = np.empty_like(
            self._absent, shape=(len(unique_hashes), self._absent.shape[1])
        )
        shards, bounds = bucket_runs(unique_hashes, self._table.n_shards)
        for shard_id, (start, end) in zip(
            shards.tolist(), pairwise(bounds.tolist()), strict=True
        ):
            if shard_id in self._table.empty_shards:
                rows[start:end] = self._absent
            else:
                rows[start:end] = self._shard(shard_id).rows_of(
                    high[start:end], low[start:end]
                )
        return rows.take(inverse, axis=0)

    def _shard(self, shard_id: int) -> _Shard:
        if shard_id in self._mapped:
            return self._mapped[shard_id]
        content, is_mapped = map_or_read_file(f"{self._table.folder}/{shard_id}.arrow")
        *arrays, rows = (
            col.values.to_numpy() for col in pa.ipc.open_file(content).get_batch(0)
        )
        transformed = self._derive(rows.reshape(-1, self._table.width))
        shard = _Shard(*arrays, np.concatenate([transformed, self._absent]))
        if is_mapped and len(self._mapped) < _MAX_MAPPED_FILES:
            self._mapped[shard_id] = shard
        return shard
