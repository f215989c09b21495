"""Numpy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks work on about this much text at a time, which bounds their memory.
BATCH_BYTES = 4 << 20
BATCH_ROWS = 1 << 12

# Strings up to this length are hashed side by side, longer ones one by one.
_SHORT_BYTES = 96


def split_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of at most `BATCH_ROWS` rows and about `n_bytes` of `text`; no text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slots = (
            sizes.cumsum(dtype=np.int64) // n_bytes
            + np.arange(len(sizes)) // BATCH_ROWS
        )
        for start, end in pairwise(run_offsets(slots)):
            yield batch.slice(start, end - start)
            # Workers are reused, and would otherwise keep the most memory that any batch needed.
            pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by `key` anew, so that no key is in two of them."""
    waiting = []
    for batch in filter(len, batches):
        last_group = run_offsets(batch[key].to_numpy())[-2]
        if last_group:
            yield pa.concat_batches([*waiting, batch.slice(0, last_group)])
            waiting = []
        waiting.append(batch.slice(last_group))
    if waiting:
        yield pa.concat_batches(waiting)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the end of the last."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For every element of consecutive parts of these sizes, the number of its part."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """For every element of consecutive parts of these sizes, its place in its part."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column as one array of `dtype`, and the bounds of its rows. Null is empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return content.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column that holds the parts of an array between consecutive bounds."""
    offsets = pa.array(np.asarray(bounds) * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list column that holds the parts of an array between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, with the constants of SplitMix64."""
    mixed = values ^ values >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    return mix64(left * 0x9E3779B97F4A7C15 + right)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of the content of each slice of a byte array."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    hashes = combine_hashes(
        lengths.astype(np.uint64), eight_bytes[starts] & masks[np.minimum(lengths, 8)]
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _SHORT_BYTES, 8):
        left = lengths[longer] - done
        following = eight_bytes[starts[longer] + done] & masks[np.minimum(left, 8)]
        hashes[longer] = combine_hashes(hashes[longer], following)
        longer = longer[left > 8]
    for index in longer:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] :][: lengths[index]]
        )
    return hashes
