"""Split texts into overlapping segments using minimizers (Roberts et al., Bioinformatics 2004).

A window is any `window_size` consecutive bytes of a text. Its anchor (minimizer) is the minimum
hash of its substrings of half that length, so equal windows have equal anchors. Adjacent windows
usually share an anchor, and a segment is the text covered by such a run of windows. Every window
belongs to exactly one segment, and every segment is shorter than two windows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from airloom.llm.arrays import segment_ids, segment_positions, mix64

_MAX_WINDOWS = 32

# Arrays of this many hashes fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


class Segments(NamedTuple):
    """Each segment's text index, byte range in the concatenated texts, and anchor hash."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Segments:
    """Segment the texts stored between consecutive offsets of a byte array."""
    n_windows = max(len(data) - window_size + 1, 0)
    min_hashes = np.empty(n_windows, np.uint64)
    for start in range(0, n_windows, _CHUNK_SIZE):
        chunk = data[start : start + _CHUNK_SIZE + window_size - 1]
        min_hashes[start : start + _CHUNK_SIZE] = _window_min_hashes(chunk, window_size)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:n_windows] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] + window_size <= offsets[text_indices + 1]
    text_indices = text_indices[in_bounds]
    run_starts = boundaries[:-1][in_bounds]
    run_ends = boundaries[1:][in_bounds]

    # The anchor never changes in periodic text, so long runs must also be split.
    max_windows = min(_MAX_WINDOWS, window_size)
    segments_per_run = (run_ends - run_starts - 1) // max_windows + 1
    run_ids = segment_ids(segments_per_run)
    starts = run_starts[run_ids] + max_windows * segment_positions(segments_per_run)
    lengths = np.minimum(run_ends[run_ids] - starts, max_windows) + window_size - 1
    return Segments(text_indices[run_ids], starts, lengths, mix64(min_hashes[starts]))


def _window_min_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left ^ left >> 29) * 0x9E3779B97F4A7C15 + right) * 0xBF58476D1CE4E5B9

    width = (window_size + 1) // 2
    hashes = _sliding_reduce(data.astype(np.uint64) + 1, width, combine_hashes)
    return _sliding_reduce(hashes, window_size - width + 1, np.minimum)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce every `width` consecutive values by repeatedly doubling the span of each result."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
