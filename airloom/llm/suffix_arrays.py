"""Maximal repeats from an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, JDA 2004)."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airloom.llm.arrays import sizes_to_offsets, segment_ids, segment_positions

# Sentinel for a suffix with no preceding byte; treated as unequal to every value, including itself.
NO_BYTE = -1


class Repeats(NamedTuple):
    """Repeat `i` has length `lengths[i]` and occurrences `suffixes[bounds[i]:bounds[i + 1]]`."""

    lengths: np.ndarray
    bounds: np.ndarray
    suffixes: np.ndarray


def maximal_repeats(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    preceding_bytes: np.ndarray,
    min_length: int,
) -> Repeats:
    """Find all occurrences of maximal repeats of at least `min_length` among the given suffixes.

    Each suffix is a slice of `data`, and `preceding_bytes` holds the byte to its left. Each node of
    the longest common prefix (LCP) interval tree is a repeat that cannot be extended to the right.
    It is maximal if it is also left-diverse, that is, its preceding bytes are not all equal.
    """
    order, lcp = suffix_array(data, starts, lengths)
    depths, first_ranks, last_ranks = common_prefix_intervals(
        np.where(lcp >= min_length, lcp, 0)
    ).T
    left_bytes = preceding_bytes[order]
    cumulative_changes = sizes_to_offsets(
        (left_bytes[1:] != left_bytes[:-1]) | (left_bytes[1:] == NO_BYTE)
    )
    is_left_diverse = cumulative_changes[last_ranks] > cumulative_changes[first_ranks]
    sizes = (last_ranks - first_ranks + 1)[is_left_diverse]
    ranks = first_ranks[is_left_diverse][segment_ids(sizes)] + segment_positions(sizes)
    return Repeats(depths[is_left_diverse], sizes_to_offsets(sizes), order[ranks])


def suffix_array(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of short suffixes and the LCP length of each adjacent pair."""
    width = lengths.max(initial=0) + 1
    keys = np.empty((len(starts), width + 4), np.uint8)
    windows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )
    keys[:, :width] = windows[starts] * np.tri(width, k=-1, dtype=np.uint8)[lengths]
    # Break ties by length, so a suffix sorts before a longer one that continues with zero bytes.
    keys[:, width:] = lengths.astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(keys.view(f"S{width + 4}").ravel(), kind="stable")
    sorted_keys, lengths = keys[order], lengths[order]
    is_mismatch = sorted_keys[1:] != sorted_keys[:-1]
    is_mismatch[:, -1] = True
    return order, np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )


def common_prefix_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the depth, first rank and last rank of each internal LCP tree node, bottom-up.

    A single pass keeps the open intervals on a stack, visiting only ranks where the depth changes.
    """
    depths = np.append(lcp, 0)
    ranks = np.flatnonzero(np.diff(depths, prepend=0))
    intervals, stack = [], [(0, 0)]
    for rank, depth in zip(ranks.tolist(), depths[ranks].tolist(), strict=True):
        first_rank = rank
        while stack[-1][0] > depth:
            open_depth, first_rank = stack.pop()
            intervals += open_depth, first_rank, rank
        if stack[-1][0] < depth:
            stack.append((depth, first_rank))
    return np.array(intervals, np.int64).reshape(-1, 3)
