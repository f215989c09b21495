"""Minimum bin slack packing (Gupta and Ho 1999; Fleszar and Hindi 2002) on a length histogram."""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """Piece counts by length for one window, and the number of windows packed that way."""

    pieces: Counter[int]
    repeats: int

    @property
    def size(self) -> int:
        """The number of tokens in one window."""
        return sum(length * count for length, count in self.pieces.items())


def plan_windows(
    histogram: Mapping[int, int], window_size: int
) -> Iterator[PackingPattern]:
    """Pack all pieces, seeding each window with the longest remaining piece and minimising slack.

    Each pattern is repeated as often as the remaining counts allow, so the running time depends on
    the window size rather than the number of pieces.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pieces = find_best_fit_subset(
            {**remaining, longest: remaining[longest] - 1}, window_size - longest
        )
        pieces[longest] += 1
        repeats = min(remaining[length] // count for length, count in pieces.items())
        for length, count in pieces.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(pieces, repeats)


def find_best_fit_subset(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of lengths with the largest sum that fits in `capacity`.

    Solves bounded subset sum with a bitset in which bit n is set if the sum n is reachable. Pieces
    of each length are added in groups of 1, 2, 4, ... (binary splitting), and the solution is
    recovered by backtracking through the bitsets. Ties favour lengths listed earlier in `counts`.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    history = []
    for length, count in counts.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            history.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            count = count - group_size
            group_size = 2 * group_size

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
