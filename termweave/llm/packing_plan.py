"""Bin packing over a length histogram: dominance reduction followed by best-fit decreasing.

Chunks of equal length are interchangeable, as are identically filled sequences. Each step therefore processes a whole
run of them, so the size of a plan depends on the capacity rather than on the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """``n_sequences`` consecutive sequences, each holding ``n_each`` chunks of one length starting at ``offset``."""

    length: int
    first_sequence: int
    n_sequences: int
    n_each: int
    offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Return placement runs for all chunks in the histogram, sorted by length."""
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    runs, next_sequence_id = [], 0
    for lengths, n_sequences in fixed_patterns:
        runs += [
            PlacementRun(length, next_sequence_id, n_sequences, 1, sum(lengths[:i]))
            for i, length in enumerate(lengths)
        ]
        next_sequence_id += n_sequences
    return sorted(runs + best_fit_decreasing(remaining, capacity, next_sequence_id))


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[list[int], int]], Counter]:
    """Return the (pattern, count) pairs that belong to some optimal packing, and a histogram of the remaining chunks.

    Applies the reduction procedure of Martello and Toth (1990) until it reaches a fixed point. A pattern stays
    dominant when other chunks are removed, so it is applied as many times as its own chunk counts allow.
    """
    remaining = +Counter(histogram)
    fixed_patterns = []
    prev_n_fixed = -1
    while len(fixed_patterns) > prev_n_fixed:
        prev_n_fixed = len(fixed_patterns)
        for length in sorted(remaining, reverse=True):
            while remaining[length]:
                free_space = capacity - length
                # Three chunks of each length are enough to determine what can fit.
                candidates = [
                    n
                    for n in sorted(remaining)
                    if n <= free_space
                    for _ in range(min(3, remaining[n] - (n == length)))
                ]
                dominant_fill = _find_dominant_fill(free_space, candidates)
                if dominant_fill is None:
                    break
                pattern_counts = Counter([length, *dominant_fill])
                n_sequences = min(
                    remaining[n] // count for n, count in pattern_counts.items()
                )
                remaining.subtract(
                    {n: count * n_sequences for n, count in pattern_counts.items()}
                )
                fixed_patterns.append(([length, *dominant_fill], n_sequences))
    return fixed_patterns, +remaining


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, first_sequence: int = 0
) -> list[PlacementRun]:
    """Assign each chunk, longest first, to the fullest sequence that can fit it."""
    runs = []
    # Ranges of equally full sequences as (free space, first id, count), starting with enough empty ones for all chunks.
    bin_ranges = [(capacity, first_sequence, sum(histogram.values()))]
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            free_space, first_id, n_sequences = bin_ranges.pop(
                bisect_left(bin_ranges, (length,))
            )
            # Once a sequence receives a chunk, it remains the best fit as long as another of that length fits.
            n_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // n_per_sequence)
            runs.append(
                PlacementRun(
                    length, first_id, n_filled, n_per_sequence, capacity - free_space
                )
            )
            n_remaining -= n_filled * n_per_sequence
            insort(
                bin_ranges, (free_space - n_per_sequence * length, first_id, n_filled)
            )
            if n_filled < n_sequences:
                insort(
                    bin_ranges,
                    (free_space, first_id + n_filled, n_sequences - n_filled),
                )
    return runs


def _find_dominant_fill(free_space: int, lengths: list[int]) -> list[int] | None:
    """Return up to two of the ascending ``lengths`` that dominate every other feasible fill, or None if unknown."""
    if not lengths:
        return []
    largest = lengths[-1]
    if (
        largest == free_space
        or len(lengths) == 1
        or lengths[0] + lengths[1] > free_space
    ):
        return [largest]
    if len(lengths) > 2 and sum(lengths[:3]) <= free_space:
        return None
    index_pairs = (
        (i, bisect_right(lengths, free_space - length) - 1)
        for i, length in enumerate(lengths)
    )
    pairs = [(lengths[i], lengths[j]) for i, j in index_pairs if i < j]
    if largest >= max(map(sum, pairs)):
        return [largest]
    smaller, larger = pairs[-1]
    return [largest, smaller] if larger == largest else None
