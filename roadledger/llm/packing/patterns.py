"""Build a packing plan from a length histogram, following Krell et al., "Efficient Sequence Packing" (2021).

A pattern is a combination of a few piece lengths that fills a sequence. Pattern counts are fitted with non-negative
least squares and rounded, and the residual pieces are packed with best-fit decreasing. Sequences with the same layout
are processed as a group, so runtime and plan size depend on the capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from roadledger.llm.packing.least_squares import fit_pattern_counts

MAX_PIECES_PER_PATTERN = 3

# Lengths are rounded up into at most this many buckets when building patterns.
MAX_LENGTH_BUCKETS = 512


class PlacementRun(NamedTuple):
    """Assigns `count` pieces of one length, starting at `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    by_pattern: bool


def plan_packing(
    histogram: Mapping[int, int],
    capacity: int,
    max_pattern_pieces: int = MAX_PIECES_PER_PATTERN,
) -> list[PlacementRun]:
    """Return placement runs covering every piece, given the piece count for each length from 1 to `capacity`."""
    plan = _PackingPlan(histogram, capacity)
    bucket_width = -(-capacity // MAX_LENGTH_BUCKETS)
    for buckets, pattern_count in _fit_patterns(
        histogram, capacity // bucket_width, bucket_width, max_pattern_pieces
    ):
        plan.repeat_pattern(
            [
                range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
                for bucket in buckets
            ],
            pattern_count,
        )
    for length in sorted(histogram, reverse=True):
        plan.fit_best(length)
    return plan.runs


def _fit_patterns(
    histogram: Mapping[int, int], num_buckets: int, bucket_width: int, max_pieces: int
) -> Iterator[tuple[list[int], int]]:
    """Yield the length buckets and rounded count of each selected pattern, most frequent first."""
    demand = np.zeros(num_buckets + 2)
    for length, count in histogram.items():
        demand[-(-length // bucket_width)] += count
    demand = demand[: num_buckets + 1]
    patterns = np.array(list(_integer_partitions(num_buckets, max_pieces, num_buckets)))
    patterns = patterns[((demand[patterns] > 0) | (patterns == 0)).all(axis=1)]
    if not len(patterns):
        return
    # Weight long pieces more heavily because they are harder to place later than short ones.
    pattern_counts = fit_pattern_counts(
        patterns, demand, np.sqrt(np.arange(num_buckets + 1) / num_buckets)
    )
    for index in np.argsort(-pattern_counts, kind="stable")[
        : np.count_nonzero(pattern_counts)
    ]:
        yield [int(bucket) for bucket in patterns[index] if bucket], round(
            pattern_counts[index]
        )


def _integer_partitions(
    total: int, num_terms: int, max_term: int
) -> Iterator[tuple[int, ...]]:
    """Yield each non-increasing tuple of `num_terms` integers between 0 and `max_term` that sums to `total`."""
    if num_terms == 1:
        yield (total,)
        return
    for first in range(min(total, max_term), -(-total // num_terms) - 1, -1):
        yield from (
            (first, *rest)
            for rest in _integer_partitions(total - first, num_terms - 1, first)
        )


class _PackingPlan:
    """Tracks placement runs and groups of consecutive sequences with the same remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.runs = []
        self._histogram = histogram
        self._capacity = capacity
        self._unplaced = Counter(histogram)
        self._sequences = 0
        self._open = []

    def repeat_pattern(self, slots: list[range], pattern_count: int) -> None:
        """Fill up to `pattern_count` new sequences with one piece per length range, limited by the unplaced pieces."""
        for lengths, num_slots in Counter(slots).items():
            pattern_count = min(
                pattern_count,
                sum(self._unplaced[length] for length in lengths) // num_slots,
            )
        for lengths in slots:
            num_filled = 0
            for length in lengths:
                if count := min(self._unplaced[length], pattern_count - num_filled):
                    self._place(
                        length,
                        count,
                        self._sequences + num_filled,
                        per_sequence=1,
                        by_pattern=True,
                    )
                    num_filled += count
        self._sequences += pattern_count

    def fit_best(self, length: int) -> None:
        """Place the remaining pieces of this length with best-fit bin packing, opening new sequences as needed."""
        while num_unplaced := self._unplaced[length]:
            index = bisect_left(self._open, (length,))
            if index == len(self._open):
                num_new_sequences = -(-num_unplaced // (self._capacity // length))
                self._open.append((self._capacity, self._sequences, num_new_sequences))
                self._sequences += num_new_sequences
            free_space, first_sequence, num_sequences = self._open.pop(index)
            per_sequence = min(free_space // length, num_unplaced)
            num_used = min(num_sequences, num_unplaced // per_sequence)
            self._place(
                length,
                num_used * per_sequence,
                first_sequence,
                per_sequence,
                by_pattern=False,
            )
            if num_used < num_sequences:
                insort(
                    self._open,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
            if free_space > per_sequence * length:
                insort(
                    self._open,
                    (free_space - per_sequence * length, first_sequence, num_used),
                )

    def _place(
        self,
        length: int,
        count: int,
        first_sequence: int,
        per_sequence: int,
        by_pattern: bool,
    ) -> None:
        first_rank = self._histogram[length] - self._unplaced[length]
        self.runs.append(
            PlacementRun(
                length, first_rank, count, first_sequence, per_sequence, by_pattern
            )
        )
        self._unplaced[length] -= count
