"""Plan sequence packing from a histogram of chunk lengths.

Each pattern is repeated until too few chunks of one of its lengths remain, so plan size and
planning time depend on the sequence capacity rather than the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with one chunk per entry in ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack the length histogram ``counts``, using exact fills first and best fit for the rest."""
    inventory = _ChunkInventory(counts, capacity)
    patterns, residuals = [], {}
    for longest in sorted(counts, reverse=True):
        while inventory.counts[longest]:
            if lengths := inventory.exact_fill(longest):
                patterns.append(PackingPattern(lengths, inventory.consume(lengths)))
            else:
                residuals[longest] = inventory.consume((longest,))
    return min(
        _iter_candidate_plans(patterns, residuals, capacity), key=count_sequences
    )


def count_sequences(patterns: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in patterns)


def _iter_candidate_plans(
    exact_patterns: list[PackingPattern], residuals: Mapping[int, int], capacity: int
) -> Iterator[list[PackingPattern]]:
    """Yield plans that best-fit the residuals plus a growing suffix of the exact-fill patterns.

    The suffix starts empty. Repacking an exact fill can save a sequence, because its chunks may
    all fit in the space that the residuals leave unused.
    """
    for exponent in range(len(exact_patterns).bit_length() + 1):
        num_retained = max(len(exact_patterns) + 1 - 2**exponent, 0)
        unpacked_counts = Counter(residuals)
        for lengths, repeats in exact_patterns[num_retained:]:
            for length in lengths:
                unpacked_counts[length] += repeats
        yield exact_patterns[:num_retained] + best_fit_decreasing(
            unpacked_counts, capacity
        )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place chunks, longest first, in the smallest gap that fits, batching equal lengths."""
    bins_by_gap: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(bins_by_gap, (length,))
            gap, target = (
                bins_by_gap.pop(index)
                if index < len(bins_by_gap)
                else (capacity, PackingPattern((), remaining))
            )
            per_bin = min(gap // length, remaining)
            num_bins = min(target.repeats, remaining // per_bin)
            insort(
                bins_by_gap,
                (
                    gap - per_bin * length,
                    PackingPattern(target.lengths + (length,) * per_bin, num_bins),
                ),
            )
            if target.lengths and num_bins < target.repeats:
                insort(
                    bins_by_gap,
                    (gap, PackingPattern(target.lengths, target.repeats - num_bins)),
                )
            remaining -= per_bin * num_bins
    return [pattern for _, pattern in bins_by_gap]


class _ChunkInventory:
    """Counts of unpacked chunks, with an index of the sums of one to three available lengths.

    ``sums[k][total]`` is the number of ways to write ``total`` as a sum of ``k`` available lengths.
    Totals index the array directly, and an exhausted length is removed from the index in one pass.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self.sums = np.zeros((4, capacity + 1), np.int64)
        self.sums[0, 0] = 1
        for num_chunks in (1, 2, 3):
            for length in np.flatnonzero(self.counts):
                self.sums[num_chunks] += self._shifted(num_chunks - 1, length)

    def exact_fill(self, first_length: int) -> tuple[int, ...] | None:
        """Find available lengths, starting with ``first_length``, that sum to the capacity.

        If up to three chunks cannot fill the gap, add the longest chunk that fits and retry.
        Return None if no exact fill is found.
        """
        selected = Counter([first_length])
        gap = self.capacity - first_length
        while True:
            for complement in self._complements(gap):
                if all(
                    self.counts[x] >= selected[x] + complement.count(x)
                    for x in complement
                ):
                    return (*selected.elements(), *complement)
            candidates = np.flatnonzero(self.counts[:gap])[::-1].tolist()
            next_length = next(
                (x for x in candidates if self.counts[x] > selected[x]), None
            )
            if next_length is None:
                return None
            selected[next_length] += 1
            gap -= next_length

    def consume(self, lengths: tuple[int, ...]) -> int:
        """Remove this combination as many times as possible and return the repeat count."""
        required = Counter(lengths)
        repeats = min(
            int(self.counts[length]) // count for length, count in required.items()
        )
        for length, count in required.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                self._unindex(length)
        return repeats

    def _complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of up to three lengths that sum to ``gap``.

        Prefer fewer, evenly sized chunks, which saves short chunks for small gaps.
        """
        if gap == 0:
            yield ()
        if self.sums[1, gap]:
            yield (gap,)
        for shortest in self._shortest_parts(gap, 2):
            yield gap - shortest, shortest
        for shortest in self._shortest_parts(gap, 3):
            for middle in self._shortest_parts(gap - shortest, 2):
                yield gap - shortest - middle, middle, shortest

    def _shortest_parts(self, total: int, num_chunks: int) -> list[int]:
        if not self.sums[num_chunks, total]:
            return []
        lengths = np.arange(total // num_chunks, 0, -1)
        return lengths[
            self.sums[1, lengths] * self.sums[num_chunks - 1, total - lengths] > 0
        ].tolist()

    def _unindex(self, length: int) -> None:
        """Remove sums that contain ``length`` from the index using inclusion-exclusion."""
        shifted = self._shifted
        self.sums[3] -= (
            3 * shifted(2, length) - 3 * shifted(1, 2 * length) + shifted(0, 3 * length)
        )
        self.sums[2] -= 2 * shifted(1, length) - shifted(0, 2 * length)
        self.sums[1, length] = 0

    def _shifted(self, num_chunks: int, offset: int) -> np.ndarray:
        return np.concatenate([np.zeros(offset, np.int64), self.sums[num_chunks]])[
            : self.capacity + 1
        ]
