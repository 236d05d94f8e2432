"""Build a packing plan from a length histogram. Plan size is independent of corpus size.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021), and for the
solver Lawson and Hanson, "Solving Least Squares Problems" (1974).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """Placement of `pieces` equal-length pieces, starting at rank `first_rank`.

    They fill consecutive sequences, `per_sequence` in each, contiguously from `first_offset`.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class SequenceGroup(NamedTuple):
    """`count` consecutive sequences with the same remaining capacity (`room`)."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, length_classes: int
) -> list[PlacementRun]:
    """Return placement runs for all pieces, using fitted patterns first and best fit for the rest.

    Patterns are built from `length_classes` equal-width length buckets. More buckets waste fewer
    tokens but take longer to fit.
    """
    bucket_width = -(-capacity // length_classes)
    capacity_units = capacity // bucket_width
    bucket_lengths = [
        range(size * bucket_width, (size - 1) * bucket_width, -1)
        for size in range(capacity_units + 1)
    ]
    builder = _PlanBuilder(histogram, capacity)
    target_counts = np.array(
        [builder.left_of(lengths) for lengths in bucket_lengths], float
    )

    patterns = enumerate_full_patterns(capacity_units)
    pattern_counts = np.rint(fit_pattern_counts(patterns, target_counts)).astype(
        np.int64
    )
    for index in np.flatnonzero(pattern_counts):
        slots = [bucket_lengths[size] for size in patterns[index] if size]
        builder.add_pattern(slots, int(pattern_counts[index]))
    builder.add_residuals()
    return builder.runs


def enumerate_full_patterns(capacity_units: int) -> np.ndarray:
    """Return all descending size triples that sum to `capacity_units`; zero marks an unused slot."""
    first, second = np.mgrid[capacity_units:0:-1, capacity_units:-1:-1].reshape(2, -1)
    third = capacity_units - first - second
    is_valid = (first >= second) & (second >= third) & (third >= 0)
    return np.column_stack([first, second, third])[is_valid]


def fit_pattern_counts(patterns: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Fit pattern counts to the per-size `target_counts` by non-negative least squares (NNLS).

    Squared errors are weighted by size because long pieces are the hardest to place. This
    active-set method uses no more patterns than there are sizes, which limits rounding error. The
    inverse Gram matrix of the selected patterns is updated as they enter and leave the basis.
    """
    num_sizes = len(target_counts)
    weights = np.arange(num_sizes) / num_sizes
    selected = np.full(num_sizes, -1)
    coeffs = np.zeros(num_sizes)
    basis = np.zeros((num_sizes, num_sizes))
    gram_inv = np.zeros((num_sizes, num_sizes))
    for _ in range(4 * num_sizes):
        gradient = (weights * (target_counts - coeffs @ basis))[patterns].sum(axis=1)
        gradient[selected[selected >= 0]] = 0
        entering = gradient.argmax()
        column = np.bincount(patterns[entering], minlength=num_sizes)
        gram_column = basis @ (weights * column)
        direction = gram_inv @ gram_column
        schur_complement = column @ (weights * column) - gram_column @ direction
        if gradient[entering] <= 1e-7 * target_counts.max() or schur_complement <= 1e-9:
            break
        pivot = selected.argmin()
        selected[pivot], basis[pivot], direction[pivot] = entering, column, -1
        gram_inv += np.outer(direction, direction / schur_complement)

        solution = gram_inv @ (basis @ (weights * target_counts))
        while (negative_idx := np.flatnonzero(solution < 0)).size:
            step_sizes = coeffs[negative_idx] / (
                coeffs[negative_idx] - solution[negative_idx]
            )
            coeffs = np.maximum(coeffs + step_sizes.min() * (solution - coeffs), 0)
            pivot = negative_idx[step_sizes.argmin()]
            pivot_row = gram_inv[pivot] / gram_inv[pivot, pivot]
            solution -= pivot_row * solution[pivot]
            gram_inv -= np.outer(gram_inv[pivot], pivot_row)
            selected[pivot] = -1
            solution[pivot] = coeffs[pivot] = basis[pivot] = gram_inv[pivot] = gram_inv[
                :, pivot
            ] = 0
        coeffs = solution

    pattern_counts = np.zeros(len(patterns))
    pattern_counts[selected[selected >= 0]] = coeffs[selected >= 0]
    return pattern_counts


class _PlanBuilder:
    """Builds a packing plan from groups of identical sequences rather than individual pieces."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.runs: list[PlacementRun] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = Counter(histogram)
        self._with_room: list[SequenceGroup] = []
        self._opened = 0

    def left_of(self, lengths: range) -> int:
        """Return the number of unassigned pieces with the given lengths."""
        return sum(self._left[length] for length in lengths)

    def add_pattern(self, slots: list[range], repeats: int) -> None:
        """Allocate up to `repeats` sequences with one piece per slot, limited by the remaining pieces."""
        max_repeats = (
            self.left_of(lengths) // slot_count
            for lengths, slot_count in Counter(slots).items()
        )
        groups = [self._open(min(repeats, *max_repeats))]
        for lengths in slots[:-1]:
            groups = [
                filled for group in groups for filled in self._fill_slot(group, lengths)
            ]
        # The last slot also gets any capacity left unused by the earlier slots.
        for group in groups:
            self._shelve(*self._fill_slot(group, range(group.room, slots[-1].stop, -1)))

    def add_residuals(self) -> None:
        """Place the remaining pieces using best-fit decreasing."""
        for length in sorted(self._left, reverse=True):
            while remaining := self._left[length]:
                best_fit_idx = bisect_left(self._with_room, (length,))
                if best_fit_idx < len(self._with_room):
                    group = self._with_room.pop(best_fit_idx)
                else:
                    group = self._open(max(remaining // (self._capacity // length), 1))
                self._shelve(
                    *self._place(group, length, min(group.room // length, remaining))
                )

    def _fill_slot(
        self, group: SequenceGroup, lengths: range
    ) -> Iterator[SequenceGroup]:
        for length in lengths:
            if group.count and self._left[length]:
                filled, group = self._place(group, length, 1)
                yield filled

    def _place(
        self, group: SequenceGroup, length: int, per_sequence: int
    ) -> tuple[SequenceGroup, SequenceGroup]:
        """Add `per_sequence` pieces to each leading sequence; return the filled and remaining groups."""
        count = min(group.count, self._left[length] // per_sequence)
        rank = self._histogram[length] - self._left[length]
        offset = self._capacity - group.room
        self.runs.append(
            PlacementRun(
                length, rank, count * per_sequence, group.first, per_sequence, offset
            )
        )
        self._left[length] -= count * per_sequence
        filled = SequenceGroup(group.room - per_sequence * length, group.first, count)
        return filled, SequenceGroup(
            group.room, group.first + count, group.count - count
        )

    def _open(self, count: int) -> SequenceGroup:
        self._opened += count
        return SequenceGroup(self._capacity, self._opened - count, count)

    def _shelve(self, *groups: SequenceGroup) -> None:
        for group in groups:
            if group.count and group.room:
                insort(self._with_room, group)
