"""Plan which piece lengths share a sequence, using only the length histogram.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). The cost
depends on the sequence capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """``repeats`` sequences with the same piece ``lengths``, each with ``room`` unused tokens."""

    room: int
    repeats: int
    lengths: tuple[int, ...]


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, depth: int = 3, classes: int = 512
) -> list[Layout]:
    """Return layouts that hold exactly the pieces in ``histogram``, which maps length to count.

    Lengths are rounded up into ``classes`` size classes. Every pattern of at most ``depth`` sizes
    that fills a sequence gets a repeat count by non-negative least squares against the histogram.
    The counts are rounded, and the remaining pieces are packed by best-fit decreasing.
    """
    classes = min(classes, capacity)
    class_bounds = np.arange(classes + 1) * capacity // classes
    sizes = np.searchsorted(class_bounds, list(histogram))
    target_counts = np.bincount(sizes, list(histogram.values()), classes + 1)

    patterns = np.array(list(enumerate_full_patterns(classes, depth, classes)))
    repeats = np.rint(fit_repeats(patterns, target_counts)).astype(np.int64)
    layouts, remaining = [], Counter(histogram)
    for index in np.flatnonzero(repeats):
        slots = [
            class_bounds[size - 1 : size + 1].tolist()
            for size in patterns[index]
            if size
        ]
        layouts.extend(_fill_pattern(slots, int(repeats[index]), remaining, capacity))
    return best_fit_decreasing(layouts, +remaining, capacity)


def enumerate_full_patterns(
    total: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield every non-increasing tuple of ``depth`` sizes that sums to ``total``.

    Sizes are at most ``max_size``. A size of 0 is an empty slot.
    """
    if depth == 0:
        yield ()
        return
    for first in range(min(total, max_size), -(-total // depth) - 1, -1):
        for rest in enumerate_full_patterns(total - first, depth - 1, first):
            yield first, *rest


def fit_repeats(patterns: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the per-size ``target_counts`` by non-negative least squares.

    Uses the Lawson-Hanson active-set method. It selects at most as many patterns as there are
    sizes, so rounding their repeat counts introduces little error.
    """
    tolerance = 1e-7 * max(target_counts.max(), 1)
    active = _ActivePatterns(patterns, target_counts)
    repeats = np.zeros(0)
    # The method converges on its own. The iteration limit only stops cycling from rounding errors.
    for _ in range(20 * len(target_counts)):
        gain = (target_counts - active.pieces(repeats))[patterns].sum(axis=1)
        gain[active.numbers] = 0
        if gain.max() <= tolerance:
            break
        active.add(gain.argmax())
        repeats = np.append(repeats, 0)
        while ((solution := active.least_squares()) < 0).any():
            negative = np.flatnonzero(solution < 0)
            steps = repeats[negative] / (repeats[negative] - solution[negative])
            blocking_idx = negative[steps.argmin()]
            repeats = np.delete(
                repeats + steps.min() * (solution - repeats), blocking_idx
            )
            active.remove(blocking_idx)
        repeats = solution
    return np.bincount(active.numbers, repeats, len(patterns))


class _ActivePatterns:
    """The active set of patterns, with an incrementally updated inverse Gram matrix."""

    def __init__(self, patterns: np.ndarray, target_counts: np.ndarray):
        self._patterns = patterns
        self._wanted = target_counts
        self._inverse = np.zeros((0, 0))
        self.numbers = np.zeros(0, np.int64)

    def pieces(self, repeats: np.ndarray) -> np.ndarray:
        return self._per_size(self._patterns[self.numbers], repeats)

    def least_squares(self) -> np.ndarray:
        return self._inverse @ self._overlap(self._wanted)

    def add(self, pattern_idx: int) -> None:
        column = self._per_size(self._patterns[[pattern_idx]], np.ones(1))
        overlap = self._overlap(column)
        projection = self._inverse @ overlap
        border = np.append(-projection, 1)
        expanded = np.outer(border, border / (column @ column - overlap @ projection))
        expanded[:-1, :-1] += self._inverse
        self._inverse, self.numbers = expanded, np.append(self.numbers, pattern_idx)

    def remove(self, active_idx: int) -> None:
        border = self._inverse[active_idx]
        downdated = self._inverse - np.outer(border, border / border[active_idx])
        self._inverse = np.delete(
            np.delete(downdated, active_idx, axis=0), active_idx, axis=1
        )
        self.numbers = np.delete(self.numbers, active_idx)

    def _overlap(self, size_counts: np.ndarray) -> np.ndarray:
        return size_counts[self._patterns[self.numbers]].sum(axis=1)

    def _per_size(self, patterns: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        weights = repeats[:, None] * (patterns > 0)
        return np.bincount(patterns.ravel(), weights.ravel(), len(self._wanted))


def _fill_pattern(
    slots: list[list[int]], repeats: int, remaining: Counter, capacity: int
) -> Iterator[Layout]:
    """Fill a pattern's ``slots`` with the longest ``remaining`` pieces, up to ``repeats`` times.

    A slot accepts lengths in ``(lower, upper]``. Unused space carries over to the next slot, which
    recovers the capacity lost by rounding lengths up to size classes.
    """
    while repeats:
        lengths, slack = (), 0
        for lower, upper in slots:
            candidates = range(upper + slack, lower, -1)
            length = next(
                (n for n in candidates if remaining[n] > lengths.count(n)), None
            )
            if length is None:
                return
            lengths, slack = (*lengths, length), upper + slack - length
        filled = min(
            repeats, *(remaining[length] // lengths.count(length) for length in lengths)
        )
        repeats -= filled
        for length in lengths:
            remaining[length] -= filled
        yield Layout(capacity - sum(lengths), filled, lengths)


def best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack pieces, longest first, into the tightest-fitting sequence, batching equal lengths."""
    empty_layout = Layout(capacity, sum(histogram.values()), ())
    by_room = sorted([*layouts, empty_layout])
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            room, repeats, lengths = by_room.pop(bisect_left(by_room, (length,)))
            copies = min(room // length, count)
            filled = min(repeats, count // copies)
            count -= filled * copies
            insort(
                by_room,
                Layout(room - copies * length, filled, lengths + (length,) * copies),
            )
            if filled < repeats:
                insort(by_room, Layout(room, repeats - filled, lengths))
    return [layout for layout in by_room if layout.lengths]
