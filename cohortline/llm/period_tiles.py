"""Per-tile detection of periodic runs (tandem repeats).

A word *matches* if it equals the word one period later, so a run is a span of matches plus one more
period. Periods are processed in doubling ranges. A range's boundaries are spaced closely enough
that each of its runs has a match on one. The Z-functions of the words on both sides of a boundary
give, for all periods at once, how far the matches extend from it (Main and Lorentz, 1984).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from cohortline.llm.arrays import ranges


@dataclass(frozen=True)
class PeriodRange:
    """The periods in ``[shortest, 2 * shortest)``. A run has at least ``spacing`` matches.

    A boundary's search window extends ``spacing`` words back and ``reach`` words ahead, covering
    both adjacent boundaries.
    """

    shortest: int
    spacing: int

    @property
    def reach(self) -> int:
        return self.spacing + 2 * self.shortest

    def boundaries(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset of each boundary that a run may cross.

        Such a run has at least half of ``spacing`` matches on one side. Sampling those positions
        prunes most boundaries in ordinary text, with no false negatives.
        """
        counts = -((self.shortest - lengths) // self.spacing)
        text_indices = np.repeat(np.arange(len(lengths)), counts)
        offsets = ranges(np.zeros_like(counts), counts) * self.spacing
        positions = starts[text_indices] + offsets
        periods = np.arange(self.shortest, 2 * self.shortest)

        def is_match(position: np.ndarray, period: np.ndarray) -> np.ndarray:
            return words.take(position, mode="clip") == words.take(
                position + period, mode="clip"
            )

        rows, columns = np.nonzero(is_match(positions[:, None], periods))
        steps = np.unique(np.geomspace(1, max(self.spacing // 2, 1), 5).astype(int))
        steps = steps[steps <= self.spacing // 2]
        matches_ahead, matches_behind = (
            is_match(positions[rows, None] + shifts, periods[columns, None]).all(axis=1)
            for shifts in (steps, -steps)
        )
        candidates = np.unique(rows[matches_ahead | matches_behind])
        return text_indices[candidates], offsets[candidates]

    def fragments(
        self, words: list[int], boundaries: Sequence[int]
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``(period, start, stop)`` for each span of matches crossing a tile's boundaries."""
        open_spans: dict[int, tuple[int, int]] = {}
        for boundary in boundaries:
            for period, start, stop in self._across(words, boundary):
                span_start, span_stop = open_spans.get(period, (start, stop))
                if span_stop < start:
                    yield period, span_start, span_stop
                    span_start = start
                open_spans[period] = span_start, stop
        yield from ((period, *span) for period, span in open_spans.items())

    def _across(
        self, words: list[int], boundary: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield spans of at least ``spacing`` matches across a boundary, for primitive periods only."""
        right = words[boundary : boundary + self.reach]
        z_forward = z_function(right, 2 * self.shortest)
        min_period = 1
        periods = []
        for period in range(self.shortest, len(z_forward)):
            while min_period + z_forward[min_period] < period:
                min_period += 1
            if z_forward[period] and (min_period == period or period % min_period):
                periods.append(period)
        if not periods:
            return
        left = words[max(boundary - self.spacing, 0) : boundary][::-1]
        reversed_words = [*left, None, *right[: periods[-1]][::-1]]
        z_backward = z_function(
            reversed_words + left, len(reversed_words) - periods[0] + 1
        )
        for period in periods:
            start = boundary - z_backward[len(reversed_words) - period]
            stop = boundary + z_forward[period]
            if stop - start >= self.spacing:
                yield period, start, stop


def z_function(items: Sequence, count: int) -> list[int]:
    """Return the longest common prefix length of ``items`` and its first ``count`` suffixes."""
    size = len(items)
    z, left, right = [size], 0, 0
    for i in range(1, min(count, size)):
        length = min(right - i, z[i - left]) if i < right else 0
        while i + length < size and items[length] == items[i + length]:
            length += 1
        if i + length > right:
            left, right = i, i + length
        z.append(length)
    return z
