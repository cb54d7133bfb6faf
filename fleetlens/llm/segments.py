"""Find maximal-scoring segments in a score sequence and test their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive range of items from ``first`` to ``last``, with its total score."""

    first: int
    last: int
    score: float


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background_score: float
) -> list[Segment]:
    """Return all maximal-scoring segments in order, in linear time (Ruzzo and Tompa, 1999).

    ``hits`` holds the (position, score) pairs of positive-scoring items, sorted by position. Every other item
    scores ``background_score``, which must be at most 0. Maximal segments are defined recursively: the
    highest-scoring segment, plus the maximal segments to its left and right.
    """
    # Candidate fields: first, last, cumulative score before and after the segment, and the index of the
    # nearest preceding candidate with a lower starting cumulative score.
    candidates: list[tuple[int, int, float, float, int]] = []
    running_total, prev_position = 0.0, -1
    for position, score in hits:
        first, low = position, running_total + background_score * (
            position - prev_position - 1
        )
        running_total = low + score
        prev_position = position
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx][2] >= low:
                lower_idx = candidates[lower_idx][4]
            if lower_idx < 0 or candidates[lower_idx][3] >= running_total:
                break
            merge_idx = lower_idx
            first, _, low, _, lower_idx = candidates[merge_idx]
            del candidates[merge_idx:]
        candidates.append((first, position, low, running_total, lower_idx))
    return [
        Segment(first, last, high - low) for first, last, low, high, _ in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores.

    A random sequence of ``n`` items has on average ``rate * n * exp(-decay * s)`` segments scoring at least ``s``.
    The count is Poisson, so the maximum score follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fitted(cls, items: int, segments: int, total_score: float) -> "ExtremeValueLaw":
        """Fit to background sequences. A pseudocount of one segment smooths towards the theoretical decay of 1."""
        return cls((segments + 1) / (items + 1), (segments + 1) / (total_score + 1))

    def surprise(self, score: float, items: int) -> float:
        """Return the negative log of the E-value, the expected number of segments scoring at least ``score``."""
        return self.decay * score - math.log(self.rate * items)

    def significant(
        self, segments: Sequence[Segment], items: int, max_expected: float
    ) -> list[tuple[Segment, float]]:
        """Return (segment, negative log E-value) pairs for segments with an E-value of at most ``max_expected``."""
        scored = [
            (segment, self.surprise(segment.score, items)) for segment in segments
        ]
        return [
            (segment, significance)
            for segment, significance in scored
            if significance >= -math.log(max_expected)
        ]
