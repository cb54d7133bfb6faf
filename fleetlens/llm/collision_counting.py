"""Find similar unit vectors by counting collisions on one-dimensional random projections.

Two vectors collide on a projection if one falls in a window centred on the other. Nearby vectors collide
on most Gaussian projections and distant ones on few, so a pair is a candidate once its collision count reaches
a threshold (query-aware LSH: Huang, Feng, Zhang, Fang and Ng, 2015).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Window half-width as a multiple of the search radius. Roughly optimal for separating near and far pairs.
WINDOW_SCALE = 1.6
# Counters and ranks must fit in uint8. Comparisons run in batches sized to fit in the CPU cache.
MAX_PROJECTIONS = 255
RANKS = 256
STRIP_COMPARISONS = 1 << 19


@dataclass(frozen=True)
class CollisionTest:
    """Accepts pairs that lie within ``half_window`` on at least ``least_collisions`` of the ``projections``."""

    projections: int
    half_window: float
    least_collisions: int
    seed: int

    @classmethod
    def calibrated(
        cls, min_cosine: float, miss_rate: float, projections: int, seed: int
    ) -> "CollisionTest":
        """Return the strictest test whose false negative rate at ``min_cosine`` is at most ``miss_rate``.

        The collision count is binomially distributed, and closer pairs have a higher collision probability.
        """
        if not 1 <= projections <= MAX_PROJECTIONS:
            raise ValueError(f"use from 1 to {MAX_PROJECTIONS} projections")
        p_collision = math.erf(WINDOW_SCALE / math.sqrt(2))
        pmf = (
            math.comb(projections, n)
            * p_collision**n
            * (1 - p_collision) ** (projections - n)
            for n in range(projections)
        )
        min_collisions = sum(cdf <= miss_rate for cdf in accumulate(pmf))
        return cls(
            projections,
            WINDOW_SCALE * math.sqrt(2 - 2 * min_cosine),
            min_collisions,
            seed,
        )

    def windows(self, unit_vectors: np.ndarray) -> "Windows":
        """Sort the projections of the unit vectors and compute the collision window around each."""
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (self.projections, unit_vectors.shape[1])
        )
        bounds = np.empty((3, self.projections, len(unit_vectors)), np.uint8)
        for projection_idx, direction in enumerate(directions):
            values = unit_vectors @ direction
            order = np.argsort(values)
            values = values[order]
            first = np.searchsorted(values, values - self.half_window, "left")
            last = np.searchsorted(values, values + self.half_window, "right") - 1
            rank, first, last = (
                np.array([np.arange(len(unit_vectors)), first, last])
                * RANKS
                // len(unit_vectors)
            )
            bounds[:, projection_idx, order] = rank, first, last - first
        return Windows(
            np.ascontiguousarray(bounds.transpose(2, 0, 1)), self.least_collisions
        )


@dataclass(frozen=True)
class Windows:
    """Collision windows. ``bounds`` holds each vector's rank, window start rank and window width per projection.

    Ranks are quantized to fit in a byte, which can only widen a window.
    """

    bounds: np.ndarray
    least_collisions: int

    def candidates(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the unique candidate pairs among the vectors at ``indices``, as one two-row array per batch."""
        ranks, window_starts, widths = np.ascontiguousarray(
            self.bounds[indices].transpose(1, 2, 0)
        )
        batch_size = 1 + STRIP_COMPARISONS // ranks.size
        for start in range(0, len(indices) - 1, batch_size):
            batch = slice(start, start + batch_size)
            # Ranks are unsigned, so a rank below the window wraps around and fails the width check.
            collides = (
                ranks[:, None, start:] - window_starts[:, batch, None]
                <= widths[:, batch, None]
            )
            query, point = np.nonzero(
                collides.view(np.uint8).sum(axis=0, dtype=np.uint8)
                >= self.least_collisions
            )
            if (in_upper_triangle := query < point).any():
                yield indices[
                    start
                    + np.array([query[in_upper_triangle], point[in_upper_triangle]])
                ]
