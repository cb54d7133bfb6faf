"""Locality-sensitive bucketing: assign each vector to a few overlapping regions so that similar vectors collide.

A vector's *picks* are its top-k random directions by projection, and it is assigned to the region of each. Similar
vectors rank the directions similarly, so they almost always share a pick. The required number of picks grows only
slowly with the number of directions, while the regions shrink in proportion to it. When one set of directions
is too coarse, a region is defined by one pick from each of several *levels*.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np

DIRECTION_COUNTS = [1 << bits for bits in range(5, 16)]
MAX_LEVELS = 3
# Highest cosine similarity that the integration grid can resolve. More similar pairs have an even lower miss rate.
MAX_CALIBRATED_COSINE = 0.98
GRID_STEP = 0.04


@dataclass(frozen=True)
class Regions:
    """A scheme that selects the top ``picks`` of ``directions`` on each of ``levels``. Zero levels give one region."""

    levels: int = 0
    directions: int = 1
    picks: int = 1

    @property
    def per_vector(self) -> int:
        """The number of regions each vector is assigned to."""
        return self.picks**self.levels

    @property
    def share(self) -> float:
        """The expected fraction of uniformly distributed vectors in one region."""
        return (self.picks / self.directions) ** self.levels

    def axes(self, dim: int, seed: int) -> np.ndarray:
        """Return the random projection matrix for ``dim``-dimensional vectors, one column per level and direction."""
        return np.random.default_rng([seed, 2]).standard_normal(
            (dim, self.levels * self.directions)
        )

    def place(self, projections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map projections on ``axes`` to each vector's region ids and its *earlier* picks per region, padded with -1.

        Among the regions that two vectors share, there is exactly one for which they share no earlier pick.
        """
        by_level = projections.reshape(len(projections), self.levels, self.directions)
        top_k = np.argpartition(by_level, -self.picks)[:, :, -self.picks :]
        levels = np.arange(self.levels)
        region_picks = top_k[
            :,
            levels,
            np.array(list(product(range(self.picks), repeat=self.levels)), int),
        ]
        global_ids = top_k + self.directions * levels[:, None]
        earlier_picks = np.where(
            top_k[:, None] < region_picks[..., None], global_ids[:, None], -1
        ).astype(np.int32)
        return region_picks @ self.directions**levels, np.sort(
            earlier_picks.reshape(len(top_k), self.per_vector, -1)
        )


def shares_earlier_region(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return whether each pair of vectors, given as rows of their earlier picks, also shares an earlier region."""
    return ((left[:, :, None] == right[:, None, :]).any(axis=2) & (left >= 0)).any(
        axis=1
    )


def calibrate_regions(min_cosine: float, miss_rate: float) -> list[Regions]:
    """Return schemes of varying granularity that miss a pair at ``min_cosine`` with probability <= ``miss_rate``."""
    miss_probability = build_miss_probability(min(min_cosine, MAX_CALIBRATED_COSINE))
    candidates = [Regions()]
    for levels in range(1, MAX_LEVELS + 1):
        k = 1
        for directions in DIRECTION_COUNTS:
            while miss_probability(directions, k) > miss_rate / levels:
                k += 1
            candidates.append(Regions(levels, directions, k))
    return candidates


def build_miss_probability(cosine: float) -> Callable[[int, int], float]:
    """Build a function of (directions, k) giving the probability that vectors at ``cosine`` share no top-k direction.

    Their projections on a Gaussian direction are normal with correlation ``cosine``, regardless of dimension. The
    integral runs over their k-th largest projections s and t, requiring that no direction reaches both.
    """
    grid = np.arange(-4, 7, GRID_STEP)
    normal_sf = np.vectorize(lambda x: math.erfc(x / math.sqrt(2)) / 2)
    s, t = grid[:, None], grid[None, :]
    kth_density = (
        np.exp(-(s**2) / 2)
        / math.sqrt(math.tau)
        * normal_sf((cosine * s - t) / math.sqrt(1 - cosine**2))
    )
    p_above = (np.cumsum(kth_density[::-1], axis=0)[::-1] - kth_density / 2) * GRID_STEP
    p_below = (np.cumsum(kth_density, axis=0) - kth_density / 2) * GRID_STEP
    p_below = np.where(s > 0, 1 - normal_sf(t) - p_above, p_below)
    log_kth, log_above, log_below = (
        np.log(np.maximum(p, 1e-300)) for p in (kth_density, p_above, p_below)
    )

    def miss_probability(directions: int, k: int) -> float:
        n_below = directions - 2 * k
        if n_below < 0:
            return 0.0
        log_coeff = (
            math.lgamma(directions + 1) - 2 * math.lgamma(k) - math.lgamma(n_below + 1)
        )
        return (
            np.exp(
                log_coeff
                + log_kth
                + log_kth.T
                + (k - 1) * (log_above + log_above.T)
                + n_below * log_below
            ).sum()
            * GRID_STEP**2
        )

    return miss_probability
