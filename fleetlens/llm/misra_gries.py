"""Mergeable Misra-Gries summaries (Agarwal et al., 2012) of integer keys.

Regardless of merge order, a counter underestimates its key's true count by at most ``error``, and
``error * (capacity + 1)`` is at most the total count. If the capacity exceeds the total count divided by a
threshold, every key that reaches the threshold is therefore retained.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# Buffer summaries until their keys exceed this multiple of the capacity. Fewer, larger merges add less error.
BUFFER_FACTOR = 4


@dataclass(frozen=True)
class Summary:
    """One counter per distinct key in ``keys``. The counts are exact when ``error`` is 0."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def reaching(self, threshold: int) -> np.ndarray:
        """Return the candidate heavy hitters: keys whose true count may be at least ``threshold``."""
        return self.keys[self.counts + self.error >= threshold]


def merge_summaries(summaries: Sequence[Summary], capacity: int) -> Summary:
    """Sum the counters by key, then decrement all of them until at most ``capacity`` remain."""
    keys, inverse = np.unique(
        np.concatenate([summary.keys for summary in summaries]), return_inverse=True
    )
    counts = np.zeros(len(keys), np.int64)
    np.add.at(
        counts,
        inverse,
        np.concatenate([summary.counts for summary in summaries], dtype=np.int64),
    )
    cutoff = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(keys) > capacity
        else 0
    )
    return Summary(
        keys[counts > cutoff],
        counts[counts > cutoff] - cutoff,
        cutoff + sum(s.error for s in summaries),
    )


def summarize(summaries: Iterable[Summary], capacity: int) -> Summary:
    """Merge a non-empty stream of summaries using memory proportional to ``capacity``."""
    buffer, buffered_keys = [], 0
    for summary in summaries:
        buffer.append(summary)
        buffered_keys += len(summary.keys)
        if buffered_keys > BUFFER_FACTOR * capacity:
            buffer = [merge_summaries(buffer, capacity)]
            buffered_keys = 0
    return merge_summaries(buffer, capacity)
