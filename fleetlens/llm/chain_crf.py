"""A binary linear-chain conditional random field (CRF), vectorized over a batch of chains.

Chains are concatenated in one array, with a separate ``lengths`` array. The score of a label sequence is the
sum of the emission scores of items labelled 1, plus the transition weight ``coupling`` for each adjacent pair
with equal labels. With binary labels, each forward or backward message is a single log-odds value.
"""

from dataclasses import dataclass

import numpy as np

from fleetlens.llm.training import minimize, sigmoid


@dataclass(frozen=True)
class ChainCrf:
    """CRF model. ``weights`` has one column each for the features of the previous, current and next item."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1 given its whole chain."""
        chains = _ChainBatch(lengths)
        forward, backward = chains.messages(
            self.evidence(features, chains.followers), self.coupling
        )
        return sigmoid(forward + backward)

    def evidence(self, features: np.ndarray, next_idx: np.ndarray) -> np.ndarray:
        """Return emission scores: the log-odds of label 1 contributed by each item's and its neighbours' features."""
        prev_scores, current_scores, next_scores = (features @ self.weights).T
        emissions = current_scores + self.bias
        emissions[next_idx] += prev_scores[next_idx - 1]
        emissions[next_idx - 1] += next_scores[next_idx]
        return emissions


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float = 1.0
) -> ChainCrf:
    """Fit a CRF by maximum conditional likelihood with an L2 ``penalty``. Empty input gives all-zero parameters."""
    chains = _ChainBatch(lengths)
    next_idx = chains.followers
    prev_idx = chains.followers - 1
    num_agreements = np.count_nonzero(labels[next_idx] == labels[prev_idx])

    def unpack_params(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[2:].reshape(-1, 3), float(params[0]), float(params[1]))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        crf = unpack_params(params)
        emissions = crf.evidence(features, next_idx)
        forward, backward = chains.messages(emissions, crf.coupling)
        left = forward[prev_idx]
        right = emissions[next_idx] + backward[next_idx]
        log_partition = (
            np.logaddexp(crf.coupling, left).sum()
            + np.logaddexp(0, forward[chains.ends]).sum()
        )
        loss = log_partition - emissions @ labels - crf.coupling * num_agreements
        agreement_probs = sigmoid(
            crf.coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        residuals = np.zeros((len(labels), 3))
        residuals[:, 1] = sigmoid(forward + backward) - labels
        residuals[prev_idx, 0], residuals[next_idx, 2] = (
            residuals[next_idx, 1],
            residuals[prev_idx, 1],
        )
        gradient = np.r_[
            residuals[:, 1].sum(),
            agreement_probs.sum() - num_agreements,
            (features.T @ residuals).ravel(),
        ]
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    return unpack_params(
        minimize(loss_and_gradient, np.zeros(2 + 3 * features.shape[1]), tolerance=1e-4)
    )


class _ChainBatch:
    """Groups items by position within their chain, so that one array operation advances all chains."""

    def __init__(self, lengths: np.ndarray):
        lengths = lengths[lengths > 0]
        self.ends = np.cumsum(lengths) - 1
        positions = np.arange(lengths.sum()) - np.repeat(
            self.ends - lengths + 1, lengths
        )
        self.followers = np.flatnonzero(positions)
        self._by_place = np.argsort(positions, kind="stable")
        self._bounds = np.cumsum(np.bincount(positions))

    def messages(
        self, emissions: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward and backward log-odds. Only the forward message includes its own emission."""

        def propagate(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(0, log_odds + coupling) - np.logaddexp(
                coupling, log_odds
            )

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        positions = range(1, len(self._bounds))
        for indices in map(self._at, positions):
            forward[indices] += propagate(forward[indices - 1])
        for indices in map(self._at, reversed(positions)):
            backward[indices - 1] = propagate(emissions[indices] + backward[indices])
        return forward, backward

    def _at(self, position: int) -> np.ndarray:
        return self._by_place[self._bounds[position - 1] : self._bounds[position]]
