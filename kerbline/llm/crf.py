"""Linear-chain conditional random field (Lafferty et al., 2001) for keep/drop labelling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kerbline.llm.optimize import minimize
from kerbline.llm.viterbi import best_path


class Chain(NamedTuple):
    """A sequence of items, each with features, an incoming edge type and an optional label."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[bool] = ()


@dataclass(frozen=True, eq=False)
class Crf:
    """Feature weights for the keep label and `transitions[edge type, previous label, label]`."""

    weights: Mapping[str, float]
    transitions: np.ndarray

    def decode(self, chain: Chain) -> list[int]:
        """Return the most likely label sequence by Viterbi decoding: 1 to keep, 0 to drop."""
        emissions = np.zeros((len(chain.features), 2))
        emissions[:, 1] = [
            sum(self.weights.get(name, 0) for name in item) for item in chain.features
        ]
        return best_path(emissions, self.transitions[list(chain.edges[1:])])

    def trained_on(self, chains: Sequence[Chain], precision: float = 1.0) -> "Crf":
        """Return the MAP fit to labelled chains, under a Gaussian prior centred on this model."""
        if not chains:
            return self
        observed_features = {
            name for chain in chains for item in chain.features for name in item
        }
        names = sorted(observed_features.union(self.weights))
        batch = _Batch(chains, names)
        prior = np.append(
            [self.weights.get(name, 0.0) for name in names], self.transitions
        )

        def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return params[: len(names)], params[len(names) :].reshape(
                self.transitions.shape
            )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = batch.loss_and_gradient(*unpack_params(params))
            l2_gradient = precision * (params - prior)
            return loss + l2_gradient @ (params - prior) / 2, gradient + l2_gradient

        weights, transitions = unpack_params(
            minimize(loss_and_gradient, prior, tolerance=1e-5)[0]
        )
        return Crf(dict(zip(names, weights.tolist())), transitions)


class _Batch:
    """Chains concatenated into flat arrays, so each time step is vectorized across chains."""

    def __init__(self, chains: Sequence[Chain], names: Sequence[str]):
        feature_index = {name: i for i, name in enumerate(names)}
        items = [item for chain in chains for item in chain.features]
        self.item_of = np.repeat(np.arange(len(items)), list(map(len, items)))
        self.feature_of = np.array(
            [feature_index[name] for item in items for name in item], int
        )
        self.edges = np.concatenate([chain.edges for chain in chains]).astype(int)
        self.labels = np.concatenate([chain.labels for chain in chains]).astype(int)
        positions = np.concatenate([np.arange(len(chain.labels)) for chain in chains])
        self.steps = [
            np.flatnonzero(positions == step) for step in range(1, positions.max() + 1)
        ]
        self.first = np.flatnonzero(positions == 0)
        self.later = np.flatnonzero(positions)

    def loss_and_gradient(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient using forward-backward."""
        emissions = np.zeros((len(self.labels), 2))
        emissions[:, 1] = np.bincount(
            self.item_of, weights[self.feature_of], len(emissions)
        )
        log_potentials = transitions[self.edges] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self.steps:
            forward[idx] = np.logaddexp.reduce(
                forward[idx - 1, :, None] + log_potentials[idx], axis=1
            )
        for idx in reversed(self.steps):
            backward[idx - 1] = np.logaddexp.reduce(
                log_potentials[idx] + backward[idx, None, :], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)

        tail_idx = self.later
        observed_transitions = (
            self.edges[tail_idx],
            self.labels[tail_idx - 1],
            self.labels[tail_idx],
        )
        loss = (
            log_z[self.first].sum()
            - emissions[:, 1] @ self.labels
            - transitions[observed_transitions].sum()
        )
        residuals = np.exp((forward + backward)[:, 1] - log_z) - self.labels
        weight_gradient = np.bincount(
            self.feature_of, residuals[self.item_of], len(weights)
        )
        pair_scores = (
            forward[tail_idx - 1, :, None]
            + log_potentials[tail_idx]
            + backward[tail_idx, None, :]
        )
        transition_gradient = np.zeros_like(transitions)
        np.add.at(
            transition_gradient,
            self.edges[tail_idx],
            np.exp(pair_scores - log_z[tail_idx, None, None]),
        )
        np.subtract.at(transition_gradient, observed_transitions, 1)
        return loss, np.append(weight_gradient, transition_gradient)
