"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Vectorised across sequences: one NumPy operation processes a time step for all sequences that reach it.
"""

from typing import NamedTuple

import numpy as np

from flowwarden.llm.arrays import offsets_to_parent_indices
from flowwarden.llm.descent import adam_minimize


class Sequences(NamedTuple):
    """A flattened batch: features and incoming transition type per position, plus sequence offsets."""

    features: np.ndarray
    steps: np.ndarray
    offsets: np.ndarray

    def waves(self) -> list[np.ndarray]:
        """Group position indices by time step, starting from the second position of each sequence."""
        time_step = (
            np.arange(len(self.steps))
            - self.offsets[offsets_to_parent_indices(self.offsets)]
        )
        return np.split(
            np.argsort(time_step, kind="stable"), np.cumsum(np.bincount(time_step))
        )[1:-1]


class ChainCrf:
    """Binary CRF with a linear emission score for label 1 and one transition matrix per transition type."""

    def __init__(self, n_features: int, n_step_kinds: int):
        self.weights = np.zeros(n_features)
        self.transitions = np.zeros((n_step_kinds, 2, 2))

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return the most probable labels using the Viterbi algorithm."""
        best_scores = self._emissions(sequences)
        time_steps = sequences.waves()
        backpointers = np.zeros(best_scores.shape, np.intp)
        for idx in time_steps:
            scores = (
                best_scores[idx - 1, :, None] + self.transitions[sequences.steps[idx]]
            )
            backpointers[idx] = scores.argmax(axis=1)
            best_scores[idx] += scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for idx in reversed(time_steps):
            labels[idx - 1] = backpointers[idx, labels[idx]]
        return labels

    def gradients(
        self, sequences: Sequences, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradient of the negative log-likelihood: expected counts minus observed counts."""
        emissions = self._emissions(sequences)
        trans = self.transitions[sequences.steps]
        time_steps = sequences.waves()
        forward = emissions.copy()
        backward = emissions.copy()
        for idx in time_steps:
            forward[idx] += np.logaddexp(
                *(forward[idx - 1, :, None] + trans[idx]).transpose(1, 0, 2)
            )
        for idx in reversed(time_steps):
            backward[idx - 1] += np.logaddexp(
                *(backward[idx, None, :] + trans[idx]).transpose(2, 0, 1)
            )
        label_scores = forward + backward - emissions
        log_z = np.logaddexp(*label_scores.T)

        to_idx = np.concatenate([np.empty(0, np.intp), *time_steps])
        d_pairs = np.exp(
            forward[to_idx - 1, :, None]
            + trans[to_idx]
            + (backward - log_z[:, None])[to_idx, None, :]
        )
        d_pairs[np.arange(len(to_idx)), labels[to_idx - 1], labels[to_idx]] -= 1
        d_transitions = np.zeros_like(self.transitions)
        np.add.at(d_transitions, sequences.steps[to_idx], d_pairs)
        return (
            np.exp(label_scores[:, 1] - log_z) - labels
        ) @ sequences.features, d_transitions

    def train(
        self,
        batches: list[tuple[Sequences, np.ndarray]],
        steps: int = 600,
        decay: float = 0.1,
    ) -> None:
        """Fit by maximum likelihood with weight decay, using one labelled batch per step."""
        parameters = (self.weights, self.transitions)
        batch_indices = iter(np.arange(steps) % len(batches))

        def compute_batch_gradients() -> list[np.ndarray]:
            gradients = self.gradients(*batches[next(batch_indices)])
            return [
                gradient + decay * parameter
                for gradient, parameter in zip(gradients, parameters)
            ]

        adam_minimize(parameters, compute_batch_gradients, steps, rate=0.15)

    def _emissions(self, sequences: Sequences) -> np.ndarray:
        return np.outer(sequences.features @ self.weights, [0.0, 1.0])
