"""A weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003)."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

ROOT = 0
_LANE_LENGTH = 256


@dataclass(frozen=True)
class BackoffAutomaton:
    """Backoff automaton with arcs sorted by ``state * n_labels + label``.

    The root has an arc for every label, so backoff always ends in a match. A state encodes at most the last ``memory``
    labels.
    """

    n_labels: int
    memory: int
    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state, backing off until an arc matches. Return the next states and summed weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            keys = states[pending] * self.n_labels + labels[pending]
            arcs = np.minimum(
                np.searchsorted(self.arc_keys, keys), len(self.arc_keys) - 1
            )
            found = self.arc_keys[arcs] == keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the weight of each label in a left-to-right traversal. The first label must reset the state.

        The labels are split into lanes that are processed in lockstep. Each lane first consumes the preceding
        ``memory`` labels, which puts it in the final state of the previous lane.
        """
        padded = np.pad(labels, (self.memory, -len(labels) % _LANE_LENGTH), "edge")
        lanes = sliding_window_view(padded, self.memory + _LANE_LENGTH)[::_LANE_LENGTH]
        states = np.full(len(lanes), ROOT)
        weights = np.empty(lanes.shape)
        for position in range(lanes.shape[1]):
            states, weights[:, position] = self.step(states, lanes[:, position])
        return weights[:, self.memory :].ravel()[: len(labels)]
