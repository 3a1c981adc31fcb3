"""Table-driven deterministic weighted finite-state transducers with composition. Weights are multiplicative."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Transducer:
    """Tables of next state, output symbol and arc weight, indexed by state and input symbol. The initial state is 0."""

    targets: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, arc: Callable[[int, int], tuple[int, int, float]], n_symbols: int
    ) -> Transducer:
        """Build the tables from ``arc(state, symbol)``, covering all states up to the highest one it returns."""
        rows, n_states = [], 1
        while len(rows) < n_states:
            rows.append([arc(len(rows), symbol) for symbol in range(n_symbols)])
            n_states = max(n_states, *(target + 1 for target, _, _ in rows[-1]))
        targets, outputs, weights = np.array(rows, float).transpose(2, 0, 1)
        return cls(targets.astype(int), outputs.astype(int), weights)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that applies ``other`` to this one's output. Each new state is a pair of their states."""
        other_states = np.arange(len(other.targets))[None, :, None]
        outputs = self.outputs[:, None, :]
        tables = (
            self.targets[:, None, :] * len(other.targets)
            + other.targets[other_states, outputs],
            other.outputs[other_states, outputs],
            self.weights[:, None, :] * other.weights[other_states, outputs],
        )
        return Transducer(
            *(table.reshape(-1, self.targets.shape[1]) for table in tables)
        )

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and arc weight for each input symbol."""
        targets = self.targets.tolist()
        state = 0
        states = []
        for symbol in symbols.tolist():
            states.append(state)
            state = targets[state][symbol]
        arcs = np.array(states, int), symbols
        return self.outputs[arcs], self.weights[arcs]
