"""Logistic regression on sparse features, for samples that fit into one task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Sparse:
    """A sparse matrix, its entries sorted by row and also by column."""

    shape: tuple[int, int]
    by_row: tuple[np.ndarray, np.ndarray, np.ndarray]     # start of each used row, column, value
    by_column: tuple[np.ndarray, np.ndarray, np.ndarray]  # start of each used column, row, value
    used: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> Sparse:
        sides, used = [], []
        for own, other in ((rows, columns), (columns, rows)):
            order = np.argsort(own, kind="stable")
            names, starts = np.unique(own[order], return_index=True)
            sides.append((starts, other[order], values[order].astype(float)))
            used.append(names)
        return cls(shape, *sides, tuple(used))

    def _sums(self, side: int, vector: np.ndarray) -> np.ndarray:
        starts, other, values = (self.by_row, self.by_column)[side]
        out = np.zeros(self.shape[side])
        if len(starts):
            out[self.used[side]] = np.add.reduceat(values * vector[other], starts)
        return out

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self._sums(0, weights)

    def transposed_times(self, rows: np.ndarray) -> np.ndarray:
        return self._sums(1, rows)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, float)))


def fit_logistic(x: Sparse, y: np.ndarray, use: np.ndarray | None = None, ridge: float = 1.0,
                 steps: int = 8, inner_steps: int = 12) -> np.ndarray:
    """Weights of the columns, then the intercept, from the rows in ``use`` (all by default).

    Newton's method; each step is solved by conjugate gradients.  The ridge
    penalty keeps the weights finite when the classes can be separated.
    """
    use = np.ones(len(y)) if use is None else use.astype(float)
    weights = np.zeros(x.shape[1] + 1)
    penalty = np.append(np.full(x.shape[1], ridge), 1e-3)

    def forward(w: np.ndarray) -> np.ndarray:
        return x.times(w[:-1]) + w[-1]

    def backward(r: np.ndarray) -> np.ndarray:
        return np.append(x.transposed_times(r), r.sum())

    for _ in range(steps):
        p = sigmoid(forward(weights))
        curve = use * np.maximum(p * (1 - p), 1e-6)
        residual = backward(use * (y - p)) - penalty * weights
        step, direction, size = np.zeros_like(weights), residual, residual @ residual
        if size < 1e-12:
            break
        for _ in range(inner_steps):
            bent = backward(curve * forward(direction)) + penalty * direction
            length = size / (direction @ bent)
            step, residual = step + length * direction, residual - length * bent
            size, before = residual @ residual, size
            if size < 1e-12:
                break
            direction = residual + size / before * direction
        weights = weights + step
    return weights
