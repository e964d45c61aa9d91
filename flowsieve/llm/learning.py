"""Gradient descent utilities shared by the NumPy models."""

import numpy as np


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates named weight arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._n_steps = 0

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def scatter_add(indices: np.ndarray, vectors: np.ndarray, n_rows: int) -> np.ndarray:
    """Sum `vectors` by row index into a matrix with `n_rows` rows."""
    sums = [np.bincount(indices, component, n_rows) for component in vectors.T]
    return np.stack(sums, axis=1).astype(vectors.dtype)
