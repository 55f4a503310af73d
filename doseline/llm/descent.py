"""Gradient descent with the Adam optimizer (Kingma and Ba, 2015)."""

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Updates ``weights`` in place. The first and second moments are stored as decayed sums and normalized on use."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean *= _MEAN_DECAY
        self._mean += gradient
        update = np.square(gradient)
        self._square *= _SQUARE_DECAY
        self._square += update
        mean_weight, square_weight = (
            (1 - decay**self._steps) / (1 - decay)
            for decay in (_MEAN_DECAY, _SQUARE_DECAY)
        )
        np.sqrt(self._square, out=update)
        update += _EPSILON * square_weight**0.5
        np.divide(self._mean, update, out=update)
        update *= learning_rate * square_weight**0.5 / mean_weight
        self._weights -= update
