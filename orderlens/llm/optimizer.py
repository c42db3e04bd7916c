"""The Adam optimizer (Kingma and Ba) for models whose parameters are a single flat array."""

import numpy as np

_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.99, 1e-8


class Adam:
    """Adam optimizer that updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one descent step for ``gradient``."""
        self._steps += 1
        # Both moment estimates are stored unscaled. The epsilon terms keep zero-gradient entries from decaying into
        # subnormal numbers, on which arithmetic is very slow.
        buffer = gradient + _EPSILON**2
        self._mean *= _MOMENTUM
        self._mean += buffer
        self._square *= _SMOOTHING
        self._square += np.square(buffer, out=buffer)
        self._square += _EPSILON**2
        np.divide(self._mean, np.sqrt(self._square, out=buffer), out=buffer)
        mean_scale, square_scale = (
            (1 - decay) / (1 - decay**self._steps) for decay in (_MOMENTUM, _SMOOTHING)
        )
        buffer *= self._rate * mean_scale / square_scale**0.5
        self._parameters -= buffer


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
