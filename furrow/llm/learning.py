"""Gradient descent utilities for small NumPy models."""

from collections.abc import Callable, Mapping

import numpy as np

Parameters = Mapping[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimise_with_adam(
    parameters: Parameters,
    gradient_fn: Callable[[], Parameters],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``parameters`` in place using Adam (Kingma and Ba, 2015), with linear learning rate decay to 0."""
    first_moments, second_moments = (
        {name: np.zeros_like(values) for name, values in parameters.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            parameters[name][...] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
