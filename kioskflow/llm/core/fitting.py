"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np


def log_sigmoid(values: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(log_sigmoid(values))


def optimise_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update `parameters` in place with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, (exp_avg, exp_avg_sq), grad in zip(
            parameters, moments, gradient_fn(), strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
