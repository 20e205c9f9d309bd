"""Optimisers for small models fitted on bounded samples."""

from collections.abc import Callable, Sequence

import numpy as np

LBFGS_HISTORY_SIZE = 10

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logistic_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy against soft targets and its gradient with respect to the logits."""
    return (
        float((np.logaddexp(0, logits) - targets * logits).sum()),
        sigmoid(logits) - targets,
    )


def minimize(
    objective: Objective, num_parameters: int, max_steps: int = 150
) -> np.ndarray:
    """Minimise a convex objective with L-BFGS (Nocedal, 1980), starting at zero. It must return its value and gradient."""
    x, history = np.zeros(num_parameters), []
    value, gradient = objective(x)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        for step, grad_diff in history[-1:]:
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        if direction @ (trial[1] - gradient) < 1e-9:
            break
        history = [*history, (direction, trial[1] - gradient)][-LBFGS_HISTORY_SIZE:]
        x, (value, gradient) = x + direction, trial
    return x


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._moments = [
            np.zeros((2, *param.shape), param.dtype) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one Adam update to each parameter."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
