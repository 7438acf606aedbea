"""L-BFGS optimizer (Nocedal, 1980) for the smooth convex losses of the small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-7,
) -> tuple[np.ndarray, float]:
    """Minimize the loss and return the best parameters and their loss.

    Stops once a step's predicted decrease is at most `tolerance * max(1, abs(loss))`.
    """
    params = np.asarray(initial_params, float)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    step = _compute_lbfgs_step(gradient, history)
    while (predicted_decrease := -gradient @ step) > tolerance * max(1.0, abs(loss)):
        new_loss, new_gradient = loss_and_gradient(params + step)
        if not new_loss <= loss - 1e-4 * predicted_decrease:
            step = step / 2
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step = _compute_lbfgs_step(gradient, history)
    return params, float(loss)


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton step from recent updates using the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step = (
            step
            + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
        )
    return step
