"""Adam and L-BFGS optimisers for the linear classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LBFGS_HISTORY_SIZE = 10
CONVERGENCE_TOLERANCE = 1e-7


def adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    n_steps: int,
    lr: float,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Run Adam with linear learning rate decay and per-coordinate lower bounds. The gradient may be discontinuous."""
    x = x0.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, n_steps + 1):
        grad = grad_fn(x)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        x = np.maximum(x - lr * (1 - (step - 1) / n_steps) * direction, lower_bounds)
    return x


def lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Minimise a smooth convex function using L-BFGS with a backtracking line search.

    ``objective`` returns the loss and its gradient. The loss must be infinite at infeasible points.
    """
    x, (loss, grad) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(n_steps):
        step = -_apply_inverse_hessian(grad, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        if loss - trial[0] <= CONVERGENCE_TOLERANCE * abs(loss):
            break
        history.append((step, trial[1] - grad))
        x, (loss, grad) = x + step, trial
    return x


def _apply_inverse_hessian(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient by two-loop recursion on recent steps and gradient changes."""
    if not history:
        return grad / (1 + np.linalg.norm(grad))
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
