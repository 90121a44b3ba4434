"""Logistic regression over a few dense features and many sparse binary features."""

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS, CONJUGATE_STEPS = 25, 40


@dataclass(frozen=True)
class DesignMatrix:
    """The `dense` columns followed by `n_binary` sparse columns with ones at (`rows`, `columns`)."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    n_binary: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        dense, binary = np.split(weights, [self.dense.shape[1]])
        return self.dense @ dense + np.bincount(
            self.rows, binary[self.columns], len(self.dense)
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X.T @ values`."""
        binary = np.bincount(self.columns, values[self.rows], self.n_binary)
        return np.append(values @ self.dense, binary)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    design: DesignMatrix, targets: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimize log loss on `train_mask` rows plus `penalty * ||w||^2 / 2`."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        losses = np.logaddexp(0, logits) - targets * logits
        return losses[train_mask].sum() + penalty * weights @ weights / 2

    weights = np.zeros(design.dense.shape[1] + design.n_binary)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design.times(weights))
        gradient = (
            design.transposed_times(train_mask * (probs - targets)) + penalty * weights
        )
        step = _solve_newton_step(
            design, train_mask * probs * (1 - probs), penalty, gradient
        )
        current_loss = compute_loss(weights)
        if gradient @ step <= 1e-4 * current_loss:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_newton_step(
    design: DesignMatrix, curvatures: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, without materializing the Hessian."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(CONJUGATE_STEPS):
        if (residual_norm_sq := residual @ residual) <= 1e-4 * gradient @ gradient:
            break
        hessian_product = (
            design.transposed_times(curvatures * design.times(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return step
