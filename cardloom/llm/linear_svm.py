"""Linear SVM and Platt scaling solvers, run in a single task on the quality classifier's bounded sample."""

from __future__ import annotations

import numpy as np

# Convergence tolerances: the largest projected gradient in coordinate descent, and the largest Newton step.
_GRADIENT_TOLERANCE = 0.02
_STEP_TOLERANCE = 1e-7


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_hinge(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    width: int,
    cost: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Fit linear SVM weights and bias that minimise half their squared norm plus ``cost`` times the hinge loss.

    Each row is a sparse vector of (feature indices, values). Uses dual coordinate descent: each step solves
    exactly for one row's Lagrange multiplier.
    """
    weights = np.zeros(width)
    bias = 0.0
    alphas = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(seed)
    max_gradient = np.inf
    while max_gradient > _GRADIENT_TOLERANCE:
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = signed_labels[i] * (weights.take(indices) @ values + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (new_alpha - alphas[i]) * signed_labels[i]:
                weights[indices] += step * values
                bias, alphas[i], max_gradient = (
                    bias + step,
                    new_alpha,
                    max(max_gradient, abs(gradient)),
                )
    return weights, float(bias)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a ``sigmoid`` that maps margins to class 1 probabilities (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    inputs = np.column_stack((margins, np.ones(len(margins))))

    def log_loss(coefs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    coefs, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > _STEP_TOLERANCE:
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs
        step = np.linalg.lstsq(hessian, inputs.T @ (targets - probs))[0]
        while np.abs(step).max() > _STEP_TOLERANCE and log_loss(
            coefs + step
        ) >= log_loss(coefs):
            step /= 2
        coefs += step
    return float(coefs[0]), float(coefs[1])
