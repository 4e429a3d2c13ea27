"""Newton's method for logistic regression. The last weight is the intercept; a block's last column is the label."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable

import numpy as np

# Stop when a further step would lower the objective by less than this fraction.
TOLERANCE = 1e-12


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def total_log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Return the log loss summed over all rows."""
    return float(np.logaddexp(0, (1 - 2 * labels) * log_odds).sum())


def loss_terms(weights: np.ndarray, blocks: Iterable[np.ndarray]) -> np.ndarray:
    """Return the log loss, gradient and Hessian as one flat vector, which is additive across shards."""
    total = np.zeros(1 + len(weights) + len(weights) ** 2)
    for block in blocks:
        inputs = np.column_stack([block[:, :-1], np.ones(len(block))])
        labels = block[:, -1]
        log_odds = inputs @ weights
        probs = sigmoid(log_odds)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs
        total += np.concatenate(
            [
                [total_log_loss(log_odds, labels)],
                (probs - labels) @ inputs,
                hessian.ravel(),
            ]
        )
    return total


def minimize_loss(
    loss_terms_fn: Callable[[np.ndarray], np.ndarray],
    n_features: int,
    loss_weight: float,
    max_iter: int,
) -> tuple[np.ndarray, float]:
    """Minimise `loss_weight * log loss + |weights|^2 / 2` and return the weights and the objective value.

    `loss_terms_fn` evaluates `loss_terms` over all rows. A step that increases the objective is halved. Warns if the
    fit does not converge within `max_iter` iterations.
    """
    n_params = n_features + 1
    l2_mask = np.append(np.ones(n_features), 0.0)
    weights = np.zeros(n_params)
    step = np.zeros(n_params)
    best_objective = np.inf
    for _ in range(max_iter):
        candidate = weights - step
        loss, gradient, hessian = np.split(
            loss_weight * loss_terms_fn(candidate), [1, 1 + n_params]
        )
        objective = loss[0] + l2_mask @ candidate**2 / 2
        if objective > best_objective * (1 + TOLERANCE):
            step /= 2
            continue
        weights, best_objective = candidate, objective
        gradient = gradient + l2_mask * weights
        hessian = hessian.reshape(n_params, n_params) + np.diag(l2_mask)
        scale = 1 / np.sqrt(np.maximum(np.diag(hessian), TOLERANCE))
        step = (
            scale
            * np.linalg.lstsq(
                hessian * np.outer(scale, scale), scale * gradient, rcond=None
            )[0]
        )
        if gradient @ step < TOLERANCE * best_objective:
            break
    else:
        warnings.warn(
            f"the logistic fit has not converged after {max_iter} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
    return weights, float(best_objective)
