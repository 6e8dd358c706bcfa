"""Logistic regression with a lasso penalty, for small dense problems."""

import numpy as np

_TOLERANCE = 1e-5


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_lasso(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients minimising weighted mean log loss + `l1_penalty` * sum(|coefficients|).

    Runs accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) with restarts until convergence.
    """
    norm_weights = sample_weights / sample_weights.sum()
    means = norm_weights @ features
    design = np.column_stack([np.ones(len(features)), features - means])
    step_size = 4 / np.linalg.eigvalsh((design.T * norm_weights) @ design)[-1]
    shrinkage = np.append(0, np.full(features.shape[1], step_size * l1_penalty))
    coefs = lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    while True:
        new_coefs = (
            lookahead
            - step_size
            * (norm_weights * (sigmoid(design @ lookahead) - targets))
            @ design
        )
        new_coefs = np.sign(new_coefs) * np.maximum(np.abs(new_coefs) - shrinkage, 0)
        if np.abs(new_coefs - lookahead).max() <= step_size * _TOLERANCE:
            return float(new_coefs[0] - means @ new_coefs[1:]), new_coefs[1:]
        momentum_steps = (
            0
            if (lookahead - new_coefs) @ (new_coefs - coefs) > 0
            else momentum_steps + 1
        )
        coefs, lookahead = new_coefs, new_coefs + momentum_steps / (
            momentum_steps + 3
        ) * (new_coefs - coefs)
