"""Gradient-boosted trees for binary classification, stored as flat node arrays, with optional monotonic constraints."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from itemsim.llm.kernels.logistic import sigmoid

_N_BINS = 128
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Each tree samples `feature_share` of the features; splits must exceed `min_gain`."""

    n_trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    feature_share: float = 0.7
    min_gain: float = 1.0
    seed: int = 0


class Forest(NamedTuple):
    """Node arrays for all trees. A row is routed to `children[node, 1]` if its feature exceeds the node's threshold.

    Leaves point to themselves, so all rows traverse all trees together in exactly `depth` steps.
    """

    bias: float
    depth: int
    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            is_above = (
                np.take_along_axis(rows, self.features[nodes], axis=1)
                > self.thresholds[nodes]
            )
            nodes = self.children[nodes, is_above.astype(np.intp)]
        return sigmoid(self.bias + self.values[nodes].sum(axis=1))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    settings: BoostingSettings,
) -> Forest:
    """Fit boosted trees on log loss. Per-feature `constraints` are 1 (non-decreasing), -1 (non-increasing) or 0."""
    thresholds = [_find_bin_thresholds(column) for column in rows.T]
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, rows.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), bias)
    rng = np.random.default_rng(settings.seed)
    nodes: list[tuple] = []

    def build_subtree(
        row_idx: np.ndarray, col_idx: np.ndarray, depth: int, low: float, high: float
    ) -> int:
        """Build a subtree whose unscaled leaf values lie in [`low`, `high`] and return the index of its root."""
        predicted = sigmoid(log_odds[row_idx])
        residuals = labels[row_idx] - predicted
        hessians = predicted * (1 - predicted)
        if depth:
            gains, mids = _evaluate_splits(
                bins[row_idx][:, col_idx],
                residuals,
                hessians,
                constraints[col_idx],
                low,
                high,
            )
            best_col, best_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[best_col, best_bin] > settings.min_gain:
                feature = col_idx[best_col]
                mid = mids[best_col, best_bin]
                child_bounds = {
                    0: [(low, high)] * 2,
                    1: [(low, mid), (mid, high)],
                    -1: [(mid, high), (low, mid)],
                }
                child_rows = (
                    row_idx[bins[row_idx, feature] <= best_bin],
                    row_idx[bins[row_idx, feature] > best_bin],
                )
                child_specs = zip(child_rows, child_bounds[constraints[feature]])
                children = [
                    build_subtree(idx, col_idx, depth - 1, *bounds)
                    for idx, bounds in child_specs
                ]
                nodes.append((feature, thresholds[feature][best_bin], children, 0.0))
                return len(nodes) - 1
        value = (
            settings.learning_rate
            * _solve_leaf(residuals.sum(), hessians.sum(), low, high)[0]
        )
        log_odds[row_idx] += value
        nodes.append((0, np.inf, [len(nodes)] * 2, value))
        return len(nodes) - 1

    n_sampled = max(round(settings.feature_share * len(thresholds)), 1)
    roots = [
        build_subtree(
            np.arange(len(labels)),
            rng.permutation(len(thresholds))[:n_sampled],
            settings.depth,
            -np.inf,
            np.inf,
        )
        for _ in range(settings.n_trees)
    ]
    return Forest(bias, settings.depth, np.array(roots), *map(np.array, zip(*nodes)))


def _find_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Pick midpoints between adjacent values at quantiles and in the widest gaps, which often separate classes."""
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _N_BINS:
        return midpoints
    widest_gaps = np.argsort(np.diff(values) / (np.abs(midpoints) + values.std()))[
        -_N_BINS // 4 :
    ]
    return midpoints[
        np.union1d(
            widest_gaps,
            np.linspace(0, len(midpoints) - 1, 3 * _N_BINS // 4 - 1).astype(int),
        )
    ]


def _evaluate_splits(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split gain (0 for invalid splits) and the mean of the two leaf values, indexed by (feature, bin)."""
    n_features = bins.shape[1]
    bin_ids = (bins + _N_BINS * np.arange(n_features)).ravel()
    n_left, *left_sums = (
        np.bincount(bin_ids, np.repeat(values, n_features), n_features * _N_BINS)
        .reshape(n_features, -1)
        .cumsum(axis=1)
        for values in (np.ones(len(bins)), residuals, hessians)
    )
    left_value, left_gain = _solve_leaf(*left_sums, low, high)
    right_value, right_gain = _solve_leaf(
        residuals.sum() - left_sums[0], hessians.sum() - left_sums[1], low, high
    )
    gains = (
        left_gain
        + right_gain
        - _solve_leaf(residuals.sum(), hessians.sum(), low, high)[1]
    )
    is_valid = (
        (n_left > 0)
        & (n_left < len(bins))
        & (constraints[:, None] * (right_value - left_value) >= 0)
    )
    return gains * is_valid, (left_value + right_value) / 2


def _solve_leaf(
    residual: np.ndarray, hessian: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf value (a Newton step clipped to the bounds) and the resulting loss reduction."""
    value = np.clip(residual / (hessian + _L2_PENALTY), low, high)
    return value, value * residual - (hessian + _L2_PENALTY) * value**2 / 2
