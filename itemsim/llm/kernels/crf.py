"""Pairwise conditional random field on any graph, using loopy belief propagation for inference and training."""

from typing import NamedTuple

import numpy as np

N_SWEEPS = 8

_L2_PENALTY = 0.02
_LEARNING_RATE = 0.25


class Graph(NamedTuple):
    """CRF graph: feature ids by template and variable, edge endpoints (two rows of `ends`) and edge types (`kinds`)."""

    features: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray


class Weights(NamedTuple):
    """Log potentials: `unary` is indexed by (label, feature) and `pairwise` by (label, label, edge type)."""

    unary: np.ndarray
    pairwise: np.ndarray


def compute_unary_potentials(graph: Graph, weights: Weights) -> np.ndarray:
    """Sum the feature weights into unary log potentials, indexed by (label, variable)."""
    return sum(
        weights.unary.take(feature_ids, axis=1) for feature_ids in graph.features
    )


def compute_marginals(graph: Graph, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Return marginals by (label, variable) and (label, label, edge) after `N_SWEEPS` parallel sum-product sweeps.

    The marginals are exact if the graph is acyclic and has no path longer than `N_SWEEPS`.
    """
    unary = compute_unary_potentials(graph, weights)
    edge_potentials = np.exp(weights.pairwise).take(graph.kinds, axis=2)
    log_beliefs, messages = unary, np.zeros((len(unary), 2, len(graph.kinds)))
    for _ in range(N_SWEEPS):
        cavity_beliefs = _softmax(log_beliefs.take(graph.ends, axis=1) - messages)
        to_first = np.einsum("abe,be->ae", edge_potentials, cavity_beliefs[:, 1])
        to_second = np.einsum("abe,ae->be", edge_potentials, cavity_beliefs[:, 0])
        messages = np.log(np.stack([to_first, to_second], axis=1))
        log_beliefs = unary + [
            np.bincount(graph.ends.ravel(), message.ravel(), unary.shape[1])
            for message in messages
        ]
    cavity_beliefs = _softmax(log_beliefs.take(graph.ends, axis=1) - messages)
    joint = edge_potentials * cavity_beliefs[:, None, 0] * cavity_beliefs[None, :, 1]
    return _softmax(log_beliefs), joint / joint.sum(axis=(0, 1))


def fit_weights(
    graph: Graph, labels: np.ndarray, prior: Weights, n_steps: int
) -> Weights:
    """Maximise the log-likelihood of the labels with Adam, approximating expectations by belief propagation.

    The weights are initialised to `prior` and L2-regularised towards it.
    """
    n_labels, n_features = prior.unary.shape
    one_hot = np.arange(n_labels)[:, None] == labels
    edge_one_hot = one_hot[:, None, graph.ends[0]] & one_hot[None, :, graph.ends[1]]
    edge_type_mask = graph.kinds[:, None] == np.arange(prior.pairwise.shape[2])
    weights = Weights(*map(np.copy, prior))
    moments = [np.zeros((2, *param.shape)) for param in prior]
    for step in range(1, n_steps + 1):
        node_probs, edge_probs = compute_marginals(graph, weights)
        unary_grad = [
            sum(np.bincount(row, err, n_features) for row in graph.features)
            for err in one_hot - node_probs
        ]
        grads = unary_grad, (edge_one_hot - edge_probs) @ edge_type_mask
        for param, prior_param, grad, (m, v) in zip(weights, prior, grads, moments):
            grad = grad - _L2_PENALTY * (param - prior_param)
            m += 0.1 * (grad - m)
            v += 0.1 * (grad**2 - v)
            param += (
                _LEARNING_RATE
                * min(1, 2 - 2 * step / n_steps)
                * m
                / np.sqrt(v * (1 - 0.9**step) + 1e-12)
            )
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
