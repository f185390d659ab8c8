"""A pairwise conditional random field with inference by loopy belief propagation (sum-product)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

INFERENCE_ITERATIONS = 5
DAMPING = 0.25


@dataclass(frozen=True)
class Graph:
    """``features[t, n]`` is node ``n``'s feature for template ``t``; ``edges`` holds the node pairs per edge type."""

    features: np.ndarray
    edges: list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ConditionalRandomField:
    """A CRF with unary ``weights[label, feature]`` and ``potentials[type, label, label]`` shared per edge type."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the probability of each label (rows) at each node (columns)."""
        return self.infer(graph)[0]

    def infer(
        self, graph: Graph, sweeps: int = INFERENCE_ITERATIONS
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the marginals and, per edge type and direction, cavity distributions (beliefs excluding that edge)."""
        unary = sum(self.weights.take(features, axis=1) for features in graph.features)
        n_nodes, directed_edges = unary.shape[1], []
        for (left, right), factor in zip(graph.edges, np.exp(self.potentials)):
            directed_edges += [(left, right, factor.T), (right, left, factor)]
        messages = [
            np.zeros((len(unary), len(senders)), unary.dtype)
            for senders, _, _ in directed_edges
        ]
        beliefs = unary
        for _ in range(sweeps):
            cavities = [
                _softmax(beliefs.take(edges[0], axis=1) - messages[i ^ 1])
                for i, edges in enumerate(directed_edges)
            ]
            beliefs = unary.copy()
            for (_, receivers, factor), cavity, message in zip(
                directed_edges, cavities, messages
            ):
                message += (1 - DAMPING) * (np.log(factor @ cavity) - message)
                for label, values in enumerate(message):
                    beliefs[label] += np.bincount(receivers, values, n_nodes)
        return _softmax(beliefs), cavities


def fit(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    steps: int = 80,
    l2_penalty: float = 0.02,
) -> ConditionalRandomField:
    """Maximise the L2-penalised likelihood of ``labels`` with Adam, using expectations from belief propagation."""
    weights = np.zeros((n_labels, n_features), np.float32)
    potentials = np.zeros((len(graph.edges), n_labels, n_labels), np.float32)
    model = ConditionalRandomField(weights, potentials)
    one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]
    moments = [np.zeros((2, *params.shape)) for params in (weights, potentials)]
    for step in range(1, steps + 1):
        marginals, cavities = model.infer(graph)
        errors = np.tile(one_hot - marginals, len(graph.features))
        weight_grad = np.stack(
            [np.bincount(graph.features.ravel(), error, n_features) for error in errors]
        )
        potential_grad = np.zeros_like(model.potentials)
        for edge_type, ((left, right), factor) in enumerate(
            zip(graph.edges, np.exp(potentials))
        ):
            left_cavity, right_cavity = cavities[2 * edge_type : 2 * edge_type + 2]
            expected = factor * (
                left_cavity
                / (left_cavity * (factor @ right_cavity)).sum(axis=0)
                @ right_cavity.T
            )
            potential_grad[edge_type] = (
                one_hot[:, left] @ one_hot[:, right].T - expected
            )
        for params, gradient, (mean, mean_square) in zip(
            (weights, potentials), (weight_grad, potential_grad), moments
        ):
            gradient = gradient - l2_penalty * params
            mean += 0.1 * (gradient - mean)
            mean_square += 0.1 * (gradient**2 - mean_square)
            params += (
                0.3 * (1 - step / (steps + 1)) * mean / (np.sqrt(mean_square) + 0.1)
            )
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(scores - scores.max(axis=0), -50))
    return weights / weights.sum(axis=0)
