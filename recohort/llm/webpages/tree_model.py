"""A conditional random field over DOM trees, with exact sum-product inference.

Each node has one of three states. Its features determine the log potential of every (parent state,
node state) pair. This lets the model learn that everything under a sidebar is boilerplate, and that
a two-word paragraph is content if it is inside the article.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np

# BOILERPLATE: the node's subtree has no content.
# AROUND: the node is an ancestor of the element that contains all the content.
# CONTENT: the node is part of the content.
BOILERPLATE, AROUND, CONTENT = STATES = range(3)

_STEPS = 600
_LEARNING_RATE = 0.1
_SHRINKAGE = 0.001


class Trees(NamedTuple):
    """Node features, ``parent`` indices (-1 for a root) and node indices grouped by depth."""

    features: np.ndarray
    is_text: np.ndarray
    parent: np.ndarray
    levels: list[np.ndarray]


def log_potentials(weights: np.ndarray, trees: Trees) -> np.ndarray:
    """Compute each node's log potentials, indexed by (parent state, node state).

    Element nodes and text nodes use separate weights.
    """
    element_scores, text_scores = trees.features @ weights
    potentials = np.where(trees.is_text[:, None], text_scores, element_scores)
    return potentials.reshape(-1, len(STATES), len(STATES))


def edge_marginals(potentials: np.ndarray, trees: Trees) -> np.ndarray:
    """Compute each node's marginal probability for every (parent state, node state) pair.

    In the upward pass, each node sends a message scoring its subtree under each parent state. The
    downward pass divides the parent's belief by that message and distributes it over the node's
    states. Roots share a virtual parent in an extra last row, clamped to ``AROUND``.
    """
    child_messages = np.zeros((len(potentials) + 1, len(STATES)))
    conditionals = np.empty_like(potentials)
    for nodes in reversed(trees.levels):
        scores = potentials[nodes] + child_messages[nodes, None, :]
        messages = np.logaddexp.reduce(scores, axis=2)
        conditionals[nodes] = np.exp(scores - messages[:, :, None])
        np.add.at(child_messages, trees.parent[nodes], messages)

    beliefs = np.zeros_like(child_messages)
    marginals = np.empty_like(potentials)
    beliefs[-1, AROUND] = 1
    for nodes in trees.levels:
        marginals[nodes] = beliefs[trees.parent[nodes], :, None] * conditionals[nodes]
        beliefs[nodes] = marginals[nodes].sum(axis=1)
    return marginals


def content_marginals(weights: np.ndarray, trees: Trees) -> np.ndarray:
    """Return each node's probability of being content."""
    return edge_marginals(log_potentials(weights, trees), trees)[:, :, CONTENT].sum(
        axis=1
    )


def gradient(weights: np.ndarray, trees: Trees, states: np.ndarray) -> np.ndarray:
    """Compute the negative log-likelihood gradient: expected minus observed features."""
    residuals = edge_marginals(log_potentials(weights, trees), trees)
    residuals[
        np.arange(len(states)), np.append(states, AROUND)[trees.parent], states
    ] -= 1
    residuals = residuals.reshape(len(states), -1)
    node_type_masks = ~trees.is_text, trees.is_text
    return np.stack(
        [trees.features.T @ (residuals * mask[:, None]) for mask in node_type_masks]
    )


def fit(batches: Sequence[tuple[Trees, np.ndarray]]) -> np.ndarray:
    """Fit weights to the labelled trees using Adam with L2 regularization."""
    weights = np.zeros((2, batches[0][0].features.shape[1], len(STATES) ** 2))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step, (trees, states) in zip(range(1, _STEPS + 1), cycle(batches)):
        # Clip the gradient norm, since one misclassified page produces errors on many nodes.
        grad = gradient(weights, trees, states) / len(trees.levels[0])
        grad = grad / max(np.linalg.norm(grad), 1) + _SHRINKAGE * weights
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights
