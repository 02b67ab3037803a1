"""A tree-structured conditional random field that labels each node as content or non-content."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from tillwise.llm.adam import minimize

UNLABELLED = -1

_LOG_ZERO = -1e4
_LEARNING_RATE = 0.1


class Forest:
    """Trees stored in flat arrays, so that a traversal takes one vectorized step per level."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents, self.depths = parents, depths

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Non-root node indices grouped by depth, in top-down order."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.bincount(self.depths).cumsum())[1:-1]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def nearest(self, marked: np.ndarray) -> np.ndarray:
        """Return each node's nearest marked ancestor (including itself), or -1 if there is none."""
        ancestors = np.where(marked, np.arange(len(marked)), -1)
        for level in self.levels:
            ancestors[level] = np.where(
                marked[level], level, ancestors[self.parents[level]]
            )
        return ancestors

    def within(self, marked: np.ndarray) -> np.ndarray:
        """Return a mask of nodes that are marked or have a marked ancestor."""
        return self.nearest(marked) >= 0


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact node marginals and parent-child pairwise marginals by belief propagation.

    ``unary[node, state]`` and ``pairwise[node, parent_state, state]`` are log potentials. The
    upward pass sends messages to the roots. The downward pass multiplies each parent's marginal by
    its children's conditionals.
    """
    log_beliefs = unary.astype(float)
    messages = np.zeros(unary.shape)
    for level in reversed(forest.levels):
        messages[level] = np.logaddexp.reduce(
            pairwise[level] + log_beliefs[level, None, :], axis=2
        )
        np.add.at(log_beliefs, forest.parents[level], messages[level])
    marginals = np.exp(log_beliefs - np.logaddexp(*log_beliefs.T)[:, None])
    pair_marginals = np.zeros(pairwise.shape)
    for level in forest.levels:
        conditionals = np.exp(
            pairwise[level] + log_beliefs[level, None, :] - messages[level, :, None]
        )
        pair_marginals[level] = marginals[forest.parents[level], :, None] * conditionals
        marginals[level] = pair_marginals[level].sum(axis=1)
    return marginals, pair_marginals


class TreeModel(NamedTuple):
    """Feature weights for the content state, and parent-child potentials indexed by child kind."""

    weights: np.ndarray
    edges: np.ndarray

    def infer(
        self, forest: Forest, features: np.ndarray, kinds: np.ndarray, labels=UNLABELLED
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node content probabilities and pairwise marginals, given any known labels."""
        unary = np.zeros((len(features), 2))
        unary[:, 0] += _LOG_ZERO * (labels == 1)
        unary[:, 1] += _LOG_ZERO * (labels == 0) + features @ self.weights
        marginals, pair_marginals = sum_product(forest, unary, self.edges[kinds])
        return marginals[:, 1], pair_marginals

    def fitted(
        self,
        forest: Forest,
        features: np.ndarray,
        kinds: np.ndarray,
        labels: np.ndarray,
        steps: int,
        prior_variance: float,
    ) -> "TreeModel":
        """Fit a new model by MAP estimation, with a Gaussian prior centred on this model.

        Unlabelled nodes are marginalized out: the likelihood term of the gradient is the model's
        expected feature counts minus the expected counts with the labelled nodes clamped.
        """
        model = TreeModel(self.weights.astype(float), self.edges.astype(float))

        def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
            probs, pair_probs = model.infer(forest, features, kinds)
            clamped_probs, clamped_pair_probs = model.infer(
                forest, features, kinds, labels
            )
            weight_grad = (model.weights - self.weights) / prior_variance + (
                probs - clamped_probs
            ) @ features
            edge_grad = (model.edges - self.edges) / prior_variance
            np.add.at(edge_grad, kinds, pair_probs - clamped_pair_probs)
            return weight_grad, edge_grad

        minimize(model, compute_gradients, steps, _LEARNING_RATE)
        return model
