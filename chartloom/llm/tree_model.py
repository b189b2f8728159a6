"""A tree-structured conditional random field with binary node states and exact sum-product inference.

A node's unary log-odds of state 1 is the sum of its feature weights. Pairwise potentials couple it to its parent.
Message passing is vectorized across trees, one level at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from chartloom.runtime import files

_TREE_BATCH_SIZE = 50
_LEARNING_RATE = 0.15


class Tree(NamedTuple):
    """Each node's parent index, feature indices and observed state. Node 0 is the root, and parents precede children."""

    parents: np.ndarray
    features: np.ndarray
    states: np.ndarray | None = None


class Forest:
    """A batch of trees with nodes indexed consecutively across the batch."""

    def __init__(self, trees: Sequence[Tree]):
        self.roots = np.cumsum([0] + [len(tree.parents) for tree in trees[:-1]])
        self.parents = np.concatenate(
            [tree.parents + root for tree, root in zip(trees, self.roots)]
        )
        self.features = np.concatenate([tree.features for tree in trees])
        depths: list[int] = []
        for node, parent in enumerate(self.parents.tolist()):
            depths.append(0 if parent == node else depths[parent] + 1)
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.bincount(depths).cumsum()
        )[1:-1]


@dataclass(frozen=True)
class TreeModel:
    """Feature ``weights`` and pairwise log ``potentials``, indexed by parent state (row) and child state (column)."""

    weights: np.ndarray
    potentials: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's probability of state 1 and the expected edge count for each (parent, child) state pair."""
        log_odds = self.weights[forest.features].sum(axis=1)
        for level in reversed(forest.levels):
            messages = np.logaddexp(
                self.potentials[:, :1], self.potentials[:, 1:] + log_odds[level]
            )
            np.add.at(log_odds, forest.parents[level], messages[1] - messages[0])
        marginals = _sigmoid(log_odds)
        edge_counts = np.zeros((2, 2))
        for level in forest.levels:
            parent_marginals = marginals[forest.parents[level]]
            parent_probs = np.stack([1 - parent_marginals, parent_marginals])
            joint_positive = parent_probs * _sigmoid(
                np.diff(self.potentials) + log_odds[level]
            )
            marginals[level] = joint_positive.sum(axis=0)
            edge_counts += np.column_stack(
                [
                    (parent_probs - joint_positive).sum(axis=1),
                    joint_positive.sum(axis=1),
                ]
            )
        return marginals, edge_counts

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to an ``.npz`` file."""
        files.write_arrays(
            spark, path, weights=self.weights, potentials=self.potentials
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a model written by ``save``."""
        return cls(**files.read_arrays(spark, path))

    @classmethod
    def fit(cls, trees: Sequence[Tree], n_weights: int, n_epochs: int) -> "TreeModel":
        """Fit the model by maximum likelihood with Adagrad. The gradient is observed minus expected counts."""
        parameters = np.zeros(n_weights + 4)
        grad_sq_sums = np.ones(n_weights + 4)
        model = cls(parameters[:-4], parameters[-4:].reshape(2, 2))
        tree_batches = [
            trees[start : start + _TREE_BATCH_SIZE]
            for start in range(0, len(trees), _TREE_BATCH_SIZE)
        ]
        batches = [
            (Forest(batch), np.concatenate([tree.states for tree in batch]).astype(int))
            for batch in tree_batches
        ]
        for forest, states in batches * n_epochs:
            marginals, expected_edges = model.marginals(forest)
            observed_edges = np.bincount(
                np.delete(2 * states[forest.parents] + states, forest.roots),
                minlength=4,
            )
            residuals = np.repeat(states - marginals, forest.features.shape[1])
            weight_gradient = np.bincount(forest.features.ravel(), residuals, n_weights)
            gradient = np.append(
                weight_gradient, observed_edges - expected_edges.ravel()
            )
            nonzero = np.flatnonzero(gradient != 0)
            grad_sq_sums[nonzero] += gradient[nonzero] ** 2
            parameters[nonzero] += (
                _LEARNING_RATE * gradient[nonzero] / np.sqrt(grad_sq_sums[nonzero])
            )
        return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
