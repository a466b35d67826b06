"""Exact batched inference over trees of binary nodes, each either off (0) or on (1)."""

from typing import NamedTuple

import numpy as np


class Beliefs(NamedTuple):
    on: np.ndarray  # marginal probability that each node is on
    pairs: np.ndarray  # pairwise marginals, indexed by [node, parent state, node state]


class Forest:
    """Trees defined by each node's parent and depth. Roots (parent -1) have a virtual on parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1
        )

    def totals_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node and its descendants."""
        totals = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(totals, self.parents[level], totals[level])
        return totals

    def totals_above(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of `values` over each node and its ancestors."""
        totals = values.astype(np.float64)
        for level in self.levels:
            totals[level] += totals[self.parents[level]]
        return totals

    def sum_product(self, potentials: np.ndarray) -> Beliefs:
        """Compute marginals from log potentials indexed by [node, parent state, node state].

        Runs belief propagation from the leaves to the roots and back, one level at a time.
        """
        from_children = np.zeros((len(self.parents), 2))
        to_parent = np.zeros_like(from_children)
        for level in reversed(self.levels):
            joint = potentials[level] + from_children[level, None, :]
            to_parent[level] = np.logaddexp(joint[:, :, 0], joint[:, :, 1])
            np.add.at(from_children, self.parents[level], to_parent[level])

        beliefs = np.zeros_like(from_children)
        pairs = np.full(potentials.shape, -np.inf)
        joint = potentials[self.roots, 1] + from_children[self.roots]
        beliefs[self.roots] = pairs[self.roots, 1] = (
            joint - np.logaddexp(*joint.T)[:, None]
        )
        for level in self.levels:
            from_parent = beliefs[self.parents[level]] - to_parent[level]
            joint = (
                from_parent[:, :, None]
                + potentials[level]
                + from_children[level, None, :]
            )
            pairs[level], beliefs[level] = joint, np.logaddexp(joint[:, 0], joint[:, 1])
        return Beliefs(np.exp(beliefs[:, 1]), np.exp(pairs))
