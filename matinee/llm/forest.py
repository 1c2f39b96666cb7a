"""A random projection forest for maximum inner product search (MIPS).

Vectors are mapped onto a sphere by adding one dimension (Bachrach et al., 2014), which reduces MIPS
to nearest neighbour search. Trees are complete and use a heap layout: node 1 is the root, and the
children of node `n` are `2n` and `2n + 1`. Leaf IDs are consecutive across all trees.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

POWER_ITERATIONS = 3


@dataclass(frozen=True)
class ProjectionForest:
    """Stores the split hyperplane of each tree node and the maximum norm of the indexed vectors."""

    normals: np.ndarray
    offsets: np.ndarray
    radius: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, radius: float, n_trees: int, depth: int, seed: int
    ) -> Self:
        """Build trees from the sample with `depth` levels of median splits on random directions."""
        rng = np.random.default_rng(seed)
        points = _lift_to_unit_sphere(sample, radius)
        normals = np.zeros((n_trees, 2**depth, points.shape[1]))
        offsets = np.zeros((n_trees, 2**depth))
        for tree in range(n_trees):
            points_by_node = {1: points}
            for node in range(1, 2**depth):
                node_points = points_by_node.pop(node)
                if len(node_points):
                    normals[tree, node] = _sample_split_direction(node_points, rng)
                    offsets[tree, node] = np.median(node_points @ normals[tree, node])
                is_above = node_points @ normals[tree, node] > offsets[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    node_points[~is_above],
                    node_points[is_above],
                )
        return cls(normals, offsets, radius)

    @property
    def n_trees(self) -> int:
        return self.offsets.shape[0]

    @property
    def leaves_per_tree(self) -> int:
        return self.offsets.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in every tree."""
        points = _lift_to_unit_sphere(vectors, self.radius)
        n_leaves = self.leaves_per_tree
        leaves = np.empty((len(points), self.n_trees), np.int32)
        for tree in range(self.n_trees):
            nodes = np.ones(len(points), np.int32)
            for _ in range(n_leaves.bit_length() - 1):
                projections = np.einsum("nd,nd->n", points, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaves[:, tree] = tree * n_leaves + nodes - n_leaves
        return leaves

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order, using one priority queue across all trees.

        A branch's cost is the sum of squared margins at splits where the query is on the other side.
        """
        direction = query / np.linalg.norm(query)
        n_leaves = self.leaves_per_tree
        margins = (self.normals[..., :-1] @ direction - self.offsets).tolist()
        queue = [(0.0, tree, 1) for tree in range(self.n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * n_leaves + node - n_leaves


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def _sample_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample a random direction, biased by power iteration towards the axis of greatest spread."""
    centred = points - points.mean(axis=0)
    direction = rng.standard_normal(points.shape[1])
    for _ in range(POWER_ITERATIONS):
        next_direction = np.sign(centred @ direction) @ centred
        if np.linalg.norm(next_direction) > 0:
            direction = next_direction
    return direction / np.linalg.norm(direction)
