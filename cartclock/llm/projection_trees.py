"""Random projection forest with best-first search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_REFINEMENT_STEPS = 2


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees of equal depth that partition vectors by hyperplanes.

    Nodes are numbered across the forest: with ``t`` trees the roots are ``t`` to ``2t - 1``, and node ``n``
    has children ``2n`` and ``2n + 1``. Leaves are indexed from 0, tree by tree and from left to right.

    Indexed vectors are augmented with one dimension that equalizes their norms; queries are padded with 0.
    This reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
    """

    trees: int
    radius: float
    normals: np.ndarray
    thresholds: np.ndarray

    @property
    def width(self) -> int:
        """The dimensionality of the input vectors."""
        return self.normals.shape[1] - 1

    @property
    def leaf_count(self) -> int:
        """The total number of leaves across all trees, which is also the node number of the first leaf."""
        return len(self.thresholds)

    @classmethod
    def grow(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> "ProjectionForest":
        """Build a forest by median splits along random directions. Sample norms must not exceed ``radius``."""
        rng = np.random.default_rng(seed % 2**64)
        points = _project_onto_sphere(sample, radius)
        normals = np.zeros((trees << depth, points.shape[1]))
        thresholds = np.zeros(trees << depth)
        rows_by_node = dict.fromkeys(range(trees, 2 * trees), np.arange(len(points)))
        for node in range(trees, trees << depth):
            rows = rows_by_node.pop(node)
            node_points = points[rows]
            if len(rows) > 1:
                normals[node] = _sample_split_direction(node_points, rng)
                thresholds[node] = np.median(node_points @ normals[node])
            is_above = node_points @ normals[node] > thresholds[node]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                rows[~is_above],
                rows[is_above],
            )
        return cls(trees, radius, normals, thresholds)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf index of each vector in each tree."""
        points = _project_onto_sphere(vectors, self.radius)
        leaves = []
        for root in range(self.trees, 2 * self.trees):
            nodes = np.full(len(points), root)
            for _ in range((self.leaf_count // self.trees).bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", points, self.normals[nodes])
                    > self.thresholds[nodes]
                )
            leaves.append(nodes - self.leaf_count)
        return np.column_stack(leaves)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order.

        The trees share one priority queue. A branch's cost is the sum of squared distances from the
        query to the hyperplanes that must be crossed to reach it.
        """
        margins = (
            self.normals[:, :-1] @ (query / (np.linalg.norm(query) or 1.0))
            - self.thresholds
        ).tolist()
        queue = [(0.0, root) for root in range(self.trees, 2 * self.trees)]
        first_leaf = self.leaf_count
        while queue:
            cost, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = margins[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, node ^ 1))
            yield node - first_leaf


def _project_onto_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt((1 - np.einsum("ij,ij->i", scaled, scaled)).clip(min=0))]
    )


def _sample_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample a random direction and refine it to the difference between the centroids of the two sides it separates."""
    direction = rng.standard_normal(points.shape[1])
    for _ in range(_REFINEMENT_STEPS):
        projections = points @ direction
        is_above = projections > projections.mean()
        if 0 < is_above.sum() < len(points):
            direction = points[is_above].mean(axis=0) - points[~is_above].mean(axis=0)
    return direction / (np.linalg.norm(direction) or 1.0)
