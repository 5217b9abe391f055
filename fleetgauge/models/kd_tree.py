"""A k-d tree built from a sample, used only to partition points into cells of roughly equal size."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A complete binary tree stored in heap order, with `2 ** depth` leaf cells.

    The last column of a point is a random tie-breaker, not a coordinate. It spreads duplicate points
    across cells to prevent skew.
    """

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(2**depth, dtype=int)
        self.cut, self.tie_cut = np.zeros((2, 2**depth))
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            axis = self.axis[node] = (
                np.abs(points - np.median(points, axis=0))[:, :-1].sum(axis=0).argmax()
            )
            points, mid = (
                points[np.lexsort((points[:, -1], points[:, axis]))],
                len(points) // 2,
            )
            self.cut[node], self.tie_cut[node] = points[mid, axis], points[mid, -1]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[:mid],
                points[mid:],
            )

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            offset = points[np.arange(len(points)), self.axis[nodes]] - self.cut[nodes]
            nodes = 2 * nodes + np.where(
                offset == 0, points[:, -1] >= self.tie_cut[nodes], offset > 0
            )
        return nodes

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of points closer to it than their radius. `radii` may shrink between yields."""
        stack = [(1, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, axis_distances = stack.pop()
            in_range = (axis_distances**2).sum(axis=1) < radii[indices] ** 2
            indices = indices[in_range]
            axis_distances = axis_distances[in_range]
            if not len(indices):
                continue
            if node >= 2**self.depth:
                yield node, indices
                continue
            axis = self.axis[node]
            offset = points[indices, axis] - self.cut[node]
            for child, split_distance in ((2 * node, offset), (2 * node + 1, -offset)):
                child_distances = axis_distances.copy()
                child_distances[:, axis] = np.maximum(
                    axis_distances[:, axis], split_distance
                )
                stack.append((child, indices, child_distances))
