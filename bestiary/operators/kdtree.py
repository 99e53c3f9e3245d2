"""A k-d tree over integer points, used to partition space across tasks and prune the search within each task."""

from dataclasses import dataclass

import numpy as np

from bestiary.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_LEAF = -1


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree.

    Node ``n`` routes a point to child ``links[n]`` if its coordinate on ``axes[n]`` is at most ``cuts[n]``, and to
    ``links[n] + 1`` otherwise. A leaf has no split axis, and its link is its leaf ID.
    """

    axes: np.ndarray
    cuts: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, most: int, fewest: int) -> "KdTree":
        """Build a tree, splitting nodes with over ``most`` points unless a child would have under ``fewest``."""
        node_members = [np.arange(len(points))]
        nodes = []
        num_leaves = 0
        while len(nodes) < len(node_members):
            indices = node_members[len(nodes)]
            split = (
                _find_best_split(points[indices], fewest)
                if len(indices) > most
                else None
            )
            if split is None:
                nodes.append((_LEAF, 0, num_leaves))
                num_leaves += 1
                continue
            axis, threshold = split
            nodes.append((axis, threshold, len(node_members)))
            is_left = points[indices, axis] <= threshold
            node_members += [indices[is_left], indices[~is_left]]
        return cls(*np.array(nodes).T)

    @property
    def leaf_count(self) -> int:
        return int((self.axes == _LEAF).sum())

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        rows, leaves = self.reach(points, np.zeros(len(points)))
        return leaves[np.argsort(rows)]

    def reach(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every (point index, leaf ID) pair where the leaf's bounding box intersects the point's radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=int)
        sq_dists = np.zeros_like(points)
        matched_rows = [rows[:0]]
        matched_leaves = [nodes[:0]]
        while len(rows):
            at_leaf = self.axes[nodes] == _LEAF
            matched_rows.append(rows[at_leaf])
            matched_leaves.append(self.links[nodes[at_leaf]])
            rows = rows[~at_leaf]
            nodes = nodes[~at_leaf]
            sq_dists = sq_dists[~at_leaf]

            delta = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[np.arange(len(rows)), self.axes[nodes]] = (
                np.where(delta > 0, delta, 1 - delta) ** 2
            )
            crosses_split = far_sq_dists.sum(axis=1) <= squared_radii[rows]
            near = self.links[nodes] + (delta > 0)
            far = self.links[nodes] + (delta <= 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near, far[crosses_split]])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[crosses_split]])
        return np.concatenate(matched_rows), np.concatenate(matched_leaves)


def _find_best_split(points: np.ndarray, fewest: int) -> tuple[int, int] | None:
    """Return the most balanced split on the highest-variance axis that keeps at least ``fewest`` points per side."""
    for axis in np.argsort(-points.var(axis=0)):
        left_counts = np.cumsum(np.bincount(points[:, axis]))
        min_child_sizes = np.minimum(left_counts, len(points) - left_counts)
        if min_child_sizes.max() >= fewest:
            return axis, min_child_sizes.argmax()
    return None
