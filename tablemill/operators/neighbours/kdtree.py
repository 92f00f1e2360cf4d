"""A k-d tree (Bentley, 1975) with vectorised traversal for batches of points. Points are the columns of a matrix."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Per-coordinate term of each metric. The terms sum to the reduced distance (the squared distance for Euclidean).
DISTANCE_TERMS = {
    "euclidean": lambda a, b: np.square(a - b),
    "manhattan": lambda a, b: np.abs(a - b),
    "hamming": lambda a, b: (a != b).astype(np.uint16),
}
_LEAF = -1


def reduced_distance(metric: str, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum the distance terms over the first axis in a fixed order, so identical pairs give identical results."""
    term = DISTANCE_TERMS[metric]
    total = term(a[0], b[0])
    for left, right in zip(a[1:], b[1:]):
        total += term(left, right)
    return total


class LeafVisit(NamedTuple):
    """A leaf, the indices of the query points within range of it, and their reduced distances to its bounding box."""

    leaf: int
    numbers: np.ndarray
    gaps: np.ndarray


class KdTree(NamedTuple):
    """A k-d tree stored as arrays with one entry per node.

    A node's children are ``left`` and ``left + 1``; ``low`` and ``high`` define its bounding box.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the node index of the leaf containing each point."""
        nodes = np.zeros(points.shape[1], dtype=np.int32)
        active = np.flatnonzero(self.axis[nodes] != _LEAF)
        while active.size:
            current = nodes[active]
            nodes[active] = self.left[current] + (
                points[self.axis[current], active] > self.cut[current]
            )
            active = active[self.axis[nodes[active]] != _LEAF]
        return nodes

    def with_boxes(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> KdTree:
        """Return a copy with the given leaf bounding boxes (one per row) and parent boxes enclosing both children."""
        lows = np.full((self.axis.size, low.shape[1]), np.inf)
        highs = -lows
        lows[leaves], highs[leaves] = low, high
        for node in np.flatnonzero(self.axis != _LEAF)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            lows[node], highs[node] = lows[children].min(axis=0), highs[children].max(
                axis=0
            )
        return self._replace(low=lows, high=highs)

    def within(
        self, points: np.ndarray, reach: np.ndarray, metric: str
    ) -> Iterator[LeafVisit]:
        """Yield each leaf whose bounding box is within ``reach`` (a reduced distance) of at least one point."""
        stack = [(0, np.arange(points.shape[1]))]
        while stack:
            node, indices = stack.pop()
            low = self.low[node, :, None]
            high = self.high[node, :, None]
            if low[0] > high[0]:
                continue
            candidates = points.take(indices, axis=1)
            distances = DISTANCE_TERMS[metric](
                candidates, np.minimum(np.maximum(candidates, low), high)
            ).sum(axis=0)
            in_range = distances <= reach[indices]
            indices = indices[in_range]
            if indices.size and self.axis[node] == _LEAF:
                yield LeafVisit(node, indices, distances[in_range])
            elif indices.size:
                stack += [(self.left[node], indices), (self.left[node] + 1, indices)]


def build_kd_tree(points: np.ndarray, leaf_size: int, min_size: int) -> KdTree:
    """Split nodes on their highest-variance axis until they fit ``leaf_size``, keeping at least ``min_size`` per leaf."""
    nodes = [np.arange(points.shape[1])]
    splits = []
    for indices in nodes:
        split = (
            _choose_split(points.take(indices, axis=1), min_size)
            if indices.size > leaf_size
            else None
        )
        if split is None:
            splits.append((_LEAF, np.nan, _LEAF))
            continue
        axis, threshold = split
        splits.append((axis, threshold, len(nodes)))
        is_right = points[axis, indices] > threshold
        nodes += [indices[~is_right], indices[is_right]]
    return KdTree(*map(np.array, zip(*splits)))


def _choose_split(points: np.ndarray, min_size: int) -> tuple[int, float] | None:
    """Choose an axis and a threshold at or just below the median, keeping equal values on the same side."""
    count = points.shape[1]
    with np.errstate(over="ignore", invalid="ignore"):
        # In float32, variances that differ only by rounding error tie, which keeps the tree deterministic.
        axes_by_variance = np.argsort(
            -points.var(axis=1).astype(np.float32), kind="stable"
        )
    for axis in axes_by_variance:
        values = points[axis]
        median = np.partition(values, count // 2)[count // 2]
        candidates = []
        for threshold in (np.nextafter(median, -np.inf), median):
            n_left = np.count_nonzero(values <= threshold)
            candidates.append((min(n_left, count - n_left), threshold))
        smaller_child_size, threshold = max(candidates)
        if smaller_child_size >= min_size:
            return axis, threshold
    return None
