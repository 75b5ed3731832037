"""Nearest of a fixed set of points by a vantage-point tree.

Yianilos, *Data Structures and Algorithms for Nearest Neighbor Search in General Metric
Spaces*, 1993.  Each node holds one point and splits the others into the nearer and the
farther half, with the range of their distances.  By the triangle inequality that range
bounds the distance from a query to everything below the node.
"""

from __future__ import annotations

import numpy as np

#: Relative allowance for rounding in distance bounds, so that none is ever too high.
_ROUNDING = 1e-12


class VantageTree:
    """Tree over the rows of an int64 matrix."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.point: list[int] = []  # row held by each node
        self.children: list[list[int]] = []  # nodes of the nearer and the farther half, -1 for none
        self.near: list[list[float]] = []  # least distance from the node's point to each half
        self.far: list[list[float]] = []  # greatest
        if len(points):
            self._build(np.arange(len(points)))
        self.point, self.children = np.array(self.point), np.array(self.children).reshape(-1, 2)
        self.near, self.far = np.array(self.near).reshape(-1, 2), np.array(self.far).reshape(-1, 2)

    def _build(self, rows: np.ndarray) -> int:
        node, own = len(self.point), rows[0]
        self.point.append(own)
        gaps = self.points[rows[1:]] - self.points[own]
        distances = np.sqrt((gaps * gaps).sum(axis=1))
        order = np.argsort(distances, kind="stable")
        self.children.append([-1, -1])
        self.near.append([0.0, 0.0])
        self.far.append([0.0, 0.0])
        for side, half in enumerate(np.array_split(order, 2)):
            if len(half):
                self.near[node][side], self.far[node][side] = distances[half[0]], distances[half[-1]]
                self.children[node][side] = self._build(rows[1:][half])
        return node

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest row and its squared distance for each query; of equally near rows, the first.

        Best first: every query opens the node with its least bound until no bound is below
        or equal to its best distance.  All queries take a step at the same time, each on
        its own path.
        """
        best = np.full(len(queries), np.iinfo(np.int64).max)
        found = np.full(len(queries), len(self.points))
        left = np.arange(len(queries))
        nodes = np.zeros((len(queries), 1), np.int64)  # nodes yet to open, with their bounds
        bounds = np.zeros((len(queries), 1))
        while len(left):
            slot = bounds.argmin(axis=1)
            least = bounds[np.arange(len(left)), slot]
            # Equal bounds go on: an equally near row with a smaller number may lie there.
            open_ = least <= np.sqrt(best[left])
            left, slot, least, nodes, bounds = left[open_], slot[open_], least[open_], nodes[open_], bounds[open_]
            every = np.arange(len(left))
            node = nodes[every, slot]
            rows = self.point[node]
            gaps = queries[left] - self.points[rows]
            squared = np.einsum("ij,ij->i", gaps, gaps)
            better = (squared < best[left]) | ((squared == best[left]) & (rows < found[left]))
            best[left[better]], found[left[better]] = squared[better], rows[better]
            distance = np.sqrt(squared)[:, None]
            child = self.children[node]
            near, far = self.near[node], self.far[node]
            bound = np.maximum(near - distance, distance - far) - _ROUNDING * (distance + far)
            bound = np.where(child >= 0, np.maximum(bound, least[:, None]), np.inf)
            nodes[every, slot], bounds[every, slot] = child[:, 0], bound[:, 0]
            nodes, bounds = np.column_stack([nodes, child[:, 1]]), np.column_stack([bounds, bound[:, 1]])
        return found, best
