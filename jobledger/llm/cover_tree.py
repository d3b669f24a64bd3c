"""Cover tree construction and dual-tree traversal for blocks of unit vectors.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006). The radius
halves at each level, and a centre remains a centre on all deeper levels. A tree is stored as two
numbers per point: its position in depth-first order, and the first level on which it is a centre.
Each node is therefore a contiguous range of positions that starts with its centre.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from jobledger.llm.arrays import concat_ranges

# Nodes with at most this many points use the individual points as their children.
LEAF_POINTS = 8

# Distance bounds accept or prune a pair only if they clear the distance threshold by this
# tolerance, which is well above floating-point error.
MARGIN = 1e-6

# Number of nodes from one tree compared per batch. Limits the size of the distance matrix.
_NODE_BATCH_SIZE = 128


def level_radii(distance: float) -> list[float]:
    """Return the radius of each non-root level, halving down to `distance` / 16."""
    radii = [distance / 16]
    while radii[-1] < 1:
        radii.append(2 * radii[-1])
    return radii[::-1]


def build_tree(
    unit_vectors: np.ndarray, radii: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree and return the depth-first point order and the level of each position."""
    order = np.arange(len(unit_vectors))
    levels = np.full(len(unit_vectors), len(radii) + 1, np.int32)
    levels[0] = 0
    for level, radius in enumerate(radii, start=1):
        for start, end in pairwise(
            [*np.flatnonzero(levels < level).tolist(), len(unit_vectors)]
        ):
            if end - start > LEAF_POINTS:
                parents = _greedy_net(unit_vectors[order[start:end]], radius)
                parent_order = np.argsort(parents, kind="stable")
                order[start:end] = order[start:end][parent_order]
                levels[start + 1 + np.flatnonzero(np.diff(parents[parent_order]))] = (
                    level
                )
            elif end - start > 1:
                levels[start + 1 : end] = level
    return order, levels


def _greedy_net(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within `radius`, promoting uncovered points to centres."""
    parents = np.full(len(unit_vectors), -1)
    for start in range(0, len(unit_vectors), _NODE_BATCH_SIZE):
        unassigned = start + np.flatnonzero(
            parents[start : start + _NODE_BATCH_SIZE] < 0
        )
        for point, in_radius in zip(
            unassigned,
            unit_vectors[unassigned] @ unit_vectors[start:].T >= 1 - radius**2 / 2,
        ):
            if parents[point] < 0:
                parents[start:][in_radius & (parents[start:] < 0)] = parents[point] = (
                    point
                )
    return parents


class Level:
    """The position ranges, covering radii and children of the nodes on one tree level."""

    def __init__(self, unit_vectors: np.ndarray, levels: np.ndarray, level: int):
        self.starts = np.flatnonzero(levels <= level)
        self.sizes = np.diff(self.starts, append=len(unit_vectors))
        covered_points = np.flatnonzero(levels > level)
        nodes = np.searchsorted(self.starts, covered_points) - 1
        offsets = unit_vectors[covered_points] - unit_vectors[self.starts[nodes]]
        self.radii = np.zeros(len(self.starts))
        np.maximum.at(self.radii, nodes, np.linalg.norm(offsets, axis=1))
        child_starts = np.flatnonzero(levels <= level + 1)
        self._first_child = np.searchsorted(
            child_starts, np.append(self.starts, len(unit_vectors))
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the children of `nodes` on the next level."""
        first_children = self._first_child[nodes]
        return concat_ranges(
            first_children, self._first_child[nodes + 1] - first_children
        )


class CoverTree:
    """A cover tree loaded for traversal from `unit_vectors` and `levels` in depth-first order."""

    def __init__(
        self, unit_vectors: np.ndarray, levels: np.ndarray, radii: list[float]
    ):
        self.units = unit_vectors
        self.levels = [
            Level(unit_vectors, levels, level) for level in range(len(radii) + 2)
        ]


def find_close_node_pairs(
    left: CoverTree, right: CoverTree, distance: float
) -> Iterator[np.ndarray]:
    """Run a dual-tree traversal that covers every point pair within `distance` exactly once.

    Yields arrays with five rows: left node start and size, right node start and size, and whether
    all their point pairs are guaranteed to be within `distance`. If not, both nodes are single
    points whose distance is within `MARGIN` of the threshold. Node pairs ruled out by their
    covering radii are pruned without being expanded.
    """
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, left_nodes, right_nodes = stack.pop()
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        # A single matrix product gives cosine + (u + v)^2 / 2, which is >= 1 if the centres are
        # within u + v of each other.
        centres = right.units[right_level.starts[right_nodes]]
        v = right_level.radii[right_nodes]
        right_matrix = np.column_stack([centres, v, np.ones(len(v)), v**2 / 2])
        for start in range(0, len(left_nodes), _NODE_BATCH_SIZE):
            batch = left_nodes[start : start + _NODE_BATCH_SIZE]
            u = left_level.radii[batch] + distance + MARGIN
            left_matrix = np.column_stack(
                [left.units[left_level.starts[batch]], u, u**2 / 2, np.ones(len(u))]
            )
            scores = left_matrix @ right_matrix.T
            i, j = np.divmod(np.flatnonzero(scores >= 1), len(right_nodes))
            if not len(i):
                continue
            a, b = batch[i], right_nodes[j]
            centre_distances = np.sqrt(
                np.maximum(0, 2 - 2 * scores[i, j] + (u[i] + v[j]) ** 2)
            )
            all_close = (
                centre_distances + left_level.radii[a] + right_level.radii[b]
                <= distance - MARGIN
            )
            is_terminal = all_close | (left_level.sizes[a] + right_level.sizes[b] == 2)
            pairs = [
                left_level.starts[a],
                left_level.sizes[a],
                right_level.starts[b],
                right_level.sizes[b],
                all_close,
            ]
            yield np.stack(pairs)[:, is_terminal]
            # Group unresolved pairs by left node, or by right node if the left is a single point.
            a, b = a[~is_terminal], b[~is_terminal]
            group_keys = np.where(left_level.sizes[a] > 1, a, ~b)
            for key in np.unique(group_keys):
                left_group, right_group = (
                    np.unique(side[group_keys == key]) for side in (a, b)
                )
                stack.append(
                    (
                        depth + 1,
                        left_level.children(left_group),
                        right_level.children(right_group),
                    )
                )
