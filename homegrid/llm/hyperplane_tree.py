"""A multiway hyperplane tree over vectors, searched by windows of inner products.

Every node has several split points, and a vector belongs to the nearest one. For each pair of
split points the node knows how near and how far the vectors of one lie from the other. A
search for scores between two limits is a search in an annulus around the query; a subtree
whose distances from any split point can't meet that annulus is passed over. Leaves are compared
in full, so results are exact.

Inner products become distances by lifting the stored vectors: one more component gives all of
them the length of the longest, and a query gets 0 there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FANOUT = 16


class Node(NamedTuple):
    """``near[i, j]`` and ``far[i, j]``: distances from split point i to the vectors of split point j."""

    points: np.ndarray
    children: list[int]
    near: np.ndarray
    far: np.ndarray


class Tree(NamedTuple):
    """Nodes from the root on; a child number below 0 is leaf ``-1 - number``. ``reach`` is the longest squared length."""

    nodes: list[Node]
    paths: list[list[tuple[int, int]]]
    reach: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that makes them all equally long."""
        missing = self.reach - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack([vectors, np.sqrt(np.maximum(missing, 0))])

    def descend(self, lifted: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Walk vectors down to their leaves: per node its number, the rows there, their distances and choices."""
        waiting = [(0, np.arange(len(lifted)))] if self.nodes else []
        while waiting:
            number, rows = waiting.pop()
            node = self.nodes[number]
            distance = _distances(lifted[rows], node.points)
            choice = distance.argmin(axis=1)
            yield number, rows, distance, choice
            for j, child in enumerate(node.children):
                if child >= 0 and (own := rows[choice == j]).size:
                    waiting.append((child, own))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        leaf = np.zeros(len(vectors), np.int32)
        for number, rows, _, choice in self.descend(self.lift(vectors)):
            children = np.array(self.nodes[number].children)[choice]
            leaf[rows] = np.where(children < 0, -1 - children, 0)
        return leaf

    def open_windows(self, leaf: int, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each query, whether the leaf may hold a vector whose inner product lies from ``low`` to ``high``."""
        length = np.einsum("ij,ij->i", queries, queries)
        inner = np.sqrt(np.maximum(length + self.reach - 2 * high, 0))[:, None]
        outer = np.sqrt(np.maximum(length + self.reach - 2 * low, 0))[:, None]
        slack = 1e-6 * np.sqrt(self.reach + length)[:, None]
        is_open = low <= high
        for number, j in self.paths[leaf]:
            node = self.nodes[number]
            away = np.sqrt(np.maximum(length[:, None] + self.reach - 2 * queries @ node.points[:, :-1].T, 0))
            nearest = np.maximum(away - outer, inner - away) - slack
            is_open &= ((node.far[:, j] >= nearest) & (node.near[:, j] <= away + outer + slack)).all(axis=1)
        return is_open


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0))


def _split_points(lifted: np.ndarray, fanout: int) -> np.ndarray:
    """Points far from each other, chosen one by one; fewer where vectors repeat."""
    chosen = [0]
    gap = _distances(lifted, lifted[:1])[:, 0]
    tiny = 1e-6 * np.sqrt(np.einsum("ij,ij->i", lifted, lifted).max())
    while len(chosen) < fanout and gap.max() > tiny:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(lifted, lifted[chosen[-1:]])[:, 0])
    return lifted[chosen]


def grow(sample: np.ndarray, reach: float, leaves: int, fanout: int = FANOUT) -> Tree:
    """Grow a tree of about ``leaves`` leaves from a sample; distances are still unknown."""
    tree = Tree([], [], reach)
    enough = max(len(sample) / max(leaves, 1), 2 * fanout)

    def add(lifted: np.ndarray, path: list[tuple[int, int]]) -> int:
        points = _split_points(lifted[: 8 * fanout], fanout) if len(lifted) > enough else lifted[:0]
        if len(points) < 2:
            tree.paths.append(path)
            return -len(tree.paths)
        number, k = len(tree.nodes), len(points)
        tree.nodes.append(Node(points, [], np.full((k, k), np.inf), np.full((k, k), -np.inf)))
        choice = _distances(lifted, points).argmin(axis=1)
        for j in range(k):
            tree.nodes[number].children.append(add(lifted[choice == j], [*path, (number, j)]))
        return number

    add(tree.lift(sample), [])
    return tree
