"""A random-projection forest for maximum inner product search over one shard of vectors.

Vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate, so the
largest inner product corresponds to the smallest distance. Each tree level has one random direction and
splits every node at its median projection. Nodes use binary heap numbering, with the root at 1.
"""

import heapq
import io
import math
from typing import NamedTuple

import numpy as np

# Floating-point tolerance for distances on the unit sphere.
ROUNDING_TOLERANCE = 1e-12


class Forest(NamedTuple):
    """A forest index. Tree ``t`` splits node ``n`` at ``splits[t, n]``; ``orders[t]`` lists its rows in leaf order."""

    ids: np.ndarray
    vectors: np.ndarray
    directions: np.ndarray
    splits: np.ndarray
    orders: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> "Forest":
        size = len(ids)
        depth = max(0, math.ceil(math.log2(len(ids) / leaf_size)))
        norms = np.linalg.norm(vectors, axis=1)
        augmented = np.column_stack(
            [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
        )
        directions = np.random.default_rng(seed).normal(
            size=(trees, depth, augmented.shape[1])
        )
        splits = np.zeros((trees, 2**depth))
        orders = np.tile(np.arange(size, dtype=np.int32), (trees, 1))
        for level in range(depth):
            bounds = _node_bounds(size, level + 1)
            projections = np.take_along_axis(
                directions[:, level] @ augmented.T, orders, axis=1
            )
            for node in range(2**level):
                start, middle, end = bounds[2 * node : 2 * node + 3]
                ranking = np.argsort(projections[:, start:end], axis=1)
                median_pair = np.take_along_axis(
                    projections[:, start:end],
                    ranking[:, middle - start - 1 :][:, :2],
                    axis=1,
                )
                splits[:, 2**level + node] = median_pair.mean(axis=1)
                orders[:, start:end] = np.take_along_axis(
                    orders[:, start:end], ranking, axis=1
                )
        return cls(ids, vectors, directions, splits, orders)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()


class Searcher:
    """Finds the top ``k`` rows of a forest for one query at a time, excluding rows with the query's ID.

    A node's cost is the sum of the query's squared margins at the splits that must be crossed to reach it.
    """

    def __init__(self, forest: Forest, k: int):
        self._forest, self._k = forest, k
        self._depth = forest.directions.shape[1]
        self._scale = np.linalg.norm(forest.vectors, axis=1).max()
        self._splits = forest.splits.tolist()
        inner_bounds = _node_bounds(len(forest.ids), self._depth)[1:-1]
        self._leaves = [
            np.split(order.astype(np.intp), inner_bounds) for order in forest.orders
        ]

    def search(
        self, query_id: int, query: np.ndarray, pruning_factor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate top ``k`` rows and their scores, in descending score order.

        Runs a best-first search with one priority queue for all trees, scoring the rows of each visited leaf
        exactly. There is no candidate limit: the search stops when the lowest node cost exceeds
        ``pruning_factor`` times the squared distance to the current ``k``-th best row.
        """
        projections = self._heights(query).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        unvisited = self._forest.ids != query_id
        top_rows = np.empty(0, np.intp)
        scores = np.empty(0)
        max_cost = math.inf
        while queue and queue[0][0] <= max_cost:
            leaves = []
            while queue and queue[0][0] <= max_cost and len(leaves) < len(projections):
                leaves.append(self._open_cheapest(queue, projections, max_cost))
            prev_unvisited = unvisited.copy()
            unvisited[np.concatenate(leaves)] = False
            top_rows, scores = self._rerank(
                np.concatenate([top_rows, np.flatnonzero(prev_unvisited ^ unvisited)]),
                query,
            )
            if len(top_rows) == self._k:
                max_cost = (
                    pruning_factor * self._squared_distance(query, scores[-1])
                    + ROUNDING_TOLERANCE
                )
        return top_rows, scores

    def scan(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact top ``k`` rows and their scores by brute force."""
        return self._rerank(np.flatnonzero(self._forest.ids != query_id), query)

    def calibrate(
        self, query_ids: np.ndarray, queries: np.ndarray, recall: float
    ) -> float:
        """Return the smallest ``pruning_factor`` that achieves the target ``recall`` on these queries."""
        forest = self._forest
        levels = np.arange(self._depth)
        leaf_ids = np.repeat(
            np.arange(2**self._depth),
            np.diff(_node_bounds(len(forest.ids), self._depth)),
        )
        row_to_leaf = np.empty_like(forest.orders)
        np.put_along_axis(row_to_leaf, forest.orders, leaf_ids, axis=1)
        required_factors = [0.0]
        for query_id, query in zip(query_ids, queries, strict=True):
            rows, scores = self.scan(query_id, query)
            if len(rows):
                # The child node on the path to each neighbour, indexed by (neighbour, tree, level).
                children = (row_to_leaf[:, rows].T[..., None] + 2**self._depth) >> (
                    self._depth - 1 - levels
                )
                margins = self._heights(query) - np.take_along_axis(
                    forest.splits[None], children >> 1, axis=2
                )
                costs = (
                    np.where((margins >= 0) == (children & 1), 0, margins**2)
                    .sum(axis=2)
                    .min(axis=1)
                )
                required_factors.extend(
                    costs / self._squared_distance(query, scores[-1])
                )
        return float(np.quantile(required_factors, recall, method="higher"))

    def _open_cheapest(
        self, queue: list[tuple], projections: list[list[float]], max_cost: float
    ) -> np.ndarray:
        """Descend from the lowest-cost node to a leaf and return its rows, queueing siblings within ``max_cost``."""
        cost, tree, node = heapq.heappop(queue)
        splits = self._splits[tree]
        for projection in projections[tree][node.bit_length() - 1 :]:
            margin = projection - splits[node]
            node = 2 * node + (margin >= 0)
            if (sibling_cost := cost + margin * margin) <= max_cost:
                heapq.heappush(queue, (sibling_cost, tree, node ^ 1))
        return self._leaves[tree][node - len(splits)]

    def _rerank(
        self, rows: np.ndarray, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > self._k:
            approx_scores = self._forest.vectors.take(rows, axis=0) @ query
            threshold = np.partition(approx_scores, -self._k)[-self._k]
            rows = rows[
                approx_scores
                >= threshold - ROUNDING_TOLERANCE * self._scale * np.linalg.norm(query)
            ]
        # A matrix product may round identical vectors differently. Sequential summation preserves exact ties.
        scores = np.cumsum(self._forest.vectors[rows] * query, axis=1)[:, -1]
        ranking = np.lexsort((self._forest.ids[rows], -scores))[: self._k]
        return rows[ranking], scores[ranking]

    def _heights(self, query: np.ndarray) -> np.ndarray:
        return self._forest.directions[..., :-1] @ (query / np.linalg.norm(query))

    def _squared_distance(self, query: np.ndarray, score: float) -> float:
        return max(
            2 - 2 * float(score / (self._scale * np.linalg.norm(query))),
            ROUNDING_TOLERANCE,
        )


def _node_bounds(size: int, level: int) -> np.ndarray:
    """Return the boundary offsets of a level's nodes within a tree's row order."""
    return np.arange(2**level + 1) * size >> level
