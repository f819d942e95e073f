"""KD-tree for exact nearest-neighbour search, built by each task over its shard of vectors."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np

NO_ID = np.iinfo(np.int64).max


class InnerProduct:
    """Inner product similarity. Higher scores are nearer."""

    @staticmethod
    def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return queries @ vectors.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.maximum(queries * low, queries * high).sum(axis=1)


class Euclidean:
    """Negative squared Euclidean distance. Higher scores are nearer."""

    @staticmethod
    def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        # Center on one of the vectors to avoid catastrophic cancellation in the expanded square far from the origin.
        queries = queries - vectors[0]
        vectors = vectors - vectors[0]
        return (
            2 * queries @ vectors.T
            - (queries**2).sum(axis=1)[:, None]
            - (vectors**2).sum(axis=1)
        )

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return -((queries - np.clip(queries, low, high)) ** 2).sum(axis=1)


METRICS = {"inner_product": InnerProduct, "euclidean": Euclidean}


class Node:
    """A tree node holding matrix ``rows`` and their minimum bounding box, split at the median of its widest axis."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, leaf_size: int):
        points = vectors[rows]
        self.rows = rows
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.children: list[Node] = []
        if len(rows) > leaf_size:
            middle = len(rows) // 2
            order = np.argpartition(points[:, np.argmax(self.high - self.low)], middle)
            self.children = [
                Node(vectors, child_rows, leaf_size)
                for child_rows in np.split(rows[order], [middle])
            ]

    def leaves(self) -> Iterator[Node]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()


class Neighbours:
    """The running top ``k`` results for each query. Slots start empty, initialized to the query's minimum score."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, NO_ID)
        self.filled = np.zeros(self.scores.shape, bool)

    def kth(self, query_rows: np.ndarray) -> np.ndarray:
        return self.scores[query_rows, -1]

    def offer(
        self,
        query_rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Merge a queries-by-ids score matrix into the top ``k`` where ``mask`` is true. Ties go to the smaller id."""
        has_candidates = (mask & (scores >= self.kth(query_rows)[:, None])).any(axis=1)
        query_rows = query_rows[has_candidates]
        mask = mask[has_candidates]
        scores = np.hstack(
            [self.scores[query_rows], np.where(mask, scores[has_candidates], -np.inf)]
        )
        ids = np.hstack([self.ids[query_rows], np.broadcast_to(ids, mask.shape)])
        filled = np.hstack([self.filled[query_rows], mask])
        top_indices = np.lexsort((ids, ~filled, -scores))[:, : self.scores.shape[1]]
        for target, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.filled, filled),
        ):
            target[query_rows] = np.take_along_axis(merged, top_indices, axis=1)


class KdTree:
    """A KD-tree over a non-empty set of vectors. ``scored`` counts the query-vector pairs scored by all searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, metric: str, leaf_size: int
    ):
        self.ids = ids
        self.vectors = vectors
        self.metric = METRICS[metric]
        self.leaf_size = leaf_size
        self.root = Node(vectors, np.arange(len(ids)), leaf_size)
        self.scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        query_ids: np.ndarray | None = None,
    ) -> Neighbours:
        """Return each query's top ``k`` vectors at or above its minimum score. Pass ``query_ids`` to skip self-matches."""
        results = Neighbours(min_scores, k)
        # Nearby queries visit the same nodes, so batch them into a single traversal.
        for query_batch in Node(
            queries, np.arange(len(queries)), self.leaf_size
        ).leaves():
            self._walk(queries, query_batch.rows, query_ids, results)
        return results

    def _walk(
        self,
        queries: np.ndarray,
        query_rows: np.ndarray,
        query_ids: np.ndarray | None,
        results: Neighbours,
    ) -> None:
        """Traverse the tree best-first, pruning a node for each query whose kth score exceeds the node's upper bound."""
        tiebreaker = itertools.count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self.root,
                query_rows,
                np.full(len(query_rows), np.inf),
            )
        ]
        while heap:
            *_, node, active_rows, bounds = heapq.heappop(heap)
            active_rows = active_rows[bounds >= results.kth(active_rows)]
            if not len(active_rows):
                continue
            for child in node.children:
                bounds = self.metric.bounds(queries[active_rows], child.low, child.high)
                # Bounds and scores are summed in different orders, so add a tolerance to avoid pruning ties.
                bounds += np.abs(bounds) * 1e-12
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active_rows, bounds)
                )
            if not node.children:
                ids = self.ids[node.rows]
                scores = self.metric.scores(
                    queries[active_rows], self.vectors[node.rows]
                )
                mask = (
                    np.ones(scores.shape, bool)
                    if query_ids is None
                    else query_ids[active_rows, None] != ids
                )
                results.offer(active_rows, ids, scores, mask)
                self.scored += scores.size
