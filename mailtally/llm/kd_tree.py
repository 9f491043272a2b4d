"""A k-d tree over one shard's integer vectors, with batched best-first search."""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np


class InnerProduct:
    """Metric that scores by inner product."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the pairwise scores between queries and points."""
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's maximum score over a bounding box, attained at the corner in the query's direction."""
        return queries @ low + np.maximum(queries, 0) @ (high - low)


class Euclidean:
    """Metric that scores by negative squared Euclidean distance."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the pairwise scores between queries and points."""
        return (
            2 * queries @ points.T
            - (queries**2).sum(axis=1)[:, None]
            - (points**2).sum(axis=1)
        )

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's maximum score over a bounding box, attained at the nearest point in the box."""
        return -((queries - np.clip(queries, low, high)) ** 2).sum(axis=1)


Metric = type[InnerProduct] | type[Euclidean]


class KdTree:
    """A k-d tree node holding point indices (``rows``) and their minimum bounding box.

    Internal nodes have two children, split at the median of the widest dimension.
    """

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        leaf_size: int,
        rows: np.ndarray | None = None,
    ):
        self._points, self._ids = points, ids
        self.rows = np.arange(len(ids)) if rows is None else rows
        node_points = points[self.rows]
        self.low, self.high, self.smallest_id = (
            node_points.min(axis=0),
            node_points.max(axis=0),
            ids[self.rows].min(),
        )
        self.halves: list[KdTree] = []
        if len(self.rows) > leaf_size:
            order = np.lexsort(
                (ids[self.rows], node_points[:, np.argmax(self.high - self.low)])
            )
            self.halves = [
                KdTree(points, ids, leaf_size, half)
                for half in np.array_split(self.rows[order], 2)
            ]

    def leaves(self) -> Iterator[np.ndarray]:
        """Yield the row indices of each leaf."""
        if not self.halves:
            yield self.rows
        for child in self.halves:
            yield from child.leaves()

    def improve(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        metric: Metric,
    ) -> int:
        """Update each query's top-k ``scores`` and ``ids`` in place, and return the number of pairs scored.

        The node with the highest upper bound is visited first, and only for queries whose k-th result it could beat.
        Ties go to the smaller ID, and a query never matches its own ID.
        """

        def beats_kth(
            active: np.ndarray, score: np.ndarray, id_: np.ndarray
        ) -> np.ndarray:
            return (score > scores[active, -1:]) | (
                (score == scores[active, -1:]) & (id_ < ids[active, -1:])
            )

        def push_node(node: KdTree, active: np.ndarray) -> None:
            bounds = metric.bounds(queries[active], node.low, node.high)
            heapq.heappush(
                heap,
                (
                    -bounds.max(),
                    node.smallest_id,
                    next(tiebreaker),
                    node,
                    active,
                    bounds,
                ),
            )

        heap, tiebreaker, n_scored = [], count(), 0
        push_node(self, np.arange(len(queries)))
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[beats_kth(active, bounds[:, None], node.smallest_id)[:, 0]]
            if len(active) and node.halves:
                for child in node.halves:
                    push_node(child, active)
            elif len(active):
                leaf_scores = metric.scores(queries[active], self._points[node.rows])
                leaf_ids = self._ids[node.rows]
                leaf_scores[query_ids[active, None] == leaf_ids] = -np.inf
                n_scored += leaf_scores.size
                rows, columns = np.nonzero(beats_kth(active, leaf_scores, leaf_ids))
                _merge_top_k(
                    scores,
                    ids,
                    active[rows],
                    leaf_scores[rows, columns],
                    leaf_ids[columns],
                )
        return n_scored


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge new results into their sorted rows in place, keeping the top k of each row."""
    updated_rows, k = np.unique(rows), scores.shape[1]
    rows = np.append(np.repeat(updated_rows, k), rows)
    all_scores = np.append(scores[updated_rows], new_scores)
    all_ids = np.append(ids[updated_rows], new_ids)
    order = np.lexsort((all_ids, -all_scores, rows))
    top_k = order[np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)]
    scores[updated_rows], ids[updated_rows] = all_scores[top_k], all_ids[top_k]
