"""Branch-and-bound maximum inner product search within one shard (Ram and Gray, 2012)."""

import heapq
import itertools
from dataclasses import dataclass

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Bounds are computed in floating point. This margin exceeds their rounding error, so ties are never pruned.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Ball:
    """Ball tree node for the vectors indexed by `rows`, all within `radius` of `centre`. A leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]

    @classmethod
    def around(cls, vectors: np.ndarray, rows: np.ndarray, leaf_size: int) -> "Ball":
        """Build a tree by recursively splitting the rows in half along the axis between two distant pivots."""
        points = vectors[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > leaf_size:
            pivot_a = points[distances.argmax()]
            pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
            halves = np.array_split(
                rows[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
            )
            children = tuple(cls.around(vectors, half, leaf_size) for half in halves)
        return cls(rows, centre, float(distances.max()), children)

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against any vector in this node."""
        padded_radius = self.radius + _MARGIN * (
            self.radius + np.linalg.norm(self.centre)
        )
        return np.maximum(queries @ self.centre + norms * padded_radius, LOWEST)


def exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer-valued vectors, clipped to the int64 range."""
    if (
        np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * points.shape[1]
        < 2**53
    ):
        return (queries @ points.T).astype(np.int64)
    to_python_int = np.vectorize(int, otypes=[object])
    return np.clip(
        to_python_int(queries) @ to_python_int(points).T, LOWEST, HIGHEST
    ).astype(np.int64)


class TopKHits:
    """Running top `k` hits per query. `floors` holds the minimum score a new hit must reach."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.floors = min_scores.copy()
        self.scores, self.ids = np.zeros((2, len(min_scores), k), np.int64)
        self.filled = np.zeros((len(min_scores), k), bool)

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate hits into the top `k`, breaking score ties by smallest id."""
        affected_idx = np.unique(query_idx)
        rows, ranks = np.nonzero(self.filled[affected_idx])
        existing = affected_idx[rows], ranks
        query_idx = np.r_[query_idx, existing[0]]
        scores = np.r_[scores, self.scores[existing]]
        ids = np.r_[ids, self.ids[existing]]
        order = np.lexsort((ids, ~scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        in_top_k = ranks < self.filled.shape[1]
        top_k_idx = order[in_top_k]
        slots = query_idx[top_k_idx], ranks[in_top_k]
        self.scores[slots], self.ids[slots], self.filled[slots] = (
            scores[top_k_idx],
            ids[top_k_idx],
            True,
        )
        full_idx = affected_idx[self.filled[affected_idx, -1]]
        self.floors[full_idx] = self.scores[full_idx, -1]


def search(
    tree: Ball,
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    top_hits: TopKHits,
) -> int:
    """Update `top_hits` in place, excluding self-matches by id, and return the number of scores computed.

    Queries traverse the tree as a batch. The node whose upper bounds most exceed its queries' score thresholds
    is visited first, and a node is pruned for a query once that query's threshold exceeds its bound.
    """
    norms = np.linalg.norm(queries, axis=1)
    heap = []
    insertion_counter = itertools.count()
    num_scored = 0

    def enqueue(node: Ball, active_idx: np.ndarray) -> None:
        bounds = node.upper_bounds(queries[active_idx], norms[active_idx])
        priority = (bounds - np.maximum(top_hits.floors[active_idx], 0)).mean()
        heapq.heappush(
            heap, (-priority, next(insertion_counter), node, active_idx, bounds)
        )

    enqueue(tree, np.arange(len(queries)))
    while heap:
        _, _, node, active_idx, bounds = heapq.heappop(heap)
        active_idx = active_idx[bounds >= top_hits.floors[active_idx]]
        if not len(active_idx):
            continue
        for child in node.children:
            enqueue(child, active_idx)
        if not node.children:
            scores = exact_inner_products(queries[active_idx], vectors[node.rows])
            leaf_ids = ids[node.rows]
            hits = np.nonzero(
                (scores >= top_hits.floors[active_idx, None])
                & (query_ids[active_idx, None] != leaf_ids)
            )
            top_hits.offer(active_idx[hits[0]], scores[hits], leaf_ids[hits[1]])
            num_scored += scores.size
    return num_scored
