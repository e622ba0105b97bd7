"""Batched branch-and-bound search over a ball tree built from one shard of integer vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 64
NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance added to each radius so that rounding error never prunes a true neighbour.
_ROUNDING_MARGIN = 1e-9
_FLOAT64_EXACT_LIMIT = 2.0**52


@dataclass(frozen=True)
class BallTreeNode:
    """A bounding sphere for the vectors indexed by ``members``. Non-leaf nodes have two ``children``."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: tuple[BallTreeNode, ...]

    @classmethod
    def around(cls, vectors: np.ndarray, members: np.ndarray) -> BallTreeNode:
        """Build a tree by splitting at the median along the axis between two distant points.

        The median split keeps the tree balanced even when vectors are identical.
        """
        points = vectors[members].astype(float)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(members) <= LEAF_SIZE:
            return cls(centre, radius, members, ())
        pivot = points[distances.argmax()]
        split_axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
        halves = np.array_split(members[np.argsort(points @ split_axis)], 2)
        return cls(
            centre, radius, members, tuple(cls.around(vectors, half) for half in halves)
        )


@dataclass(frozen=True)
class Neighbours:
    """The result of a top-k search.

    ``scores`` holds each query's top scores, padded with ``NO_SCORE``, and ``places`` holds the corresponding
    vector indices. ``scored`` is the total number of query-vector pairs evaluated.
    """

    scores: np.ndarray
    places: np.ndarray
    scored: int


def search_top_k(
    vectors: np.ndarray,
    queries: np.ndarray,
    k: int,
    min_scores: np.ndarray,
    self_indices: np.ndarray,
) -> Neighbours:
    """Find each query's top ``k`` inner products at or above its minimum score, breaking ties by lowest index.

    Each query excludes the vector at its entry in ``self_indices``. Scores within a node are bounded above by
    query . centre + |query| * radius. Nodes are visited in descending order of this bound, and pruned for queries
    whose current k-th score they cannot reach.
    """
    scores = np.full((len(queries), k), NO_SCORE)
    indices = np.zeros_like(scores)
    float_queries = queries.astype(float)
    query_norms = np.linalg.norm(float_queries, axis=1)
    root = BallTreeNode.around(vectors, np.arange(len(vectors)))
    if (
        query_norms.max() * (np.linalg.norm(root.centre) + root.radius)
        < _FLOAT64_EXACT_LIMIT
    ):
        queries = float_queries
        vectors = vectors.astype(float)
    heap, tie_breaker, pairs_scored = [], count(), 0

    def get_thresholds(active_queries: np.ndarray) -> np.ndarray:
        return np.maximum(min_scores[active_queries], scores[active_queries, -1])

    def enqueue(node: BallTreeNode, active_queries: np.ndarray) -> None:
        bounds = (
            float_queries[active_queries] @ node.centre
            + query_norms[active_queries] * node.radius
        )
        heapq.heappush(
            heap, (-bounds.max(), next(tie_breaker), node, active_queries, bounds)
        )

    enqueue(root, np.arange(len(queries)))
    while heap:
        _, _, node, active_queries, bounds = heapq.heappop(heap)
        active_queries = active_queries[bounds >= get_thresholds(active_queries)]
        if not len(active_queries):
            continue
        for child in node.children:
            enqueue(child, active_queries)
        if not node.children:
            leaf_scores = (queries[active_queries] @ vectors[node.members].T).astype(
                np.int64
            )
            pairs_scored += leaf_scores.size
            is_candidate = (leaf_scores >= get_thresholds(active_queries)[:, None]) & (
                node.members != self_indices[active_queries, None]
            )
            has_candidate = is_candidate.any(axis=1)
            active_queries, leaf_scores = (
                active_queries[has_candidate],
                np.where(is_candidate, leaf_scores, NO_SCORE)[has_candidate],
            )
            all_scores = np.hstack([scores[active_queries], leaf_scores])
            all_indices = np.hstack(
                [
                    indices[active_queries],
                    np.broadcast_to(node.members, leaf_scores.shape),
                ]
            )
            top_k = np.lexsort((all_indices, ~all_scores))[:, :k]
            scores[active_queries] = np.take_along_axis(all_scores, top_k, axis=1)
            indices[active_queries] = np.take_along_axis(all_indices, top_k, axis=1)
    return Neighbours(scores, indices, pairs_scored)
