"""Exact top-k inner products by Fagin's threshold algorithm.

Every dimension has a list of the rows sorted by that component.  A query
reads all lists from the end that helps it, scores each row it meets, and
stops once no unread row can reach its kth best score.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from tripmart.llm.vectors import best_rows, search_blocks, usable


class SortedLists:
    """One sorted list per dimension over a block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.order = ids, np.argsort(vectors, axis=0, kind="stable")
        self.largest = int(np.abs(vectors).max(initial=0))
        self.exact = vectors
        self.fast = vectors.astype(np.float64)
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best rows, ties to the smaller id."""
        size, small = len(self.ids), self.largest * int(np.abs(query).max(initial=0)) * len(query) < 1 << 53
        rows, weights = (self.fast, query.astype(np.float64)) if small else (self.exact, query)
        used = np.flatnonzero(query)
        up, down = used[query[used] > 0], used[query[used] < 0]
        met = np.zeros(size, bool)
        positions, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, max(8, size // 256)
        while True:
            stop = min(size, depth + step)
            fresh = np.zeros(size, bool)
            fresh[self.order[size - stop:size - depth, up]] = True
            fresh[self.order[depth:stop, down]] = True
            if stop == size:
                fresh[:] = True
            new = np.flatnonzero(fresh & ~met)
            met[new] = True
            positions = np.append(positions, new)
            scores = np.append(scores, (rows[new] @ weights).astype(np.int64))
            best = best_rows(self.ids[positions], scores, own, k)
            positions, scores = positions[best], scores[best]
            if stop == size:
                return positions, scores
            bound = int(self.sorted[size - stop, up] @ query[up] + self.sorted[stop - 1, down] @ query[down])
            if len(scores) == k and scores[-1] > bound:
                return positions, scores
            depth, step = stop, 2 * step


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """For every query the ``k`` other rows of largest integer inner product: ``query_id, rank, vec_id, score``.

    Components count as ``floor(scale * x)``.  ``is_query`` is a condition on
    ``_id``, the row's id.  Vectors that are null, of another length than
    most, or hold a null or non-finite component take no part.  Scores are
    exact as long as they fit 64 bits.
    """

    def search(ids, block, query_ids, queries):
        lists = SortedLists(ids, np.floor(scale * block).astype(np.int64))
        found = [], [], []
        for own, query in zip(query_ids, np.floor(scale * queries).astype(np.int64), strict=True):
            positions, scores = lists.top(query, own, k)
            found[0].extend([own] * len(positions))
            found[1].extend(ids[positions])
            found[2].extend(scores)
        return found

    return search_blocks(usable(vectors, id_column, vector, allow_zero=True), is_query, k, search, "long")
