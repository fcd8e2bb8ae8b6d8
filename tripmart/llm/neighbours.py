"""Approximate nearest neighbours by multi-index hashing.

A learned rotation turns each vector into a short binary code.  Codes are
cut into bytes, and each byte position has its own index.  If two codes
differ in at most ``radius`` bits, some byte differs in at most
``radius / bytes`` of them, so probing each index that far finds every code
within the radius.  Those are ranked by exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.vectors import best_rows, search_blocks, usable

FIT_ROWS = 20_000
_ONES = np.array([bin(v).count("1") for v in range(256)], np.uint8)


@dataclass(frozen=True)
class BinaryCoder:
    """Signs of centred, rotated unit vectors, and the radius that holds nearly all true neighbours."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.centre) @ self.rotation > 0, axis=1)


def fit_coder(sample: np.ndarray, k: int, bits: int = 64, coverage: float = 0.98, rounds: int = 30) -> BinaryCoder:
    """Learn a rotation that keeps signs close to the values, then the radius from the sample's own neighbours.

    ``coverage`` of the sample's true ``k`` nearest neighbours lie within the
    radius.  Neighbours in the whole table are nearer than in the sample, so
    the table's recall is higher.
    """
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = unit.mean(axis=0)
    _, _, axes = np.linalg.svd(unit - centre, full_matrices=False)
    axes = axes[:bits].T
    flat = (unit - centre) @ axes
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
        turn = left @ right
    coder = BinaryCoder(centre, axes @ turn, 0)
    asked = unit[:500]
    near = asked @ unit.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -2
    k = min(k, len(unit) - 1)
    if k < 1:
        return coder
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    codes = coder.codes(sample)
    apart = _ONES[codes[:len(asked), None, :] ^ codes[top]].sum(axis=2)
    return BinaryCoder(centre, coder.rotation, int(np.quantile(apart, coverage, method="higher")))


class MultiIndex:
    """One table per byte position: which codes hold which byte."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for column in codes.T:
            self.tables.append((np.argsort(column, kind="stable"), np.bincount(column, minlength=256)))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes at most ``radius`` bits from ``code``."""
        found = np.zeros(len(self.codes), bool)
        reach = radius // len(self.tables)
        values = np.arange(256, dtype=np.uint8)
        for byte, (order, sizes) in zip(code, self.tables, strict=True):
            found[order[np.repeat(_ONES[values ^ byte] <= reach, sizes)]] = True
        near = np.flatnonzero(found)
        return near[_ONES[self.codes[near] ^ code].sum(axis=1) <= radius]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector: str = "embedding",
            fit_rows: int = FIT_ROWS) -> DataFrame:
    """For every query the ``k`` nearest other rows by cosine: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``_id``, the row's id.  The coder is fitted
    on at most ``fit_rows`` rows chosen by a hash of their id; every row is
    indexed.  Where fewer than ``k`` codes lie within the radius, it widens.
    Vectors that are null, zero, of another length than most, or hold a null
    or non-finite component take no part.  A table without usable vectors
    gives no rows.
    """
    rows = usable(vectors, id_column, vector, allow_zero=False)
    sample = rows.orderBy(F.xxhash64(F.lit(3), "_id"), "_id").limit(fit_rows).toArrow().column("_vector").to_pylist()
    coder = fit_coder(np.array(sample), k) if sample else None

    def search(ids, block, query_ids, queries):
        index = MultiIndex(coder.codes(block))
        lengths = np.linalg.norm(block, axis=1)
        found = [], [], []
        for own, query, code in zip(query_ids, queries, coder.codes(queries), strict=True):
            radius = coder.radius
            near = index.within(code, radius)
            while len(near) <= k and radius < 8 * len(code):
                radius += 4
                near = index.within(code, radius)
            scores = block[near] @ query / (lengths[near] * np.linalg.norm(query))
            top = best_rows(ids[near], scores, own, k)
            found[0].extend([own] * len(top))
            found[1].extend(ids[near][top])
            found[2].extend(scores[top])
        return found

    return search_blocks(rows, is_query, k, search, "double")
