"""Searching a table of vectors block by block.

Rows and queries are both cut into blocks of bounded size, and each pair of
blocks is searched in one task that returns only its best few hits.  No pair
of a query and a row ever becomes a row of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import stored

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096


def usable(vectors: DataFrame, id_column: str, vector: str, allow_zero: bool) -> DataFrame:
    """Rows as ``_id, _vector`` (doubles): those with an id and finite components, of the table's most common length."""
    double = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double"))
    finite = F.forall("_vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    kept = (vectors.select(F.col(f"`{id_column}`").cast("long").alias("_id"), double.alias("_vector"))
            .where(F.col("_id").isNotNull() & F.col("_vector").isNotNull() & (F.size("_vector") > 0)).where(finite))
    if not allow_zero:
        kept = kept.where(F.exists("_vector", lambda x: x != 0))
    length = kept.groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("_vector") == (length["n"] if length else 0))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block."""
    ids = table.column("_id").to_numpy()
    values = table.column("_vector").combine_chunks()
    flat = (pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values).flatten()
    return ids, flat.to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def search_blocks(rows: DataFrame, is_query: Column, k: int,
                  search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[list, list, list]],
                  score_type: str) -> DataFrame:
    """The ``k`` best hits of every query as ``query_id, rank, vec_id, score``; equal scores go to the smaller id.

    ``rows`` comes from :func:`usable`.  ``search(ids, vectors, query_ids,
    queries)`` returns lists of query ids, hit ids and scores holding at least
    each query's ``k`` best rows of the block, never a row with the query's
    own id.  Rows that repeat an id count as one, at their best score.
    """
    rows = stored(rows, "vectors")
    queries = rows.where(is_query)
    row_blocks = -(-rows.count() // ROWS_PER_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def cells(df: DataFrame, own: int, other: int, own_factor: int, other_factor: int) -> DataFrame:
        block = F.pmod(F.xxhash64("_id", "_vector"), F.lit(own)) * own_factor
        return df.withColumn("_cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(other - 1)),
                                                            lambda j: j * other_factor + block)))

    def run(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = search(*matrix(block), *matrix(asked)) if len(block) and len(asked) else ([], [], [])
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64() if score_type == "double" else pa.int64())})

    hits = (cells(rows, row_blocks, query_blocks, query_blocks, 1).groupBy("_cell")
            .cogroup(cells(queries, query_blocks, row_blocks, 1, query_blocks).groupBy("_cell"))
            .applyInArrow(run, f"query_id long, vec_id long, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_rows(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the ``k`` best scores with ids other than ``own``, ties to the smaller id, counting an id once."""
    if len(scores) > 4 * k:
        bar = np.partition(scores, -2 * k)[-2 * k]
        near = np.flatnonzero(scores >= bar)
    else:
        near = np.arange(len(scores))
    order = near[np.lexsort((ids[near], -scores[near]))]
    order = order[ids[order] != own]
    _, first = np.unique(ids[order], return_index=True)
    chosen = order[np.sort(first)[:k]]
    if len(chosen) < k and len(near) < len(scores):  # repeated ids filled the short list
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != own]
        _, first = np.unique(ids[order], return_index=True)
        chosen = order[np.sort(first)[:k]]
    return chosen
