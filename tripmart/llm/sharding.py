"""Sharding by jump consistent hashing.

A row's key alone decides its shard, without a table of ring positions.
Adding one more shard at the end moves only the rows that the new shard
takes; no row moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import running_total, slices_for, without


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards - 1``) of every 64-bit key."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.int64).view(np.uint64).copy()
    landed = np.zeros(len(state), np.int64)
    going = np.arange(len(state))
    while len(going):
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        stride = float(1 << 31) / ((state[going] >> np.uint64(33)).astype(float) + 1.0)
        jumped = ((landed[going] + 1) * stride).astype(np.int64)
        going = going[jumped < shards]
        landed[going] = jumped[jumped < shards]
    return landed


def shard_column(key, shards: int):
    """Shard of the 64-bit integer column ``key`` as an int column."""

    @F.pandas_udf("int")
    def shard(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(jump_hash(batch.to_numpy(), shards), dtype="int32")

    return shard(key)


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` (the shard once one more is appended) to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps, in the order of
    the key's hash, then of the other columns.  Rows with equal keys share a
    shard, and so do all rows with a null key.  Existing columns of these
    names are replaced.  An empty table gives an empty result.

    Numbering a shard never sorts it in one task: each shard is cut into
    slices by the key's hash.
    """
    rows = without(rows, "shard", "slot", "grown_shard")
    hashed = rows.withColumn("_hash", F.xxhash64(F.col(f"`{key}`")))
    placed = (hashed.withColumn("shard", shard_column(F.col("_hash"), shards))
              .withColumn("grown_shard", shard_column(F.col("_hash"), shards + 1)))
    slices = slices_for(rows.count(), 50_000 * shards)
    order = [F.col("_hash"), *[F.col(f"`{name}`") for name, kind in rows.dtypes if not kind.startswith(("map", "variant"))]]
    numbered = running_total(placed, ["shard"], F.floor((F.shiftrightunsigned("_hash", 32)) * slices / F.lit(1 << 32)), order,
                             F.lit(1).cast("long"), "slot")
    return numbered.withColumn("slot", F.col("slot") - 1).drop("_hash").select(*rows.columns, "shard", "slot", "grown_shard")
