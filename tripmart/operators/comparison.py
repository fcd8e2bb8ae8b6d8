"""Finding what differs between two versions of a table.

Both versions are first reduced to one digest per partition, so equal
partitions are recognized without comparing their rows.  Only the rows of
the others are then matched by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(*columns: str) -> Column:
    """A 64-bit hash of a row that also tells which of its columns are NULL."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    return F.xxhash64(*columns, nulls)


def partition_digests(df: DataFrame, partition_col: str, columns: Sequence[str]) -> DataFrame:
    """Row count and order-free digest of every partition; repeated rows count each time."""
    return df.groupBy(partition_col).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(fingerprint(*columns).cast("decimal(20,0)")).alias("digest"))


def differing_partitions(old: DataFrame, new: DataFrame, partition_col: str, columns: Sequence[str]) -> list:
    """Values of ``partition_col`` whose rows are not the same in both versions, NULL included."""
    before, after = (partition_digests(df, partition_col, columns) for df in (old, new))
    digests = (before.withColumn("sign", F.lit(1)).unionByName(after.withColumn("sign", F.lit(-1)))
               .groupBy(partition_col).agg(F.sum(F.col("rows") * F.col("sign")).alias("rows"),
                                           F.sum(F.col("digest").cast("decimal(38,0)") * F.col("sign")).alias("digest")))
    return [r[0] for r in digests.where("rows <> 0 or digest <> 0").select(partition_col).collect()]


def in_partitions(partition_col: str, values: Sequence) -> Column:
    """True for rows whose ``partition_col`` is one of ``values``, which may hold None."""
    known = F.coalesce(F.col(partition_col).isin([v for v in values if v is not None]), F.lit(False))
    return known | F.col(partition_col).isNull() if None in values else known


def row_changes(old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key whose ``columns`` differ: the key, and the columns ``before`` and ``after`` as structs.

    ``before`` is NULL for an inserted row and ``after`` for a deleted one.
    NULL keys equal each other.  Each version holds a key at most once.
    """
    kind = F.struct(*columns)
    before = old.select(*key, kind.alias("before")).withColumn("after", F.when(F.lit(False), F.col("before")))
    after = new.select(*key, kind.alias("after")).withColumn("before", F.when(F.lit(False), F.col("after")))
    return (before.unionByName(after).groupBy(*key)
            .agg(F.first("before", ignorenulls=True).alias("before"), F.first("after", ignorenulls=True).alias("after"))
            .where(~F.col("before").eqNullSafe(F.col("after"))))
