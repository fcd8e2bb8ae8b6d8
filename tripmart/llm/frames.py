"""Small helpers the corpus operators share: stored intermediate tables, column clashes and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.workspace import new_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps neither recompute it nor lose it."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns an operator is about to add, whatever their case; the operator's own replace them."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def extended(df: DataFrame, **kinds: str) -> StructType:
    """The schema of ``df`` with further columns; ``df`` keeps its own."""
    schema = StructType(list(df.schema.fields))
    for name, kind in kinds.items():
        schema = schema.add(name, StructType.fromDDL(f"x {kind}")["x"].dataType)
    return schema


def slices_for(rows: int, rows_per_slice: int = 50_000) -> int:
    """A power of two of hash slices that leaves about ``rows_per_slice`` rows in each."""
    return 1 << max(0, (max(rows, 1) - 1) // rows_per_slice).bit_length()


def running_total(df: DataFrame, group: Sequence[str], slice_of: Column, order: Sequence[Column], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the inclusive running sum of ``value`` within ``group``, in the order of ``(slice_of, *order)``.

    ``slice_of`` cuts each group into consecutive slices.  Only one slice is
    ever sorted in one task, and the sums of earlier slices are added from a
    small table with one row per slice, so a group with a third of all rows
    is spread over many tasks.  ``group`` columns must not be null.
    """
    keys = [*group, "_slice"]
    cut = df.withColumn("_slice", slice_of).withColumn("_value", value)
    sums = cut.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (cut.join(offsets, keys)
            .withColumn(name, F.sum("_value").over(within) + F.col("_before"))
            .drop("_slice", "_value", "_before"))
