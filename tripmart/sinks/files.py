"""File sinks: Parquet writes and table layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.workspace import new_folder


def parquet_write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet; an existing path fails unless ``mode`` says otherwise."""
    df.write.mode(mode).parquet(path)


def store_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared workspace and read it back.

    Later readers scan the stored files instead of recomputing the plan.
    """
    path = new_folder(spark, f"tables/{name}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def repartition_write(df: DataFrame, path: str, n: int, mode: str = "errorifexists") -> None:
    """Write exactly ``n`` evenly sized files (round-robin repartition)."""
    df.repartition(n).write.mode(mode).parquet(path)


def single_file_write(df: DataFrame, path: str) -> None:
    """Overwrite a small report as one Parquet file.

    Only for reports whose size is bounded by their key space: the final
    write runs in one task.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)


def partition_cluster_write(df: DataFrame, path: str, partition_col: str, cluster_by: Sequence[str],
                            mode: str = "errorifexists", spread_by: Sequence[str] = (),
                            n: int | None = None) -> None:
    """Partition by ``partition_col`` and sort rows by ``cluster_by`` within each file.

    Rows are range-partitioned on ``(partition_col, *cluster_by, *spread_by)``:
    the sampled range bounds split a day that holds a large share of the rows
    over several writers, while small days stay in one file.  Sorted files
    give the Parquet reader tight min/max statistics on the cluster keys.
    """
    keys = [F.col(partition_col), *[F.col(c) for c in cluster_by], *[F.col(c) for c in spread_by]]
    spread = df.repartitionByRange(n, *keys) if n else df.repartitionByRange(*keys)
    (spread.sortWithinPartitions(partition_col, *cluster_by)
     .write.mode(mode).partitionBy(partition_col).parquet(path))
