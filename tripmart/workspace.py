"""Shared storage for tables the jobs write and for staging copies.

Everything lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder, so
any executor can read what another wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder.  On a
    cluster the setting is required: jobs that stage data need a folder every
    executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="tripmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared root for one run."""
    return f"{checkpoint_root(spark)}/tripmart/{purpose}/{uuid.uuid4().hex}"


def stored_copy(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for plans that several later steps use."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared checkpoint folder.

    Used where a long plan is reused by several later steps; a lost
    executor then recomputes from the checkpoint, not from the sources.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
