"""Session settings the jobs rely on.

All wall-clock trip times are ``timestamp_ntz`` and all month and hour
buckets are computed in UTC, so the session time zone is pinned to UTC.
ANSI mode stays on: a strict cast that overflows must fail the job.
"""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession

# Settings every tripmart job expects; applied to a new or an existing session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Python workers take rows in batches of bounded size, however long the texts are.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings tripmart relies on to ``spark``."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None,
    app_name: str = "tripmart",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with tripmart's settings.

    ``master`` is left to the cluster launcher when ``None``.  The web UI is
    disabled; jobs report through their result tables instead.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def job(fn):
    """Mark ``fn(spark, root, ...)`` as a job: it runs with tripmart's settings."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs):
        configure(spark)
        return fn(spark, root, *args, **kwargs)

    return run


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 << 20, minimum: int = 8) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for a job reading ``input_bytes``.

    Aims at about ``target_bytes`` per shuffle partition before adaptive
    execution coalesces small ones; 100 TB of input gives about 800,000.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))
