"""Loading a table into a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_load(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
              properties: dict[str, str] | None = None, dry_run: bool = False) -> None:
    """Replace ``table`` with ``df``'s rows, inserted in batches of ``batch_size``.

    Each Spark partition writes through its own connection, so the load is
    spread over the executors.  With ``dry_run`` only a connection test is
    made (a read of the driver's metadata query) and nothing is written.
    An unreachable database fails the job.
    """
    props = dict(properties or {})
    if dry_run:
        df.sparkSession.read.format("jdbc").option("url", url).option("query", "SELECT 1").options(**props).load().collect()
        return
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).option("truncate", "false").options(**props).save())
