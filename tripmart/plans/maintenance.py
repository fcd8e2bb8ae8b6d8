"""Updating stored tables in place: the incremental trip fact, upserts and
delete-inserts of staged and landed trips, and truncate-inserts that keep a
table's definition.

Each update reads the stored table, computes the new content of only the
partitions it affects, and rewrites those partitions (see
:class:`tripmart.sinks.tables.PartitionedTable`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.time import month_start
from tripmart.operators.incremental import (append_new_columns, high_water_filter,
                                            truncate_insert, validate_batch_keys)
from tripmart.plans import star
from tripmart.plans.interval import PICKUP_MONTH, SOURCE_FILE
from tripmart.sinks.tables import PartitionedTable, listed_partition_values
from tripmart.workspace import stored_copy

FACT_COLUMNS = [f.name for f in schemas.FACT_TRIPS.fields]


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored table whose partitions may have gained columns over time."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_fact(spark: SparkSession, fact: DataFrame, path: str) -> None:
    """Store the trip fact partitioned by pickup month."""
    PartitionedTable(spark, path, PICKUP_MONTH).create(
        fact.withColumn(PICKUP_MONTH, month_start("pickup_datetime")))


def merge_new_rows(spark: SparkSession, path: str, partition_col: str, batch: DataFrame,
                   key: Sequence[str], partition_expr) -> None:
    """Merge ``batch`` into the stored table on ``key``: matches replaced, others inserted.

    The affected partitions are those of the batch rows and those holding
    target rows whose key the batch carries (a key may move between
    partitions).  New batch columns widen the stored schema.
    """
    table = PartitionedTable(spark, path, partition_col)
    batch = batch.withColumn(partition_col, partition_expr)
    if not table.exists():
        table.create(batch)
        return
    batch = stored_copy(batch, "merge_batch")
    target = read_stored(spark, path)
    keys = batch.select(*key).distinct()
    moved_from = target.join(keys, list(key), "left_semi").select(partition_col)
    affected = sorted({r[0] for r in moved_from.unionByName(batch.select(partition_col)).distinct().collect()},
                      key=lambda v: (v is None, v))
    widened = append_new_columns(target, batch)
    kept = widened.where(F.col(partition_col).isin([v for v in affected if v is not None])
                         | (F.col(partition_col).isNull() if None in affected else F.lit(False)))
    kept = kept.join(keys, list(key), "left_anti")
    content = kept.unionByName(batch, allowMissingColumns=True)
    table.rewrite_partitions(content, affected)


def high_water_mark(target: DataFrame, col: str, partition_col: str):
    """Maximum of ``col`` in a table partitioned by a monotone function of it (e.g. its month).

    Only the newest non-empty partition is scanned, not the whole history;
    the partition values come from the file listing, so no other file is opened.
    """
    for month in listed_partition_values(target, partition_col):
        mark = target.where(F.col(partition_col) == F.lit(month)).agg(F.max(col)).first()[0]
        if mark is not None:
            return mark
    return target.where(F.col(partition_col).isNull()).agg(F.max(col)).first()[0]


def fact_incremental_run(spark: SparkSession, root: str, target_path: str) -> DataFrame:
    """Load fact rows later than the stored maximum pickup and merge them on ``trip_id``.

    An empty or missing target counts as a first load.  Rows at or before
    the stored maximum are never loaded, so a second run with no new source
    rows changes nothing.
    """
    table = PartitionedTable(spark, target_path, PICKUP_MONTH)
    fact = star.build_fact(spark, root)
    if table.exists():
        mark = high_water_mark(read_stored(spark, target_path), "pickup_datetime", PICKUP_MONTH)
        new_rows = fact if mark is None else fact.where(F.col("pickup_datetime") > F.lit(mark))
    else:
        new_rows = high_water_filter(fact, None, "pickup_datetime")
    merge_new_rows(spark, target_path, PICKUP_MONTH, new_rows, ["trip_id"], month_start("pickup_datetime"))
    stored = read_stored(spark, target_path)
    extra = [c for c in stored.columns if c not in FACT_COLUMNS and c != PICKUP_MONTH]
    return stored.select(*FACT_COLUMNS, *extra)


def upsert_staged(spark: SparkSession, target_path: str, batch: DataFrame,
                  key: Sequence[str] = tuple(schemas.STAGED_TRIP_KEY)) -> DataFrame:
    """Merge restaged trips into the staged table by the five-column trip key.

    A batch with a NULL or repeated key is rejected before anything is
    written, leaving the table unchanged.  Rerunning with the same batch
    changes nothing.
    """
    validate_batch_keys(batch, key)
    merge_new_rows(spark, target_path, PICKUP_MONTH, batch, list(key), month_start("pickup_datetime"))
    return read_stored(spark, target_path).drop(PICKUP_MONTH)


def delete_insert_landed(spark: SparkSession, target_path: str, batch: DataFrame,
                         key: Sequence[str] = ("pickup_datetime",)) -> DataFrame:
    """Delete every landed row whose key occurs in the batch, then insert the batch.

    Keys may repeat; NULL keys never match.  Only the source-file partitions
    holding deleted rows or batch rows are rewritten.
    """
    table = PartitionedTable(spark, target_path, SOURCE_FILE)
    batch = stored_copy(batch, "merge_batch")
    target = table.read()
    keys = batch.select(*key).distinct()
    hit = target.join(keys, list(key), "left_semi").select(SOURCE_FILE)
    affected = [r[0] for r in hit.unionByName(batch.select(SOURCE_FILE)).distinct().collect()]
    kept = target.where(F.col(SOURCE_FILE).isin(affected)).join(keys, list(key), "left_anti")
    table.rewrite_partitions(kept.unionByName(batch.select(*target.columns)), affected)
    return table.read()


def truncate_insert_table(spark: SparkSession, table_name: str, batch: DataFrame) -> DataFrame:
    """Replace all rows of a catalog table, keeping its declared columns and types.

    A batch column the table does not declare fails the job before any
    write; a declared column the batch lacks is NULL.
    """
    declared = spark.table(table_name).schema
    rows = truncate_insert(declared, batch)
    rows.write.insertInto(table_name, overwrite=True)
    return spark.table(table_name)
