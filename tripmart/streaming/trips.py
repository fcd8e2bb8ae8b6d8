"""Structured Streaming jobs over monthly trip files dropped into watched folders.

* landing: new files are normalized and appended to the landed table;
* hourly revenue: a running (hour, zone) aggregate kept in checkpointed
  state and merged into a result table as it changes;
* deduplication: one row per five-column trip key, the seen keys kept in
  checkpointed state.

Progress lives in each query's checkpoint, and every micro-batch is written
idempotently under its batch id (a replayed batch overwrites its own
output), so a stop and restart neither loses nor duplicates rows.  No
watermark is used: trips with far-off clock errors must never be dropped as
late, so the aggregation and dedup state is unbounded (kept in RocksDB).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmart import schemas
from tripmart.functions.time import hour_start, month_start
from tripmart.plans.interval import LANDED_COLUMNS, SERVICES, normalize_trips, valid_trips
from tripmart.plans.maintenance import merge_new_rows
from tripmart.sinks.tables import PartitionedTable

RAW_SCHEMAS = {"yellow": schemas.YELLOW_RAW, "green": schemas.GREEN_RAW}

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BATCH_COL = "ingest_batch"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def file_schema(service: str) -> T.StructType:
    """Schema of a dropped monthly file: the raw columns plus its ``filename``."""
    return T.StructType(RAW_SCHEMAS[service].fields + [T.StructField("filename", T.StringType())])


def raw_stream(spark: SparkSession, folder: str, service: str, max_files_per_trigger: int = 4) -> DataFrame:
    """New monthly files of one service under ``folder``, read with the declared schema."""
    return (spark.readStream.schema(file_schema(service)).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def landed_stream(spark: SparkSession, folders: dict[str, str], max_files_per_trigger: int = 4) -> DataFrame:
    """All services' new files as landed rows (``extracted_at`` is set per micro-batch)."""
    parts = []
    for service, folder in folders.items():
        if service in SERVICES:
            raw = raw_stream(spark, folder, service, max_files_per_trigger)
            parts.append(normalize_trips(raw, service, None).drop("extracted_at"))
    return reduce(DataFrame.unionByName, parts)


def _idempotent_append(path: str, partition_cols: Sequence[str] = ()):
    """A ``foreachBatch`` sink writing each batch under its own batch id (replays overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL, *partition_cols).parquet(path))

    return write


def start_landing(stream: DataFrame, landed_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch of landed rows, stamped with the batch's processing time."""
    sink = _idempotent_append(landed_path)

    def stamp_and_write(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        sink(batch.withColumn("extracted_at", F.lit(now).cast("timestamp")).select(*LANDED_COLUMNS), batch_id)

    writer = stream.writeStream.foreachBatch(stamp_and_write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    return spark.read.parquet(landed_path).select(*LANDED_COLUMNS)


def hourly_revenue_stream(raw: DataFrame, service: str, since: dt.datetime) -> DataFrame:
    """Running amount and trip count per (pickup hour, pickup location id)."""
    prefix = SERVICES[service][1]
    ts = F.col(f"{prefix}_pickup_datetime")
    recent = raw.where(ts >= F.lit(since).cast("timestamp_ntz"))
    return recent.groupBy(hour_start(ts).alias("hour"), F.col("PULocationID").cast("int").alias("zone")).agg(
        F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))


HOUR_MONTH = "hour_month"


def start_hourly_revenue(spark: SparkSession, aggregated: DataFrame, result_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Merge each batch's changed (hour, zone) rows into the result table.

    The query runs in update mode: a batch carries the new totals of the
    groups it touched, and only the result partitions (months) holding
    them are rewritten.  Replaying a batch writes the same totals again.
    """
    use_rocksdb_state(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_new_rows(batch.sparkSession, result_path, HOUR_MONTH, batch, ["hour", "zone"],
                       month_start("hour"))

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_hourly(spark: SparkSession, result_path: str) -> DataFrame:
    if not PartitionedTable(spark, result_path, HOUR_MONTH).exists():
        return spark.createDataFrame([], "hour timestamp_ntz, zone int, amount double, number_records bigint")
    return spark.read.parquet(result_path).select("hour", "zone", "amount", "number_records")


DEDUP_COLUMNS = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id",
                 "fare_amount", "vendor_id", "total_amount", "taxi_type"]


def dedup_stream(landed: DataFrame) -> DataFrame:
    """Valid landed rows, one per five-column trip key across the whole stream."""
    valid = landed.where(valid_trips(landed))
    return valid.dropDuplicates(schemas.STAGED_TRIP_KEY).select(*DEDUP_COLUMNS)


def start_dedup(spark: SparkSession, deduped: DataFrame, output_path: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Append each new key once; seen keys live in the query's checkpointed state."""
    use_rocksdb_state(spark)
    writer = (deduped.writeStream.foreachBatch(_idempotent_append(output_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_deduped(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(*DEDUP_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run to finish; raise if the query failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
