"""Keeping a stored load of a paged trip feed up to date.

Each crawl rereads the last page taken, which may have been half full, and
goes on to the feed's end.  Earlier pages are neither requested nor
rewritten: the table is partitioned by blocks of pages, and a crawl rewrites
only the blocks that hold pages it took.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import job
from tripmart.sinks.tables import PartitionedTable
from tripmart.sources.api import Fetcher, read_pages_from, replay_fetcher
from tripmart.sources.tables import read_table
from tripmart.workspace import new_folder

RECORD = "array<struct<trip_no: bigint, vendor_name: string, pickup_at: string, payment: string, total: double>>"
COLUMNS = ("endpoint string, page int, crawl int, trip_no bigint, vendor_name string, pickup_at timestamp_ntz, "
           "payment string, total double")
PAGES_PER_BLOCK = 1000


def parsed_receipts(pages: DataFrame, *kept: str | Column) -> DataFrame:
    """One typed row per record of the pages' bodies after the ``kept`` columns, repeats kept; absent fields are NULL."""
    rows = pages.select(*kept, F.explode(F.from_json("body", RECORD)).alias("r"))
    pickup = F.when(F.col("r.pickup_at").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.col("r.pickup_at"))
    return rows.select(*rows.columns[:-1], "r.trip_no", "r.vendor_name", pickup.try_cast("timestamp_ntz").alias("pickup_at"),
                       "r.payment", "r.total")


def receipts(taken: DataFrame, crawl: int) -> DataFrame:
    """The records of the taken pages, each with its feed, page and crawl."""
    return parsed_receipts(taken, "endpoint", F.col("page").cast("int").alias("page"), F.lit(crawl).cast("int").alias("crawl"))


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{COLUMNS}, page_block int").parquet(path)


def resume_feeds(spark: SparkSession, path: str, endpoints: Iterable[str], crawl: int, fetch: Fetcher,
                 wave_size: int = 64) -> DataFrame:
    """Run one crawl over ``endpoints`` into the table at ``path`` and return the table.

    A feed starts at its highest stored page, or at page 1.  A page taken
    again replaces its old records.  Repeating a crawl changes nothing.
    """
    table = PartitionedTable(spark, path, "page_block")
    known = table.exists()
    reached = dict(read_receipts(spark, path).groupBy("endpoint").agg(F.max("page")).collect()) if known else {}
    taken = read_pages_from(spark, {e: reached.get(e, 1) for e in endpoints}, fetch, wave_size)
    block = F.floor((F.col("page") - 1) / PAGES_PER_BLOCK).cast("int")
    rows = receipts(taken, crawl).withColumn("page_block", block)
    if not known:
        table.create(rows)
    else:
        affected = [r[0] for r in taken.select(block).distinct().collect()]
        kept = read_receipts(spark, path).where(F.col("page_block").isin(affected)).join(
            taken.select("endpoint", "page"), ["endpoint", "page"], "left_anti")
        table.rewrite_partitions(kept.unionByName(rows), affected)
    return read_receipts(spark, path).drop("page_block")


@job
def api_trips_resume_job(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored receipts up to date with every recorded crawl, rereading only each feed's last page."""
    recorded = read_table(spark, root, "feed_pages")
    path = new_folder(spark, "receipts")
    feeds: dict[int, list[str]] = {}
    for crawl, endpoint in recorded.select("crawl", "endpoint").distinct().orderBy("crawl", "endpoint").collect():
        feeds.setdefault(crawl, []).append(endpoint)
    for crawl, endpoints in feeds.items():
        resume_feeds(spark, path, endpoints, crawl, replay_fetcher(recorded.where(F.col("crawl") == crawl)))
    return read_receipts(spark, path).drop("page_block") if feeds else spark.createDataFrame([], COLUMNS)
