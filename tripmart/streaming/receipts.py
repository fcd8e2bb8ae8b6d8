"""Daily takings kept current while a paged receipts API is being crawled.

Responses arrive in any order.  A page counts once every page before it has
arrived, and a page read again by a later crawl replaces its earlier records,
so the result is at all times what reading the feeds page by page would give
from the responses received so far.

Each micro-batch does three things under the table's folder:

* ``answers``: its usable responses are added, by block of pages;
* ``spans``: how far every crawl has come in every feed, one short row each;
* ``takings``: the receipts of pages that began to count are added to the
  stored totals, those of replaced pages are taken out again.

A batch reads only what earlier batches left and writes under its own number.
A batch repeated after a stop therefore gives the same result.  ``spans`` and
``takings`` keep two versions each, that of the last batch and the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tripmart.operators.dedup import keep_first, order_columns
from tripmart.plans.feeds import PAGES_PER_BLOCK, parsed_receipts

RESPONSES = ("response_id bigint, endpoint string, crawl int, page int, fetched_at timestamp, status int, body string")
ANSWERS = ("response_id bigint, endpoint string, crawl int, page int, fetched_at timestamp, body string, records int, "
           "page_block int, batch bigint")
SPANS = "endpoint string, crawl int, first int, stop int"
TAKINGS = "pickup_date date, payment string, receipts bigint, priced bigint, takings double"
EARLIEST = [("fetched_at", True), ("response_id", True)]

# (feed, crawl) -> the half-open range of pages
Spans = dict[tuple[str, int], tuple[int, int]]


def response_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
    """New files of API responses under ``folder``."""
    return spark.readStream.schema(RESPONSES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def _store_version(df: DataFrame, path: str, batch: int) -> None:
    (df.withColumns({"batch": F.lit(batch).cast("bigint"), "version": F.lit(batch % 2)}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(path))


def _last_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest stored version, or the newest from before batch ``before``."""
    try:
        stored = spark.read.schema(f"{schema}, batch bigint, version int").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if before is not None:
        stored = stored.where(F.col("batch") < before)
    newest = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch").eqNullSafe(F.lit(newest))).drop("batch", "version")


def first_gaps(answers: DataFrame, starts: dict[str, int]) -> dict[str, int]:
    """Per feed, the first page from its start on that is empty or has no answer; one number per feed is collected."""
    due = answers.sparkSession.createDataFrame(list(starts.items()), "endpoint string, start int")
    near = answers.where(F.col("page_block") >= (min(starts.values()) - 1) // PAGES_PER_BLOCK).join(due, "endpoint")
    full = keep_first(near.where("page >= start").select("endpoint", "page", "fetched_at", "response_id", "records"),
                      ["endpoint", "page"], EARLIEST).where("records > 0").select("endpoint", "page")
    wanted = due.select("endpoint", F.col("start").alias("page")).union(full.select("endpoint", F.col("page") + 1))
    return dict(wanted.join(full, ["endpoint", "page"], "left_anti").groupBy("endpoint").agg(F.min("page")).collect())


def advance(spans: Spans, touched: dict[tuple[str, int], int], answers: DataFrame) -> Spans:
    """How far each crawl has come, given the lowest page that new answers touched in it.

    A crawl begins at the highest page that the crawls before it took, or at
    page 1.  Only crawls with new answers or another beginning are searched.
    """
    now: Spans = {}
    reached: dict[str, int] = {}
    keys = spans.keys() | touched.keys()
    for crawl in sorted({c for _, c in keys}):
        begins = {e: reached.get(e, 1) for e, c in keys if c == crawl}
        starts = {}
        for feed, begin in begins.items():
            first, stop = spans.get((feed, crawl), (None, None))
            if first != begin:
                starts[feed] = begin
            elif (feed, crawl) in touched:
                starts[feed] = max(begin, min(stop, touched[feed, crawl]))
        gaps = first_gaps(answers.where(F.col("crawl") == crawl), starts) if starts else {}
        for feed, begin in begins.items():
            stop = gaps[feed] if feed in gaps else spans[feed, crawl][1]
            now[feed, crawl] = begin, stop
            if stop > begin:
                reached[feed] = stop - 1
    return now


def counted_pages(spans: Spans) -> Spans:
    """The pages that count from each crawl: those it took and no later crawl took again."""
    counted, again = {}, {}
    for (feed, crawl), (first, stop) in sorted(spans.items(), key=lambda s: -s[0][1]):
        if stop > first:
            counted[feed, crawl] = first, min(stop, again.get(feed, stop))
            again[feed] = first
    return counted


def _changed_pages(answers: DataFrame, batch: int, before: Spans, after: Spans, touched_blocks: set[int],
                   touched: set[tuple[str, int]]) -> DataFrame:
    """Answers that began (``sign`` 1) or ceased (-1) to count with this batch, read from the blocks that can hold any."""
    ranges, moved = [], []
    for key in before.keys() | after.keys():
        old, new = before.get(key), after.get(key)
        old, new = old or (new[0], new[0]), new or (old[0], old[0])
        if old != new or key in touched:
            ranges.append((*key, *old, *new))
        moved += [edge for pair in zip(old, new) if pair[0] != pair[1] for edge in (min(pair), max(pair) - 1)]
    near = F.col("page_block").isin(sorted(touched_blocks))
    if moved:
        near |= F.col("page_block").between((min(moved) - 1) // PAGES_PER_BLOCK, (max(moved) - 1) // PAGES_PER_BLOCK)
    limits = answers.sparkSession.createDataFrame(
        ranges, "endpoint string, crawl int, old_first int, old_stop int, new_first int, new_stop int")
    page = Window.partitionBy("endpoint", "crawl", "page")
    is_new = F.col("batch") == batch
    ranked = answers.where(near).join(limits, ["endpoint", "crawl"]).withColumns({
        "place": F.row_number().over(page.orderBy(*order_columns(EARLIEST))),
        "old_place": F.row_number().over(page.orderBy(is_new, *order_columns(EARLIEST)))})
    counts = (F.col("place") == 1) & F.expr("page >= new_first and page < new_stop")
    counted = ~is_new & (F.col("old_place") == 1) & F.expr("page >= old_first and page < old_stop")
    return ranked.withColumn("sign", counts.cast("int") - counted.cast("int")).where("sign <> 0")


def take_in_responses(responses: DataFrame, batch: int, path: str) -> None:
    """Bring the takings stored under ``path`` up to date with one micro-batch of API responses."""
    spark = responses.sparkSession
    usable = responses.withColumn("records", F.json_array_length("body")).where("status = 200 and records is not null")
    (usable.drop("status").withColumns({"page_block": F.floor((F.col("page") - 1) / PAGES_PER_BLOCK).cast("int"),
                                        "batch": F.lit(batch).cast("bigint")})
     .hint("rebalance", F.col("page_block")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("page_block", "batch").parquet(f"{path}/answers"))
    answers = spark.read.schema(ANSWERS).parquet(f"{path}/answers").where(F.col("batch") <= batch)
    arrived = answers.where(F.col("batch") == batch).groupBy("endpoint", "crawl").agg(
        F.min("page").alias("lowest"), F.collect_set("page_block").alias("blocks")).collect()
    touched = {(r["endpoint"], r["crawl"]): r["lowest"] for r in arrived}

    spans = {(r["endpoint"], r["crawl"]): (r["first"], r["stop"])
             for r in _last_version(spark, f"{path}/spans", SPANS, batch).collect()}
    now = advance(spans, touched, answers)
    changed = _changed_pages(answers, batch, counted_pages(spans), counted_pages(now),
                             {b for r in arrived for b in r["blocks"]}, set(touched))
    receipts = parsed_receipts(changed, "sign").select(
        F.col("pickup_at").cast("date").alias("pickup_date"), F.lower(F.trim("payment")).alias("payment"),
        F.col("sign").cast("bigint").alias("receipts"),
        F.when(F.col("total").isNotNull(), F.col("sign")).otherwise(0).cast("bigint").alias("priced"),
        F.coalesce(F.col("total") * F.col("sign"), F.lit(0.0)).alias("takings"))
    totals = _last_version(spark, f"{path}/takings", TAKINGS, batch).unionByName(receipts).groupBy("pickup_date", "payment").agg(
        *[F.sum(c).alias(c) for c in ("receipts", "priced", "takings")])
    _store_version(totals, f"{path}/takings", batch)
    _store_version(spark.createDataFrame([(*key, *span) for key, span in now.items()], SPANS).coalesce(1), f"{path}/spans", batch)


def start_takings(responses: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the takings under ``path`` current with a stream of API responses."""
    writer = (responses.writeStream.foreachBatch(lambda rows, batch: take_in_responses(rows, batch, path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_takings(spark: SparkSession, path: str) -> DataFrame:
    """Receipts and takings per pickup date and kind of payment; takings are NULL where no receipt has a total."""
    totals = _last_version(spark, f"{path}/takings", TAKINGS).where("receipts > 0")
    return totals.select("pickup_date", "payment", "receipts", F.when(F.col("priced") > 0, F.col("takings")).alias("takings"))
