"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document's virtual finish
time is the number of words its source has sent by its end, divided by the
source's weight.  Serving documents in that order gives every source its
share at any moment, and the mix ends when the budget is spent.  A source
that runs dry starts over, up to a set number of passes.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.frames import running_total, slices_for, stored, without

MAX_PASSES = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.filter(F.split(spaced, " "), lambda w: w != "")).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight`` to a table with one row per ``source``: the cycle, dealt in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def targets(sources: DataFrame, passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size, weight``.

    All sizes together are shared out by weight.  A source's share stops at
    ``passes`` times its size, and the rest is shared again by weight.  With
    sources ordered by how soon they reach that limit, the common level
    follows from running sums; no loop is needed.
    """
    limit = F.col("source_size") * passes
    by_limit = Window.orderBy("_limit", F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy(F.lit(1))
    levels = (sources.withColumn("_limit", limit / F.col("weight"))
              .withColumn("_place", F.row_number().over(by_limit))
              .withColumn("_rest", F.sum("source_size").over(all_rows) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
              .withColumn("_share", F.col("_rest") / F.sum("weight").over(onward)))
    first_open = F.min(F.when(F.col("_share") <= F.col("_limit"), F.struct("_place", "_share"))).over(all_rows)
    return (levels.withColumn("level", F.coalesce(first_open["_share"], F.lit(0.0)))
            .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
            .drop("_limit", "_place", "_rest", "_share"))


def _source_key() -> Column:
    return F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))


def mix_sources(sized: DataFrame, passes: int = MAX_PASSES, seed: int = 7) -> DataFrame:
    """The mix of documents given as ``doc_id, source, size``: one row per document with what the mix takes of it.

    Adds ``source_size``, ``target`` (words wanted from the document's
    source), ``copies`` (0 to ``passes``), ``taken`` (``copies * size``) and
    ``finish`` (virtual finish time of the first copy).  Whole documents are
    taken, so a source ends within about one document of its target.
    Documents without words are never taken.  The shuffle is a hash of the
    id, so a rerun gives the same mix.  Null sources form one source.
    """
    sized = stored(without(sized, "source_size", "target", "copies", "taken", "finish")
                   .withColumn("_key", _source_key()), "mix-sizes")
    slices = slices_for(sized.count())
    by_source = cyclic_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    shares = stored(targets(by_source, passes).withColumn("_key", _source_key()).drop("source"), "mix-targets")
    shuffled = sized.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
    queued = running_total(shuffled, ["_key"], F.floor(F.shiftrightunsigned("_order", 32) * slices / F.lit(1 << 32)),
                           [F.col("_order"), F.col("doc_id"), F.col("size")], F.col("size"), "_sent")
    queued = stored(queued.join(shares, "_key").withColumn("finish", F.col("_sent") / F.col("weight")), "mix-queues")
    cut = _last_finish(queued, passes, 8 * slices)
    served = [(_finish(F.lit(k)) <= cut).cast("int") for k in range(passes)]
    return (queued.withColumn("copies", F.when(F.col("size") > 0, sum(served[1:], served[0])).otherwise(0))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_key", "_order", "_sent", "weight", "level"))


def _finish(copy: Column) -> Column:
    """Virtual finish time of a document's copy number ``copy`` (from 0)."""
    return (F.col("_sent") + copy * F.col("source_size")) / F.col("weight")


def _last_finish(queued: DataFrame, passes: int, ranges: int) -> float:
    """The virtual time at which the documents served so far hold as many words as all documents together.

    Finish times are cut into ranges whose sums show where the budget runs
    out; only the documents of that one range are then put in order.
    """
    copies = (queued.where("size > 0").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
              .select("size", "_order", "doc_id", "_copy", _finish(F.col("_copy")).alias("_end"),
                      F.floor(_finish(F.col("_copy")) / F.col("level") * ranges).alias("_range")))
    budget = queued.agg(F.sum("size")).first()[0]
    if not budget:
        return 0.0
    through = F.sum("_sum").over(Window.orderBy("_range"))
    crossing = (copies.groupBy("_range").agg(F.sum("size").alias("_sum")).withColumn("_through", through)
                .where(F.col("_through") >= budget).orderBy("_range").first())
    spent = F.sum("size").over(Window.orderBy("_end", "_order", "doc_id", "_copy")) + (crossing["_through"] - crossing["_sum"])
    inside = copies.where(F.col("_range") == crossing["_range"]).withColumn("_spent", spent)
    return inside.where(F.col("_spent") >= budget).agg(F.min("_end")).first()[0]
