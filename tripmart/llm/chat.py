"""Chat formatting: keep only the longest log of each conversation, then render it.

A chat service often logs a conversation again after every exchange, so a
log may be the beginning of a longer one.  Each turn carries a rolling hash of
everything up to it.  A log whose full hash is the hash of another log's
beginning is dropped, as is all but one of several equal logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import running_total, stored

TURNS_PER_PART = 4096


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "place", "role", F.col("role").isNull(), "text", F.col("text").isNull()).cast("decimal(20,0)")


def render_turn(role: Column, text: Column) -> Column:
    """One turn as text: a role line between markers, the message, and an end marker."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Rendered maximal conversations of ``conv_id, turn, role, text`` as ``conv_id, part, n_turns, text``.

    Turns are ordered by ``turn``, then role and text.  A log is dropped when
    it equals the beginning of a longer one; of equal logs the smallest
    ``conv_id`` stays.  A text covers at most 4,096 turn numbers; a longer
    conversation continues in the next ``part``, so none is gathered whole in
    one task.  Turns without a ``conv_id`` belong to no conversation and are
    left out.  A null role renders as ``unknown``, a null text as empty.
    Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
    part = F.floor(F.coalesce("turn", F.lit(0)) / TURNS_PER_PART)
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    placed = running_total(turns, ["conv_id"], part, order, F.lit(1).cast("long"), "place")
    hashed = placed.withColumn("part", part).withColumn("_a", _turn_hash(1)).withColumn("_b", _turn_hash(2))
    for one in ("_a", "_b"):
        hashed = running_total(hashed, ["conv_id"], F.col("part"), [F.col("place")], F.col(one), f"_through{one}")
    hashed = stored(hashed, "chat-turns")

    logs = (hashed.groupBy("conv_id").agg(F.max(F.struct("place", "_through_a", "_through_b")).alias("_all"))
            .groupBy("_all").agg(F.min("conv_id").alias("conv_id"))
            .select("conv_id", F.col("_all.place").alias("n_turns"), F.col("_all._through_a").alias("_x"), F.col("_all._through_b").alias("_y")))
    beginnings = (hashed.where("place > 1")
                  .select((F.col("place") - 1).alias("n_turns"), (F.col("_through_a") - F.col("_a")).alias("_x"),
                          (F.col("_through_b") - F.col("_b")).alias("_y")).distinct())
    maximal = logs.join(beginnings, ["n_turns", "_x", "_y"], "left_anti").select("conv_id", "n_turns")
    lines = F.transform(F.array_sort(F.collect_list(F.struct("place", render_turn(F.col("role"), F.col("text")).alias("line")))),
                        lambda x: x["line"])
    return (hashed.join(maximal, "conv_id").groupBy("conv_id", "part", "n_turns").agg(F.array_join(lines, "").alias("text"))
            .select("conv_id", "part", "n_turns", "text"))
