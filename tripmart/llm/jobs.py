"""The corpus operators applied to the tables of a data root.

Each job reads whole tables (``documents``, ``conversations`` or
``embeddings``) and returns one row per document, part or hit.  Tokenizer
files are read from ``tokenizer_dir``, which defaults to the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (alignment, bpe, bytebpe, chat, langid, linededup, mixing, neardup, neighbours, runs, sharding, tokencounts,
                          topk)
from tripmart.session import job
from tripmart.sources.tables import read_table

COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Path of a tokenizer file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _text_or_empty(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.coalesce("text", F.lit("")))


@job
def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and dropped per document, and a digest of the text that remains."""
    docs = _text_or_empty(read_table(spark, root, "documents").select("doc_id", "text"))
    return linededup.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _held_out() -> Column:
    """True for the fifth of documents that no language model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


@job
def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language and its probability for every document; a fifth of them is held out from training."""
    docs = read_table(spark, root, "documents")
    model = langid.train(docs.where(~_held_out()))
    return langid.identify(docs.select("doc_id", _held_out().alias("held_out"), "text"), model).drop("text")


@job
def token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Exact token count of every document, and how much of it fits a context of 4,096 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return tokencounts.count_tokens(docs, tokenizer_file(COUNTING_MODEL, tokenizer_dir).read_bytes()).drop("text")


@job
def bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(docs, tokenizer_file(ENCODING_VOCABULARY, tokenizer_dir).read_text("utf-8"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


@job
def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    return neardup.near_duplicate_classes(read_table(spark, root, "documents"))


@job
def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix takes of every document."""
    sized = read_table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


@job
def chat_format(spark: SparkSession, root: str) -> DataFrame:
    """Every longest logged conversation, rendered as training text."""
    return chat.format_conversations(read_table(spark, root, "conversations"))


def _every_fiftieth() -> Column:
    return F.col("_id") % 50 == 0


@job
def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector id."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), _every_fiftieth())


@job
def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest integer inner products for every fiftieth vector id."""
    return topk.top_products(read_table(spark, root, "embeddings"), _every_fiftieth())


@job
def shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document among 16, its slot there, and its shard among 17."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(docs, "doc_id", 16)


@job
def token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how typical its links between their tokens are."""
    model = tokenizer_file(COUNTING_MODEL, tokenizer_dir).read_bytes()
    aligned = alignment.align_documents(read_table(spark, root, "documents").select("doc_id", "text"),
                                        tokenizer_file(BYTE_VOCABULARY, tokenizer_dir).read_bytes(), model)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.count_links(aligned.withColumn("groups_sha256", groups).drop("text", "groups"), alignment.vocabulary_size(model))


@job
def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = bytebpe.encode_bytes(docs, tokenizer_file(BYTE_RANKS, tokenizer_dir).read_bytes())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document: how many, the one with most periods, and digests of them all and of the text without repeats."""
    found = runs.collapse_runs(_text_or_empty(docs.select("doc_id", "text")))
    most = F.array_sort("runs", lambda a, b: F.when(a["length"] * b["period"] > b["length"] * a["period"], -1)
                        .when(a["length"] * b["period"] < b["length"] * a["period"], 1)
                        .otherwise(F.signum(F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), a["period"] - b["period"])).cast("int")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (found.withColumn("most", F.get(most, F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
