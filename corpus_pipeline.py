"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, langid, linededup, mixing, neardup
from tripmart.llm.frames import stored
from tripmart.llm.jobs import ENCODING_VOCABULARY, tokenizer_file
from tripmart.session import configure

SURE = 0.999
SURE_CHARS = 200
LEAST_FIT = -1.0


def _as_documents(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with ``n_chars`` brought up to date."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(like.columns)


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language (no text, or no letter in it); fill in missing languages and correct wrong ones.

    A given language gives way only to a prediction of at least ``SURE`` for a text of at least ``SURE_CHARS`` characters
    whose n-grams are about as likely as usual in that language (``LEAST_FIT``).  Texts in a language that no label
    names are not, so they keep theirs.
    """
    found = langid.identify(docs, langid.train(docs)).where(F.col("lang_pred") != langid.UNKNOWN)
    sure = (F.col("score") >= SURE) & (F.length("text") >= SURE_CHARS) & (F.col("fit") >= LEAST_FIT)
    return found.withColumn("lang", F.when(sure, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred"))).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that three or more documents share from all but one of them; documents left without text go."""
    return _as_documents(linededup.drop_shared_lines(docs).where("n_dropped = 0 or trim(text) <> ''"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardup.drop_near_duplicates(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents, up to three times each, so that the sources reach their target weights; in serving order."""
    keyed = docs.withColumn("_row", F.coalesce("doc_id", F.xxhash64(*docs.columns)))
    sized = keyed.select(F.col("_row").alias("doc_id"), "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = (mixing.mix_sources(sized.dropDuplicates(["doc_id"])).where("copies > 0")
             .select(F.col("doc_id").alias("_row"), "copies", "finish"))
    return (keyed.join(mixed, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
            .repartitionByRange("finish").sortWithinPartitions("finish").select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    vocabulary = tokenizer_file(ENCODING_VOCABULARY).read_text("utf-8")
    return bpe.encode_documents(docs, vocabulary).select("doc_id", "lang", "source", "n_tokens", "ids", "decoded")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data root."""
    configure(spark)
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
