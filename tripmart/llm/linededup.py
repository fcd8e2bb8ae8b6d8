"""Removing lines that many documents share, found with two Bloom filters.

Every line becomes a 16-byte key.  Two filters note which keys were seen in
one place and which in two.  Only lines that the second filter knows can be
shared, so only they are counted exactly and given a document that keeps
them.  False alarms of the filter cost a little traffic and never change the
result.

The filters are cut into slices by key.  Their number follows the number of
lines and each has the same size, so a task needs the same memory, and false
alarms stay as rare, at any input size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import extended, stored, without

SLICE_BITS = 1 << 21
BITS_PER_LINE = 10
_WHITE = b" \t\n\x0b\x0c\r"
_KNOWN_SHARED, _ALONE, _FIRST_OF_SHARED = 0, 1, 2


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """One key per line: trimmed of ASCII white space, A-Z lower-cased; None for lines under ``min_chars`` characters."""
    keys = []
    for line in (text or "").split("\n"):
        key = line.encode().strip(_WHITE).lower()
        long_enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        keys.append(hashlib.blake2b(key, digest_size=16).digest() if long_enough else None)
    return keys


def _halves(keys: list[bytes]) -> np.ndarray:
    """Each 16-byte key as two integers, in an ``n x 2`` array."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def keyed_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """``(_id, _key, _role)``: the distinct long lines of every document.

    Lines that meet again within one batch of documents need no filter: all
    but the first are marked as known to be shared.  So a line that a third of
    all documents hold reaches the filters only once a batch.
    """

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, value in enumerate(batch.column(1)):
                found = {k for k in line_keys(value.as_py(), min_chars) if k}
                keys += found
                rows += [row] * len(found)
            _, first, count = np.unique(_halves(keys)[:, 0], return_index=True, return_counts=True)
            roles = np.full(len(keys), _KNOWN_SHARED, np.int32)
            roles[first] = np.where(count > 1, _FIRST_OF_SHARED, _ALONE)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary()),
                                              pa.array(roles)], ["_id", "_key", "_role"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.where(F.col(f"`{doc_id}`").isNotNull()).select(doc_id, text).mapInArrow(keys_of, f"_id {id_type}, _key binary, _role int")


class RepeatFilter:
    """Two Bloom filters over 16-byte keys: seen once, and seen twice or more."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The filter bytes of every key and its bits there, two each."""
        places = keys % np.uint64(self.bits)
        return (places >> np.uint64(3)).astype(np.int64), (128 >> (places & np.uint64(7)).astype(np.int64)).astype(np.uint8)

    def add(self, keys: np.ndarray, repeated: np.ndarray) -> None:
        """Note keys (``n x 2`` integers); those marked ``repeated`` count as seen twice."""
        _, group, count = np.unique(keys[:, 0], return_inverse=True, return_counts=True)
        again = repeated | (count[group] > 1) | self._known(self.once, keys)
        for bits, chosen in (self.once, keys), (self.twice, keys[again]):
            at, masks = self._places(chosen)
            np.bitwise_or.at(bits, at, masks)

    def _known(self, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        at, masks = self._places(keys)
        return (bits[at] & masks != 0).all(axis=1)

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been seen twice; never False for one that was."""
        return self._known(self.twice, keys)


def suspected_repeats(lines: DataFrame, slice_bits: int = SLICE_BITS) -> DataFrame:
    """``(_id, _key)`` of the keyed lines that may stand in two documents or more; no repeated line is missing.

    Each slice of the keys streams through one task twice, first to fill its
    two filters and then to be tested by them.
    """
    slices = 1 + lines.count() * BITS_PER_LINE // slice_bits

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known = None, None
        for batch in batches:
            if not len(batch):
                continue
            slice_of, testing = batch.column(3).to_numpy(), batch.column(4).to_numpy(zero_copy_only=False)
            keys = _halves(batch.column(1).to_pylist())
            shared = batch.column(2).to_numpy() == _FIRST_OF_SHARED
            steps = np.flatnonzero((np.diff(slice_of) != 0) | (np.diff(testing.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *steps], [*steps, len(batch)], strict=True):
                if slice_of[start] != current:
                    current, known = slice_of[start], RepeatFilter(slice_bits)
                if testing[start]:
                    yield batch.slice(start, end - start).select(["_id", "_key"]).filter(pa.array(known.repeated(keys[start:end])))
                else:
                    known.add(keys[start:end], shared[start:end])

    unsure = lines.where(F.col("_role") != _KNOWN_SHARED).withColumn("_slice", F.pmod(F.xxhash64("_key"), F.lit(slices)))
    sifted = (unsure.withColumn("_testing", F.explode(F.array(F.lit(False), F.lit(True))))
              .repartition("_slice").sortWithinPartitions("_slice", "_testing")
              .mapInArrow(sift, lines.select("_id", "_key").schema))
    return lines.where(F.col("_role") == _KNOWN_SHARED).select("_id", "_key").unionAll(sifted)


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, min_docs: int = 3,
                      min_chars: int = 20, slice_bits: int = SLICE_BITS) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line counts as shared when its key has ``min_chars`` characters or more
    and stands in at least ``min_docs`` documents.  The document with the largest
    id keeps all its lines with that key; every other one loses
    them.  The remaining lines stay in order, joined by newlines.

    A null or empty text is one empty line; null stays null.  Rows with a
    null id keep all lines and do not count.  Rows that repeat an id count
    as one document.  Existing ``n_lines`` and ``n_dropped`` are replaced.
    ``slice_bits`` is the size of one slice of a filter, a multiple of eight.
    """
    docs = without(docs, "n_lines", "n_dropped", "_dropped", "_id")
    lines = stored(keyed_lines(docs, doc_id, text, min_chars), "line-keys")
    seen = stored(suspected_repeats(lines, slice_bits).distinct(), "shared-line-suspects")
    keepers = stored(seen.groupBy("_key").agg(F.count("*").alias("_docs"), F.max("_id").alias("_keeper"))
                     .where(F.col("_docs") >= min_docs), "shared-line-keepers")
    dropped = (seen.join(keepers, "_key").where(F.col("_id") != F.col("_keeper"))
               .groupBy("_id").agg(F.collect_list("_key").alias("_dropped")))

    names = docs.columns
    out = docs.join(dropped, F.col(f"`{doc_id}`") == F.col("_id"), "left").drop("_id")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index(text)
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for value, gone in zip(batch.column(at).to_pylist(), batch.column(len(names)), strict=True):
                total, lost = (value or "").count("\n") + 1, 0
                if gone.is_valid:
                    away = set(gone.as_py())
                    kept = [line for line, key in zip(value.split("\n"), line_keys(value, min_chars), strict=True) if key not in away]
                    value, lost = "\n".join(kept), total - len(kept)
                texts.append(value)
                n_lines.append(total)
                n_dropped.append(lost)
            columns = [batch.column(i) for i in range(len(names))]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             [*names, "n_lines", "n_dropped"])

    return out.mapInArrow(rewrite, extended(docs, n_lines="long", n_dropped="long"))
