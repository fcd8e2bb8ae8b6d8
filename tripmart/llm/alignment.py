"""Aligning the tokens that two tokenizers give for the same text.

Both token sequences cover the same bytes.  The byte offsets where a token
ends in both cut them into groups, found by intersecting two dictionaries
from end offset to token number.  Tokens of a group whose bytes overlap are
linked.  How often a pair of ids is linked in the whole corpus then tells
which ids stand for each other.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.bytebpe import PART_CHARS, WHITE, byte_tokenizer
from tripmart.llm.frames import extended, stored, without
from tripmart.llm.memo import RecentMemo

LINKS_PER_CHUNK = 1 << 22
LONGEST_KNOWN = 64
NO_TOKENS = (0, 0, 0, "", b"\x04")
_WORD_GAP = re.compile("[0-9A-Za-z.,] [0-9A-Za-z]")
_PAIRED_WHITE = re.compile(f"[{WHITE}][{WHITE}]")
_WORD_STARTS = re.compile(f"(?=\n[^{WHITE}])|(?<! )(?= [^{WHITE}])")


def common_ends(left: Sequence[int], right: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Token counts ``(i, j)`` of both sequences at every offset where both have a token end; arguments are token sizes."""
    left_at, right_at = dict(zip(accumulate(left), count(1))), dict(zip(accumulate(right), count(1)))
    ends = sorted(left_at.keys() & right_at.keys())
    return zip(map(left_at.__getitem__, ends), map(right_at.__getitem__, ends), strict=True)


def overlaps(left: Sequence[int], right: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Numbers of the tokens that share bytes, within one group; arguments are token sizes with equal sums."""
    i = j = 0
    left_end, right_end = left[0], right[0]
    yield 0, 0
    while left_end != right_end:
        if left_end < right_end:
            i += 1
            left_end += left[i]
        else:
            j += 1
            right_end += right[j]
        yield i, j


class Aligner:
    """Groups and links between a byte-level BPE vocabulary and a sentence-piece model with byte fallback.

    The piece model puts a space before a text, so the other tokenizer gets
    the text with that space.  Both start anew at a word, so texts are
    aligned word by word, and a bounded memo keeps the words met lately.
    """

    def __init__(self, vocabulary: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._bytes, self._pieces = byte_tokenizer(vocabulary), SentencePieceProcessor(model_proto=model)
        pieces = self._pieces
        self.width = pieces.get_piece_size()
        names = [pieces.id_to_piece(i) for i in range(self.width)]
        if any(re.search("[^▁]▁|\n", name) for name in names):
            raise ValueError("this model has pieces that go on from a letter into white space")
        self._piece_bytes = [
            bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) or pieces.is_unknown(i)
            else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self._codes = "I" if (max(self._bytes.token_bytes) + 1) * self.width <= 1 << 32 else "Q"
        self._known = RecentMemo(self._align_word, 1 << 18)

    def _words(self, text: str) -> Iterator[str]:
        """``text``, which begins with a space, cut before the white space that leads each word; long texts part by part."""
        start = 0
        while start < len(text):
            gap = _WORD_GAP.search(text, start + PART_CHARS)
            part = text[start:gap.start() + 1 if gap else len(text)]
            start += len(part)
            if _PAIRED_WHITE.search(part):
                yield from filter(None, _WORD_STARTS.split(part))
            else:  # the same cuts, made faster
                yield from [word if word[:1] == "\n" else " " + word for word in part[1:].replace("\n", " \n").split(" ")]

    def align(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Token counts of both, number of groups, the groups as ``a1,a2|b1;a3|b2,b3``, and the code of every link.

        The code of a link between ids ``a`` and ``b`` is ``a * width + b``,
        in the number of bytes that the first byte tells.  All is zero or
        empty where the tokens do not give back the text.
        """
        if not text:
            return NO_TOKENS
        known = self._known
        words = [known[word] if len(word) <= LONGEST_KNOWN else self._align_word(word) for word in self._words(" " + text)]
        if None in words:
            return NO_TOKENS
        n_left, n_right, n_groups, groups, links = zip(*words, strict=True)
        return sum(n_left), sum(n_right), sum(n_groups), ";".join(groups), bytes([array(self._codes).itemsize]) + b"".join(links)

    def _align_word(self, word: str) -> tuple[int, int, int, str, bytes] | None:
        """As :meth:`align` for a word with its leading white space, or None where the tokens do not give it back."""
        # A line break before the word keeps the space that the model adds apart; both give one token each.
        left, right, raw = self._bytes.encode(word), self._pieces.encode("\n" + word)[2:], word.encode()
        left_bytes, right_bytes = list(map(self._bytes.token_bytes.__getitem__, left)), list(map(self._piece_bytes.__getitem__, right))
        if b"".join(left_bytes) != raw or b"".join(right_bytes) != raw:
            return None
        left_sizes, right_sizes = list(map(len, left_bytes)), list(map(len, right_bytes))
        groups, links, i, j = [], array(self._codes), 0, 0
        for next_i, next_j in common_ends(left_sizes, right_sizes):
            if next_i - i == 1:
                first = left[i] * self.width
                links.extend([first + b for b in right[j:next_j]])
            else:
                links.extend([left[i + x] * self.width + right[j + y] for x, y in overlaps(left_sizes[i:next_i], right_sizes[j:next_j])])
            groups.append(",".join(map(str, left[i:next_i])) + "|" + ",".join(map(str, right[j:next_j])))
            i, j = next_i, next_j
        return len(left), len(right), len(groups), ";".join(groups), links.tobytes()


@functools.lru_cache(maxsize=1)
def aligner(vocabulary: bytes, model: bytes) -> Aligner:
    """One aligner per pair of tokenizers and process."""
    return Aligner(vocabulary, model)


def vocabulary_size(model: bytes) -> int:
    """Number of pieces in a sentence-piece model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


def align_documents(docs: DataFrame, vocabulary: bytes, model: bytes, text: str = "text") -> DataFrame:
    """Add ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and the columns ``links`` and ``chunk`` to every row.

    A null or empty text, or one that either tokenizer does not give back
    byte by byte, has zeros and empty groups.  ``links`` holds the code of
    every link (see :meth:`Aligner.align`) for :func:`count_links`; ``chunk``
    numbers runs of rows with a few million links.  Columns of these names
    are replaced.  ``vocabulary`` is a byte-level tokenizer's file, ``model``
    a sentence-piece model file; both travel with the job.
    """
    docs = without(docs, "n_a", "n_b", "n_groups", "n_links", "groups", "links", "chunk")
    names, at = docs.columns, docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    out = extended(docs, n_a="long", n_b="long", n_groups="long", n_links="long", groups="string", links="binary", chunk="long")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*shared.value)
        chunk, held = TaskContext.get().partitionId() << 32, 0
        for whole in batches:
            for start in range(0, len(whole), 250):
                batch = whole.slice(start, 250)
                found = [known.align(t or "") for t in batch.column(at).to_pylist()]
                n_links = [len(x[4]) // x[4][0] for x in found]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array([x[k] for x in found], pa.int64()) for k in range(3)), pa.array(n_links, pa.int64()),
                     pa.array([x[3] for x in found], pa.string()), pa.array([x[4] for x in found], pa.binary()),
                     pa.array([chunk] * len(found), pa.int64())], out.names)
                held += sum(n_links)
                if held >= LINKS_PER_CHUNK:
                    chunk, held = chunk + 1, 0

    return docs.mapInArrow(add, out)


def _unpacked(links: pa.Scalar) -> np.ndarray:
    """The link codes of a row."""
    raw = links.as_buffer()
    return np.frombuffer(raw, f"<u{raw[0:1].to_pybytes()[0]}", offset=1).astype(np.int64)


def _pairs_of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct links of every chunk met, with how often they occur; a chunk may come in several pieces."""
    chunk, held, size = None, [], 0

    def flush() -> pa.RecordBatch:
        pairs, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), chunk)), pa.array(pairs), pa.array(times)], ["chunk", "pair", "times"])

    for batch in batches:
        for new, links in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if held and (new != chunk or size >= LINKS_PER_CHUNK):
                yield flush()
                held, size = [], 0
            codes = _unpacked(links)
            if len(codes):
                held.append(codes)
            chunk, size = new, size + len(codes)
    if held:
        yield flush()


def _score(schema: StructType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Add up the corpus-wide counts of each row's links; ``schema`` is that of the result."""

    def score(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["pair"].to_numpy())
        known, times, best = (pairs[name].to_numpy()[order] for name in ("pair", "total", "best"))
        n_best, count_sum = [], []
        for links in rows["links"]:
            at = np.searchsorted(known, _unpacked(links))
            n_best.append(int(best[at].sum()) if len(at) else 0)
            count_sum.append(int(times[at].sum()) if len(at) else 0)
        kept = rows.drop_columns(["links", "chunk"])
        return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64())).select(schema.names)

    return score


def count_links(aligned: DataFrame, width: int) -> DataFrame:
    """Replace ``links`` and ``chunk`` by ``n_best`` and ``count_sum``, from the links of the whole table.

    The count of a pair of ids is the number of links between them in all
    rows.  ``count_sum`` adds up the counts of a row's links; ``n_best`` says
    how many of them have the highest count of any pair with their second id,
    ties included.  ``width`` is the size of the second vocabulary.

    Each chunk of rows asks only for its own distinct pairs, so no task holds
    the counts of all pairs.  Leave out texts before calling this: the
    remaining columns are written and shuffled once.
    """
    aligned = stored(aligned, "aligned-tokens")
    asked = stored(aligned.select("chunk", "links").mapInArrow(_pairs_of_chunks, "chunk long, pair long, times long"), "linked-pairs")
    totals = asked.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("id", F.col("pair") % width)
    totals = stored(totals, "pair-counts")
    highest = totals.groupBy("id").agg(F.max("total").alias("most"))
    counts = stored(totals.join(highest, "id").select("pair", "total", (F.col("total") == F.col("most")).alias("best")), "pair-counts")
    answers = asked.select("chunk", "pair").join(counts, "pair")
    out = extended(aligned.drop("links", "chunk"), n_best="long", count_sum="long")
    return aligned.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_score(out), out)
