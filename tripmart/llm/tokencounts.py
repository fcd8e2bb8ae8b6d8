"""Exact token counts of every prefix of a text, by dynamic programming over a piece vocabulary.

For byte-pair merges by priority, a sequence of pieces is the encoding of its
text exactly when every two neighbours are the encoding of their own text.
So each prefix has one possible last piece, found from those of shorter
prefixes, and its count is theirs plus one.  With the counts at hand, where
to cut a text for a token budget needs no second encoding.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.frames import extended, without
from tripmart.llm.memo import RecentMemo

SPACE = "▁"
KNOWN_PAIRS = 1 << 20


class PieceCounter:
    """Counts pieces as a sentence-piece BPE model with byte fallback and plain white space does.

    ``model`` holds the bytes of the model file.  Words are independent of
    each other because no piece continues from a letter into white space, so
    the count of a text is the sum over its words.  A bounded memo keeps the
    counts of words met before.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        self.rank = {p.piece: -p.score for p in spec.pieces if p.type == p.NORMAL}
        rules = spec.normalizer_spec
        mixed = [p for p in self.rank if re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", p)]
        if (mixed or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or not spec.trainer_spec.byte_fallback or any(p.type == p.USER_DEFINED for p in spec.pieces)):
            raise ValueError("this model normalizes text or joins words, which the counter does not support")
        self.longest = max(map(len, self.rank))
        # Every ending of a piece, and whether it is a piece itself.
        self._endings = {p[i:]: p[i:] in self.rank for p in self.rank for i in range(len(p))}
        self._words = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self._fits: dict[tuple[str, str], bool] = {}
        self._memo = RecentMemo(lambda word: self.prefix_counts(word)[-1])
        self._after_space = RecentMemo(lambda word: self.prefix_counts(SPACE + word)[-1], 1 << 20)

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best pair again and again."""
        parts = list(text)
        while len(parts) > 1:
            best, at = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if best == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _neighbours(self, pair: tuple[str, str]) -> bool:
        """Whether the text of two pieces encodes to just these two; the left one may be empty."""
        if len(self._fits) >= KNOWN_PAIRS:
            self._fits.clear()
        left, right = pair
        fits = self._fits[pair] = self._merged(left + right) == [left, right][not left:]
        return fits

    def prefix_counts(self, word: str) -> list[int]:
        """The token count of each prefix of ``word``, from the empty one on."""
        endings, known = self._endings, self._fits.get
        counts, last = [0], [""]
        for end in range(1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                whole = endings.get(piece)
                if whole is None and start < end - 1:
                    raise AssertionError(f"no piece ends the prefix {word[:end]!r}")
                if whole or start == end - 1:
                    pair = last[start], piece
                    fits = known(pair)
                    if fits or fits is None and self._neighbours(pair):
                        break
            counts.append(counts[start] + (1 if whole else len(piece.encode())))
            last.append(piece)
        return counts

    def _split(self, text: str) -> list[str]:
        return self._words.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        if not text:
            return 0
        if text[0] == " " or "  " in text or SPACE in text:  # runs of spaces merge with each other
            return sum(map(self._memo.__getitem__, self._split(text)))
        total = text.count("\n") * self._memo["\n"]
        for at, line in enumerate(text.split("\n")):
            first, *rest = line.split(" ")
            total += (self._memo if at else self._after_space)[first] if first or not at else 0
            total += sum(map(self._after_space.__getitem__, rest))
        return total

    def fitting_chars(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of ``text`` that encodes to ``budget`` tokens at most."""
        spent, chars, best = 0, -1, 0  # the first character is the added space
        for word in self._split(text):
            if spent > budget + self.longest * 4:
                break
            for size, tokens in enumerate(self.prefix_counts(word)):
                if spent + tokens <= budget:
                    best = max(best, chars + size)
            spent += self._memo[word]
            chars += len(word)
        return best


@functools.lru_cache(maxsize=2)
def counter(model: bytes) -> PieceCounter:
    """One counter per model and process, so its memo outlives a task."""
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars`` to every row.

    ``over_limit`` says whether the whole text has more than ``limit`` tokens;
    ``fitting_chars`` is the length of the longest prefix within the limit
    (the whole text's length where it fits).  A null text counts as empty.
    Columns of these names are replaced.  ``model`` holds the bytes of a
    sentence-piece BPE model file, a few hundred kilobytes that travel with
    the job.
    """
    docs = without(docs, "n_bytes", "n_tokens", "over_limit", "fitting_chars")
    names, at = docs.columns, docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counter(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            tokens = [known.count(t) for t in texts]
            fitting = [len(t) if n <= limit else known.fitting_chars(t, limit) for t, n in zip(texts, tokens, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_()), pa.array(fitting, pa.int64())],
                [*names, "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return docs.mapInArrow(add, extended(docs, n_bytes="long", n_tokens="long", over_limit="boolean", fitting_chars="long"))
