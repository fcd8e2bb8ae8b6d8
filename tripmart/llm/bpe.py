"""Streaming BPE encoding with bounded lookahead, and incremental decoding.

Merging pairs by rank looks global, but how far to the right a merge can
depend on the text is bounded by the merge list: every merge that can take
a symbol away must have a lower rank than the one it prevents.  The encoder
computes that bound once.  It then reads a word in windows of fixed size and
emits every token that ends farther from the window's end than the bound.
Memory stays constant however long the word is.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.frames import extended, without
from tripmart.llm.memo import RecentMemo


def byte_letters() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


@functools.cache
def _ranges(general: str) -> str:
    """All characters whose general category starts with ``general``, as ranges for a character class."""
    inside = [unicodedata.category(chr(c))[0] == general for c in range(0x110000)]
    edges = [c for c in range(0x110001) if (c < 0x110000 and inside[c]) != (c > 0 and inside[c - 1])]
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2], strict=True))


def _with_ranges(pattern: str) -> str:
    """A pattern with ``\\p{L}``, ``\\p{N}`` and ``\\s`` written out, which the standard library's faster engine can run."""
    white = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return pattern.replace(r"\p{L}", _ranges("L")).replace(r"\p{N}", _ranges("N")).replace(r"\s", white)


class WordBpe:
    """Encoder and decoder for a lower-casing, byte-level BPE vocabulary with word ends.

    ``spec`` is the text of the tokenizer's JSON file.  Its normalizer, split
    pattern and missing decoder are checked, since the code relies on them.
    """

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        model = loaded["model"]
        split, *rest = loaded["pre_tokenizer"]["pretokenizers"]
        steps = [step["type"] for step in loaded["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or loaded["decoder"] or split["behavior"] != "Removed" or len(rest) != 1:
            raise ValueError("the tokenizer normalizes, splits or decodes in a way this encoder does not support")
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.surface = {i: t for t, i in (self.ids | self.special).items()}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._words = re.compile(_with_ranges(split["pattern"]["Regex"]))
        self._letters = byte_letters()
        self._known_words = RecentMemo(self._encode_word, 1 << 17)
        self._known_chunks = RecentMemo(self._encode_chunk, 1 << 16)

    def _merge(self, symbols: list[str]) -> list[str]:
        """Merge the pair of lowest rank, leftmost first, until none is left; changes and returns ``symbols``."""
        rank, never = self.rank.get, 1 << 30
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:], strict=False)]
        while ranks and (best := min(ranks)) < never:
            at = ranks.index(best)
            symbols[at] += symbols.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), never)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), never)
        return symbols

    def stream_word(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word given as its stream of byte letters, each emitted as soon as it is stable."""
        window, size, stream = [], 2 * self.lookahead, iter(symbols)
        while True:
            window += islice(stream, size - len(window))
            if len(window) < size:
                yield from self._merge(window)
                return
            stable = taken = 0
            tokens = self._merge(window.copy())
            for token in tokens:
                length = len(token.removesuffix(self.end))
                if taken + length > size - self.lookahead:
                    break
                taken, stable = taken + length, stable + 1
            yield from tokens[:stable]
            window = window[taken:]

    def _encode_word(self, word: str) -> bytes:
        symbols = list(map(self._letters.__getitem__, word.encode()))
        symbols[-1] += self.end
        return array("I", map(self.ids.__getitem__, self.stream_word(symbols))).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of text without spaces: normalized, then split into words."""
        plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return b"".join(map(self._known_words.__getitem__, self._words.findall(plain)))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers; special strings become their token."""
        out = []
        for part in self._special.split(text) if self._special and "<" in text else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            out += map(self._known_chunks.__getitem__, part.replace("\n", " ").split(" "))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' own strings joined by spaces, as the tokenizer's decoder gives them."""
        return " ".join(map(self.surface.__getitem__, memoryview(ids).cast("I")))

    def read_text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text from a stream of ids, piece by piece.

        The state is at most three bytes of an unfinished character and
        whether a word has just ended; bytes that form no character come out
        as U+FFFD.
        """
        import codecs

        bytes_of = {letter: b for b, letter in enumerate(self._letters)}
        state, gap = codecs.getincrementaldecoder("utf-8")("replace"), ""
        special = set(self.special.values())
        for token in ids:
            name = self.surface[token]
            if token in special:
                yield state.decode(b"", final=True) + gap + name
                state.reset()
                gap = " "
                continue
            ends = name.endswith(self.end) and name != self.end[:-1]
            letters = name.removesuffix(self.end) if ends else name
            piece = state.decode(bytes(bytes_of[x] for x in letters), final=ends)
            yield gap + piece
            gap = " " if ends else ""
        yield state.decode(b"", final=True)


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols to the right of a token that can still change it, at most, for this merge list.

    A merge of ``(a, b)`` fails only if ``b``, or a part that ends it, is taken
    by a merge of lower rank on its right.  Going through the merges by rank,
    the reach of each is the longest such chain, measured in symbols.
    """
    right: dict[str, str] = {}
    reach: dict[str, int] = {}
    longest = size = 1
    for a, b in merges:
        need, part = 0, b
        while part:
            need = max(need, reach.get(part, 0))
            part = right.get(part, "")
        right[a + b] = b
        reach[a] = max(reach.get(a, 0), len(b) + need)
        longest, size = max(longest, reach[a]), max(size, len(a + b))
    return longest + size


@functools.lru_cache(maxsize=2)
def tokenizer(spec: str) -> WordBpe:
    """One encoder per vocabulary and process, so its memo outlives a task."""
    return WordBpe(spec)


def encode_documents(docs: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and ``decoded`` to every row.

    ``decoded`` comes from the ids alone.  A null or blank text has no tokens
    and decodes to an empty string.  Columns of these names are replaced.
    ``spec`` is the JSON text of a vocabulary that :class:`WordBpe` supports.
    """
    docs = without(docs, "ids", "n_tokens", "decoded")
    names, at = docs.columns, docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(shared.value)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                ids = [bpe.encode(t or "") for t in batch.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(map(bpe.decode, ids), pa.string())], [*names, "ids", "n_tokens", "decoded"])
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(add, extended(docs, ids="binary", n_tokens="long", decoded="string"))
