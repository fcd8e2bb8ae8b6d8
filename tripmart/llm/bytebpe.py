"""Byte-level BPE encoding with the tiktoken library, and decoding to the raw bytes.

Long texts are cut before the library sees them, only where the split
pattern always starts a new match, so the ids are those of the whole text
while memory stays bounded.
"""

from __future__ import annotations

import base64
import functools
import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.bpe import byte_letters
from tripmart.llm.frames import extended, without

#: How byte-level vocabularies of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 1 << 16

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A match never goes on from another character into white space, nor from a letter or digit of these into a mark.
_BOUNDARY = re.compile(f"[^{WHITE}][{WHITE}]|[0-9A-Za-zÀ-Öぁ-ゖ一-龥가-힣][!-/:-@、。！，？]")
_LONG_WHITE = re.compile(f"[{WHITE}]{{{PART_CHARS},}}")


def safe_parts(text: str, chars: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Consecutive parts of ``text`` that encode independently, each with whether it is a single match of the pattern.

    Parts have ``chars`` characters or a little more; only a stretch without
    any boundary stays whole.  Very long white space comes as one match, less
    its last character where text follows, as the pattern has it.
    """
    start = 0
    if len(text) > chars:
        for run in _LONG_WHITE.finditer(text):
            yield from _cut(text, start, run.start(), chars)
            start = run.end() - (run.end() < len(text))
            yield text[run.start():start], True
    yield from _cut(text, start, len(text), chars)


def _cut(text: str, start: int, end: int, chars: int) -> Iterator[tuple[str, bool]]:
    while end - start > chars and (found := _BOUNDARY.search(text, start + chars - 1, end)):
        yield text[start:found.start() + 1], False
        start = found.start() + 1
    if start < end:
        yield text[start:end], False


def ranks_of(vocabulary: bytes) -> dict[bytes, int]:
    """Token ranks from a rank file (base64 and rank on each line) or from a byte-level tokenizer's JSON file."""
    if not vocabulary.startswith(b"{"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    spec = json.loads(vocabulary)
    model, split = spec["model"], spec["pre_tokenizer"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged) or spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
        raise ValueError("the tokenizer merges, normalizes or splits in a way that ranks cannot express")
    bytes_of = {letter: b for b, letter in enumerate(byte_letters())}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(bytes_of.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}


class ByteBpe:
    """Encodes texts to ids and ids to bytes; special tokens do not exist, so their strings are plain text."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN):
        import tiktoken

        ranks = ranks_of(vocabulary)
        self._library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = {i: token for token, i in ranks.items()}

    def encode(self, text: str) -> array:
        """Token ids of a whole text as unsigned 32-bit integers."""
        ids = array("I")
        for part, one_match in safe_parts(text):
            ids.extend(self._library._encode_single_piece(part) if one_match else self._library.encode_ordinary(part))
        return ids

    def decode(self, ids: array) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def byte_tokenizer(vocabulary: bytes) -> ByteBpe:
    """One encoder per vocabulary and process."""
    return ByteBpe(vocabulary)


def encode_bytes(docs: DataFrame, vocabulary: bytes, text: str = "text") -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and ``decoded`` (bytes) to every row.

    ``decoded`` comes from the ids alone.  A null or empty text has no tokens
    and decodes to no bytes.  Columns of these names are replaced.
    ``vocabulary`` holds the bytes of a rank file, under a megabyte, which
    travels with the job.
    """
    docs = without(docs, "ids", "n_tokens", "decoded")
    names, at = docs.columns, docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_tokenizer(shared.value)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                ids = [bpe.encode(t or "") for t in batch.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(map(len, ids), pa.int64()),
                     pa.array(map(bpe.decode, ids), pa.binary())], [*names, "ids", "n_tokens", "decoded"])

    return docs.mapInArrow(add, extended(docs, ids="binary", n_tokens="long", decoded="binary"))
