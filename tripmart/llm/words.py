"""Numpy views of UTF-8 text batches: word and shingle hashes without per-word Python.

A word is a run of bytes other than ASCII white space.  The functions take
an Arrow string array, read its buffers directly, and work on slices of
bounded size, so a batch of very long texts needs little extra memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_PLACE_KEYS = mix(np.arange(1, 4097, dtype=np.uint64) * _GOLDEN + np.uint64(7)) | np.uint64(1)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of consecutive rows holding about ``limit`` bytes (one row at least)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text cut at white space into pieces of about ``SLICE_BYTES``."""
    at = 0
    while at < len(data):
        end = at + SLICE_BYTES
        while end < len(data) and not (gaps := _SPACE[data[end:end + 4096]]).any():
            end += 4096
        end = min(len(data), end + int(gaps.argmax())) if end < len(data) else len(data)
        yield data[at:end]
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word in order, and the number of words of every row."""
    if len(offsets) == 2 and len(data) > SLICE_BYTES:
        parts = [_hash_words(piece, np.array([0, len(piece)]))[0] for piece in _pieces(data)]
        return np.concatenate(parts), np.array([sum(map(len, parts))])
    return _hash_words(data, offsets)


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(rows, np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(rows, np.int64)
    at = np.arange(len(data))
    place = at - np.maximum.accumulate(np.where(begins, at, 0))
    terms = _BYTE_KEYS[data] * _PLACE_KEYS[place & 4095]
    terms[~inside] = 0
    hashes = mix(np.add.reduceat(terms, starts))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the row of each; a row with fewer words has one run of them all."""
    row_of = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        key = _PLACE_KEYS[k]
        total[:len(words) - k] += words[k:] * key if k else words * key
    ends = np.cumsum(counts)
    whole = np.arange(len(words)) + size <= ends[row_of]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        firsts = (ends - counts)[short]
        for row, first in zip(short, firsts, strict=True):
            run = words[first:first + counts[row]]
            total[first] = np.sum(run * _PLACE_KEYS[:len(run)], dtype=np.uint64)
            whole[first] = True
    return mix(total[whole]), row_of[whole]


def weighted_shingles(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, row, occurrences)`` of the distinct shingles of every row, ordered by row and hash."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    firsts = np.flatnonzero(new)
    return hashes[firsts], rows[firsts], np.diff(np.append(firsts, len(hashes)))
