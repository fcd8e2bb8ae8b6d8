"""Stretches of text that repeat the same words with a fixed period, and texts without the repeats.

A run is a stretch of words in which words ``period`` apart are identical,
at least three periods long and as long as it can be.  Short periods are
found by comparing every word with the one ``period`` words later.  For longer
ones, several scales each cover the periods from one length to half as much
again: all word sequences as long as the scale's longest period are hashed, and only
window minima of these hashes are kept.  Inside a run the minima repeat at
exactly the period's distance, so two equal neighbours in hash order give a
place and a period, from which the run is extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.frames import extended, without
from tripmart.llm.words import mix, text_slices, word_hashes

REPEATS = 3
SHORT_PERIODS = 12
_PIECE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - width + size], values[width - size:]) if size < width else values


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions holding the smallest hash of some window of ``width`` positions."""
    lowest = _slide(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_slide(np.concatenate([edge, lowest, edge]), width, np.maximum) == hashes)


def _reach(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal the word ``lag`` later."""
    reach, size = 0, 64
    while True:
        low, high = (at + reach, min(at + reach + size, len(words) - lag)) if step > 0 else (max(0, at - reach - size + 1), at - reach + 1)
        if low >= high:
            return reach
        differs = np.flatnonzero((words[low:high] != words[low + lag:high + lag])[::step])
        if len(differs):
            return reach + int(differs[0])
        reach, size = reach + high - low, 2 * size


def _seeds(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(position, period)`` in every run with a period above ``SHORT_PERIODS``; ``sizes`` falls, one text after another."""
    grams, length, shortest = words, 1, SHORT_PERIODS + 1
    ends = np.cumsum(sizes)
    while len(long_enough := np.flatnonzero(sizes > REPEATS * shortest)):
        words_left = ends[long_enough[-1]]
        longest = shortest * 3 // 2
        while 2 * length <= longest:
            grams = mix(grams[:-length] * _ODD + grams[length:])
            length *= 2
        hashes = mix(grams[:words_left - longest + 1] * _ODD + grams[longest - length:words_left - length + 1] * (_ODD + np.uint64(2)))
        # Two windows one period apart fit into the starts of such sequences in three periods.
        kept = _window_minima(hashes, 2 * shortest - longest + 1)
        order = kept[np.argsort(hashes[kept], kind="stable")]
        gaps = np.diff(order)
        found = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (gaps >= shortest) & (gaps <= longest))
        yield from sorted(zip(order[found].tolist(), gaps[found].tolist(), strict=True))
        shortest = longest + 1


def find_runs(words: np.ndarray, counts: np.ndarray, least: int = 24) -> np.ndarray:
    """``text, start, length, period`` of every run of at least ``least`` words, in that order of sorting.

    ``words`` holds the word hashes of several texts, ``counts`` how many each has.
    """
    # Longest texts first, so that each scale reads only those that can hold its runs; every text ends in a word of its own.
    order = np.argsort(-counts, kind="stable")
    sizes = counts[order] + 1
    ends = np.cumsum(sizes)
    origin = (np.cumsum(counts) - counts)[order]
    joined = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    inner = np.ones(len(joined), bool)
    inner[ends - 1] = False
    joined[inner] = words[np.repeat(origin - (ends - sizes - np.arange(len(ends))), sizes - 1) + np.arange(len(words))]
    joined[ends - 1] = mix(np.arange(1, len(ends) + 1, dtype=np.uint64) * _ODD + np.uint64(5))

    best: dict[tuple[int, int], int] = {}  # the smallest period of every stretch
    for period in range(1, SHORT_PERIODS + 1):
        need = max(least, REPEATS * period)
        part = joined[:ends[np.count_nonzero(sizes > need) - 1]] if (sizes > need).any() else joined[:0]
        same = np.flatnonzero(part[period:] == part[:-period])
        firsts = np.flatnonzero(np.diff(same, prepend=-2) > 1)
        lengths = np.diff(firsts, append=len(same)) + period
        for k in np.flatnonzero(lengths >= need):
            start = int(same[firsts[k]])
            best.setdefault((start, start + int(lengths[k])), period)
    reached: dict[int, int] = {}
    for at, period in _seeds(joined, sizes):
        if at + period < reached.get(period, 0):
            continue
        start = at + 1 - _reach(joined, at, period, -1)
        end = at + _reach(joined, at, period, 1) + period
        reached[period] = end
        if end - start >= max(least, REPEATS * period):
            best.setdefault((start, end), period)
    found = np.array([(start, end - start, period) for (start, end), period in best.items()], np.int64).reshape(-1, 3)
    text = np.searchsorted(ends, found[:, 0], "right")
    found = np.column_stack([order[text], found[:, 0] - (ends - sizes)[text], found[:, 1:]])
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _kept_words(raw: bytes, runs: np.ndarray) -> bytes:
    """The words of ``raw`` outside the repeats of ``runs``, joined by single spaces."""
    gone = np.zeros(int((runs[:, 1] + runs[:, 2]).max()) if len(runs) else 0, bool)
    for _, start, length, period in runs.tolist():
        gone[start + period:start + length] = True
    kept, first, at = [], 0, 0
    while at < len(raw):
        end = at + _PIECE_BYTES
        while end < len(raw) and raw[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        words = raw[at:end].split()
        away = gone[first:first + len(words)]
        if away.any():
            first += len(words)
            words = [*compress(words, ~away), *words[len(away):]]
        else:
            first += len(words)
        if words:
            kept.append(b" ".join(words))
        at = end
    return b" ".join(kept)


def collapse_runs(docs: DataFrame, text: str = "text", *, least: int = 24) -> DataFrame:
    """``docs`` with only the first period of every run left in ``text``, plus ``runs``.

    Words are separated by ASCII white space and numbered from 0.  A run has
    at least ``least`` words and three periods, and its period is the smallest
    one; runs may overlap.  A word goes if it lies in any run after that
    run's first period.  The words that stay are joined by single spaces.
    ``runs`` lists ``start, length, period`` of all runs by start, then
    period.  A null text stays null and has no runs, like one without words.
    An existing column ``runs`` is replaced.
    """
    docs = without(docs, "runs")
    names, at = docs.columns, docs.columns.index(text)
    out = extended(docs, runs="array<struct<start:long,length:long,period:long>>")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(at)):
                found = find_runs(*word_hashes(data, offsets), least)
                part = batch.slice(row, len(offsets) - 1)
                cuts = np.searchsorted(found[:, 0], np.arange(len(offsets)))
                null = part.column(at).is_null().to_pylist()
                texts = [None if no else _kept_words(data[a:b].tobytes(), found[i:j]).decode()
                         for no, a, b, i, j in zip(null, offsets, offsets[1:], cuts, cuts[1:], strict=False)]
                runs = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs)]
                columns[at] = pa.array(texts, part.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, [*names, "runs"])

    return docs.mapInArrow(collapse, out)
