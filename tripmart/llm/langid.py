"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts per language; the table of log
probabilities has a fixed size per language and is broadcast.  Scoring adds
up the rows of that table for the n-grams of each text, a batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import extended, without

BUCKETS = 1 << 16
SAMPLE_PER_LANGUAGE = 5_000
UNKNOWN = "und"
GRAM_LENGTHS = (2, 3)
_LETTER = regex.compile(r"\p{L}")
_SLICE_CHARS = 1 << 18


def _slices(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, code points, row offsets)`` of runs of lower-cased texts, about ``_SLICE_CHARS`` characters each."""
    row = 0
    while row < len(texts):
        part, size, first = [], 0, row
        while row < len(texts) and (not part or size < _SLICE_CHARS):
            part.append(texts[row].lower())
            size += len(part[-1])
            row += 1
        yield first, np.frombuffer("".join(part).encode("utf-32-le"), np.uint32), np.cumsum([0, *map(len, part)])


def _grams(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``(n, buckets)``: the hash bucket of every run of ``n`` characters, for each n-gram length."""
    for length in GRAM_LENGTHS:
        mixed = np.zeros(max(0, len(points) - length + 1), np.uint32)
        for k in range(length):
            mixed = (mixed ^ points[k:k + len(mixed)]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        yield length, mixed & np.uint32(BUCKETS - 1)


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[language, bucket]``, the log share of each language, and the mean log probability of its own n-grams."""

    languages: list[str]
    log_probability: np.ndarray
    log_prior: np.ndarray
    usual: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The likeliest language of every text (its index), its posterior probability, and its fit.

        The posterior only compares the known languages.  The fit also shows
        a text in none of them: it is the mean log probability of the text's
        n-grams less that of the language's own texts, so about 0 for a text
        in that language and clearly lower for any other.
        """
        totals, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for row, points, offsets in _slices(texts):
            for length, grams in _grams(points):
                starts = offsets[:-1].clip(max=len(grams))
                ends = np.maximum(offsets[1:] - (length - 1), offsets[:-1]).clip(max=len(grams))
                sizes[row:row + len(starts)] += ends - starts
                for k in range(len(self.languages)):
                    sums = np.append(0.0, np.cumsum(self.log_probability[k][grams], dtype=np.float64))
                    totals[row:row + len(starts), k] += sums[ends] - sums[starts]
        chances = totals + self.log_prior
        best, rows = chances.argmax(axis=1), np.arange(len(texts))
        score = 1 / np.exp(chances - chances.max(axis=1, keepdims=True)).sum(axis=1)
        return best, score, totals[rows, best] / sizes.clip(min=1) - self.usual[best]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", id_column: str = "doc_id",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on rows with a known language.

    The sample holds about ``per_language`` texts of each language, chosen by
    a hash of the id; a language with fewer gives all it has.  Rows with a
    null language or text are not used.  Without any labelled row there is no
    language, and everything is predicted as ``und``.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0), np.zeros(0))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / sizes[name]))])
    place = F.pmod(F.xxhash64(F.lit(11), F.col(id_column)), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(place < F.element_at(share, F.col(lang))).select(lang, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            names = batch.column(0).to_pylist()
            for k, name in enumerate(languages):
                for text_value in (t for t, n in zip(batch.column(1).to_pylist(), names, strict=True) if n == name):
                    for _, points, _ in _slices([text_value]):
                        for _, grams in _grams(points):
                            counts[k] += np.bincount(grams, minlength=BUCKETS)
        k, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(bucket), pa.array(counts[k, bucket])], ["k", "bucket", "n"])

    parts = (chosen.mapInArrow(count, "k long, bucket long, n long")
             .groupBy("k", "bucket").agg(F.sum("n").alias("n")).toArrow())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[parts["k"].to_numpy(), parts["bucket"].to_numpy()] += parts["n"].to_numpy()
    shares = table / table.sum(axis=1, keepdims=True)
    counts = np.array([sizes[name] for name in languages], float)
    return LanguageModel(languages, np.log(shares).astype(np.float32), np.log(counts / counts.sum()), (shares * np.log(shares)).sum(axis=1))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (its posterior, 0 to 1) and ``fit`` (see :meth:`LanguageModel.predict`) to every row.

    A null text, a text without a letter, and any text under a model without
    languages give ``und`` with score 0 and no fit.  Columns of these names are
    replaced.
    """
    docs = without(docs, "lang_pred", "score", "fit")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at, names = docs.columns.index(text), docs.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            spoken = np.array([bool(known.languages and _LETTER.search(t)) for t in texts], bool)
            if known.languages:
                best, score, fit = known.predict(texts)
                names_of = [known.languages[k] if yes else UNKNOWN for k, yes in zip(best, spoken, strict=True)]
            else:
                names_of, score, fit = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names_of, pa.string()), pa.array(np.where(spoken, score, 0.0)),
                                              pa.array(fit, mask=~spoken)], [*names, "lang_pred", "score", "fit"])

    return docs.mapInArrow(predict, extended(docs, lang_pred="string", score="double", fit="double"))
