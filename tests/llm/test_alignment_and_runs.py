"""Byte-level encoding, token alignment and repeated stretches against the libraries and brute force, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripmart.llm import alignment, bytebpe, jobs, runs, words

PIECES = ["a", "th", "er", "in", " ", "  ", "\n", "é", "日本", "。", "😀", "23", "--", "\t", "\x00", "<s>", "<0x41>", "́", "x" * 40, " " * 33,
          "'ll", "<|endoftext|>", "don't", ".", "\xa0", "\x1c"]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.tokenizer_file(jobs.BYTE_VOCABULARY).read_bytes()


@pytest.fixture(scope="module")
def model():
    return jobs.tokenizer_file(jobs.COUNTING_MODEL).read_bytes()


def random_texts(count: int, length: int = 12) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(PIECES, k=rng.randrange(length))) for _ in range(count)]


def library_tokens(text: str, vocabulary: bytes, model: bytes) -> tuple[list, list]:
    """``(id, bytes)`` of every token, as the two tokenizer libraries give them."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    left, right = Tokenizer.from_str(vocabulary.decode()), SentencePieceProcessor(model_proto=model)
    left.encode_special_tokens = True
    letters = {letter: bytes([b]) for b, letter in enumerate(bytebpe.byte_letters())}
    name = right.id_to_piece
    return ([(i, b"".join(letters[x] for x in left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids],
            [(i, bytes.fromhex(name(i)[3:5]) if right.is_byte(i) else name(i).replace("▁", " ").encode()) for i in right.encode(text)])


def spans(tokens: list) -> list[tuple[int, int, int]]:
    ends = np.cumsum([len(raw) for _, raw in tokens]).tolist()
    return [(token, end - len(raw), end) for (token, raw), end in zip(tokens, ends, strict=True)]


def test_both_vocabulary_files_give_the_same_ids(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(vocabulary.decode())
    library.encode_special_tokens = True
    ranks = bytebpe.ByteBpe(jobs.tokenizer_file(jobs.BYTE_RANKS).read_bytes())
    assert ranks.token_bytes == bytebpe.ByteBpe(vocabulary).token_bytes
    for text in random_texts(2000):
        assert ranks.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert ranks.decode(ranks.encode(text)) == text.encode()


def test_parts_of_long_texts_encode_like_the_whole(vocabulary):
    bpe = bytebpe.ByteBpe(vocabulary)
    for text in random_texts(300, 400):
        for chars in (1, 5, 60):
            parts = list(bytebpe.safe_parts(text, chars))
            assert "".join(part for part, _ in parts) == text
            assert [i for part, _ in parts for i in bpe.encode(part)] == bpe.encode(text).tolist()
    # More white space than the library's pattern can take in one text.
    long = "word" + " " * 1_200_000 + "word"
    ids = bpe.encode(long)
    assert bpe.decode(ids) == long.encode() and ids[-1] == bpe.encode(" word")[0]


def test_byte_ids_of_odd_rows(spark):
    table = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "ab  c", "x"), (3, "ab  c", "x")], "doc_id long, text string, IDS string")
    vocabulary = jobs.tokenizer_file(jobs.BYTE_RANKS).read_bytes()
    got = bytebpe.encode_bytes(table, vocabulary)
    assert got.columns == ["doc_id", "text", "ids", "n_tokens", "decoded"]
    assert sorted((r.doc_id, r.n_tokens, bytes(r.decoded)) for r in got.collect()) == [(1, 0, b""), (2, 0, b""), (3, 3, b"ab  c"), (3, 3, b"ab  c")]
    assert bytebpe.encode_bytes(table.limit(0), vocabulary).count() == 0


def test_alignment_matches_a_brute_force_search(spark, vocabulary, model):
    texts = [*random_texts(150), "some plain words, twice", "some plain words, twice", None, "", "a mark ▁ that one tokenizer reads as a space"]
    linked, want = Counter(), []
    for text in texts:
        left, right = library_tokens(text or "", vocabulary, model)
        raw = (" " + (text or "")).encode()
        if not text or any(b"".join(x for _, x in side) != raw for side in (left, right)):
            want.append((0, 0, [], ""))
            continue
        left, right = spans(left), spans(right)
        links = [(a, b) for a, s, e in left for b, t, f in right if s < f and t < e]
        groups, since = [], 0
        for end in sorted({e for *_, e in left} & {e for *_, e in right}):
            groups.append("|".join(",".join(str(i) for i, _, e in side if since < e <= end) for side in (left, right)))
            since = end
        linked.update(links)
        want.append((len(left), len(right), links, ";".join(groups)))
    highest = defaultdict(int)
    for (_, b), times in linked.items():
        highest[b] = max(highest[b], times)

    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, chunk string").repartition(3)
    aligned = alignment.align_documents(table, vocabulary, model)
    got = {r.doc_id: r for r in alignment.count_links(aligned.drop("text"), alignment.vocabulary_size(model)).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, links, groups) in enumerate(want):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (n_a, n_b, len(links), groups), texts[i]
        assert r.n_groups == len(groups.split(";")) * bool(groups)
        assert r.count_sum == sum(linked[x] for x in links) and r.n_best == sum(linked[x] == highest[x[1]] for x in links)
    nothing = alignment.align_documents(table.limit(0), vocabulary, model)
    assert alignment.count_links(nothing, alignment.vocabulary_size(model)).count() == 0


def test_long_texts_align_part_by_part(vocabulary, model, monkeypatch):
    whole = alignment.Aligner(vocabulary, model)
    texts = [" ".join(random_texts(300)[k::3]) for k in range(3)]
    want = [whole.align(text) for text in texts]
    monkeypatch.setattr(alignment, "PART_CHARS", 20)
    assert [whole.align(text) for text in texts] == want


def brute_force_runs(text: list, least: int = 24) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(text) // 3 + 1):
        same = [a == b for a, b in zip(text, text[period:], strict=False)]
        for stretch in re.finditer("1+", "".join("01"[x] for x in same)):
            start, end = stretch.start(), stretch.end() + period
            if end - start >= max(least, 3 * period):
                found.setdefault((start, end), period)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic_text(rng: random.Random) -> list[str]:
    """Made-up words with stretches that repeat two to seven times, from few or many different words."""
    kinds, text = rng.choice([2, 3, 50]), []
    while len(text) < rng.randrange(600):
        period = [str(rng.randrange(kinds)) for _ in range(rng.choice([1, 2, 5, 12, 13, 14, 19, 20, 27, 30, 31, 60, 90, 130]))]
        text += [period[k % len(period)] for k in range(int(len(period) * rng.choice([2, 3, 3.1, 7])) + rng.randrange(3))]
        text += [str(rng.randrange(kinds)) for _ in range(rng.randrange(30))]
    return text


def test_runs_match_a_brute_force_search(spark):
    rng = random.Random(3)
    texts = [periodic_text(rng) for _ in range(120)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(text), "x") for i, text in enumerate(texts)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "one\x1cword " * 30, "x"), (203, "é " * 30, "x"), rows[5]]
    table = spark.createDataFrame(rows, "doc_id long, text string, RUNS string").repartition(3)
    got = runs.collapse_runs(table).collect()
    assert len(got) == len(rows)
    for r in got:
        text = re.findall(r"[^\x20\x09-\x0D]+", dict((i, t) for i, t, _ in rows)[r.doc_id] or "")
        want = brute_force_runs(text)
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == want
        assert r.text == (None if r.doc_id == 200 else " ".join(w for k, w in enumerate(text) if k not in gone))
    assert runs.collapse_runs(table.limit(0)).count() == 0


def test_run_summary_names_the_run_with_most_periods(spark):
    text = " ".join(["a b c"] * 9 + ["x"] + ["d"] * 27 + ["y"] + ["e"] * 27)
    plain, periodic = jobs.periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("n_runs").collect()
    assert (plain.n_runs, plain.start, plain.exponent_milli) == (0, None, None)
    assert (periodic.n_runs, periodic.start, periodic.length, periodic.period, periodic.exponent_milli) == (3, 28, 27, 1, 27_000)


def test_word_hashes_of_a_long_text_are_those_of_its_words(monkeypatch):
    raw = np.frombuffer(" ".join(random_texts(400)).encode(), np.uint8)
    whole, _ = words.word_hashes(raw, np.array([0, len(raw)]))
    monkeypatch.setattr(words, "SLICE_BYTES", 50)
    parts, counts = words.word_hashes(raw, np.array([0, len(raw)]))
    assert (whole == parts).all() and counts.tolist() == [len(whole)]
