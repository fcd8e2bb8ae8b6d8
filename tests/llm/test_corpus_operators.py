"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import bpe, chat, jobs, langid, linededup, mixing, neardup, neighbours, sharding, tokencounts, topk
from tripmart.llm.components import component_roots
from tripmart.llm.probminhash import signatures

DOCS = "doc_id long, text string, source string, N_Lines string"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(99)) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Made-up documents: shared lines, near and exact copies, nulls, blanks, a very long text and a repeated row."""
    rng = random.Random(4)
    shared = "This line stands in many of the documents"
    rows = [(i, made_up_text(rng, 60) + f"\n\t{shared.upper() if i % 2 else shared} \n" + made_up_text(rng, 5), f"s{i % 4}", "x") for i in range(20)]
    base = made_up_text(rng, 200).split()
    rows += [(100 + i, " ".join([*base[:i * 9], "changed", *base[i * 9 + 1:]]), None, None) for i in range(6)]
    rows += [(200, None, "s1", None), (201, "", "s1", None), (202, " \n ", "s2", None), (203, "12 34", "s2", None),
             (None, "a row without an id", "s2", None), (204, made_up_text(rng, 30_000), "s3", None)]
    return [*rows, rows[3], (300, rows[5][1], "s0", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_shared_lines_match_a_brute_force_search(docs, no_docs):
    holders = defaultdict(set)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    for doc_id, text, *_ in odd_documents():
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    want = set()
    for doc_id, text, *_ in odd_documents():
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        want.add((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    for bits in (64, 1 << 20):  # many small slices, and one for all lines
        got = linededup.drop_shared_lines(docs, slice_bits=bits)
        assert got.columns == ["doc_id", "text", "source", "n_lines", "n_dropped"]
        assert {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()} == want
        assert got.count() == docs.count()
    assert linededup.drop_shared_lines(no_docs).count() == 0


def test_false_suspects_stay_rare_as_lines_grow(spark):
    for size in (2_000, 20_000):  # documents of ten lines of their own and one that a third of them share
        rows = spark.range(size, numPartitions=4).select("id", F.concat_ws(
            "\n", F.when(F.col("id") % 3 == 0, "a line that a third of the documents share"),
            *[F.concat(F.lit(f"line {k} of document number "), "id") for k in range(10)]).alias("text"))
        lines = linededup.keyed_lines(rows, "id", "text", 20).cache()
        found = linededup.suspected_repeats(lines, 1 << 16).groupBy("_key").count().toPandas()["count"]
        assert found.max() == -(-size // 3)
        assert len(found) - 1 < 0.05 * 10 * size
        to_filter = lines.where("_role > 0").groupBy("_key").count().agg(F.max("count")).first()[0]
        assert to_filter <= size / 100  # the shared line meets the filters once a batch


def test_language_is_found_on_held_out_texts(spark, root):
    got = jobs.language_id(spark, root)
    labelled = got.join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert labelled.where("lang = lang_pred").count() >= 0.98 * labelled.count()


def test_texts_without_letters_have_no_language(docs, no_docs):
    model = langid.train(docs.withColumn("lang", F.when(F.col("doc_id") < 10, "aa").when(F.col("doc_id") < 20, "bb")))
    got = {r.doc_id: r for r in langid.identify(docs, model).collect()}
    assert [(got[i].lang_pred, got[i].score) for i in (200, 201, 202, 203)] == [("und", 0.0)] * 4
    assert all(r.lang_pred in ("aa", "bb") and 0 <= r.score <= 1 for i, r in got.items() if i and i < 200)
    nothing = langid.train(no_docs.withColumn("lang", F.lit("aa")))
    assert {r.lang_pred for r in langid.identify(docs, nothing).collect()} == {"und"}


PIECES = ["a", "th", "er", "in", " ", "  ", "\n", "é", "日", "😀", "23", "--", "\t", "\x00", "<s>", "▁", "́", "x" * 40, " " * 33,
          "Σ", "İ", "'LL", "<|endoftext|>", "ha" * 700, "."]


def random_texts(count: int) -> list[str]:
    rng = random.Random(6)
    return ["", *("".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(count))]


def test_prefix_counts_equal_encoding_each_prefix():
    import sentencepiece

    model = jobs.tokenizer_file(jobs.COUNTING_MODEL).read_bytes()
    library, counter = sentencepiece.SentencePieceProcessor(model_proto=model), tokencounts.PieceCounter(model)
    for text in random_texts(3000):
        assert counter.count(text) == len(library.encode(text)), text
    text = made_up_text(random.Random(1), 60)
    sizes = [len(library.encode(text[:k])) for k in range(len(text) + 1)]
    for budget in (0, 1, 7, 50, 10_000):
        assert counter.fitting_chars(text, budget) == max(k for k, n in enumerate(sizes) if n <= budget)


def test_stream_encoding_equals_the_library():
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file(jobs.ENCODING_VOCABULARY)
    library, own = Tokenizer.from_file(str(path)), bpe.WordBpe(path.read_text("utf-8"))
    library.no_truncation()
    library.no_padding()
    rng = random.Random(8)
    long_words = ["".join(rng.choices(["an", "ana", "th", "e", "er", "ere", "s"], k=2500)) for _ in range(20)]
    for text in random_texts(3000) + long_words:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == np.array(ids, "<u4").tobytes(), text
        assert own.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)
    ids = memoryview(own.encode("Grüße, 日本 😀 <|endoftext|> ok")).cast("I")
    assert "".join(own.read_text(ids)) == "grüße , 日本 😀 <|endoftext|> ok"


def test_token_columns_for_odd_rows(docs, no_docs):
    model = jobs.tokenizer_file(jobs.COUNTING_MODEL).read_bytes()
    spec = jobs.tokenizer_file(jobs.ENCODING_VOCABULARY).read_text("utf-8")
    counted = {r.doc_id: r for r in tokencounts.count_tokens(docs, model).collect()}
    assert (counted[200].n_tokens, counted[201].n_bytes, counted[204].over_limit) == (0, 0, True)
    assert tokencounts.count_tokens(no_docs, model).count() == bpe.encode_documents(no_docs, spec).count() == 0
    assert {r.n_tokens for r in bpe.encode_documents(docs, spec).where("doc_id in (200, 201, 202)").collect()} == {0}


def brute_force_classes(rows: list[tuple]) -> dict:
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if doc_id is not None:
            sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_match_a_brute_force_search(docs, no_docs):
    want = brute_force_classes(odd_documents())
    got = neardup.near_duplicate_classes(docs).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: r.class_id for r in got} == want | {None: None}
    kept = [r.doc_id for r in neardup.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([*{*want.values()}, None], key=str)
    assert neardup.near_duplicate_classes(no_docs).count() == 0


def test_copies_that_only_resemble_their_original_form_one_class(spark):
    # Made-up texts: each copy changes other words, so two copies have less than 0.8 in common.
    rng = random.Random(5)
    original = made_up_text(rng, 200).split()
    rows = [(0, " ".join(original))]
    for i in range(1, 601):
        changed = {*rng.sample(range(200), 4)}
        rows.append((i, " ".join(f"changed{i}" if k in changed else word for k, word in enumerate(original))))
    got = neardup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(got) == len(rows) and {r.class_id for r in got} == {0}


def test_copies_with_a_much_repeated_passage_are_found(spark):
    # Made-up texts: the copy repeats a fifth of its original 300 times and changes three other words.
    rng, rows = random.Random(9), []
    for i in range(0, 40, 2):
        words = made_up_text(rng, 200).split()
        changed = [f"changed{k}" if k in (80, 120, 160) else word for k, word in enumerate(words)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(changed[:40] * 300 + changed[40:]))]
    got = neardup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(40)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    shared, own = rng.integers(1, 1 << 63, 300, dtype=np.uint64), rng.integers(1, 1 << 63, 100, dtype=np.uint64)
    weights = np.r_[np.full(300, 2.0), np.ones(100)]
    one = signatures(np.r_[shared, own], np.zeros(400, int), weights, 1, 4000)[0]
    other = signatures(shared, np.zeros(300, int), np.full(300, 2.0), 1, 4000)[0]
    assert np.mean(one == other) == pytest.approx(600 / 700, abs=0.03)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_sources_reach_their_targets(spark, docs):
    rng = random.Random(3)
    rows = [(i, source, rng.randrange(50)) for i, source in enumerate(["a"] * 900 + ["b"] * 60 + [None] * 300 + ["c"] * 500)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    again = mixing.mix_sources(spark.createDataFrame(rows[::-1], "doc_id long, source string, size long")).toPandas()
    assert dict(zip(got.doc_id, got.taken, strict=True)) == dict(zip(again.doc_id, again.taken, strict=True))
    by = got.assign(source=got.source.fillna("~")).groupby("source").agg(
        size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    total = sum(r[2] for r in rows)
    assert by.target["b"] == 3 * by["size"]["b"]  # weight 2 wants more than three passes give
    rest = total - by.target["b"]
    assert [by.target[k] for k in "ac~"] == pytest.approx([rest / 5, rest * 3 / 5, rest / 5])
    assert (abs(by.taken - by.target) <= 50).all() and (got.taken <= 3 * got["size"]).all()
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    assert mixing.mix_sources(sized).where("size = 0").agg(F.max("taken")).first()[0] == 0
    assert mixing.mix_sources(sized.limit(0)).count() == 0


def test_longest_logs_stay_and_render(spark):
    # Invented chat turns: logs 1 and 2 begin log 3, log 4 equals it, log 5 differs early.
    talk = [("user", "hello"), ("assistant", "hi"), ("user", None), (None, "bye")]
    logs = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [("user", "hello!"), *talk[1:]], None: talk}
    rows = [(c, i * 3000, role, text, "more") for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    got = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string"))
    parts = {(r.conv_id, r.part): (r.n_turns, r.text) for r in got.collect()}
    assert set(parts) == {(c, p) for c in (3, 5) for p in (0, 1, 2)}
    assert parts[3, 0] == (4, "<|user|>\nhello<|end|>\n<|assistant|>\nhi<|end|>\n")
    assert parts[3, 2] == (4, "<|unknown|>\nbye<|end|>\n")


def odd_vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=24).tolist(), "x") for i in range(1200)]
    return [*rows, rows[50], (5000, rows[0][1], "x"), (5001, None, "x"), (5002, [0.0] * 24, "x"), (5003, [float("nan")] * 24, "x"),
            (5004, [None] * 24, "x"), (5005, [1.0, 2.0], "x"), (None, rows[1][1], "x")]


def test_vector_searches(spark):
    table = spark.createDataFrame(odd_vectors(), "vec_id long, embedding array<double>, score string").repartition(3)
    values = {i: np.array(v) for i, v, _ in odd_vectors()[:1202]}
    ids, block = np.array(list(values)), np.array(list(values.values()))
    unit = block / np.linalg.norm(block, axis=1, keepdims=True)
    found = defaultdict(list)
    for r in neighbours.nearest(table, F.col("_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    exact = defaultdict(list)
    for r in topk.top_products(table, F.col("_id") % 50 == 0).orderBy("query_id", "rank").collect():
        exact[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in (i for i in values if i % 50 == 0):
        others = ids != query
        cosine = unit[others] @ (values[query] / np.linalg.norm(values[query]))
        hits += len({*ids[others][np.lexsort((ids[others], -cosine))[:5]]} & {*found[query]})
        product = np.floor(256 * block[others]) @ np.floor(256 * values[query])
        top = np.lexsort((ids[others], -product))[:5]
        if query != 5000:  # the zero vector takes part in this search, but never among the best
            assert exact[query] == list(zip(ids[others][top], product[top], strict=True))
    assert hits >= 0.9 * 5 * len(found) and all(len(v) == 5 for v in found.values())
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == topk.top_products(table.limit(0), F.lit(True)).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(docs, no_docs):
    got = sharding.assign_shards(docs.withColumn("Shard", F.lit("x")), "doc_id", 7).toPandas()
    assert ((got.shard == got.grown_shard) | (got.grown_shard == 7)).all()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    keys = np.random.default_rng(0).integers(-(1 << 62), 1 << 62, 20_000)
    assert np.bincount(sharding.jump_hash(keys, 16)).min() > 1100
    assert sharding.assign_shards(no_docs, "doc_id", 7).count() == 0


def test_a_wrong_language_is_corrected_and_right_ones_stay(spark, root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{root}/documents.parquet").where("lang is not null and length(text) >= 200")
    right = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    wrong = min(right)
    other = next(x for x in sorted({*right.values()}) if x != right[wrong])
    # One document gets a wrong language, made up for the test.
    mislabelled = docs.withColumn("lang", F.when(F.col("doc_id") == wrong, other).otherwise(F.col("lang")))
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, mislabelled, root).select("doc_id", "lang").collect()}
    assert got == right


def test_texts_in_an_unknown_language_keep_their_label(spark, root, monkeypatch):
    import corpus_pipeline

    docs = spark.read.parquet(f"{root}/documents.parquet").where("lang is not null and length(text) >= 200")
    for unseen in ("de", "es"):
        model = langid.train(docs.where(F.col("lang") != unseen))
        monkeypatch.setattr(langid, "train", lambda _, model=model: model)
        kept = corpus_pipeline.identify_language(spark, docs.where(F.col("lang") == unseen), root)
        monkeypatch.undo()
        assert kept.where(F.col("lang") != unseen).count() <= 0.05 * kept.count()


def test_pipeline_on_odd_documents(spark, scratch):
    import corpus_pipeline

    rows = [(*r[:2], "en" if i % 2 else None, r[2], len(r[1] or "")) for i, r in enumerate(odd_documents())]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch).toPandas()
    assert {200, 201, 202, 203} & set(got.doc_id) == set() and len({*range(100, 106)} & set(got.doc_id)) <= 1
    assert got.n_tokens.min() > 0 and got.columns.tolist() == ["doc_id", "lang", "source", "n_tokens", "ids", "decoded"]
