"""Near-duplicate documents: ProbMinHash signatures, banding, and exact verification.

Equal texts are merged first.  The rest meet in buckets, one for every band of
their signatures.  In each bucket one document, the pivot, is compared with
the others, and documents found similar become one class.  Further rounds use
narrower buckets, made of two bands each, and two fresh pivots in every
bucket that still holds several classes.  These few rounds compare each member
of a bucket with its pivots only, so they join most of a group of thousands of
copies at a cost no more than its size.  What is left is compared exactly: in every bucket that still holds several
classes, each text outside the largest class is compared with all texts of
other classes, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import component_roots
from tripmart.llm.frames import stored
from tripmart.llm.probminhash import signatures
from tripmart.llm.words import mix, shingle_hashes, text_slices, weighted_shingles, word_hashes

REGISTERS = 100
BAND_ROWS = 4
PIVOTS = 2
PIVOT_ROUNDS = 3
BLOCK = 256


def _row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Wrapping sums of consecutive runs of ``counts`` values."""
    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def _sign(words_in_shingle: int):
    """Map texts to the hash of their word sequence and one bucket key per band."""
    keys = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    bands = np.arange(REGISTERS // BAND_ROWS, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words, counts = word_hashes(data, offsets)
                place = np.arange(len(words), dtype=np.uint64) - np.repeat(np.cumsum(counts) - counts, counts).astype(np.uint64)
                whole = [_row_sums(mix(words + place * key), counts) for key in keys[:2]]
                hashes, rows = shingle_hashes(words, counts, words_in_shingle)
                hashes, rows, _ = weighted_shingles(hashes, rows)
                signed = signatures(hashes, rows, np.ones(len(hashes)), len(counts), REGISTERS)
                buckets = mix((signed.reshape(len(counts), -1, BAND_ROWS) * keys).sum(axis=2, dtype=np.uint64) + bands)
                some = counts > 0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(counts)),
                    pa.array([a.tobytes() + b.tobytes() if yes else None for a, b, yes in zip(*whole, some, strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, buckets.shape[1], dtype=np.int32),
                                             pa.array(buckets.view(np.int64).ravel()))], ["id", "digest", "buckets"])

    return sign


def _pack(words_in_shingle: int):
    """Map texts to their distinct shingles as sorted 32-bit hashes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, rows = shingle_hashes(*word_hashes(data, offsets), words_in_shingle)
                ends = np.searchsorted(rows, np.arange(len(offsets)))
                sets = [np.unique((hashes[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary())], ["id", "shingles"])

    return pack


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common elements among all elements of two sorted sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


def _similar(least: float):
    """Keep the pairs whose documents, with shingles in the last two columns, share at least ``least`` of them."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [jaccard(np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)) >= least
                    for a, b in zip(batch.column(4), batch.column(5), strict=True)]
            yield batch.select([0, 1, 2, 3]).filter(pa.array(keep, pa.bool_()))

    return similar


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of all runs, one after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _links_in_block(least: float):
    """Link the classes of a block: every text that seeks is compared with all others that can be similar.

    A text that shares ``least`` of all shingles with another has one of them
    among any ``1 - least`` of its own and one more, so only the holders of its
    rarest ones are compared.  Classes once linked are not compared again.
    """

    def link(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in block["shingles"]]
        sizes = np.array([len(x) for x in sets])
        ends = np.cumsum(sizes)
        _, names = np.unique(np.concatenate(sets), return_inverse=True)
        seeks = block["seeks"].to_numpy()
        sought = np.repeat(~seeks, sizes)
        holders = np.repeat(np.arange(len(sets)), sizes)[sought][np.argsort(names[sought], kind="stable")]
        times = np.bincount(names[sought], minlength=names.max() + 1)
        starts = np.cumsum(times) - times
        group = block["label"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        left, right = [], []
        for row in np.flatnonzero(seeks):
            own, size = names[ends[row] - sizes[row]:ends[row]], sizes[row]
            own = own[np.argsort(times[own])]
            rarest = own[:size - int(np.ceil(least * size - 1e-9)) + 1]
            maybe = holders[_runs(starts[rarest], times[rarest])]
            if not ((group[maybe] != group[row]) & (sizes[maybe] >= least * size - 1e-9) & (least * sizes[maybe] <= size + 1e-9)).any():
                continue
            both = np.bincount(holders[_runs(starts[own], times[own])], minlength=len(sets))
            near = np.flatnonzero((both / np.maximum(1, size + sizes - both) >= least) & (group != group[row]))
            joined, firsts = np.unique(group[near], return_index=True)
            left += [row] * len(joined)
            right += near[firsts].tolist()
            group[np.isin(group, joined)] = group[row]
        return pa.table({"a": block["id"].take(pa.array(left, pa.int64())), "b": block["id"].take(pa.array(right, pa.int64()))})

    return link


def _remaining_links(placed: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: similar texts that link the classes still apart in a bucket; ``placed`` has ``id, label, bucket``.

    Texts outside the bucket's largest class seek, all are sought.  Both sides
    are cut into blocks by a hash of the id, and each pair of blocks is one
    group, so no task holds a large bucket.  A bucket of two texts has been
    compared by its pivot, and buckets with the same texts are searched once.
    """
    blocks = lambda size: F.ceil(size / BLOCK).cast("int")
    shares = placed.groupBy("bucket", "label").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("texts"))
    mixed = (shares.groupBy("bucket").agg(F.sum("size").alias("size"), F.max(F.struct("size", "label")).alias("most"), F.sum("texts").alias("texts"))
             .where("size > 2 and most.size < size")
             .groupBy("texts", "size").agg(F.min(F.struct("bucket", "most")).alias("one"))
             .select("one.bucket", F.col("one.most.label").alias("largest"), blocks(F.col("size")).alias("wide"),
                     blocks(F.col("size") - F.col("one.most.size")).alias("high")))
    kind = placed.schema["id"].dataType.simpleString()
    place = lambda count: F.pmod(F.xxhash64(F.lit(-1), "id"), count).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    sought = F.transform(every("high"), lambda k: F.struct(F.lit(False).alias("seeks"), k.alias("y"), place(F.col("wide")).alias("x")))
    seeking = F.transform(every("wide"), lambda k: F.struct(F.lit(True).alias("seeks"), place(F.col("high")).alias("y"), k.alias("x")))
    dealt = (placed.join(mixed, "bucket")
             .select("id", "label", "bucket", F.explode(F.when(F.col("label") == F.col("largest"), sought).otherwise(F.concat(sought, seeking))).alias("at"))
             .select("id", "label", "bucket", "at.*"))
    return (dealt.join(sets, "id").groupBy("bucket", "y", "x")
            .applyInArrow(_links_in_block(similarity), f"a {kind}, b {kind}"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", *, similarity: float = 0.8,
                           words_in_shingle: int = 5) -> DataFrame:
    """``doc_id, class_id`` for every row: documents linked by similar pairs share the smallest id among them.

    Two texts are similar when at least ``similarity`` of all their distinct
    runs of ``words_in_shingle`` words are common to both.  A text with fewer
    words is one run.  A run counts once however often a text repeats it, in
    the signatures too.  Null texts and texts without words stay alone, as do rows
    with a null id, whose class is null.  Rows that repeat an id with other
    texts connect the classes of those texts.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    signed = stored(texts.mapInArrow(_sign(words_in_shingle), f"id {kind}, digest binary, buckets array<long>"), "near-signatures")
    known = signed.where("id is not null and digest is not null")
    firsts = stored(known.groupBy("digest").agg(F.min(F.struct("id", "buckets")).alias("first"))
                    .select("digest", "first.id", "first.buckets"), "near-texts")

    met = firsts.select("id", F.explode("buckets").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    labels = stored(met.join(shared, "bucket").select("id").distinct().withColumn("label", F.col("id")), "near-labels")
    signed_again = stored(firsts.select("id", "buckets").join(labels.select("id"), "id"), "near-buckets")
    sets = stored(texts.join(labels.select("id"), "id").mapInArrow(_pack(words_in_shingle), f"id {kind}, shingles binary"), "near-shingles")

    # Equal labels mean linked documents, so a pair with equal labels needs no comparison.
    turn, found = 0, labels.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    while turn < PIVOT_ROUNDS:
        bands = F.expr(f"transform(buckets, (x, i) -> xxhash64(x, buckets[(i + {turn}) % size(buckets)]))")
        placed = signed_again.join(labels, "id").select("id", "label", F.explode(bands).alias("bucket"))
        draws = [F.min(F.struct(F.xxhash64(F.lit(turn), F.lit(k), *(["bucket"] if turn else []), "id"), F.struct("id", "label").alias("pivot")))
                 for k in range(PIVOTS if turn else 1)]
        pivots = (placed.groupBy("bucket").agg(F.array_distinct(F.array(*[d["pivot"] for d in draws])).alias("pivots"), F.min("label").alias("low"), F.max("label").alias("high"))
                  .where("low < high").select("bucket", "pivots"))
        pairs = (placed.join(pivots, "bucket")
                 .select("id", "label", F.explode(F.expr("filter(pivots, p -> p.label <> label)")).alias("pivot"))
                 .select(F.col("pivot.label").alias("a"), F.col("label").alias("b"), F.col("pivot.id").alias("left"), F.col("id").alias("right"))
                 .distinct())
        compared = (pairs.join(sets.select(F.col("id").alias("left"), F.col("shingles").alias("one")), "left")
                    .join(sets.select(F.col("id").alias("right"), F.col("shingles").alias("other")), "right")
                    .select("a", "b", "left", "right", "one", "other"))
        links = stored(compared.mapInArrow(_similar(similarity), f"a {kind}, b {kind}, left {kind}, right {kind}"), "near-links")
        if links.isEmpty():
            break
        found = found.unionByName(links.select(F.col("left").alias("a"), F.col("right").alias("b")))
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("b"), F.least("a", "low").alias("low"))
        closer = both.join(lowest, "b").groupBy("a").agg(F.min("low").alias("low"))
        labels = stored(labels.join(closer, F.col("label") == F.col("a"), "left")
                        .select("id", F.coalesce("low", "label").alias("label")), "near-labels")
        turn += 1

    placed = signed_again.join(labels, "id").select("id", "label", F.explode("buckets").alias("bucket"))
    found = found.unionByName(stored(_remaining_links(placed, sets, similarity), "near-last-links"))
    classes = (firsts.select("digest", "id").join(component_roots(found), F.col("id") == F.col("node"), "left")
               .select("digest", F.coalesce("root", "id").alias("label")))
    named = signed.select("id", "digest").join(classes, "digest", "left")
    linked = named.where("label is not null").groupBy("id").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    several = component_roots(linked.where("low < high").select(F.col("low").alias("a"), F.col("high").alias("b")))
    return (named.join(several, F.col("label") == F.col("node"), "left")
            .select(F.col("id").alias(doc_id), F.coalesce("root", "label", "id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row for each near-duplicate class: the one with the smallest id.  Rows with a null id stay."""
    classes = near_duplicate_classes(docs, doc_id, text, **options)
    kept = classes.where(F.col(doc_id) == F.col("class_id")).select(F.col(doc_id).alias("_kept")).distinct()
    one = Window.partitionBy(f"`{doc_id}`").orderBy(F.col(f"`{text}`").desc_nulls_last())
    chosen = (docs.join(kept, F.col(f"`{doc_id}`") == F.col("_kept"), "left_semi")
              .withColumn("_place", F.row_number().over(one)).where("_place = 1").drop("_place"))
    return chosen.unionByName(docs.where(F.col(f"`{doc_id}`").isNull()))
