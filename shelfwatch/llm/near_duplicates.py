"""Group near-duplicate documents by Order MinHash and banded alignment.

A sketch keeps the two smallest word n-grams of a text under a random order,
each labelled with how often it occurred before, and joins them in text order.
Texts with equal sketches agree in words and in their order, so sketches
collide by edit similarity. Documents that share a sketch are linked to one
pivot of it, never to each other; alignment of the n-grams verifies each link.

Where many texts share a long passage, a pivot is often unlike both texts of a
real pair. Texts with such a pivot are also compared with each other, if their
rarest n-grams meet: two texts with enough n-grams in common must share one
that is among the rarest of both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged
from shelfwatch.llm.words import find_words, mix, pieces, windows
from shelfwatch.sources.tables import table_path

LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)
COUNT_BITS = 20


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of all word n-grams; a shorter text is one n-gram of all its words."""
    words = find_words(texts)
    hashes, first = windows(words.row, words.hash, size)
    row = words.row[first]
    counts = np.bincount(words.row, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        ends = np.cumsum(counts)
        whole = np.array([hash(tuple(words.hash[ends[r] - counts[r]:ends[r]].tolist())) for r in short])
        row = np.concatenate([row, short])
        hashes = np.concatenate([hashes, mix(whole.astype(np.int64).view(np.uint64))])
        order = np.argsort(row, kind="stable")
        row, hashes = row[order], hashes[order]
    return row, hashes


def _label_repeats(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Make n-grams that recur in a text distinct by the number of earlier ones."""
    keys = hashes ^ mix(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    at = np.arange(len(keys))
    earlier = np.empty(len(keys), dtype=np.uint64)
    earlier[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(hashes + earlier * np.uint64(0x9E3779B97F4A7C15))


def sketches_of(texts: pa.Array, size: int, count: int) -> tuple[list[np.ndarray], np.ndarray]:
    """``count`` order-sensitive sketches per text, none for texts without words, and its number of n-grams."""
    row, hashes = _shingles(texts, size)
    out = [np.zeros(0, dtype=np.int64)] * len(texts)
    n_grams = np.bincount(row, minlength=len(texts))
    if not len(row):
        return out, n_grams
    hashes = _label_repeats(row, hashes)
    starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    lengths = np.diff(np.concatenate([starts, [len(row)]]))
    table = np.empty((len(starts), count), dtype=np.uint64)
    for k in range(count):
        ranked = mix(hashes ^ mix(np.uint64([k + 1]))[0])
        low = np.minimum.reduceat(ranked, starts)
        low_at = np.flatnonzero(ranked == np.repeat(low, lengths))
        ranked[low_at] = LARGEST
        next_low = np.minimum.reduceat(ranked, starts)
        next_at = np.flatnonzero(ranked == np.repeat(next_low, lengths))
        next_at = next_at[np.searchsorted(next_at, starts)]
        low_at = low_at[np.searchsorted(low_at, starts)]
        one, two = np.where(low_at < next_at, (low, next_low), (next_low, low))
        table[:, k] = mix(one * np.uint64(3) + two + np.uint64(k))
    for r, values in zip(row[starts], table.view(np.int64)):
        out[r] = values
    return out, n_grams


def aligned(a: list[int], b: list[int], skip_a: int, skip_b: int) -> int:
    """Longest common subsequence that skips at most ``skip_a`` and ``skip_b`` items.

    Such an alignment stays in a band of diagonals. A row of the band is one
    integer whose zero bits mark where the length grows.
    """
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    if not a or not b:
        return head + tail
    at: dict[int, list[int]] = {}
    for i, x in enumerate(a):
        at.setdefault(x, []).append(i)
    width = skip_a + skip_b + 1
    full = (1 << width) - 1
    row, found = full, 0
    for j, y in enumerate(b):
        low = j - skip_b  # the row covers a[low : low + width]
        if j:
            found += not row & 1
            row = row >> 1 | 1 << (width - 1)
        match = 0
        for i in at.get(y, ()):
            if low <= i < low + width:
                match |= 1 << (i - low)
        if match:
            both = row & match
            row = ((row + both) | (row - both)) & full
    return head + tail + found + width - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned n-grams over all n-grams of both texts; 0 if it can't reach ``least``."""
    need = math.ceil(least / (1 + least) * (len(a) + len(b)) - 1e-9)
    if need > min(len(a), len(b)) or not need:
        return 0.0
    common = aligned(a.tolist(), b.tolist(), len(a) - need, len(b) - need)
    return common / (len(a) + len(b) - common)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def rarest(texts: pa.Array, size: int, least: float, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows, n-grams, those before them, ranks and text lengths of the n-grams that a
    partner of ``least`` can share first.

    All texts rank their n-grams in one order, by ``counts`` and then by hash.
    N-grams that share a count only rank less well; nothing is missed by it.
    N-grams of a single text are left out, but keep their ranks.
    """
    row, grams = _shingles(texts, size)
    if not len(row):
        return row, grams, grams, row, row
    grams = _label_repeats(row, grams)
    seen = counts[_slots(grams)]
    order = np.lexsort((grams, seen, row))
    lengths = np.bincount(row, minlength=len(texts))
    rank = np.arange(len(row)) - (np.cumsum(lengths) - lengths)[row]
    use = (rank <= lengths[row] * (1 - least) + 1e-9) & (seen[order] > 1)
    row, grams = row[use], grams[order][use]
    before = np.append(np.uint64(0), grams[:-1])[:len(grams)]
    before[np.append(True, row[1:] != row[:-1])[:len(row)]] = 0
    return row, grams, before, rank[use], lengths[row]


def _rare_pairs(texts: DataFrame, pairs: DataFrame, groups: DataFrame, size: int, least: float) -> DataFrame:
    """``(id, pivot)`` of texts in different groups that may be alike though their pivots in ``pairs`` are not.

    ``texts`` holds the text of every id in ``pairs``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in pieces(batches, "text"):
            row, grams = _shingles(batch.column("text"), size)
            if len(row):
                seen += np.bincount(_slots(_label_repeats(row, grams)), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(used), pa.array(seen[used])], names=["slot", "n"])

    named = pairs
    for side in ("id", "pivot"):
        named = (named.join(groups.select(F.col("doc_id").alias(side), F.col("class_id").alias(f"{side}_class")), side, "left")
                 .withColumn(f"{side}_class", F.coalesce(f"{side}_class", side)))
    apart = named.where("id_class <> pivot_class").select("pivot").distinct()
    open_ids = staged(named.join(apart, "pivot", "left_semi").select(F.explode(F.array(
        F.struct(F.col("id").alias("doc_id"), F.col("id_class").alias("class_id")),
        F.struct(F.col("pivot").alias("doc_id"), F.col("pivot_class").alias("class_id")))).alias("x"))
        .select("x.*").distinct(), "open-texts")
    table = (texts.select("text").mapInArrow(count, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())  # at most 2**COUNT_BITS rows
    counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            row, grams, before, rank, length = rarest(batch.column("text"), size, least, shared.value)
            at = pa.array(row)
            yield pa.record_batch([batch.column("doc_id").take(at), batch.column("class_id").take(at),
                                   pa.array(grams.view(np.int64)), pa.array(before.view(np.int64)),
                                   pa.array(length - rank), pa.array(length)],
                                  names=["doc_id", "class_id", "gram", "before", "left", "length"])

    rare = staged(texts.join(open_ids, "doc_id").select("doc_id", "class_id", "text").mapInArrow(
        select, "doc_id long, class_id long, gram long, before long, left long, length long"), "rare-grams")
    # all that two texts share ranks no lower than the first n-gram they share
    enough = F.least("a.left", "b.left") >= least / (1 + least) * (F.col("a.length") + F.col("b.length")) - 1e-6
    # two texts that also share the n-gram before have met there already
    new = (F.col("a.before") != F.col("b.before")) | (F.col("a.before") == 0)
    return (rare.alias("a").join(rare.alias("b"), (F.col("a.gram") == F.col("b.gram"))
                                 & (F.col("a.class_id") > F.col("b.class_id")) & new & enough)
            .select(F.col("a.doc_id").alias("id"), F.col("b.doc_id").alias("pivot")).distinct())


def _same_group(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges(a, b)`` as ``(doc_id, class_id)``, smallest id first.

    Each round links every node's larger neighbours and then its smaller ones
    to its smallest neighbour; the rounds needed grow with the logarithm of the
    longest chain. Minima are found by aggregation, so no group is collected.
    """
    def hook(pairs: DataFrame, larger: bool) -> DataFrame:
        low = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        linked = pairs.join(low, "a").where(F.col("b") > F.col("a") if larger else F.lit(True))
        out = linked.select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger:
            out = out.unionByName(low.select("a", F.col("low").alias("b")))
        return out.where("a <> b").distinct()

    edges = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = staged(hook(hook(both, larger=True), larger=False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))
        seen = state


def near_duplicates(docs: DataFrame, least: float = 0.8, size: int = 5, count: int = 12) -> DataFrame:
    """One row ``(doc_id, class_id)`` per document; a class is named by its smallest id.

    Two documents are linked if at least ``least`` of their ``size``-word n-grams
    align in order; words are compared in lower case. Equal texts are joined
    first and compared once; texts without words (null, empty, blank) count as
    equal. A ``doc_id`` that repeats gives one row: it joins the copies of all its
    texts, and near duplicates of the greatest. Rows without ``doc_id`` are left
    out. Other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sketches, n_grams = sketches_of(batch.column("text"), size, count)
            yield pa.record_batch([batch.column("doc_id"), batch.column("copy_a"), batch.column("copy_b"),
                                   pa.array(sketches, pa.list_(pa.int64())), pa.array(n_grams.astype(np.int64))],
                                  names=["doc_id", "copy_a", "copy_b", "sketches", "length"])

    bare = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    marked = docs.select("doc_id", "text", F.xxhash64(bare).alias("copy_a"),
                         F.xxhash64(F.lit(1), bare).alias("copy_b"))
    sketched = staged(marked.mapInArrow(
        sketch, "doc_id long, copy_a long, copy_b long, sketches array<long>, length long"), "sketches")
    texts = staged(sketched.groupBy("copy_a", "copy_b").agg(
        F.min("doc_id").alias("id"), F.first("sketches").alias("sketches"), F.first("length").alias("length")), "distinct-texts")
    # each document hangs on the first copy of its text; only those copies are grouped
    members = staged(sketched.join(texts.select("copy_a", "copy_b", "id"), ["copy_a", "copy_b"])
                     .select("doc_id", "id"), "members")
    first = members.groupBy("doc_id").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    repeated = (members.join(first.where("id < last").select("doc_id", F.col("id").alias("b")), "doc_id")
                .where("id <> b").select(F.col("id").alias("a"), "b"))

    # a spot is a sketch, or a sketch with the next one, which parts crowded sketches; 64 bits each
    spots = texts.select("id", "length", F.explode(F.flatten(F.transform("sketches", lambda value, k: F.array(
        value, F.xxhash64(value, F.get("sketches", (k + 1) % count)))))).alias("spot"))
    pivots = (spots.groupBy("spot").agg(F.min("id").alias("pivot"), F.max("id").alias("last"),
                                        F.min_by("length", "id").alias("pivot_length"))
              .where("pivot < last").drop("last"))
    # texts of too different lengths can't reach ``least``, so they needn't be fetched to compare them
    possible = F.least("length", "pivot_length") >= least * F.greatest("length", "pivot_length") - 1e-6
    pairs = staged(spots.join(pivots, "spot").where("id <> pivot")
                   .select("id", "pivot", possible.alias("possible")).distinct(), "pairs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sides = []
            for name in ("text", "pivot_text"):
                row, hashes = _shingles(batch.column(name), size)
                sides.append(np.split(hashes, np.searchsorted(row, np.arange(1, batch.num_rows))))
            keep = pa.array([similarity(a, b, least) >= least for a, b in zip(*sides)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    # written first, so that the join knows the size of the ids and can leave the texts where they are
    wanted = staged(pairs.select(F.explode(F.array("id", "pivot")).alias("doc_id")).distinct(), "candidates")
    full = staged(docs.join(wanted, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text")),
                  "candidate-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        return (pairs.join(full.select(F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
                .join(full.select(F.col("doc_id").alias("id"), "text"), "id")
                .select(F.col("id").alias("a"), F.col("pivot").alias("b"), "text", "pivot_text")
                .mapInArrow(verify, "a long, b long"))

    groups = _same_group(repeated.unionByName(verified(pairs.where("possible"))))
    more = verified(_rare_pairs(full, pairs, groups, size, least))
    groups = _same_group(groups.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b")).unionByName(more))
    return (first.join(groups.withColumnRenamed("doc_id", "id"), "id", "left")
            .select("doc_id", F.coalesce("class_id", "id").alias("class_id")))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with the class of its near duplicates."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
