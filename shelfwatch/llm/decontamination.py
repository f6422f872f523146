"""Find benchmark items in documents, also edited ones.

Every word triple of an item is a seed that brings a document and the item
together, so an edited copy is found by any three words in a row that it kept.
A common phrase brings many together that have little else in common; those
are told apart by counting shared words, which no copy can fail. A
Smith-Waterman alignment of the item with the words around the seeds then
decides. Items of fewer than three words have no triple; they count where they
fill a whole line. Items are handled in blocks of a bounded number of words, so what each task holds does not grow with the
benchmark, and documents are read where they lie and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.words import find_words, pieces, windows
from shelfwatch.sources.tables import table_path

SEED_WORDS = 3
FILTER_BITS = 22
WORD_BITS = 16


class Items(NamedTuple):
    """A block of items: their words, and their seeds in ascending order."""

    ids: list[int]
    words: np.ndarray  # of all items, one after the other
    bounds: np.ndarray  # where each item's words begin, and the end
    seeds: np.ndarray
    owners: np.ndarray  # index of the item of each seed
    filter: np.ndarray  # by the first bits of a seed: whether there may be one


def item_block(ids: list[int], texts: list[str]) -> Items:
    """Prepare items; those of fewer than ``SEED_WORDS`` words have no seeds."""
    words = find_words(pa.array(texts, pa.string()))
    seeds, first = windows(words.row, words.hash, SEED_WORDS)
    order = np.argsort(seeds, kind="stable")
    table = np.zeros(1 << FILTER_BITS, dtype=bool)
    table[seeds >> np.uint64(64 - FILTER_BITS)] = True
    return Items(ids, words.hash, np.searchsorted(words.row, np.arange(len(ids) + 1)),
                 seeds[order], words.row[first][order], table)


def seed_hits(items: Items, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``grams`` of known seeds, and where each seed begins in ``items.seeds``."""
    maybe = np.flatnonzero(items.filter[grams >> np.uint64(64 - FILTER_BITS)])
    at = np.searchsorted(items.seeds, grams[maybe])
    found = at < len(items.seeds)
    found[found] = items.seeds[at[found]] == grams[maybe[found]]
    return maybe[found], at[found]


def local_alignment(item: np.ndarray, text: np.ndarray, miss: float = 0.5, gap: float = 0.5) -> float:
    """The best Smith-Waterman score of two word sequences as a share of the item's length.

    An equal word counts 1; an exchanged one costs ``miss``, a skipped one ``gap``.
    """
    slope = gap * np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1), 0.0
    for word in item:
        new = np.maximum(row - gap, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1.0, -miss))
        row = np.maximum.accumulate(new + slope) - slope
        best = max(best, row.max())
    return best / len(item)


def sharing(items: Items, owners: np.ndarray, text: np.ndarray, least: float) -> np.ndarray:
    """Those of ``owners`` that have at least ``least`` of their words in ``text``, or seem to.

    Words are compared by some bits of their hashes, so none is missed.
    """
    low, size = items.bounds[owners], np.diff(items.bounds)[owners]
    ends = np.cumsum(size)
    bits = np.uint64(64 - max(WORD_BITS, len(text).bit_length() + 3))  # mostly empty for long texts, too
    known = np.zeros(1 << (64 - int(bits)), dtype=bool)
    known[text >> bits] = True
    at = np.arange(ends[-1]) + np.repeat(low - ends + size, size)
    shared = np.add.reduceat(known[items.words[at] >> bits], ends - size, dtype=np.int64)
    return owners[shared >= least * size]


def find_items(items: Items, texts: pa.Array, least: float) -> list[tuple[int, int, float]]:
    """All ``(row, item index, score)`` of at least ``least``, the best score of each pair."""
    words = find_words(texts)
    grams, first = windows(words.row, words.hash, SEED_WORDS)
    hit, low = seed_hits(items, grams)
    high = np.searchsorted(items.seeds, grams[hit], side="right")
    position = first[hit]
    bounds = np.searchsorted(words.row, np.arange(len(texts) + 1))
    of_row = np.searchsorted(position, bounds)
    out = []
    for row in np.flatnonzero(np.diff(of_row)).tolist():
        part = slice(of_row[row], of_row[row + 1])
        spots: dict[tuple[int, int], list[int]] = {}  # by seed, which may have many owners
        for seed, where in zip(zip(low[part].tolist(), high[part].tolist()), position[part].tolist()):
            spots.setdefault(seed, []).append(where)
        owners = np.unique(np.concatenate([items.owners[i:j] for i, j in spots]))
        owners = sharing(items, owners, words.hash[bounds[row]:bounds[row + 1]], least)
        near: dict[int, set[int]] = {owner: set() for owner in owners.tolist()}
        for (i, j), where in spots.items():
            for owner in items.owners[i:j][np.isin(items.owners[i:j], owners)].tolist():
                near[owner].update(where)
        for owner, positions in near.items():
            item, best, done = items.words[items.bounds[owner]:items.bounds[owner + 1]], 0.0, -1
            reach = math.ceil(len(item) * (1 + 2 * (1 - least)))
            for spot in sorted(positions):
                if spot < done:
                    continue
                done = spot + reach
                text = words.hash[max(spot - reach, bounds[row]):min(spot + 2 * reach, bounds[row + 1])]
                if np.isin(item, text).sum() >= least * len(item):
                    best = max(best, local_alignment(item, text))
            if best >= least:
                out.append((row, owner, best))
    return out


def short_item_lines(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score)`` of the lines that consist of an item of one or two words."""
    words = lambda text: F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    short = lambda found: F.size(found).between(1, SEED_WORDS - 1)
    lines = F.array_distinct(F.filter(F.transform(F.split("text", "\n"), words), short))
    items = items.select("item_id", words(F.col("text")).alias("words")).where(short(F.col("words")))
    return (docs.select("doc_id", F.explode(lines).alias("words")).join(items, "words")
            .select("doc_id", "item_id", F.lit(1.0).alias("score")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5,
               block_words: int = 2_000_000) -> DataFrame:
    """``(doc_id, item_id, score)`` of every document that holds a benchmark item.

    ``score`` is 1 for a whole copy and falls with each exchanged, missing or
    added word. A copy edited so densely that no three words in a row are left
    is not found. An item of one or two words is found as a whole line only,
    since ordinary prose may hold it by chance. Null texts hold nothing, and
    items without words are never found. Equal items are all reported, and so
    are repeated documents. Extra columns are ignored. An empty table on either
    side gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    n_words = F.size(F.split(F.trim(F.regexp_replace("text", r"[\x09-\x0D]", " ")), " +"))
    total, shortest = items.agg(F.sum(n_words), F.min(n_words)).first()
    blocks = max(1, math.ceil((total or 0) / block_words))
    result = short_item_lines(docs, items) if shortest is not None and shortest < SEED_WORDS else None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        block = item_block([r.item_id for r in rows], [r.text for r in rows])
        shared = spark.sparkContext.broadcast(block)  # bounded by block_words

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, "text"):
                found = find_items(shared.value, batch.column("text"), least)
                yield pa.record_batch([batch.column("doc_id").take(pa.array([r for r, _, _ in found], pa.int64())),
                                       pa.array([shared.value.ids[i] for _, i, _ in found], pa.int64()),
                                       pa.array([s for _, _, s in found], pa.float64())],
                                      names=["doc_id", "item_id", "score"])

        leaks = docs.mapInArrow(search, "doc_id long, item_id long, score double")
        result = leaks if result is None else result.unionByName(leaks)
    return result


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``, with the item."""
    return find_leaks(spark.read.parquet(table_path(tables_dir, "documents")),
                      spark.read.parquet(table_path(tables_dir, "benchmark")))
