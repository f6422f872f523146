"""Find stretches of text that repeat themselves, and cut them to one round.

A run is a stretch of words with period q (words q apart are equal) of at least
two rounds that no neighbouring word extends. Two places i < j of a text that
share exactly the next m words, and differ in the word before, are a maximal
pair. If they lie no further apart than m, the words from i to j + m have period
j - i, and as the pair can't grow on either side, nor can they: the pair is a run.

All maximal pairs come from the tree of intervals of the sorted suffixes that
share a number of words, joined from the longest shares up. An interval holds
its places in order, each with the class of the word on its left. When two
intervals join, only neighbours of different classes are paired: a place between
two others of the same run would give it a shorter period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.words import BASE, Words, find_words, mix, pieces, text_buffers, windows

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


class Runs(NamedTuple):
    """One entry per run, by first word, then period; ``start`` counts all words of a batch."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _with_repeats(words: Words, size: int) -> np.ndarray:
    """Places of the words of all texts that hold some ``size`` words twice."""
    hashes, first = windows(words.row, words.hash, size)
    row = words.row[first]
    keys = mix(hashes + (row.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
    order = np.argsort(keys)
    twice = order[1:][keys[order[1:]] == keys[order[:-1]]]
    marked = np.zeros(int(words.row[-1]) + 1 if len(words.row) else 0, dtype=bool)
    marked[row[twice]] = True
    return np.flatnonzero(marked[words.row])


def sorted_suffixes(row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all texts in order, text by text, and the words each shares
    with the one before it.

    Ranks by the first 1, 2, 4, ... words are refined until none are equal; the
    ranks of all steps then tell how many words two neighbours share.
    """
    n, size, steps = len(row), 1, []
    rank = np.searchsorted(row, row)
    tied, tail = np.arange(n), word
    while len(tied):
        order = np.lexsort((tail, rank[tied]))
        tied, tail = tied[order], tail[order]
        head, at = rank[tied], np.arange(len(tied))
        new_head = np.append(True, head[1:] != head[:-1])
        new = new_head | np.append(True, tail[1:] != tail[:-1])
        first = [np.maximum.accumulate(np.where(x, at, 0)) for x in (new, new_head)]
        rank[tied] = head + first[0] - first[1]
        steps.append(np.append(rank, -1).astype(np.int32))
        tied = tied[~(new & np.append(new[1:], True))]
        after = np.minimum(tied + size, n - 1)
        tail = np.where((tied + size < n) & (row[after] == row[tied]), rank[after], -1)
        size *= 2
    suffix = np.empty(n, dtype=np.int64)
    suffix[rank] = np.arange(n)
    a, b, shared = suffix[:-1].copy(), suffix[1:].copy(), np.zeros(n, dtype=np.int64)
    for k in reversed(range(len(steps))):
        same = steps[k][a] == steps[k][b]
        for x in (shared[1:], a, b):
            x[same] += 1 << k
    return suffix, shared


def maximal_pairs(suffix: np.ndarray, shared: np.ndarray, left: list[int],
                  least: int) -> list[tuple[int, int, int]]:
    """Runs ``(start, length, period)`` from neighbours that share ``least`` words or more.

    A run also comes with multiples of its period.
    """
    found: list[tuple[int, int, int]] = []

    def join(a: list[int], b: list[int], share: int) -> list[int]:
        if len(a) < len(b):
            a, b = b, a
        for i in b:
            at = bisect_left(a, i)
            for j in a[max(at - 1, 0):at + 1]:
                if abs(i - j) <= share and left[i] != left[j]:
                    found.append((min(i, j), abs(i - j) + share, abs(i - j)))
        if 8 * len(b) > len(a):
            return sorted(a + b)
        for i in b:
            insort(a, i)
        return a

    border = np.append(shared, 0)
    border[border < least] = 0
    inner = np.flatnonzero((border[1:] > 0) | (border[:-1] > 0)) + 1
    open_intervals: list[tuple[int, list[int]]] = []
    for share, place in zip(border[inner].tolist(), suffix[inner - 1].tolist()):
        places = [place]
        while open_intervals and open_intervals[-1][0] >= share:
            inside, held = open_intervals.pop()
            places = join(held, places, inside)
        if share:
            open_intervals.append((share, places))
    return found


def runs_of(words: Words, min_length: int = 12) -> Runs:
    """All runs of at least ``min_length`` words in the texts of ``words``."""
    least = (min_length + 1) // 2
    at = _with_repeats(words, least)
    row = words.row[at]
    _, word = np.unique(words.hash[at], return_inverse=True)
    left = np.append(-1, word[:-1])[:len(word)]
    left[np.append(True, row[1:] != row[:-1])[:len(row)]] = -1
    found = maximal_pairs(*sorted_suffixes(row, word), left.tolist(), least)
    start, length, period = np.array(found, dtype=np.int64).reshape(-1, 3).T
    long = length >= min_length
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    once = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[once], length[once], period[once]
    order = np.lexsort((period, start))
    return Runs(at[start[order]], length[order], period[order])


def _joined(words: Words, kept: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    row, start, end = words.row[kept], words.start[kept], words.end[kept]
    more = np.append(row[1:] == row[:-1], False)[:len(row)]
    data, marks = words.data.copy(), np.zeros(len(words.data) + 1, dtype=np.int8)
    data[end[more]] = ord(" ")
    marks[start] += 1
    marks[end + more] -= 1
    inside = np.cumsum(marks[:-1], dtype=np.int8) > 0
    ends = np.append(0, np.cumsum(inside))[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(data[inside]))


def find_runs(docs: DataFrame, column: str = "text", min_length: int = 12) -> DataFrame:
    """``docs`` with ``runs`` (by start, then period) and ``collapsed``.

    Words are parted by ASCII white space and numbered from 0; case counts.
    ``collapsed`` holds the words outside runs and the first round of each run,
    joined by one space. Null, empty and blank texts have no runs and an empty
    ``collapsed``. Long texts are read whole, each in one task. Repeated rows
    stay. Other columns pass through, save two of the names above, which are
    replaced. An empty table gives an empty result.
    """
    kept = [f for f in docs.schema.fields if f.name not in ("runs", "collapsed")]
    schema = T.StructType([*kept, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, column):
            texts = batch.column(column)
            _, offsets = text_buffers(texts)
            words = find_words(texts, lower=False)
            runs = runs_of(words, min_length)
            first = np.searchsorted(words.row, np.arange(len(texts) + 1))
            dropped = np.zeros(len(words.row) + 1, dtype=np.int64)
            np.add.at(dropped, runs.start + runs.period, 1)
            np.add.at(dropped, runs.start + runs.length, -1)
            row = words.row[runs.start]
            fields = [pa.array(x) for x in (runs.start - first[row], runs.length, runs.period)]
            ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, RUNS.elementType.names))
            yield pa.record_batch(
                [*[batch.column(f.name) for f in kept], lists,
                 _joined(words, np.cumsum(dropped[:-1]) == 0, offsets)], names=schema.names)

    return docs.select(*[docs[f.name] for f in kept]).mapInArrow(search, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest run, and digests of all runs
    and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return (find_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.shorter")).alias("period"),
                    F.floor(F.expr("1000 * longest.length div -longest.shorter")).cast("long").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
