"""Hashes of words and word n-grams for whole Arrow columns of text.

Words are the runs between ASCII white space. The arrays cover all texts of a
column at once, so the cost per word is a few array operations and no Python
object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SEGMENT_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_POWERS = np.ones(1, dtype=np.uint64)
_INVERSES = np.ones(1, dtype=np.uint64)


class Words(NamedTuple):
    """One entry per word: its text's row, its hash, and its bytes in ``data``."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pieces(batches: Iterator[pa.RecordBatch], column: str,
           size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of ``column``.

    A longer text comes alone; texts are never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        block = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64)) // size
        cuts = np.flatnonzero(np.diff(block)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), at - at[0]
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        def table(base: int) -> np.ndarray:
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            return np.cumprod(steps)
        _POWERS, _INVERSES = table(BASE), table(pow(BASE, -1, 1 << 64))
    return _POWERS[:n], _INVERSES[:n]


def find_words(texts: pa.Array, lower: bool = True) -> Words:
    """All words of a column of texts, in order.

    Null and empty texts have no words. Bytes are read in segments that end at
    white space, so memory beyond the result depends on the longest word only.
    """
    data, offsets = text_buffers(pc.utf8_lower(texts) if lower else texts)
    space = SPACE[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[1:], after[:-1] = space[:-1], space[1:]
    inner = offsets[:-1][np.diff(offsets) > 0]
    before[inner] = True
    after[offsets[1:][np.diff(offsets) > 0] - 1] = True
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(~space & after) + 1
    hashes = np.empty(len(start), dtype=np.uint64)
    first = 0
    while first < len(start):
        last = int(np.searchsorted(end, start[first] + SEGMENT_BYTES, side="right"))
        last = max(last, first + 1)
        low, high = start[first], end[last - 1]
        powers, inverses = _powers(int(high - low))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(data[low:high] * powers, out=sums[1:])
        a, b = start[first:last] - low, end[first:last] - low
        hashes[first:last] = (sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64)
        first = last
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(row, mix(hashes), start, end, data)


def windows(row: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and their first words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(row[:n] == row[size - 1:])
    out = np.zeros(len(first), dtype=np.uint64)
    for j in range(size):
        out = out * np.uint64(BASE) + hashes[first + j]
    return mix(out), first
