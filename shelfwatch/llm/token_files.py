"""Write token ids as patched frame-of-reference blocks and read them back.

A stored segment holds the ids of a run of documents. It is cut into blocks of
a fixed number of ids. Each block stores its minimum and, for every id, the
difference at a bit width that fits the given share of them; the high bits of
the others are exceptions at the end. An index of block starts lets a reader
unpack any block alone. Segments are rows of a Parquet table, so Spark commits
the files and a lost task leaves nothing behind.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.words import pieces
from shelfwatch.session import scratch_path
from shelfwatch.sources.tables import table_path

BLOCK = 256
CACHED_WORDS = 400_000
#: Words from the letters a to z and ß to ÿ, which no normalizer changes, in UTF-8.
PLAIN_WORD = re.compile(rb"(?=[a-z\xc3])[a-z]*(?:\xc3[\x9f-\xb6\xb8-\xbf][a-z]*)*")
LETTER_BEFORE_MARK = r"([a-zß-öø-ÿ])([!-&(-/:-@\[-`{-~])"
#: Byte-level vocabularies write a byte as its Latin-1 character or, if that isn't printable, as one from 256 on.
BYTE_CHARS = dict(zip((b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)), range(256, 512)))
WORDS_AS_CHARS = "".join(" " if b == 32 else chr(BYTE_CHARS.get(b, b)) for b in range(256))
SEGMENT = "shard long, segment long, n_ids long, doc_ids array<long>, lengths array<long>, blocks binary"


def pack(ids: np.ndarray, share: float = 0.98) -> bytes:
    """Any number of unsigned 32-bit ids as blocks; the last block repeats its last id.

    Layout, little-endian: number of ids, the blocks' starts (64 bits each, from
    the first block's), then each block: minimum (32 bits), width and number of
    exceptions (16 bits each), packed differences, exception positions (16 bits
    each) and their high bits (32 bits each).
    """
    n = len(ids)
    values = np.pad(ids.astype(np.uint32), (0, -n % BLOCK), mode="edge" if n else "constant").reshape(-1, BLOCK)
    low = values.min(axis=1) if n else np.zeros(0, dtype=np.uint32)
    values = values - low[:, None]
    usual = np.partition(values, int(share * (BLOCK - 1)), axis=1)[:, int(share * (BLOCK - 1))]
    widths = np.frexp(usual.astype(np.float64))[1]
    out: list[bytes] = [b""] * len(values)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        part = values[rows].astype(np.uint64)
        high = part >> np.uint64(width)
        bits = np.zeros((BLOCK * int(width) // 32 + 1, len(rows)), dtype=np.uint64)
        for k, column in enumerate(np.ascontiguousarray((part & np.uint64((1 << int(width)) - 1)).T)):
            word, shift = divmod(k * int(width), 32)
            moved = column << np.uint64(shift)
            bits[word] |= moved & np.uint64(0xFFFFFFFF)
            bits[min(word + 1, len(bits) - 1)] |= moved >> np.uint64(32)
        odd, where = np.nonzero(high)
        ends = np.searchsorted(odd, np.arange(len(rows) + 1))
        heads = np.stack([low[rows], width + (np.diff(ends) << 16)])
        body = np.concatenate([heads, bits[:BLOCK * int(width) // 32]]).T.astype("<u4").tobytes()
        where, over = where.astype("<u2").tobytes(), high[odd, where].astype("<u4").tobytes()
        size, ends = len(body) // len(rows), ends.tolist()
        for i, row in enumerate(rows.tolist()):
            first, last = ends[i], ends[i + 1]
            out[row] = body[i * size:(i + 1) * size] + where[2 * first:2 * last] + over[4 * first:4 * last]
    starts = np.cumsum([0, *map(len, out)])[:-1] if out else np.zeros(0)
    return np.array([n], "<u8").tobytes() + starts.astype("<u8").tobytes() + b"".join(out)


def unpack(data: bytes) -> np.ndarray:
    """The ids that :func:`pack` stored."""
    n = int(np.frombuffer(data, "<u8", 1)[0])
    blocks = -(-n // BLOCK)
    begin = 8 + 8 * blocks
    starts = np.frombuffer(data, "<u8", blocks, 8).astype(np.int64) + begin
    raw = np.frombuffer(data, np.uint8)
    heads = raw[starts[:, None] + np.arange(8)] if blocks else np.zeros((0, 8), np.uint8)
    low = heads[:, :4].copy().view("<u4")[:, 0].astype(np.uint64)
    widths, odd = heads[:, 4:].copy().view("<u2").T
    out = np.empty((blocks, BLOCK), dtype=np.uint32)
    for width in np.unique(widths):
        rows, size = np.flatnonzero(widths == width), BLOCK * int(width) // 8
        bits = raw[starts[rows, None] + 8 + np.arange(size)].view("<u4").T.astype(np.uint64)
        bits = np.concatenate([bits, np.zeros((1, len(rows)), dtype=np.uint64)])
        part = np.empty((BLOCK, len(rows)), dtype=np.uint64)
        for k in range(BLOCK):
            word, shift = divmod(k * int(width), 32)
            both = bits[word] | bits[min(word + 1, len(bits) - 1)] << np.uint64(32)
            part[k] = both >> np.uint64(shift) & np.uint64((1 << int(width)) - 1)
        out[rows] = (part + low[rows]).T
    for row in np.flatnonzero(odd):
        at, count = int(starts[row]) + 8 + BLOCK * int(widths[row]) // 8, int(odd[row])
        where = np.frombuffer(data, "<u2", count, at)
        high = np.frombuffer(data, "<u4", count, at + 2 * count)
        out[row, where] += high << np.uint32(widths[row])
    return out.reshape(-1)[:n]


class WordTokenizer:
    """A byte-level tokenizers file that ignores case, gives the last piece of each word
    a suffix, and whose pieces span neither white space nor the border between letters
    and punctuation marks.

    Each word is then encoded once, whatever its case and the marks after it, as
    long as it stays in the cache. Words that a full cache held stay available
    until the next one is full.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit
        self.library = Tokenizer.from_str(model)
        self.plain = Tokenizer(self.library.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        vocab, suffix = self.library.get_vocab(), self.library.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for piece, i in vocab.items() if piece.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        texts = pc.fill_null(texts, "")
        lower = pc.replace_substring_regex(pc.ascii_lower(texts), LETTER_BEFORE_MARK, r"\1 \2")
        # names of special tokens keep their case and their marks
        words = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, lower))
        coded = words.flatten().dictionary_encode()
        ids = self._ids(coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(ids, pa.large_binary()).take(coded.indices)
        end = pa.scalar(np.array([end_id], dtype="<u4").tobytes(), pa.large_binary())
        no_gap = pa.scalar(b"", pa.large_binary())
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), no_gap)
        return [np.frombuffer(x, dtype="<u4")
                for x in pc.binary_join_element_wise(joined, end, no_gap).to_numpy(zero_copy_only=False)]

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of different words."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, words))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        held = [(words[i], self.older.get(words[i])) for i in gaps]
        self.known.update([(x, ids) for x, ids in held if ids is not None])
        self._learn([x for x, ids in held if ids is None])
        for i in gaps:
            found[i] = self.known[words[i]]
        return found

    def _learn(self, words: list[bytes]) -> None:
        plain, others = [], []
        for x in words:
            (plain if PLAIN_WORD.fullmatch(x) else others).append(x)
        for i in range(0, len(plain), 1_000):  # nothing to normalize or to split, so the model alone decides
            part = plain[i:i + 1_000]
            text = codecs.charmap_decode(b" ".join(part), "strict", WORDS_AS_CHARS)[0]
            ids = np.array(self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            packed = ids.tobytes()
            self.known.update([(x, packed[a:b]) for x, a, b in zip(part, [0, *ends[:-1]], ends, strict=True)])
        for i in range(0, len(others), 20_000):
            part = others[i:i + 20_000]
            found = self.library.encode_batch_fast([x.decode() for x in part], add_special_tokens=False)
            self.known.update([(x, np.array(y.ids, dtype="<u4").tobytes()) for x, y in zip(part, found)])


@lru_cache(maxsize=1)
def word_tokenizer(model: str) -> WordTokenizer:
    """The tokenizer of this worker, kept from task to task."""
    return WordTokenizer(model)


def write_tokens(docs: DataFrame, model: str, path: str, end_id: int = 2, segment_ids: int = 1 << 20) -> None:
    """Write the ids of all texts to ``path`` in ascending ``doc_id`` order.

    ``model`` is the content of a tokenizers file as :class:`WordTokenizer` needs it.
    Each text is followed by ``end_id``; null and empty texts are that id alone.
    Rows that repeat a ``doc_id`` are stored one after the other, rows without
    it first. A segment is closed once it has ``segment_ids`` ids; documents are
    never cut. Extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary file of fixed size

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard, k = word_tokenizer(shared.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        held: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(held)
            return pa.record_batch([pa.array([shard]), pa.array([k]), pa.array([len(ids)]),
                                    pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(x) for x in held]]),
                                    pa.array([pack(ids)], pa.binary())],
                                   names=["shard", "segment", "n_ids", "doc_ids", "lengths", "blocks"])

        for batch in pieces(batches, "text"):
            held += tokenizer.encode(batch.column("text"), end_id)
            doc_ids += batch.column("doc_id").to_pylist()
            if sum(map(len, held)) >= segment_ids:
                yield segment()
                doc_ids, held, k = [], [], k + 1
        if held:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENT).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)``: each document's ids as little-endian 32-bit integers,
    and how many ids all documents before it have."""
    files = spark.read.schema(SEGMENT).parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("shard_ids").over(
        before(Window.orderBy("shard"))), F.lit(0)).alias("shard_start"))  # one row per file
    starts = (files.select("shard", "segment", "n_ids").join(shards, "shard")
              .select("shard", "segment", (F.col("shard_start") + F.coalesce(F.sum("n_ids").over(
                  before(Window.partitionBy("shard").orderBy("segment"))), F.lit(0))).alias("start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                lengths = row.column("lengths").flatten().to_numpy()
                ends = np.cumsum(lengths)
                ids = unpack(row.column("blocks")[0].as_buffer().to_pybytes())
                yield pa.record_batch([row.column("doc_ids").flatten(),
                                       pa.array(ends - lengths + row.column("start")[0].as_py()),
                                       pa.array([x.astype("<u4").tobytes() for x in np.split(ids, ends[:-1])], pa.binary())],
                                      names=["doc_id", "start", "ids"])

    # one small row per segment, so that the segments themselves needn't be shuffled
    return (files.join(F.broadcast(starts), ["shard", "segment"]).select("start", "doc_ids", "lengths", "blocks")
            .mapInArrow(documents, "doc_id long, start long, ids binary"))


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of ``documents`` and return each document's place, length and CRC-32."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    path = scratch_path(spark, "tokens")
    write_tokens(spark.read.parquet(table_path(tables_dir, "documents")), model, path)
    return read_tokens(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
