"""Encode and decode text with a SentencePiece vocabulary.

Pieces never span the start of a word, so words are encoded apart and each
distinct word once per task. Giant documents are cut into chunks anywhere, also
inside a word. Byte-pair merging has one property that makes this exact: a row
of pieces is the encoding if and only if each two neighbours are the encoding
of their own text. So a cut's state is the piece that lies across it, and a
chunk is a max-plus matrix from the pieces across its start to those across its
end: 0 where a valid row of pieces leads from one to the other, minus infinity
elsewhere. The product of the matrices names the piece across every cut, and
then each chunk is traced on its own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm import words as text_words
from shelfwatch.llm.staging import staged
from shelfwatch.sources.tables import table_path

BLANK = "▁"
WORD = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
CACHED_WORDS = 300_000

State = tuple[int, int]  # where the piece across a cut starts and ends, seen from the cut
Matrix = dict[tuple[State, State], float]


class PieceCodec:
    """The vocabulary of a byte-pair SentencePiece model file's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.library.vocab_size()
        names = [self.library.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (self.library.is_control(i) or self.library.is_byte(i)
                                             or self.library.is_unknown(i))]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: self.library.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        self.bytes_at = {int(names[i][3:5], 16): i for i in range(n) if self.library.is_byte(i)}
        self.raw = [bytes([int(x[3:5], 16)]) if self.library.is_byte(i)
                    else x.replace(BLANK, " ").encode() if x in self.ids else b""
                    for i, x in enumerate(names)]
        self.known: dict[str, bytes] = {"": np.int32(self.ids[BLANK]).tobytes()}
        self.fits: dict[tuple[str, str], bool] = {}

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Piece ids of whole texts as little-endian 32-bit integers, one string each."""
        rows = []
        for text in texts:
            text = text.replace(BLANK, " ")
            if "  " in text or text[:1] == " ":
                rows.append([x[1:].replace(BLANK, " ") for x in WORD.findall((" " + text).replace(" ", BLANK))])
            else:
                rows.append(text.split(" ") if text else [])
        if len(self.known) > CACHED_WORDS:
            self.known = {"": self.known[""]}
        new = list(set().union(*rows).difference(self.known))
        for i in range(0, len(new), 50_000):
            part = new[i:i + 50_000]
            self.known.update(zip(part, (np.array(x, dtype=np.int32).tobytes()
                                         for x in self.library.encode(part, num_threads=1))))
        return [b"".join(map(self.known.__getitem__, row)) for row in rows]

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank that encoding puts in front."""
        return b"".join(map(self.raw.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging by score, the leftmost of equal pairs first."""
        parts = list(text)
        while True:
            joined = [(self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            score, i = max(joined, default=(-np.inf, 0))
            if score == -np.inf:
                return parts
            parts[-i:2 - i] = [parts[-i] + parts[1 - i]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can stand right after ``before`` in an encoding."""
        if piece[0] == BLANK and before[-1] != BLANK:
            return True
        if (before, piece) not in self.fits:
            self.fits[before, piece] = self.merged(before + piece) == [before, piece]
        return self.fits[before, piece]

    def starts(self, text: str, at: int) -> Iterator[str]:
        """Pieces that start at a position; a character outside the vocabulary is one of its own."""
        yield text[at]
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            if text[at:end] in self.ids:
                yield text[at:end]

    def across(self, text: str, cut: int) -> list[State]:
        """The pieces that start before ``cut`` and end at or after it."""
        return [(at - cut, at + len(p) - cut) for at in range(max(0, cut - self.longest), cut)
                for p in self.starts(text, at) if at + len(p) >= cut and self.merged(p) == [p]]

    def trace(self, text: str, begin: int, end: int, state: State | None) -> dict[State, list[str]]:
        """Rows of pieces after the one across ``begin``, up to each that can lie across ``end``."""
        first = begin + state[1] if state else begin
        if first >= end > begin and state:
            return {(begin + state[0] - end, first - end): []}
        rows: dict[int, dict[str, tuple]] = {first: {text[begin + state[0]:first] if state else "": ()}}
        done: dict[State, tuple] = {}
        for at in range(first, end):
            for before, row in rows.pop(at, {}).items():
                for piece in self.starts(text, at):
                    if self.follows(before, piece) if before else self.merged(piece) == [piece]:
                        if at + len(piece) >= end:
                            done[at - end, at + len(piece) - end] = (row, piece)
                        else:
                            rows.setdefault(at + len(piece), {})[piece] = (row, piece)
        return {key: unrolled(row) for key, row in done.items()}

    def word_starts(self, text: str, begin: int, end: int) -> tuple[int, int] | None:
        """The first and last word start inside a chunk; all rows of pieces break there."""
        found = re.search(f"(?<=[^{BLANK}]){BLANK}", text[begin:end])
        if not found:
            return None
        last = max(m.start() for m in re.finditer(f"(?<=[^{BLANK}]){BLANK}", text[begin:end]))
        return begin + found.start(), begin + last

    def matrix(self, text: str, begin: int, end: int) -> Matrix:
        """The chunk's finite entries: from pieces across its start to pieces across its end."""
        entries = self.across(text, begin) if begin else [None]
        starts = self.word_starts(text, begin, end)
        if not starts:
            return {(a, b): 0.0 for a in entries for b in self.trace(text, begin, end, a)}
        fitting = [a for a in entries if self.trace(text, begin, starts[0], a)]
        return {(a, b): 0.0 for a in fitting for b in self.trace(text, starts[1], end, None)}

    def encode_chunk(self, text: str, begin: int, end: int, entry: State | None, leave: State) -> bytes:
        """Ids of the pieces that start in the chunk, given those across its cuts."""
        starts = self.word_starts(text, begin, end)
        if not starts:
            return self.to_ids(self.trace(text, begin, end, entry)[leave])
        head, = self.trace(text, begin, starts[0], entry).values()
        middle = text[starts[0] + 1:starts[1]] if starts[0] < starts[1] else None
        return (self.to_ids(head) + (b"" if middle is None else self.encode_texts([middle])[0]
                                     or self.known[""])
                + self.to_ids(self.trace(text, starts[1], end, None)[leave]))

    def to_ids(self, names: list[str]) -> bytes:
        ids = [i for p in names for i in ([self.ids[p]] if p in self.ids
                                          else [self.bytes_at[b] for b in p.encode("utf-8", "surrogatepass")])]
        return np.array(ids, dtype=np.int32).tobytes()


def unrolled(row: tuple) -> list[str]:
    """The pieces of a row that is kept as (earlier row, piece)."""
    names = []
    while row:
        row, piece = row
        names.append(piece)
    return names[::-1]


def times(a: Matrix, b: Matrix) -> Matrix:
    """The max-plus product: the best sum over all states in between."""
    out: Matrix = {}
    by_entry: dict[State, list[tuple[State, float]]] = {}
    for (entry, leave), score in b.items():
        by_entry.setdefault(entry, []).append((leave, score))
    for (entry, middle), score in a.items():
        for leave, more in by_entry.get(middle, ()):
            out[entry, leave] = max(out.get((entry, leave), -np.inf), score + more)
    return out


def cut_states(matrices: list[Matrix]) -> list[State]:
    """The piece across the end of each chunk, on the best way through all of them."""
    reached = list(accumulate(matrices, times))
    states = [max(reached[-1], key=reached[-1].get)[1]]
    for before, matrix in zip(reached[-2::-1], matrices[:0:-1]):
        ways = {leave: score + matrix[leave, states[-1]] for (_, leave), score in before.items()
                if (leave, states[-1]) in matrix}
        states.append(max(ways, key=ways.get))
    return states[::-1]


def encode(docs: DataFrame, model: bytes, chunk_chars: int = 1 << 15) -> DataFrame:
    """``(doc_id, ids)`` of all texts: the ids that the SentencePiece library gives.

    Texts of more than ``chunk_chars`` characters are spread over tasks in
    chunks of that size. Null and empty texts have no ids. Rows without
    ``doc_id`` are encoded too unless their text is spread; ids of rows that
    repeat a ``doc_id`` come in as many rows. Extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary file of fixed size
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    giant = (F.length("text") > chunk_chars) & F.col("doc_id").isNotNull()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        for batch in text_words.pieces(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), id_lists(codec.encode_texts(
                batch.column("text").to_pylist()))], names=["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = PieceCodec(shared.value).longest
        for batch in text_words.pieces(batches, "text"):
            for doc_id, copy, text in zip(*(c.to_pylist() for c in batch.columns)):
                text = BLANK + text.replace(" ", BLANK)
                for k, at in enumerate(range(0, len(text), chunk_chars)):
                    low = max(0, at - margin)
                    yield pa.RecordBatch.from_pylist([{
                        "doc_id": doc_id, "copy": copy, "k": k, "begin": at - low,
                        "end": min(at + chunk_chars, len(text)) - low,
                        "part": text[low:at + chunk_chars + margin]}], pa.schema(
                            [("doc_id", pa.int64()), ("copy", pa.int64()), ("k", pa.int64()),
                             ("begin", pa.int64()), ("end", pa.int64()), ("part", pa.string())]))

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        for batch in text_words.pieces(batches, "part"):
            found = [list(codec.matrix(part, begin, end)) for part, begin, end in zip(
                *(batch.column(c).to_pylist() for c in ("part", "begin", "end")))]
            yield pa.record_batch([*batch.select(["doc_id", "copy", "k"]).columns,
                                   pa.array([json.dumps(x) for x in found])], names=["doc_id", "copy", "k", "steps"])

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("k")
        as_state = lambda x: tuple(x) if x else None
        states = cut_states([{(as_state(a), tuple(b)): 0.0 for a, b in json.loads(x)} for x in rows.steps])
        return rows[["doc_id", "copy", "k"]].assign(entry=[None, *map(list, states[:-1])],
                                                    leave=[list(x) for x in states])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        for batch in text_words.pieces(batches, "part"):
            rows = batch.to_pylist()
            yield pa.record_batch([*batch.select(["doc_id", "copy", "k"]).columns, id_lists([
                codec.encode_chunk(r["part"], r["begin"], r["end"], r["entry"] and tuple(r["entry"]),
                                   tuple(r["leave"])) for r in rows])], names=["doc_id", "copy", "k", "ids"])

    key = "doc_id long, copy long, k long"
    chunks = staged(docs.where(giant).select("doc_id", F.monotonically_increasing_id().alias("copy"), "text")
                    .mapInArrow(cut, f"{key}, begin long, end long, part string")
                    .repartition("doc_id", "copy", "k"), "chunks")
    states = (chunks.mapInArrow(matrices, f"{key}, steps string").groupBy("doc_id", "copy")
              .applyInPandas(choose, f"{key}, entry array<long>, leave array<long>"))
    traced = (chunks.join(states, ["doc_id", "copy", "k"]).mapInArrow(trace, f"{key}, ids array<int>")
              .groupBy("doc_id", "copy").agg(F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("parts"))
              .select("doc_id", F.flatten("parts.ids").alias("ids")))
    return docs.where(~giant).mapInArrow(whole, "doc_id long, ids array<int>").unionByName(traced)


def id_lists(rows: list[bytes]) -> pa.Array:
    """Ids given as bytes, as one Arrow column of lists."""
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32)))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for (null or none: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)  # a vocabulary file of fixed size

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = pc.fill_null(part.column("ids"), [])
                flat, ends = ids.flatten().to_numpy(), np.cumsum(pc.list_value_length(ids).to_numpy())
                yield pa.record_batch([*part.columns, pa.array(
                    [codec.decode(x) for x in np.split(flat, ends[:-1])], pa.string())],
                    names=[*part.schema.names, "text"])

    return encoded.drop("text").mapInArrow(texts, T.StructType(
        [*encoded.drop("text").schema.fields, T.StructField("text", T.StringType())]))


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` as piece ids, and a digest of the text decoded from them."""
    model = read_model()
    encoded = encode(spark.read.parquet(table_path(tables_dir, "documents")), model)
    return decode(encoded, model).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                                         F.sha2("text", 256).alias("decoded_sha256"))
