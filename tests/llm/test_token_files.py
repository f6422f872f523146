"""Stored token ids against the library's own encoding. All texts are made up for the tests."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import token_files
from shelfwatch.session import scratch_path

END = 2
TEXTS = ["Plain words, plain WORDS; plain\twords!\n\nplain", None, "", " \n ", "it's the DOG'S life... isn't it?",
         "Été café, CAFÉ. İstanbul Kelvin ΟΣ", "a<|endoftext|>b <|ENDOFTEXT|> c",
         "x1y2,3.4 (a+b)=c [d]_e ~f~  g h", "ab\x00c \x1f d", "日本語, مرحبا \U0001f600!", "word, " * 9_000]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def library_ids(model, text):
    found = token_files.word_tokenizer(model).library.encode(text or "", add_special_tokens=False)
    return np.array([*found.ids, END], dtype="<u4").tobytes()


@pytest.mark.parametrize("segment_ids", [7, 1 << 20])
def test_ids_places_and_checksums_equal_the_library(spark, model, segment_ids):
    rows = [(i * 3, text, "clash") for i, text in reversed(list(enumerate(TEXTS)))] + [(3, TEXTS[1], "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(docs, model, path, END, segment_ids)
    got = (token_files.read_tokens(spark, path).withColumn("crc", F.crc32("ids")).orderBy("start").collect())
    wanted, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = library_ids(model, text)
        wanted.append((doc_id, start, ids, zlib.crc32(ids)))
        start += len(ids) // 4
    assert [(r.doc_id, r.start, bytes(r.ids), r.crc) for r in got] == wanted


def test_an_empty_table_stores_nothing(spark, model):
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), model, path)
    assert token_files.read_tokens(spark, path).count() == 0


def test_words_survive_a_full_cache(model, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(token_files, "CACHED_WORDS", 5)
    tokenizer = token_files.WordTokenizer(model)
    for _ in range(3):
        for text in TEXTS:
            assert tokenizer.encode(pa.array([text], pa.string()), END)[0].tobytes() == library_ids(model, text)


def test_marks_between_letters_and_slices_of_a_column(model):
    import pyarrow as pa
    texts = ["left out", "left-hand,RIGHT_side;(the)end!'s don!'t a--b", "straße,÷é.x ≠ a≠b", None, "<|pad|> A,b <| C"]
    got = token_files.WordTokenizer(model).encode(pa.array(texts, pa.string()).slice(1), END)
    assert [x.tobytes() for x in got] == [library_ids(model, text) for text in texts[1:]]


def test_reading_does_not_shuffle_the_segments(spark, model):
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model, path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the segments were large
    try:
        plan = token_files.read_tokens(spark, path)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not re.search(r"hashpartitioning\(shard#\d+L?, segment#", plan)
