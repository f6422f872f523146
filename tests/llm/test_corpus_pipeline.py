"""Training and every stage of the corpus pipeline on small tables made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwatch.llm import toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta", "vo", "ri") for b in ("ra", "den", "lis", "mo", "pek", "tu", "gal")]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """300 texts, a third of them with one of two invented insults, and odd ones."""
    root = str(tmp_path_factory.mktemp("tables"))
    insults = ("xqzgruk", "zzworbik")
    texts = [prose(i, 40) + (f" {insults[i % 2]} " if i % 3 == 0 else " ") + prose(i + 1000, 40) for i in range(300)]
    item = prose(5000, 30)
    shared = "A line that many documents hold in common"
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, texts[1]), (1004, texts[1].replace(" ", "  ", 1)),
           (1005, prose(6000, 40) + " " + item + " " + prose(6001, 40)), (1006, prose(7000, 9000)),
           (1007, prose(6, 60) + "\n" + shared), (1008, shared + "\n" + prose(7, 60))]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in [*enumerate(texts), *odd]]
    frames = {"documents": spark.createDataFrame(rows, DOCS),
              "labels": spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(250)], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")}
    for name, df in frames.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def test_training_separates_unseen_texts_and_handles_empty_tables(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.train(docs, labels.unionByName(labels))
    unseen = toxicity.score_texts(docs.where("doc_id BETWEEN 250 AND 299"), model)
    assert unseen.where((F.col("predicted") == 1) != (F.col("doc_id") % 3 == 0)).isEmpty()
    for none in (toxicity.train(docs, labels.where("false")), toxicity.train(docs.where("false"), labels)):
        assert toxicity.score_texts(docs, none).where("predicted = 1 OR score IS NULL").isEmpty()


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, tables)
        if name != "encoding":
            assert kept.columns == docs.columns
        left[name] = (ids(docs), ids(kept))
        assert stage(spark, docs.where("false"), tables).isEmpty()
        if name == "line dedup":
            assert kept.where("doc_id = 1008 AND text LIKE 'A line%'").isEmpty()
            assert not kept.where("doc_id = 1007 AND text LIKE '%A line%'").isEmpty()
        docs = kept.checkpoint()
    gone = {name: before - after for name, (before, after) in left.items()}
    assert gone["toxicity"] == {i for i in range(300) if i % 3 == 0}
    assert gone["line dedup"] == gone["encoding"] == set()
    assert gone["near duplicates"] >= {1003, 1004} or gone["near duplicates"] >= {1001, 1002}
    assert gone["decontamination"] == {1005}
    assert docs.where("n_tokens <> size(ids)").isEmpty()
