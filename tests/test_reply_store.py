"""The reply store: what was paid for is never asked for again. Prompts are made up for the tests."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import enrich
from shelfwatch.plans import pipelines
from shelfwatch.sources.reply_store import ReplyStore
from table_checks import assert_same_rows


def logged_model(log, fails=(), dies_at=None):
    """Answers in upper case and notes each call in a file, in whatever process it runs."""
    log = str(log)

    def model(prompt):
        with open(log, "a", encoding="utf-8") as f:
            f.write(prompt + "\n")
        if prompt == dies_at:
            os._exit(1)
        if prompt in fails:
            raise RuntimeError("model unavailable")
        return prompt.upper()

    return model


def calls(log):
    return Counter(log.read_text(encoding="utf-8").splitlines()) if log.exists() else Counter()


def requests(spark, prompts):
    return spark.createDataFrame([(i, "summary", p) for i, p in enumerate(prompts)], "id long, kind string, prompt string")


def answers(store, asked, model):
    return {r.id: (r.text, r.status) for r in store.answer(asked, model, enrich.FALLBACKS).collect()}


def test_a_job_that_dies_asks_only_for_what_it_had_not_committed(spark, tmp_path):
    prompts = [f"prompt {i}" for i in range(40)]
    asked, store = requests(spark, prompts), ReplyStore(spark, str(tmp_path), calls_per_commit=8, parallel_calls=2)
    log = tmp_path / "log"
    with pytest.raises(Exception):
        answers(store, asked, logged_model(log, dies_at="prompt 13"))
    committed = {r.reply.lower() for r in store.saved().collect()}
    before = calls(log)
    assert "prompt 13" not in committed
    model = logged_model(log)
    assert answers(store, asked, model) == {i: (p.upper(), "ok") for i, p in enumerate(prompts)}
    again = calls(log) - before
    assert set(again) == set(prompts) - committed and set(again.values()) == {1}
    answers(ReplyStore(spark, str(tmp_path)), asked, model)
    assert calls(log) == before + again


def test_many_prompts_need_no_more_jobs_and_finished_tasks_outlive_a_crash(spark, tmp_path):
    def jobs(name, count):
        spark.sparkContext.setJobGroup(name, name)
        answers(ReplyStore(spark, str(tmp_path / name), calls_per_commit=8), requests(spark, [f"{name} {i}" for i in range(count)]), str.upper)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    assert jobs("many", 400) <= jobs("few", 8) + 3

    log = tmp_path / "log"
    note = logged_model(log)

    def dies_late(prompt):
        if len(log.read_text().splitlines() if log.exists() else []) >= 100:
            os._exit(1)
        return note(prompt)
    store = ReplyStore(spark, str(tmp_path / "late"), calls_per_commit=8)
    with pytest.raises(Exception):
        answers(store, requests(spark, [f"late {i}" for i in range(400)]), dies_late)
    assert 100 - 2 * 8 <= store.saved().count() <= calls(log).total()


def test_equal_prompts_share_a_call_and_failures_are_tried_again(spark, tmp_path):
    asked = requests(spark, ["same", "same", None, "bad", "", "same"])
    store = ReplyStore(spark, str(tmp_path))
    first = logged_model(tmp_path / "log", fails=("bad",))
    none = (enrich.FALLBACK_SUMMARY, "empty")
    assert answers(store, asked, first) == {0: ("SAME", "ok"), 1: ("SAME", "ok"), 2: none, 4: ("", "ok"), 5: ("SAME", "ok"),
                                            3: (enrich.FALLBACK_SUMMARY, "error")}
    assert calls(tmp_path / "log") == {"same": 1, "bad": 1, "": 1}
    assert [(r.attempts, "unavailable" in r.error) for r in store.failed().collect()] == [(1, True)]
    second = logged_model(tmp_path / "second")
    assert answers(store, asked, second)[3] == ("BAD", "ok")
    assert calls(tmp_path / "second") == {"bad": 1} and store.failed().isEmpty()


def test_no_requests_need_no_model(spark, tmp_path):
    store = ReplyStore(spark, str(tmp_path))
    assert answers(store, requests(spark, [None]).where("id < 0"), None) == {}
    assert answers(store, requests(spark, [None]), None) == {0: (enrich.FALLBACK_SUMMARY, "empty")}


def test_archive_texts_equal_their_sql_and_resume(spark, odd, sf0001, tmp_path):
    for tables in (sf0001, odd):
        assert_same_rows(pipelines.enrich_archive(spark, tables), tables, pipelines.ENRICH_ARCHIVE_SQL)
    model = logged_model(tmp_path / "log")
    replies, errors = str(tmp_path / "replies"), str(tmp_path / "errors")
    rows = pipelines.enrich_archive(spark, sf0001, model, replies, errors)
    asked = calls(tmp_path / "log")
    assert set(asked.values()) == {1} and spark.read.parquet(errors).isEmpty()
    assert sorted(rows.collect()) == sorted(pipelines.enrich_archive(spark, sf0001, model, replies, errors).collect())
    assert calls(tmp_path / "log") == asked


FIELDS = [("rating", [None, 1.5, 2.0]), ("title", [None, "", "A", "a"]), ("author", [None, "B", "Z"]),
          ("date", [None, "1999", "2001"]), ("genres", [None, [], [None], ["a"], ["a", "b"], ["b"]])]


@pytest.mark.parametrize("field,values", FIELDS, ids=[f for f, _ in FIELDS])
def test_tied_elements_are_told_apart_field_by_field(spark, field, values):
    def element(value):
        book = {"id": 1, "title": "T", "author": "A", "description": None, "genres": ["x"], "rating": 3.0, "date": "d"}
        book[field] = value
        for later, _ in FIELDS[[f for f, _ in FIELDS].index(field) + 1:]:  # later fields point the other way
            book[later] = None if value != values[0] else {"genres": ["zz"], "rating": 9.0}.get(later, "zz")
        return ("list=7/year=2026/week=45/2026-11-02.json", 7, None, book, [])
    schema = ("file_key string, list_id long, landed_at timestamp, book struct<id: long, title: string, author: string, "
              "description: string, genres: array<string>, rating: double, date: string>, reviews array<struct<text: string, likes: long>>")
    rows = [element(v) for v in values]
    for order in (rows, rows[::-1]):
        for at in range(len(rows) - 1):
            df = spark.createDataFrame([r for r in order if r in rows[at:]], schema).repartition(3)
            assert enrich.representative_elements(df).select(F.col("book")[field]).first()[0] == values[at]
