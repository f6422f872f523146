"""Demand reports and Silver repairs on small tables made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from itertools import combinations

import pytest

from shelfwatch import schemas
from shelfwatch.operators import demand, enrich, week_summaries
from shelfwatch.plans import demand as jobs
from shelfwatch.plans import pipelines
from shelfwatch.sources.silver_store import SilverStore
from table_checks import assert_same_rows

AS_OF = date(2021, 1, 4)  # 2021-W01, after 2020-W53


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def appearances(spark):
    return spark.createDataFrame(
        [(1, 2020, 53, 7), (1, 2021, 1, 7), (1, 2021, 1, 7), (2, 2021, 1, 8), (2, 2020, 52, 8),
         (3, 2020, 52, 7), (None, 2021, 1, 7)], schemas.TABLES["book_appearances"])


@pytest.fixture(scope="module")
def books(spark):
    return spark.createDataFrame(
        [(1, "A", "Ann", 4.0, None, "Sin reseñas", "Sin descripción", ["x", "y"]),
         (1, "B", "Ann", None, "2019", "Good", "Sin descripción", ["z", "x", None]),
         (2, "C", None, None, None, None, None, None),
         (2, "C", None, None, None, None, None, None),
         (3, None, "Ann", None, None, "Sin reseñas", None, ["x"]),
         (None, "N", "N", 1.0, None, None, None, ["x"])],
        "id long, title string, author string, rating double, pub_date string, "
        "ai_reviews_summary string, ai_description string, genres array<string>")


def test_demand_change(appearances, books):
    assert rows_of(demand.demand_change(appearances, books, AS_OF, 1)) == [
        ("author", "Ann", 1, 1, 0), ("book", "1", 1, 1, 0), ("book", "2", 1, 0, 1),
        ("genre", "x", 1, 1, 0), ("genre", "y", 1, 1, 0), ("genre", "z", 1, 1, 0)]


def test_buyer_report(appearances, books):
    assert rows_of(demand.buyer_report(appearances, books, AS_OF, 2)) == [
        (1, 1, "B", "Ann", ["x", "z", "y"], "Good", "Sin descripción", 3, 2, 1),
        (2, 2, "C", None, [], None, None, 1, 1, 2)]


def test_repair_keeps_one_row_per_book_and_can_run_again(spark, appearances, books, scratch):
    store = SilverStore(spark, scratch)
    store.replace_all(books, appearances)
    want = [(1, "B", "Ann", 4.0, "2019", "Good", "Sin descripción", ["x", "z", "y"]),
            (2, "C", None, None, None, None, None, []),
            (3, None, "Ann", None, None, "Sin reseñas", None, ["x"])]
    for _ in range(2):
        assert rows_of(pipelines.repair_silver(store).select(
            "id", "title", "author", "rating", "pub_date", "ai_reviews_summary", "ai_description",
            "genres")) == want
        assert store.facts().count() == 5


def test_redo_replaces_only_fallbacks_whose_call_succeeds(spark, appearances, books, scratch):
    def model(prompt: str) -> str:
        if prompt.startswith(enrich.DESCRIPTION_INSTRUCTION):
            raise RuntimeError("no answer")
        return "New"

    book = {"id": 1, "title": "A", "author": "", "description": "About", "genres": [], "rating": None, "date": ""}
    records = spark.createDataFrame(
        [("1bronze/list=7/year=2021/week=01/2021-01-04.json", 7, datetime(2021, 1, 4), b,
          [{"text": "Nice", "likes": 2}]) for b in (book, {**book, "id": 3, "description": ""}, None)],
        schemas.SNAPSHOT_RECORDS)
    store = SilverStore(spark, scratch)
    store.replace_all(books, appearances)
    assert rows_of(pipelines.redo_enrichment(store, records, model)) == [
        (1, "description", 2, "error", "Sin descripción"), (1, "summary", 1, "ok", "New"),
        (3, "summary", 1, "ok", "New")]
    assert rows_of(store.dimension().select("id", "ai_reviews_summary", "ai_description")) == [
        (1, "Good", "Sin descripción"), (1, "New", "Sin descripción"), (2, None, None), (2, None, None),
        (3, "New", None), (None, None, None)]


def test_list_overlap_counts_books_that_all_lists_share(spark, sf001):
    assert_same_rows(jobs.list_overlap(spark, sf001), sf001, jobs.LIST_OVERLAP_SQL)
    lists = {a: {0, 1} | {i for i in range(2, 40) if (i * a) % 5 < 2} for a in range(1, 12)}
    rows = spark.createDataFrame([(i, 2021, 1, a) for a, ids in lists.items() for i in ids],
                                 schemas.TABLES["book_appearances"])
    want = sorted((-len(lists[a] & lists[b]), a, b) for a, b in combinations(lists, 2))[:5]
    assert rows_of(demand.list_overlap(rows, AS_OF, 1, 5)) == [
        (r, a, b, -n) for r, (n, a, b) in enumerate(want, 1)]


def test_window_summaries_stay_within_their_error(spark):
    error, k = 0.05, 3
    weeks = [(2020, 52), (2020, 53), (2021, 1), (2021, 3), (2021, 53)]  # 2021 has no week 53
    data = [(i, y, w, n) for y, w in weeks for i in range(1, 60) for n in range(60 // (i + w % 3))]
    found = week_summaries.summarize_weeks(
        spark.createDataFrame(data, schemas.TABLES["book_appearances"]), k, error)
    assert found.count() < 4 * 59
    got = week_summaries.top_books_of_windows(found, 2, k).collect()
    ends = {(2020, 52): [weeks[0]], (2020, 53): weeks[:2], (2021, 1): weeks[1:3], (2021, 3): [weeks[3]]}
    assert {(r.end_year, r.end_week) for r in got} == set(ends)
    for end, inside in ends.items():
        rows = sorted((r for r in got if (r.end_year, r.end_week) == end), key=lambda r: r.rank)
        window = [i for i, y, w, _ in data if (y, w) in inside]
        exact = {i: window.count(i) for i in set(window)}
        assert [r.rank for r in rows] == [1, 2, 3]
        assert all(abs(r.appearances_estimate - exact[r.id]) <= error * len(window) for r in rows)
        left = max(n for i, n in exact.items() if i not in {r.id for r in rows})
        assert left <= min(exact[r.id] for r in rows) + 2 * error * len(window)
