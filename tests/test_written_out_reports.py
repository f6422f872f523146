"""Reports over rankings and snapshot files on small tables whose results are written out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shelfwatch import schemas
from shelfwatch.operators import gold, rankings
from shelfwatch.operators import snapshots as snap

AS_OF = date(2021, 1, 6)  # with two weeks: 2020-W53 and 2021-W01


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def records(spark, rows):
    """``rows``: (file key, list id, landing time, book id)."""
    book = {"title": "T", "author": "A", "description": "", "genres": [], "rating": None, "date": ""}
    return spark.createDataFrame([(key, lst, landed, {**book, "id": i}, []) for key, lst, landed, i in rows],
                                 schemas.SNAPSHOT_RECORDS)


@pytest.fixture(scope="module")
def appearances(spark):
    return spark.createDataFrame(
        [(1, 2020, 52, 7), (1, 2020, 53, 7), (1, 2021, 1, 7), (1, 2021, 3, 8), (2, 2020, 53, 7),
         (2, 2021, 1, 8), (2, 2021, 1, 8), (3, 2021, 1, 8), (None, 2021, 1, 7)],
        "id long, year int, week int, list_id long")


def test_top_books_of_each_list(appearances):
    assert rows_of(rankings.top_books_per_list(appearances, AS_OF, 2, 1)) == [(7, 1, 1, 2), (8, 1, 2, 2)]
    assert rows_of(rankings.top_books_per_list(appearances, AS_OF, 2, 9)) == [
        (7, 1, 1, 2), (7, 2, 2, 1), (8, 1, 2, 2), (8, 2, 3, 1)]


def test_an_author_is_the_greatest_name_of_a_book(spark, appearances):
    books = spark.createDataFrame([(1, "Ann"), (1, "Zoe"), (2, "Ann"), (3, None), (None, "Zoe")], "id long, author string")
    assert rows_of(rankings.top_authors(appearances, books, AS_OF, 2, 5)) == [(1, "Ann", 3, 1), (2, "Zoe", 2, 1)]
    assert rows_of(rankings.top_authors(appearances, books, AS_OF, 2, 1)) == [(1, "Ann", 3, 1)]


def test_stored_runs_against_their_recomputation(spark, appearances):
    runs = spark.createDataFrame([(1, date(2021, 1, 4), 2), (2, date(2021, 1, 18), 1)], schemas.TABLES["ranking_runs"])
    stored = spark.createDataFrame(
        [(1, 1, 2, "C", 3), (1, 2, 9, "X", 1), (1, 2, 1, "B", 5), (1, 2, 1, "B", 2), (1, 3, 3, "D", 4), (1, 4, 5, "E", 1)],
        schemas.TABLES["book_rankings"])
    books = spark.createDataFrame([(1, "B"), (2, "C"), (3, "D")], "id long, title string")
    assert rows_of(gold.audit_gold_runs(runs, stored, appearances, books, 10)) == [
        (1, 1, 2, 3, 2, 3, True), (1, 2, 1, 2, 1, 2, True), (1, 3, 3, 4, 3, 1, False), (1, 4, 5, 1, None, None, False),
        (2, 1, None, None, 1, 1, False)]


def test_new_books_ignore_null_ids(spark):
    key = "1bronze/list={}/year=2026/week=45/2026-11-0{}.json".format
    landed = datetime(2026, 11, 5)
    found = records(spark, [(key(7, 3), 7, landed, 1), (key(7, 3), 7, landed, 1), (key(8, 2), 8, landed, 1),
                            (key(7, 3), 7, landed, 2), (key(7, 3), 7, landed, None)])
    known = spark.createDataFrame([(2,), (None,)], "id long")
    assert rows_of(snap.new_books(found, known)) == [(1, date(2026, 11, 2), 3, 2)]


def test_late_files_count_from_the_end_of_their_week(spark):
    key = "1bronze/list={}/year=2026/week=45/2026-11-0{}.json".format
    found = records(spark, [
        (key(1, 2), 1, datetime(2026, 11, 16), 1),  # exactly seven days after the week's end
        (key(2, 2), 2, datetime(2026, 11, 16, 0, 0, 1), 1),
        (key(3, 2), 3, datetime(2026, 11, 30), 1), (key(3, 2), 3, datetime(2026, 11, 10), 2),
        (key(4, 8), 4, datetime(2026, 11, 20, 6), 1)])
    assert rows_of(snap.late_snapshots(found, 7)) == [
        (key(2, 2), date(2026, 11, 2), datetime(2026, 11, 16, 0, 0, 1), 7),
        (key(4, 8), date(2026, 11, 8), datetime(2026, 11, 20, 6), 11)]


def test_files_of_another_year_or_an_unpadded_week_are_misfiled(spark):
    old, new = (f"1bronze/list=7/year={y}/week=01/2024-12-30.json" for y in (2024, 2025))
    short, padded = (f"1bronze/list=7/year=2025/week={w}/2025-01-27.json" for w in ("5", "05"))
    early, late = datetime(2025, 2, 1), datetime(2025, 2, 2)
    found = records(spark, [(old, 7, late, 1), (old, 7, early, 1), (short, 7, late, 1), (padded, 7, late, 1)])
    assert rows_of(snap.snapshot_file_index(found)) == sorted([
        (old, 7, date(2024, 12, 30), 2024, 1, 2025, 1, new, True, 2, early),
        (short, 7, date(2025, 1, 27), 2025, 5, 2025, 5, padded, True, 1, late),
        (padded, 7, date(2025, 1, 27), 2025, 5, 2025, 5, padded, False, 1, late)], key=str)
