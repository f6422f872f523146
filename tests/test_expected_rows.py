"""Snapshot and Silver jobs on small tables whose results are written out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from shelfwatch import schemas
from shelfwatch.operators import silver as ops
from shelfwatch.operators import snapshots as snap


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def appearances(spark):
    """Book 1 is listed in 2020-W52, W53, 2021-W01 and W03; book 2 in 2020-W53 and 2021-W01."""
    return spark.createDataFrame(
        [(1, 2020, 52, 7), (1, 2020, 53, 7), (1, 2021, 1, 7), (1, 2021, 3, 8), (2, 2020, 53, 7),
         (2, 2021, 1, 8), (2, 2021, 1, 8), (None, 2021, 1, 7)],
        "id long, year int, week int, list_id long")


@pytest.fixture(scope="module")
def books(spark):
    return spark.createDataFrame(
        [(1, "A", ["x", "y"]), (1, "B", ["x"]), (2, "C", ["x", None]), (None, "N", ["x"])],
        "id long, title string, genres array<string>")


def elements(spark, rows):
    """``rows``: (book id, list id, reviews), all of the run of Monday 2026-11-02."""
    book = {"title": "T", "author": "A", "description": "", "genres": [], "rating": None, "date": ""}
    return spark.createDataFrame(
        [(f"1bronze/list={lst}/year=2026/week=45/2026-11-02.json", lst, datetime(2026, 11, 2),
          {**book, "id": i}, reviews) for i, lst, reviews in rows], schemas.SNAPSHOT_RECORDS)


def test_weeks_on_list(appearances):
    assert rows_of(ops.weeks_on_list(appearances)) == [
        (1, 2020, 52, 2021, 3, 4, 2, 4), (2, 2020, 53, 2021, 1, 2, 2, 3)]


def test_streaks_run_through_week_53(appearances):
    assert rows_of(ops.longest_streaks(appearances)) == [(1, 3, 2020, 52, 1), (2, 2, 2020, 53, 2)]


def test_new_and_returning_books(appearances):
    assert rows_of(ops.new_entries_per_week(appearances)) == [
        (2020, 52, 1, 1, 0), (2020, 53, 2, 1, 1), (2021, 1, 2, 0, 2), (2021, 3, 1, 0, 1)]


def test_list_churn_compares_with_the_week_before_only(appearances):
    assert rows_of(ops.list_churn(appearances)) == [
        (7, 2020, 52, 1, None, None, None), (7, 2020, 53, 2, 1, 1, 0), (7, 2021, 1, 1, 2, 0, 1),
        (8, 2021, 1, 1, None, None, None), (8, 2021, 3, 1, None, None, None)]


def test_genre_trend_counts_each_book_once(appearances, books):
    assert rows_of(ops.genre_weekly_trend(appearances, books)) == [
        (2020, 52, "x", 1), (2020, 52, "y", 1), (2020, 53, "x", 2), (2020, 53, "y", 1),
        (2021, 1, "x", 2), (2021, 1, "y", 1), (2021, 3, "x", 1), (2021, 3, "y", 1)]


def test_title_changes_and_quality_report(appearances, books):
    assert rows_of(ops.title_changes(books)) == [(1, ["A", "B"], 2)]
    assert rows_of(ops.silver_quality_report(books, appearances)) == [
        ("book_appearances", "null_id", 1), ("book_appearances", "orphan_ids", 0),
        ("book_appearances", "repeated_rows", 1), ("book_data", "multi_version_ids", 1),
        ("book_data", "null_id", 1), ("book_data", "repeated_rows", 0)]


def test_review_stats_skip_blank_reviews(spark):
    records = elements(spark, [(1, 7, [("good", 3), ("good", 5), (" ", 9)]), (1, 8, [("bad", None)]),
                               (2, 7, None)])
    assert rows_of(snap.review_stats(records)) == [(1, 2, 2, 1, 5), (2, 1, 0, 0, None)]


def test_reconciling_a_week_finds_missing_and_extra_facts(spark):
    facts = spark.createDataFrame([(1, 2026, 45, 7), (3, 2026, 45, 7)],
                                  "id long, year int, week int, list_id long")
    records = elements(spark, [(1, 7, []), (2, 7, [])])
    assert rows_of(ops.reconcile_silver_weeks(facts, records)) == [(2026, 45, 2, 2, 1, 1)]


def test_only_texts_with_material_are_redone(spark):
    dimension = spark.createDataFrame(
        [(1, "Sin reseñas", "Sin descripción"), (2, "Sin reseñas", "ok")],
        "id long, ai_reviews_summary string, ai_description string")
    records = elements(spark, [(1, 7, [("good", 3)]), (2, 7, [])])
    assert rows_of(ops.enrichment_redo_candidates(dimension, records)) == [(1, "summary", 1)]
