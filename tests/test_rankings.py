"""Rankings against their SQL statements, at sf0.01 and on the odd tables."""

from __future__ import annotations

from datetime import date

import pytest

from table_checks import assert_same_rows, duckdb_rows
from shelfwatch.operators import moving_windows
from shelfwatch.operators import rankings as ops
from shelfwatch.plans import rankings as jobs
from shelfwatch.plans.sql import window_rows_cte
from shelfwatch.sources.tables import read_table

CASES = [
    (jobs.week_window_appearances, jobs.WEEK_WINDOW_APPEARANCES_SQL),
    (jobs.count_appearances, jobs.COUNT_APPEARANCES_SQL),
    (jobs.max_title_per_book, jobs.MAX_TITLE_PER_BOOK_SQL),
    (jobs.top_books, jobs.TOP_BOOKS_SQL),
    (jobs.top_books_as_coded, jobs.TOP_BOOKS_AS_CODED_SQL),
    (jobs.distinct_books_per_genre, jobs.DISTINCT_BOOKS_PER_GENRE_SQL),
    (jobs.top_genres, jobs.TOP_GENRES_SQL),
    (jobs.top_books_per_list, jobs.TOP_BOOKS_PER_LIST_SQL),
    (jobs.top_authors, jobs.TOP_AUTHORS_SQL),
    (jobs.ranking_history, jobs.RANKING_HISTORY_SQL),
    (jobs.emerging_trend_detection, jobs.EMERGING_TREND_DETECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranking_matches_sql(spark, job, sql, folder, sf001, odd):
    tables = sf001 if folder == "sf0.01" else odd
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("as_of,weeks", [(date(2025, 1, 6), 5), (date(2026, 6, 15), 5),
                                         (date(2024, 3, 4), 8), (date(2025, 12, 29), 3)])
def test_top_books_other_windows(spark, sf001, as_of, weeks):
    apps = read_table(spark, sf001, "book_appearances")
    books = read_table(spark, sf001, "book_data")
    sql = jobs._top_books_sql(window_rows_cte(as_of, weeks), 10)
    assert_same_rows(ops.top_books(apps, books, as_of, weeks, 10), sf001, sql)


def test_window_crosses_year_end_with_week_53(spark):
    rows = [(i, y, w, 1) for i, (y, w) in enumerate(
        [(2020, 50), (2020, 51), (2020, 52), (2020, 53), (2021, 1), (2021, 2), (2021, 3)])]
    df = spark.createDataFrame(rows, "id long, year int, week int, list_id long")
    from shelfwatch.operators.windows import window_appearances, window_appearances_as_coded
    got = sorted(r.id for r in window_appearances(df, date(2021, 1, 11), 5).collect())
    assert got == [1, 2, 3, 4, 5]
    coded = sorted(r.id for r in window_appearances_as_coded(df, date(2021, 1, 11), 5).collect())
    assert coded == [4, 5]


def test_ties_break_by_id_and_unknown_ids_leave_gaps(spark):
    apps = spark.createDataFrame(
        [(i, 2024, 10, 1) for i in range(1, 13)] + [(None, 2024, 10, 1)] * 5,
        "id long, year int, week int, list_id long")
    books = spark.createDataFrame(
        [(i, f"t{i}") for i in range(1, 13) if i != 2] + [(3, None), (4, None), (4, "same"),
                                                         (5, "same")],
        "id long, title string")
    got = ops.top_books(apps, books, date(2024, 3, 4), 5, 10).orderBy("rank").collect()
    assert [r.rank for r in got] == [1, 3, 4, 5, 6, 7, 8, 9, 10]
    assert [r.id for r in got] == [1, 3, 4, 5, 6, 7, 8, 9, 10]
    assert got[1].title == "t3"
    assert got[2].title == "t4"
    assert got[3].title == "t5"


@pytest.mark.parametrize("weeks", [1, 5, 104])
def test_ranking_history_equals_single_runs(spark, sf001, weeks):
    first, last = date(2025, 12, 22), date(2026, 2, 2)
    sql = jobs._ranking_history_sql(first, last, weeks, 10, 20)
    assert_same_rows(jobs.ranking_history(spark, sf001, first, last, weeks), sf001, sql)
    apps, books = (read_table(spark, sf001, name) for name in ("book_appearances", "book_data"))
    hist = moving_windows.ranking_history(apps, books, first, last, weeks).where("as_of = '2026-01-05'").collect()
    assert ({(r.rank, r.id, r.title, r["count"]) for r in hist if r.kind == "book"}
            == {tuple(r) for r in ops.top_books(apps, books, date(2026, 1, 5), weeks).collect()})
    assert ({(r.rank, r.genre, r["count"]) for r in hist if r.kind == "genre"}
            == {tuple(r) for r in ops.top_genres(apps, books, date(2026, 1, 5), weeks).collect()})


def test_a_window_over_gaps_ties_and_empty_weeks(spark):
    apps = spark.createDataFrame([(2, 2026, 1, 1), (1, 2026, 1, 1), (1, 2026, 4, 1), (None, 2026, 2, 1)],
                                 "id long, year int, week int, list_id long")
    books = spark.createDataFrame([(1, "one", ["a", "a"]), (2, "two", ["a", None]), (2, "two", None)],
                                  "id long, title string, genres array<string>")
    rows = moving_windows.ranking_history(apps, books, date(2026, 1, 1), date(2026, 2, 2), 2, 1).collect()
    got = sorted((str(r.as_of), r.kind, r.rank, r.id or r.genre, r["count"]) for r in rows)
    assert got == [(day, *row) for day, books_held in [("2025-12-29", 2), ("2026-01-05", 2), ("2026-01-19", 1), ("2026-01-26", 1)]
                   for row in [("book", 1, 1, 1), ("genre", 1, "a", books_held)]]


def test_flagship_known_answer(spark, sf001):
    cols, rows = duckdb_rows(sf001, jobs.TOP_BOOKS_SQL)
    assert len(rows) >= 1
    got = jobs.top_books(spark, sf001).orderBy("rank").collect()
    assert [tuple(r) for r in got] == sorted(rows)
