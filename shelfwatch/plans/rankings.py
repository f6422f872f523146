"""Ranking jobs over the Silver tables of a table folder.

Each job takes ``(spark, tables_dir)`` plus parameters with defaults and
returns a DataFrame. Next to each job is a SQL statement computing the same
rows over the tables registered as views, used by the tests as a second,
independent statement of the result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import moving_windows
from shelfwatch.operators import rankings as ops
from shelfwatch.operators import windows
from shelfwatch.operators.trends import emerging_trends
from shelfwatch.plans import params as P
from shelfwatch.plans.sql import window_rows_cte
from shelfwatch.sources.tables import read_table


def _silver(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "book_appearances"),
            read_table(spark, tables_dir, "book_data"))


# --- week_window_appearances ------------------------------------------------

def week_window_appearances(spark: SparkSession, tables_dir: str,
                            as_of: date = P.DEFAULT_AS_OF,
                            weeks: int = P.DEFAULT_WEEKS) -> DataFrame:
    """Appearance rows in the trailing ``weeks`` ISO weeks ending with as_of's week."""
    appearances = read_table(spark, tables_dir, "book_appearances")
    return windows.window_appearances(appearances, as_of, weeks)


WEEK_WINDOW_APPEARANCES_SQL = (
    "WITH " + window_rows_cte(P.DEFAULT_AS_OF, P.DEFAULT_WEEKS)
    + " SELECT id, year, week, list_id FROM win")


# --- count_appearances ------------------------------------------------------

def count_appearances(spark: SparkSession, tables_dir: str,
                      as_of: date = P.DEFAULT_AS_OF,
                      weeks: int = P.DEFAULT_WEEKS) -> DataFrame:
    """Window rows per book id, repeats included."""
    appearances = read_table(spark, tables_dir, "book_appearances")
    return ops.count_appearances(windows.window_appearances(appearances, as_of, weeks))


COUNT_APPEARANCES_SQL = (
    "WITH " + window_rows_cte(P.DEFAULT_AS_OF, P.DEFAULT_WEEKS)
    + " SELECT id, COUNT(*) AS appearances FROM win GROUP BY id")


# --- max_title_per_book -----------------------------------------------------

def max_title_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest title of every book id in the dimension."""
    return ops.max_title_per_book(read_table(spark, tables_dir, "book_data"))


MAX_TITLE_PER_BOOK_SQL = (
    "SELECT id, MAX(title) AS title FROM book_data WHERE id IS NOT NULL GROUP BY id")


# --- top_books --------------------------------------------------------------

def top_books(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
              weeks: int = P.DEFAULT_WEEKS, k: int = P.TOP_BOOKS) -> DataFrame:
    """The k books with the most appearances in the trailing window, with titles."""
    appearances, books = _silver(spark, tables_dir)
    return ops.top_books(appearances, books, as_of, weeks, k)


def _top_books_sql(window_cte: str, k: int) -> str:
    return (
        "WITH " + window_cte
        + ", cnt AS (SELECT id, COUNT(*) AS appearances FROM win GROUP BY id)"
        ", top AS (SELECT id, appearances, CAST(ROW_NUMBER() OVER "
        "(ORDER BY appearances DESC, id ASC) AS INTEGER) AS rnk FROM cnt)"
        ", titles AS (SELECT id, MAX(title) AS title FROM book_data "
        "WHERE id IS NOT NULL GROUP BY id)"
        f" SELECT top.rnk AS rank, top.id, titles.title, top.appearances FROM top "
        f"JOIN titles ON top.id = titles.id WHERE top.rnk <= {k}")


TOP_BOOKS_SQL = _top_books_sql(window_rows_cte(P.DEFAULT_AS_OF, P.DEFAULT_WEEKS), P.TOP_BOOKS)


# --- top_books_as_coded -----------------------------------------------------

def top_books_as_coded(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
                       weeks: int = P.DEFAULT_WEEKS, k: int = P.TOP_BOOKS) -> DataFrame:
    """The book ranking over the original six-week, same-year window."""
    appearances, books = _silver(spark, tables_dir)
    return ops.top_books_as_coded(appearances, books, as_of, weeks, k)


def _as_coded_cte(as_of: date, weeks: int) -> str:
    d = as_of.isoformat()
    return (
        "win AS (SELECT id, year, week, list_id FROM book_appearances "
        f"WHERE id IS NOT NULL AND year = CAST(isoyear(DATE '{d}') AS INTEGER) "
        f"AND week BETWEEN CAST(week(DATE '{d}') AS INTEGER) - {weeks} "
        f"AND CAST(week(DATE '{d}') AS INTEGER))")


TOP_BOOKS_AS_CODED_SQL = _top_books_sql(_as_coded_cte(P.DEFAULT_AS_OF, P.DEFAULT_WEEKS),
                                        P.TOP_BOOKS)


# --- distinct_books_per_genre and top_genres --------------------------------

def distinct_books_per_genre(spark: SparkSession, tables_dir: str,
                             as_of: date = P.DEFAULT_AS_OF,
                             weeks: int = P.DEFAULT_WEEKS) -> DataFrame:
    """Distinct books per genre with an appearance in the window."""
    appearances, books = _silver(spark, tables_dir)
    return ops.distinct_books_per_genre(appearances, books, as_of, weeks)


_GENRE_COUNTS_SQL = (
    "WITH " + window_rows_cte(P.DEFAULT_AS_OF, P.DEFAULT_WEEKS)
    + ", ids AS (SELECT DISTINCT id FROM win)"
    ", pairs AS (SELECT DISTINCT b.id, g.genre FROM book_data b, "
    "UNNEST(b.genres) AS g(genre) WHERE b.id IS NOT NULL AND g.genre IS NOT NULL)"
    ", gc AS (SELECT genre, COUNT(*) AS books FROM ids JOIN pairs ON ids.id = pairs.id "
    "GROUP BY genre)")

DISTINCT_BOOKS_PER_GENRE_SQL = _GENRE_COUNTS_SQL + " SELECT genre, books FROM gc"


def top_genres(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
               weeks: int = P.DEFAULT_WEEKS, k: int = P.TOP_GENRES) -> DataFrame:
    """The k genres with the most distinct books appearing in the window."""
    appearances, books = _silver(spark, tables_dir)
    return ops.top_genres(appearances, books, as_of, weeks, k)


TOP_GENRES_SQL = (
    _GENRE_COUNTS_SQL
    + ", ranked AS (SELECT genre, books, CAST(ROW_NUMBER() OVER "
    "(ORDER BY books DESC, genre ASC) AS INTEGER) AS rnk FROM gc)"
    f" SELECT rnk AS rank, genre, books FROM ranked WHERE rnk <= {P.TOP_GENRES}")


# --- top_books_per_list -----------------------------------------------------

def top_books_per_list(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
                       weeks: int = P.DEFAULT_WEEKS, k: int = P.TOP_BOOKS) -> DataFrame:
    """Per list, the k books with the most window appearances on that list."""
    appearances = read_table(spark, tables_dir, "book_appearances")
    return ops.top_books_per_list(appearances, as_of, weeks, k)


TOP_BOOKS_PER_LIST_SQL = (
    "WITH " + window_rows_cte(P.DEFAULT_AS_OF, P.DEFAULT_WEEKS)
    + ", cnt AS (SELECT list_id, id, COUNT(*) AS appearances FROM win GROUP BY list_id, id)"
    ", ranked AS (SELECT list_id, id, appearances, CAST(ROW_NUMBER() OVER "
    "(PARTITION BY list_id ORDER BY appearances DESC, id ASC) AS INTEGER) AS rnk FROM cnt)"
    f" SELECT list_id, rnk AS rank, id, appearances FROM ranked WHERE rnk <= {P.TOP_BOOKS}")


# --- top_authors ------------------------------------------------------------

def top_authors(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
                weeks: int = P.DEFAULT_WEEKS, k: int = P.TOP_BOOKS) -> DataFrame:
    """The k authors whose books appeared most in the window."""
    appearances, books = _silver(spark, tables_dir)
    return ops.top_authors(appearances, books, as_of, weeks, k)


TOP_AUTHORS_SQL = (
    "WITH " + window_rows_cte(P.DEFAULT_AS_OF, P.DEFAULT_WEEKS)
    + ", cnt AS (SELECT id, COUNT(*) AS appearances FROM win GROUP BY id)"
    ", au AS (SELECT id, MAX(author) AS author FROM book_data "
    "WHERE id IS NOT NULL AND author IS NOT NULL GROUP BY id)"
    ", pa AS (SELECT au.author, SUM(cnt.appearances) AS appearances, COUNT(*) AS books "
    "FROM cnt JOIN au ON cnt.id = au.id GROUP BY au.author)"
    ", ranked AS (SELECT author, CAST(appearances AS BIGINT) AS appearances, books, "
    "CAST(ROW_NUMBER() OVER (ORDER BY appearances DESC, author ASC) AS INTEGER) AS rnk FROM pa)"
    f" SELECT rnk AS rank, author, appearances, books FROM ranked WHERE rnk <= {P.TOP_BOOKS}")


# --- ranking_history --------------------------------------------------------

def ranking_history(spark: SparkSession, tables_dir: str,
                    first: date = P.HISTORY_FIRST, last: date = P.HISTORY_LAST,
                    weeks: int = P.DEFAULT_WEEKS, k_books: int = P.TOP_BOOKS,
                    k_genres: int = P.TOP_GENRES) -> DataFrame:
    """Both rankings as of every Monday from ``first`` to ``last``, in one job."""
    appearances, books = _silver(spark, tables_dir)
    return moving_windows.ranking_history(appearances, books, first, last, weeks, k_books, k_genres)


def _ranking_history_sql(first: date, last: date, weeks: int, kb: int, kg: int) -> str:
    return (
        "WITH mondays AS (SELECT CAST(m AS DATE) AS as_of FROM range("
        f"DATE '{first.isoformat()}', DATE '{last.isoformat()}' + INTERVAL 1 DAY, "
        "INTERVAL 7 DAY) t(m))"
        ", wk AS (SELECT mondays.as_of, CAST(isoyear(CAST(mondays.as_of - 7 * CAST(i AS INTEGER) AS DATE)) AS INTEGER) AS y, "
        "CAST(week(CAST(mondays.as_of - 7 * CAST(i AS INTEGER) AS DATE)) AS INTEGER) AS w "
        f"FROM mondays, range({weeks}) t(i))"
        ", win AS (SELECT wk.as_of, a.id FROM book_appearances a JOIN wk "
        "ON a.year = wk.y AND a.week = wk.w WHERE a.id IS NOT NULL)"
        ", cnt AS (SELECT as_of, id, COUNT(*) AS c FROM win GROUP BY as_of, id)"
        ", rb AS (SELECT as_of, id, c, CAST(ROW_NUMBER() OVER (PARTITION BY as_of "
        "ORDER BY c DESC, id ASC) AS INTEGER) AS rnk FROM cnt)"
        ", titles AS (SELECT id, MAX(title) AS title FROM book_data WHERE id IS NOT NULL GROUP BY id)"
        ", ids AS (SELECT DISTINCT as_of, id FROM win)"
        ", pairs AS (SELECT DISTINCT b.id, g.genre FROM book_data b, UNNEST(b.genres) AS g(genre) "
        "WHERE b.id IS NOT NULL AND g.genre IS NOT NULL)"
        ", gc AS (SELECT ids.as_of, pairs.genre, COUNT(*) AS c FROM ids JOIN pairs "
        "ON ids.id = pairs.id GROUP BY ids.as_of, pairs.genre)"
        ", rg AS (SELECT as_of, genre, c, CAST(ROW_NUMBER() OVER (PARTITION BY as_of "
        "ORDER BY c DESC, genre ASC) AS INTEGER) AS rnk FROM gc)"
        " SELECT rb.as_of, 'book' AS kind, rb.rnk AS rank, rb.id, titles.title, "
        "CAST(NULL AS VARCHAR) AS genre, rb.c AS count FROM rb JOIN titles ON rb.id = titles.id "
        f"WHERE rb.rnk <= {kb}"
        " UNION ALL SELECT as_of, 'genre', rnk, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), "
        f"genre, c FROM rg WHERE rnk <= {kg}")


RANKING_HISTORY_SQL = _ranking_history_sql(P.HISTORY_FIRST, P.HISTORY_LAST, P.DEFAULT_WEEKS,
                                           P.TOP_BOOKS, P.TOP_GENRES)


# --- emerging_trend_detection -------------------------------------------------

TREND_RECENT_WEEKS = 4
TREND_BASELINE_WEEKS = 8
TREND_RATIO = 1.5
TREND_MIN_RECENT = 3


def emerging_trend_detection(spark: SparkSession, tables_dir: str,
                             as_of: date = P.DEFAULT_AS_OF) -> DataFrame:
    """Books and genres whose demand is rising but who are not yet at the top."""
    appearances, books = _silver(spark, tables_dir)
    return emerging_trends(appearances, books, as_of, TREND_RECENT_WEEKS, TREND_BASELINE_WEEKS,
                           TREND_RATIO, TREND_MIN_RECENT, P.TOP_BOOKS, P.TOP_GENRES)


def _trends_sql(as_of: date, recent: int, baseline: int, ratio: float, min_recent: int,
                kb: int, kg: int) -> str:
    d = as_of.isoformat()
    weeks = (
        "wk AS (SELECT DISTINCT CAST(isoyear(m) AS INTEGER) AS y, CAST(week(m) AS INTEGER) AS w, "
        f"i < {recent} AS recent FROM (SELECT CAST(DATE '{d}' - CAST(isodow(DATE '{d}') - 1 "
        f"AS INTEGER) - 7 * CAST(i AS INTEGER) AS DATE) AS m, i FROM range({recent + baseline}) "
        "t(i)))")
    growth = (f"((recent_units / {float(recent)}) + 1.0) / "
              f"((baseline_units / {float(baseline)}) + 1.0)")
    return (
        "WITH " + weeks + ", rows AS (SELECT a.id, a.year, a.week, wk.recent FROM "
        "book_appearances a JOIN wk ON a.year = wk.y AND a.week = wk.w WHERE a.id IS NOT NULL), "
        "bu AS (SELECT id, COUNT(*) FILTER (WHERE recent) AS recent_units, "
        "COUNT(*) FILTER (WHERE NOT recent) AS baseline_units FROM rows GROUP BY id), "
        "btop AS (SELECT id FROM bu ORDER BY recent_units DESC, id ASC LIMIT " + str(kb) + "), "
        "pairs AS (SELECT DISTINCT b.id, g.genre FROM book_data b, UNNEST(b.genres) AS g(genre) "
        "WHERE b.id IS NOT NULL AND g.genre IS NOT NULL), "
        "gw AS (SELECT p.genre, r.year, r.week, r.recent, COUNT(*) AS n FROM "
        "(SELECT DISTINCT year, week, recent, id FROM rows) r JOIN pairs p ON r.id = p.id "
        "GROUP BY 1, 2, 3, 4), "
        "gu AS (SELECT genre, SUM(CASE WHEN recent THEN n ELSE 0 END) AS recent_units, "
        "SUM(CASE WHEN recent THEN 0 ELSE n END) AS baseline_units FROM gw GROUP BY genre), "
        "gb AS (SELECT p.genre, COUNT(*) AS books FROM (SELECT DISTINCT id FROM rows WHERE recent) "
        "r JOIN pairs p ON r.id = p.id GROUP BY p.genre), "
        "gtop AS (SELECT genre FROM gb ORDER BY books DESC, genre ASC LIMIT " + str(kg) + "), "
        "t AS (SELECT id, MAX(title) AS title FROM book_data WHERE id IS NOT NULL GROUP BY id) "
        "SELECT 'book' AS kind, bu.id, t.title, CAST(NULL AS VARCHAR) AS genre, "
        "CAST(recent_units AS BIGINT) AS recent_units, CAST(baseline_units AS BIGINT) AS "
        f"baseline_units, {growth} AS growth FROM bu LEFT JOIN t ON bu.id = t.id "
        f"WHERE {growth} >= {ratio} AND recent_units >= {min_recent} "
        "AND bu.id NOT IN (SELECT id FROM btop) "
        "UNION ALL SELECT 'genre', CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), genre, "
        "CAST(recent_units AS BIGINT), CAST(baseline_units AS BIGINT), "
        f"{growth} FROM gu WHERE {growth} >= {ratio} AND recent_units >= {min_recent} "
        "AND genre NOT IN (SELECT genre FROM gtop)")


EMERGING_TREND_DETECTION_SQL = _trends_sql(P.DEFAULT_AS_OF, TREND_RECENT_WEEKS,
                                           TREND_BASELINE_WEEKS, TREND_RATIO, TREND_MIN_RECENT,
                                           P.TOP_BOOKS, P.TOP_GENRES)
