"""Top-k rankings of books, genres, lists and authors over trailing ISO weeks.

Every count is an aggregate with map-side partial aggregation, so a book that
sits on almost every list (a hot key) is pre-summed inside each task before
the shuffle. The dimension is only touched for the ranked ids.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import weeks as wk
from shelfwatch.operators import windows
from shelfwatch.operators.joins import bounded_broadcast


def count_appearances(window: DataFrame) -> DataFrame:
    """Window rows per id, repeats included: ``(id, appearances)``."""
    return window.groupBy("id").agg(F.count(F.lit(1)).alias("appearances"))


def max_title_per_book(book_data: DataFrame) -> DataFrame:
    """One row per non-NULL id with its greatest non-NULL title (code point order).

    The greatest, not the latest: the dimension keeps no load order. An id whose
    titles are all NULL gets a NULL title.
    """
    return (book_data.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max("title").alias("title")))


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (which must be a total order), numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows),
    so only k rows per task cross the network and k rows are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def attach_titles(top: DataFrame, book_data: DataFrame, bound: int | None) -> DataFrame:
    """Add each ranked id's greatest title; an id without dimension rows is dropped
    and the ranks are not renumbered.

    The ranked rows are joined straight to the dimension's ``(id, title)``
    (broadcast when ``bound`` proves they are few), and the title maximum is
    taken over the handful of matching rows, so the ranking is computed once.
    """
    keys = top.columns
    side = top if bound is None else bounded_broadcast(top, bound)
    matches = book_data.where(F.col("id").isNotNull()).select("id", "title").join(side, "id")
    return matches.groupBy(*keys).agg(F.max("title").alias("title"))


def top_books_from_window(window: DataFrame, book_data: DataFrame, k: int = 10) -> DataFrame:
    """Rank ids of a window by appearances (desc) then id (asc) and add titles."""
    counts = count_appearances(window)
    top = ranked(counts, [F.desc("appearances"), F.asc("id")], k)
    return attach_titles(top, book_data, k).select("rank", "id", "title", "appearances")


def top_books(appearances: DataFrame, book_data: DataFrame, as_of: date,
              weeks: int = 5, k: int = 10) -> DataFrame:
    """The k books with the most appearance rows in the trailing ``weeks`` ISO weeks.

    Ties are broken by ascending id; ranks are numbered before titles are
    attached, so an id unknown to the dimension leaves a gap. Books that share
    a title stay separate rows.
    """
    window = windows.window_appearances(appearances, as_of, weeks)
    return top_books_from_window(window, book_data, k)


def top_books_as_coded(appearances: DataFrame, book_data: DataFrame, as_of: date,
                       weeks: int = 5, k: int = 10) -> DataFrame:
    """:func:`top_books` over the original job's six-week, same-year window."""
    window = windows.window_appearances_as_coded(appearances, as_of, weeks)
    return top_books_from_window(window, book_data, k)


def book_genres(book_data: DataFrame) -> DataFrame:
    """Distinct ``(id, genre)`` pairs of the dimension, NULL ids and labels dropped."""
    return (book_data.where(F.col("id").isNotNull())
            .select("id", F.explode("genres").alias("genre"))
            .where(F.col("genre").isNotNull())
            .distinct())


def books_per_genre(window: DataFrame, book_data: DataFrame) -> DataFrame:
    """Distinct window ids per genre label: ``(genre, books)``.

    Window ids are deduplicated first, so a book listed in several weeks or on
    several lists counts once; the dimension is semi-joined to them before its
    labels are exploded, so only the window's books are expanded.
    """
    ids = window.select("id").distinct()
    pairs = book_genres(book_data.join(ids, "id", "left_semi"))
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("books"))


def distinct_books_per_genre(appearances: DataFrame, book_data: DataFrame,
                             as_of: date, weeks: int = 5) -> DataFrame:
    """Distinct books per genre with an appearance in the trailing window."""
    window = windows.window_appearances(appearances, as_of, weeks)
    return books_per_genre(window, book_data)


def top_genres(appearances: DataFrame, book_data: DataFrame, as_of: date,
               weeks: int = 5, k: int = 20) -> DataFrame:
    """The k genres with the most distinct books in the window, ties by label."""
    counts = distinct_books_per_genre(appearances, book_data, as_of, weeks)
    return (ranked(counts, [F.desc("books"), F.asc("genre")], k)
            .select("rank", "genre", "books"))


def top_books_per_list(appearances: DataFrame, as_of: date, weeks: int = 5,
                       k: int = 10) -> DataFrame:
    """Per list, the k ids with the most window rows on that list.

    ``row_number() <= k`` over a list partition is planned with a window group
    limit, which keeps only k rows per list inside each task before the shuffle.
    """
    window = windows.window_appearances(appearances, as_of, weeks)
    counts = (window.groupBy("list_id", "id")
              .agg(F.count(F.lit(1)).alias("appearances")))
    order = Window.partitionBy("list_id").orderBy(F.desc("appearances"), F.asc("id"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("list_id", "rank", "id", "appearances"))


def book_authors(book_data: DataFrame) -> DataFrame:
    """One author per book: the greatest non-NULL author among its rows."""
    return (book_data.where(F.col("id").isNotNull() & F.col("author").isNotNull())
            .groupBy("id").agg(F.max("author").alias("author")))


def top_authors(appearances: DataFrame, book_data: DataFrame, as_of: date,
                weeks: int = 5, k: int = 10) -> DataFrame:
    """The k authors whose books have the most window rows, with their book counts."""
    window = windows.window_appearances(appearances, as_of, weeks)
    per_book = count_appearances(window)
    authors = book_authors(book_data.join(per_book.select("id"), "id", "left_semi"))
    per_author = (per_book.join(authors, "id", "inner")
                  .groupBy("author")
                  .agg(F.sum("appearances").cast("long").alias("appearances"),
                       F.count(F.lit(1)).alias("books")))
    return (ranked(per_author, [F.desc("appearances"), F.asc("author")], k)
            .select("rank", "author", "appearances", "books"))


# ---------------------------------------------------------------------------
# Rankings for many windows in one job.


def mondays(first: date, last: date) -> list[date]:
    """Every Monday from the week of ``first`` to the week of ``last``."""
    start = wk.parse_date(first)
    start = start - timedelta(days=start.weekday())
    end = wk.parse_date(last)
    out = []
    while start <= end:
        out.append(start)
        start += timedelta(days=7)
    return out


def weekly_counts(appearances: DataFrame,
                  week_pairs: list[tuple[int, int]] | None = None) -> DataFrame:
    """Rows per (stored year, stored week, id), NULL ids left out.

    Summing here, before any window fan-out, means a book listed on every list
    of a week reaches the window join as one row per week. ``week_pairs``,
    when known from the parameters, restricts the scan to those weeks.
    """
    rows = appearances.where(F.col("id").isNotNull())
    if week_pairs is not None:
        rows = rows.where(wk.in_weeks("year", "week", week_pairs))
    return rows.groupBy("year", "week", "id").agg(F.count(F.lit(1)).alias("n"))


def window_weeks_of_runs(runs: DataFrame) -> DataFrame:
    """The ``(run_id, year, week)`` table of each run's trailing weeks.

    A run's window is its ``weeks`` ISO weeks ending with the week of its
    ``run_date``; the Mondays are generated per run with ``sequence``.
    """
    monday = wk.monday_of("run_date")
    back = F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("_back")
    per_week = runs.where(F.col("weeks") >= 1).select("run_id", monday.alias("_m"), back)
    start = F.date_sub(F.col("_m"), (F.col("_back") * 7).cast("int"))
    return per_week.select("run_id", wk.iso_year(start).alias("year"),
                           wk.iso_week(start).alias("week"))


def _bounded_window_weeks(window_weeks: DataFrame, windows_bound: int | None,
                          window_rows_bound: int | None) -> DataFrame:
    rows = window_rows_bound
    if rows is None and windows_bound is not None:
        rows = windows_bound * 53
    return window_weeks if rows is None else bounded_broadcast(window_weeks, rows)


def top_books_per_window(appearances: DataFrame, book_data: DataFrame, window_weeks: DataFrame,
                         key: str, k: int, windows_bound: int | None = None,
                         week_pairs: list[tuple[int, int]] | None = None,
                         window_rows_bound: int | None = None) -> DataFrame:
    """:func:`top_books` for every window of ``window_weeks`` (``key, year, week``).

    Columns: ``key, rank, id, title, appearances``. Weekly counts are joined to
    the window weeks (each week fans out to the windows that hold it), summed
    per (window, id), and the top k per window is a ``row_number`` with a
    window group limit. ``windows_bound``, when given, bounds the number of
    windows and allows the small sides to be broadcast.
    """
    ww = _bounded_window_weeks(window_weeks, windows_bound, window_rows_bound)
    per_window = (weekly_counts(appearances, week_pairs).join(ww, ["year", "week"], "inner")
                  .groupBy(key, "id").agg(F.sum("n").cast("long").alias("appearances")))
    order = Window.partitionBy(key).orderBy(F.desc("appearances"), F.asc("id"))
    top = (per_window.withColumn("rank", F.row_number().over(order).cast("int"))
           .where(F.col("rank") <= k))
    bound = None if windows_bound is None else k * windows_bound
    return attach_titles(top, book_data, bound).select(key, "rank", "id", "title", "appearances")
