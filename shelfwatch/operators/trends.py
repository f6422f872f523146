"""Rising demand: books and genres gaining ground before they reach the top.

For an as-of week, each item's demand over the ``recent`` weeks ending with it
is compared with its demand over the ``baseline`` weeks before those. Demand
is appearance rows for a book and distinct listed books for a genre. An item is
rising when its recent weekly rate is at least ``ratio`` times its baseline
weekly rate (with one extra unit in both, so a single new appearance is not a
trend), it has at least ``min_recent`` units recently, and it is not already
in the top ``k`` of the recent window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import weeks as wk
from shelfwatch.operators import rankings
from shelfwatch.operators.joins import bounded_broadcast


def _labelled(appearances: DataFrame, as_of: date, recent: int, baseline: int) -> DataFrame:
    """Valid appearance rows of the recent and baseline weeks, tagged with their period."""
    if recent < 1 or baseline < 1:
        raise ValueError("recent and baseline must both be at least one week")
    weeks = wk.trailing_weeks(wk.parse_date(as_of), recent + baseline)
    recent_weeks = weeks[baseline:]
    rows = appearances.where(F.col("id").isNotNull() & wk.in_weeks("year", "week", weeks))
    return rows.withColumn("recent", wk.in_weeks("year", "week", recent_weeks))


def _score(df: DataFrame, recent: int, baseline: int, ratio: float, min_recent: int) -> DataFrame:
    recent_rate = F.col("recent_units") / F.lit(float(recent))
    base_rate = F.col("baseline_units") / F.lit(float(baseline))
    growth = (recent_rate + 1.0) / (base_rate + 1.0)
    return (df.withColumn("growth", growth)
            .withColumn("rising", (F.col("growth") >= ratio)
                        & (F.col("recent_units") >= min_recent)))


def rising_books(appearances: DataFrame, book_data: DataFrame, as_of: date, recent: int = 4,
                 baseline: int = 8, ratio: float = 1.5, min_recent: int = 3,
                 k: int = 10) -> DataFrame:
    """Books whose appearance rate rose, outside the recent top k."""
    rows = _labelled(appearances, as_of, recent, baseline)
    units = rows.groupBy("id").agg(
        F.count_if("recent").alias("recent_units"),
        F.count_if(~F.col("recent")).alias("baseline_units"))
    order = [F.desc("recent_units"), F.asc("id")]
    top = rankings.ranked(units, order, k).select("id", F.lit(True).alias("_top"))
    scored = _score(units.join(bounded_broadcast(top, k), "id", "left"), recent, baseline, ratio,
                    min_recent)
    flagged = scored.where(F.col("rising") & F.col("_top").isNull())
    titles = rankings.max_title_per_book(book_data.join(flagged.select("id"), "id", "left_semi"))
    return (flagged.join(titles, "id", "left")
            .select(F.lit("book").alias("kind"), "id", "title",
                    F.lit(None).cast("string").alias("genre"),
                    F.col("recent_units").cast("long").alias("recent_units"),
                    F.col("baseline_units").cast("long").alias("baseline_units"), "growth"))


def rising_genres(appearances: DataFrame, book_data: DataFrame, as_of: date, recent: int = 4,
                  baseline: int = 8, ratio: float = 1.5, min_recent: int = 3,
                  k: int = 20) -> DataFrame:
    """Genres whose weekly count of distinct listed books rose, outside the recent top k."""
    rows = _labelled(appearances, as_of, recent, baseline)
    ids = rows.select("id").distinct()
    labels = rankings.book_genres(book_data.join(ids, "id", "left_semi"))
    per_week = (rows.select("year", "week", "recent", "id").distinct()
                .join(labels, "id", "inner")
                .groupBy("genre", "year", "week", "recent").agg(F.count(F.lit(1)).alias("n")))
    units = per_week.groupBy("genre").agg(
        F.sum(F.when(F.col("recent"), F.col("n")).otherwise(0)).alias("recent_units"),
        F.sum(F.when(~F.col("recent"), F.col("n")).otherwise(0)).alias("baseline_units"))
    recent_books = (rows.where("recent").select("id").distinct()
                    .join(labels, "id", "inner")
                    .groupBy("genre").agg(F.count(F.lit(1)).alias("books")))
    top = rankings.ranked(recent_books, [F.desc("books"), F.asc("genre")], k).select(
        "genre", F.lit(True).alias("_top"))
    scored = _score(units.join(bounded_broadcast(top, k), "genre", "left"), recent, baseline, ratio,
                    min_recent)
    return (scored.where(F.col("rising") & F.col("_top").isNull())
            .select(F.lit("genre").alias("kind"), F.lit(None).cast("long").alias("id"),
                    F.lit(None).cast("string").alias("title"), "genre",
                    F.col("recent_units").cast("long").alias("recent_units"),
                    F.col("baseline_units").cast("long").alias("baseline_units"), "growth"))


def emerging_trends(appearances: DataFrame, book_data: DataFrame, as_of: date,
                    recent: int = 4, baseline: int = 8, ratio: float = 1.5,
                    min_recent: int = 3, k_books: int = 10, k_genres: int = 20) -> DataFrame:
    """Rising books and genres, each with its recent and baseline units and growth."""
    books = rising_books(appearances, book_data, as_of, recent, baseline, ratio, min_recent,
                         k_books)
    genres = rising_genres(appearances, book_data, as_of, recent, baseline, ratio, min_recent,
                           k_genres)
    return books.unionByName(genres)
