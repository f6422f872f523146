"""Rankings for every position of a window that moves on week by week.

A weekly count enters the window once and leaves it once, so the work doesn't
grow with the window's length. Between two changes an item's count stands
still: it is an interval of weeks with one value. The best items of each week
come from a binary tree over the weeks. An interval covers a few whole nodes of
the tree, each node keeps its best items only, and a week's ranking is chosen
among those of the nodes above it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import weeks as wk
from shelfwatch.operators.rankings import attach_titles, mondays, weekly_counts


def running_counts(changes: DataFrame, item: str) -> DataFrame:
    """``(item, begin, until, n, before)`` from ``changes(item, at, change)``.

    ``n`` holds from week ``begin`` up to the week before ``until`` (null: for
    good); ``before`` is the count until then. An item has at most one row a week.
    """
    order = Window.partitionBy(item).orderBy("at")
    total = changes.groupBy(item, "at").agg(F.sum("change").alias("change")).where("change <> 0")
    return (total.withColumn("n", F.sum("change").over(order)).withColumn("until", F.lead("at").over(order))
            .select(item, F.col("at").alias("begin"), "until", "n", (F.col("n") - F.col("change")).alias("before")))


def best_per_week(counts: DataFrame, item: str, first: int, last: int, k: int) -> DataFrame:
    """``(week, rank, item, n)``: the ``k`` largest counts of each week from ``first`` to ``last``.

    ``counts(item, begin, until, n)`` are intervals that don't overlap for one
    item. Equal counts are ordered by item. Weeks without counts give no rows.
    """
    span = last - first + 1
    inside = (counts.where("n > 0")
              .withColumn("a", F.greatest(F.col("begin") - first, F.lit(0)))
              .withColumn("b", F.least(F.coalesce(F.col("until") - first, F.lit(span)), F.lit(span))).where("a < b"))
    # on each level, of nodes as long as 2 ** level weeks, an interval takes at most one at either end
    nodes = F.expr(f"""
        array_compact(flatten(transform(
            transform(sequence(0, {span.bit_length() - 1}), v -> struct(
                v AS level, shiftright(a + shiftleft(1, v) - 1, v) AS a, shiftright(b, v) AS b)),
            x -> array(IF(x.a < x.b AND x.a % 2 = 1, struct(x.level AS level, x.a AS node), NULL),
                       IF(x.a < x.b AND x.b % 2 = 1, struct(x.level AS level, x.b - 1 AS node), NULL)))))""")
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc(item)))
    kept = (inside.select(item, "n", F.explode(nodes).alias("at")).select(item, "n", "at.*")
            .withColumn("place", place("level", "node")).where(F.col("place") <= k))
    weeks = F.expr(f"sequence(shiftleft(node, level) + {first}, shiftleft(node + 1, level) - 1 + {first})")
    return (kept.select(item, "n", F.explode(weeks).alias("week"))
            .withColumn("rank", place("week").cast("int")).where(F.col("rank") <= k).select("week", "rank", item, "n"))


def ranking_history(appearances: DataFrame, book_data: DataFrame, first: date, last: date,
                    weeks: int = 5, k_books: int = 10, k_genres: int = 20) -> DataFrame:
    """Book and genre rankings as of every Monday from ``first`` to ``last``.

    Each Monday's rows equal those of a single run for it. Mondays whose window
    holds nothing give no rows. A genre's distinct books are counted from the
    weeks in which a book comes into the window or drops out of it.
    """
    as_ofs = mondays(first, last)
    if not as_ofs:
        raise ValueError("the first week is after the last")
    held = wk.trailing_weeks(as_ofs[-1], weeks + len(as_ofs) - 1)
    start, end = (wk.ordinal_of(day) for day in (as_ofs[0], as_ofs[-1]))
    # dealt by id once: all sums per id below keep this partitioning
    weekly = (weekly_counts(appearances, held).repartition("id")
              .select("id", "n", wk.week_ordinal("year", "week").alias("at")))
    changes = weekly.select("id", F.explode(F.array(
        F.struct("at", F.col("n").alias("change")),
        F.struct((F.col("at") + weeks).alias("at"), (-F.col("n")).alias("change")))).alias("c")).select("id", "c.*")
    books = running_counts(changes, "id")

    moves = (F.col("n") > 0).cast("int") - (F.col("before") > 0).cast("int")
    present = books.select("id", F.col("begin").alias("at"), moves.alias("change")).where("change <> 0")
    labels = book_data.select("id", F.explode("genres").alias("genre")).where("genre IS NOT NULL")
    genres = running_counts(present.join(labels, "id").distinct().select("genre", "at", "change"), "genre")

    top_books = attach_titles(best_per_week(books, "id", start, end, k_books), book_data, k_books * len(as_ofs))
    top_genres = best_per_week(genres, "genre", start, end, k_genres)
    as_of = wk.ordinal_monday("week").alias("as_of")
    return (top_books.select(as_of, F.lit("book").alias("kind"), "rank", "id", "title",
                             F.lit(None).cast("string").alias("genre"), F.col("n").alias("count"))
            .unionByName(top_genres.select(
                as_of, F.lit("genre").alias("kind"), "rank", F.lit(None).cast("long").alias("id"),
                F.lit(None).cast("string").alias("title"), "genre", F.col("n").alias("count"))))
