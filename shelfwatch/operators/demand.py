"""Reports on demand: changes between windows, the buyers' summary, lists that overlap."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import weeks as wk
from shelfwatch.operators import rankings, windows
from shelfwatch.operators.dimension import merged_books
from shelfwatch.operators.joins import bounded_broadcast


def demand_change(appearances: DataFrame, book_data: DataFrame, as_of: date,
                  weeks: int = 5) -> DataFrame:
    """Demand of books, authors and genres in the trailing window and in the one before.

    A book's demand is its number of distinct list-weeks, an author's the sum
    over their books, a genre's its number of distinct books.
    """
    recent = wk.in_weeks("year", "week", wk.trailing_weeks(as_of, weeks))
    books = (windows.window_appearances(appearances, as_of, 2 * weeks)
             .select("id", "year", "week", "list_id").distinct()
             .groupBy("id").agg(F.count_if(recent).alias("recent"),
                                F.count_if(~recent).alias("previous")))
    known = book_data.join(books.select("id"), "id", "left_semi")
    authors = (books.join(rankings.book_authors(known), "id").groupBy("author")
               .agg(F.sum("recent").alias("recent"), F.sum("previous").alias("previous")))
    genres = (books.join(rankings.book_genres(known), "id").groupBy("genre")
              .agg(F.count_if(F.col("recent") > 0).alias("recent"),
                   F.count_if(F.col("previous") > 0).alias("previous")))
    parts = [df.select(F.lit(kind).alias("kind"), F.col(item).cast("string").alias("item"),
                       "recent", "previous", (F.col("recent") - F.col("previous")).alias("change"))
             for kind, item, df in [("book", "id", books), ("author", "author", authors),
                                    ("genre", "genre", genres)]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def buyer_report(appearances: DataFrame, book_data: DataFrame, as_of: date, weeks: int = 5,
                 k: int = 10) -> DataFrame:
    """The top books with what is known of each, and their rank a week earlier."""
    top = rankings.top_books(appearances, book_data, as_of, weeks, k)
    before = rankings.top_books(appearances, book_data, as_of - timedelta(days=7), weeks, k)
    ids = bounded_broadcast(top.select("id"), k)
    listed = (windows.window_appearances(appearances, as_of, weeks).join(ids, "id", "left_semi")
              .groupBy("id").agg(F.count_distinct("year", "week").alias("weeks_listed")))
    about = merged_books(book_data.join(ids, "id", "left_semi")).select(
        "id", "author", "genres", F.col("ai_reviews_summary").alias("summary"),
        F.col("ai_description").alias("description"))
    return (top.join(about, "id").join(listed, "id")
            .join(before.select("id", F.col("rank").alias("prev_rank")), "id", "left")
            .select("rank", "id", "title", "author", "genres", "summary", "description",
                    "appearances", "weeks_listed", "prev_rank"))


def list_overlap(appearances: DataFrame, as_of: date, weeks: int = 5, k: int = 20) -> DataFrame:
    """The ``k`` pairs of lists that share the most books of the trailing window.

    A book on nearly every list would pair all lists. So each list is first
    compared with the smallest list of each of its books; the k-th best of
    these pairs shares ``least`` books. Any two lists that share as many have
    one in common even without the ``least - 1`` most listed books of each, so
    only the others are paired, and the found pairs are then counted in full.
    """
    listed = (windows.window_appearances(appearances, as_of, weeks)
              .select("list_id", "id").distinct().checkpoint(eager=True))
    per_book = listed.groupBy("id").agg(F.count("*").alias("lists"), F.min("list_id").alias("first"))
    ranked = listed.join(per_book, "id")
    sure = (ranked.where("list_id <> first").groupBy("first", "list_id").count()
            .orderBy(F.desc("count")).limit(k).select("count").collect())
    least = min(r["count"] for r in sure) if len(sure) == k else 1

    lists = (ranked.groupBy("list_id")  # a list's books of a few weeks
             .agg(F.sort_array(F.collect_list(F.struct("lists", "id"))).alias("_b"))
             .select("list_id", F.col("_b.id").alias("ids")).checkpoint(eager=True))
    rare = lists.select("list_id", F.explode(F.slice(
        "ids", F.lit(1), F.greatest(F.size("ids") - (least - 1), F.lit(0)))).alias("id"))
    pairs = (rare.select("id", F.col("list_id").alias("list_a"))
             .join(rare.select("id", F.col("list_id").alias("list_b")), "id")
             .where("list_a < list_b").select("list_a", "list_b").distinct())
    shared = (pairs.join(lists.select(F.col("list_id").alias("list_a"), F.col("ids").alias("a")), "list_a")
              .join(lists.select(F.col("list_id").alias("list_b"), F.col("ids").alias("b")), "list_b")
              .select("list_a", "list_b", F.size(F.array_intersect("a", "b")).cast("long").alias("shared")))
    return (rankings.ranked(shared, [F.desc("shared"), F.asc("list_a"), F.asc("list_b")], k)
            .select("rank", "list_a", "list_b", "shared"))
