"""Repair the book dimension: one row per book, and texts that were still missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import enrich
from shelfwatch.operators import snapshots as snap
from shelfwatch.operators.silver import enrichment_redo_candidates

# Per redo reason: the dimension column it fills and that column's fallback text.
REDO_TEXTS = {"summary": ("ai_reviews_summary", enrich.FALLBACK_SUMMARY),
              "description": ("ai_description", enrich.FALLBACK_DESCRIPTION)}


def _generated(column: str, fallback: str) -> Column:
    """Aggregate: a stored text other than the fallback, which is taken only if alone."""
    real = F.max(F.when(F.col(column) != fallback, F.col(column)))
    return F.coalesce(real, F.max(column)).alias(column)


def merged_books(book_data: DataFrame) -> DataFrame:
    """One row per non-NULL id, merged from all its rows whatever their order.

    Values are the greatest non-NULL ones; genres are all labels, ordered by
    their first position in any row, then by label.
    """
    rows = book_data.where(F.col("id").isNotNull())
    books = rows.groupBy("id").agg(
        F.max("title").alias("title"), F.max("author").alias("author"),
        F.max("rating").alias("rating"), F.max("pub_date").alias("pub_date"),
        *[_generated(*text) for text in REDO_TEXTS.values()])
    labels = (rows.select("id", F.posexplode("genres").alias("pos", "genre"))
              .where(F.col("genre").isNotNull())
              .groupBy("id", "genre").agg(F.min("pos").alias("pos"))
              .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("pos", "genre"))).alias("_g")))
    return (books.join(labels, "id", "left")
            .withColumn("genres", F.coalesce("_g.genre", F.array().cast("array<string>")))
            .select("id", "title", "author", "rating", "pub_date", "ai_reviews_summary",
                    "ai_description", "genres"))


def redo_prompts(book_data: DataFrame, records: DataFrame) -> DataFrame:
    """``(id, reason, rows, prompt)`` for every text that the snapshots can still give.

    Of an id's elements, the one with the greatest prompt is used.
    """
    wanted = enrichment_redo_candidates(book_data, records)
    good = records.where(snap.is_good()).select(F.col("book.id").alias("id"), "book", "reviews")
    described = F.concat(F.lit(enrich.DESCRIPTION_INSTRUCTION),
                         enrich.description_input(F.col("book.genres"), F.col("book.description")))
    has_text = ((F.coalesce(F.length("book.description"), F.lit(0)) > 0)
                | (F.coalesce(F.size("book.genres"), F.lit(0)) > 0))
    prompts = (good.join(wanted.select("id").distinct(), "id", "left_semi").groupBy("id")
               .agg(F.max(enrich.summary_prompt("reviews")).alias("summary"),
                    F.max(F.when(has_text, described)).alias("description")))
    return wanted.join(prompts, "id").select(
        "id", "reason", "rows",
        F.when(F.col("reason") == "summary", F.col("summary")).otherwise(F.col("description"))
        .alias("prompt"))


def with_new_texts(book_data: DataFrame, replies: DataFrame) -> DataFrame:
    """``book_data`` with successful ``replies(id, reason, status, text)`` in place of
    the fallback texts of their ids; all other values and all rows stay."""
    ok = replies.where(F.col("status") == enrich.STATUS_OK)
    new = ok.groupBy("id").agg(*[F.max(F.when(F.col("reason") == reason, F.col("text")))
                                 .alias(f"_{reason}") for reason in REDO_TEXTS])
    out = book_data.join(new, "id", "left")
    for reason, (column, fallback) in REDO_TEXTS.items():
        out = out.withColumn(column, F.when(F.col(column) == fallback, F.coalesce(f"_{reason}", column))
                             .otherwise(F.col(column)))
    return out.select(*book_data.columns)
