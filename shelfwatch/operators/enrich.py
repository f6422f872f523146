"""The model stage: Spanish review summaries and promotional descriptions.

Spark chooses what to send (new books only, one element per book), builds the
prompts with built-in expressions and skips empty inputs. The model is any
callable ``prompt -> text`` that may raise. Calls cost money, so replies go
through a :class:`~shelfwatch.sources.reply_store.ReplyStore`, which never asks
for a saved one again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import text as tx
from shelfwatch.operators import snapshots as snap
from shelfwatch.session import scratch_path, stored
from shelfwatch.sources.reply_store import STATUS_OK, Model, ReplyStore

# Texts stored when there is nothing to send or the call failed.
FALLBACK_SUMMARY = "Sin reseñas"
FALLBACK_DESCRIPTION = "Sin descripción"

# Instructions put before the model's input.
SUMMARY_INSTRUCTION = "Opinión de los lectores, en español y con un máximo de 30 palabras: "
DESCRIPTION_INSTRUCTION = "Texto promocional del libro, en español y con un máximo de 50 palabras: "

FALLBACKS = {"summary": FALLBACK_SUMMARY, "description": FALLBACK_DESCRIPTION}

# What stands before the genres and before the description in a prompt.
GENRES_LABEL, DESCRIPTION_LABEL = "[géneros] ", " [descripción] "


def offline_digest_model(prompt: str) -> str:
    """A deterministic stand-in model for dry runs: the MD5 hex digest of the prompt.

    It lets the whole pipeline run without a model service, and its output can
    be recomputed anywhere to check that each book got the right prompt.
    """
    return hashlib.md5(prompt.encode("utf-8")).hexdigest()


def representative_elements(elements: DataFrame) -> DataFrame:
    """One good element per book id: earliest run date, then earliest landing,
    then smallest file key (then lowest rating and title).

    ``elements`` are snapshot records; the choice is an aggregate with partial
    aggregation, so a book present in every list keeps one candidate per task.
    """
    good = snap.with_run_week(elements.where(snap.is_good()))
    first = F.min(F.struct("run_date", "landed_at", "file_key", "book.rating", "book.title", "book.author",
                           "book.date", "book.genres", "book.description", "reviews"))
    book = F.struct("id", *[f"first.{name}" for name in snap.BOOK_FIELDS if name != "id"])
    return (good.groupBy(F.col("book.id").alias("id")).agg(first.alias("first"))
            .select("id", F.col("first.run_date").alias("first_seen"), "first.landed_at", "first.file_key",
                    book.alias("book"), "first.reviews"))


def summary_prompt(reviews) -> Column:
    """The summary prompt, or NULL when the weighted reviews text is empty."""
    text = snap.render_reviews(reviews)
    return F.when(text != F.lit(""), F.concat(F.lit(SUMMARY_INSTRUCTION), text))


def description_input(genres, description) -> Column:
    """Labelled genres and description (a NULL description renders as empty)."""
    return F.concat(F.lit(GENRES_LABEL), tx.genres_text(genres), F.lit(DESCRIPTION_LABEL),
                    F.coalesce(description if isinstance(description, Column)
                               else F.col(description), F.lit("")))


def description_prompt(genres, description) -> Column:
    """The description prompt, or NULL when both genres and description are empty."""
    g = tx.genres_text(genres)
    d = F.coalesce(description if isinstance(description, Column) else F.col(description),
                   F.lit(""))
    return F.when((g != F.lit("")) | (d != F.lit("")),
                  F.concat(F.lit(DESCRIPTION_INSTRUCTION), description_input(genres, description)))


def text_requests(books: DataFrame) -> DataFrame:
    """Both texts to ask for, ``(id, kind, prompt)``, for each row of ``books``."""
    prompt = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.alias("prompt"))
    both = F.array(prompt("summary", summary_prompt("reviews")),
                   prompt("description", description_prompt(F.col("book.genres"), F.col("book.description"))))
    return books.select("id", F.explode(both).alias("request")).select("id", "request.*")


def enrich_books(books: DataFrame, model: Model, replies: ReplyStore | None = None) -> DataFrame:
    """Add generated texts to one row per book.

    ``books`` has ``id``, ``book`` (struct) and ``reviews``. Adds
    ``ai_reviews_summary``, ``summary_status``, ``ai_description`` and
    ``description_status``. Replies are looked up in ``replies`` and added to
    it; without one, nothing outlives this job.
    """
    books = stored(books, "books-to-enrich")
    replies = replies or ReplyStore(books.sparkSession, scratch_path(books.sparkSession, "replies"))
    texts = replies.answer(text_requests(books), model, FALLBACKS)
    of = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)))
    return books.join(texts.groupBy("id").agg(
        of("summary", "text").alias("ai_reviews_summary"), of("summary", "status").alias("summary_status"),
        of("description", "text").alias("ai_description"),
        of("description", "status").alias("description_status")), "id")


def archive_requests(elements: DataFrame) -> DataFrame:
    """Both texts to ask for, ``(id, kind, prompt)``, for every book of ``elements``.

    Each prompt comes from one element that has material for it: reviews with
    text and likes, or a description or genre label that isn't empty. Of
    several, the greatest prompt counts, so row order doesn't matter.
    """
    label = F.exists(F.coalesce("book.genres", F.array().cast("array<string>")),
                     lambda g: F.coalesce(F.length(g) > 0, F.lit(False)))
    material = label | F.coalesce(F.length("book.description") > 0, F.lit(False))
    prompts = elements.where(snap.is_good()).groupBy(F.col("book.id").alias("id")).agg(
        F.max(summary_prompt("reviews")).alias("summary"),
        F.max(F.when(material, description_prompt(F.col("book.genres"), F.col("book.description")))).alias("description"))
    return prompts.unpivot("id", ["summary", "description"], "kind", "prompt")


def new_books_of(elements: DataFrame, known: DataFrame) -> DataFrame:
    """Representative elements of the good ids that ``known`` (``id``) lacks."""
    return representative_elements(elements).join(
        known.where(F.col("id").isNotNull()).select("id"), "id", "left_anti")


def dimension_rows(enriched: DataFrame) -> DataFrame:
    """Book dimension rows from enriched representative elements."""
    return enriched.select(
        "id", F.col("book.title").alias("title"), F.col("book.author").alias("author"),
        F.col("book.rating").alias("rating"), F.col("book.date").alias("pub_date"),
        "ai_reviews_summary", "ai_description", F.col("book.genres").alias("genres"))
