"""Explicit schemas of every layer, so no read has to infer one."""

from __future__ import annotations

from pyspark.sql import types as T

BOOK = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("rating", T.DoubleType()),
    T.StructField("date", T.StringType()),
])

REVIEW = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("likes", T.LongType()),
])

REVIEWS = T.ArrayType(REVIEW)

# One element of a Bronze snapshot file, as stored in the file itself.
SNAPSHOT_ELEMENT = T.StructType([
    T.StructField("book", BOOK),
    T.StructField("reviews", REVIEWS),
])

# Landed snapshot elements with the file they came from.
SNAPSHOT_RECORDS = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("list_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("book", BOOK),
    T.StructField("reviews", REVIEWS),
])

CRAWL_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_on", T.DateType()),
])

BOOK_DATA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("pub_date", T.StringType()),
    T.StructField("ai_reviews_summary", T.StringType()),
    T.StructField("ai_description", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

BOOK_APPEARANCES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("list_id", T.LongType()),
])

RANKING_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("weeks", T.IntegerType()),
])

BOOK_RANKINGS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("appearances", T.LongType()),
])

GENRE_RANKINGS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("books", T.LongType()),
])

# Model calls by the SHA-256 of their prompt.
MODEL_REPLIES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

TABLES = {
    "crawl_pages": CRAWL_PAGES,
    "snapshot_records": SNAPSHOT_RECORDS,
    "book_data": BOOK_DATA,
    "book_appearances": BOOK_APPEARANCES,
    "ranking_runs": RANKING_RUNS,
    "book_rankings": BOOK_RANKINGS,
    "genre_rankings": GENRE_RANKINGS,
    "model_replies": MODEL_REPLIES,
}

# Gold text limits, in characters (Unicode code points).
TITLE_MAX_CHARS = 255
GENRE_MAX_CHARS = 150
