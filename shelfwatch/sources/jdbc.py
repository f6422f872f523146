"""Deliver Gold runs to a relational database through Spark's JDBC writer.

Only whole, publishable runs are delivered (see
:func:`shelfwatch.operators.gold.publishable_runs`); runs already in the target
are skipped, so delivering twice adds nothing. Runs rows are written before
their ranking rows, so the target's foreign keys hold at every moment.

Spark's writer commits each partition in its own transaction. Each table is
therefore written from one partition (the Gold tables are small: at most 30
rows per run), which makes each table's delivery one transaction; a single
transaction across the three tables needs the database's own staging tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import gold as gold_ops

# Column types of the target tables, with the Gold text limits.
RUNS_DDL = "run_id BIGINT, run_date DATE, weeks INTEGER"
BOOKS_DDL = "run_id BIGINT, rank INTEGER, id BIGINT, title VARCHAR(255), appearances BIGINT"
GENRES_DDL = "run_id BIGINT, rank INTEGER, genre VARCHAR(150), books BIGINT"


def _existing_runs(spark: SparkSession, url: str, table: str, props: dict) -> DataFrame:
    try:
        return spark.read.jdbc(url, table, properties=props).select("run_id")
    except Exception as err:
        if "does not exist" in str(err).lower() or "not found" in str(err).lower():
            return spark.createDataFrame([], "run_id long")
        raise


def deliver_runs(spark: SparkSession, runs: DataFrame, books: DataFrame, genres: DataFrame,
                 url: str, props: dict, tables: tuple[str, str, str] = (
                     "ranking_runs", "book_rankings", "genre_rankings")) -> DataFrame:
    """Write publishable runs not yet in the target; return their row counts there."""
    runs_table, books_table, genres_table = tables
    ok = gold_ops.publishable_runs(runs, books, genres)
    new = ok.join(_existing_runs(spark, url, runs_table, props), "run_id", "left_anti")
    new = new.select("run_id", "run_date", "weeks").checkpoint(eager=True)
    for df, table, ddl in [
            (new, runs_table, RUNS_DDL),
            (gold_ops.rows_of_runs(books, new), books_table, BOOKS_DDL),
            (gold_ops.rows_of_runs(genres, new), genres_table, GENRES_DDL)]:
        (df.coalesce(1).write.mode("append")
         .option("createTableColumnTypes", ddl)
         .jdbc(url, table, properties=props))
    target_books = spark.read.jdbc(url, books_table, properties=props)
    target_genres = spark.read.jdbc(url, genres_table, properties=props)
    return (new.select("run_id")
            .join(gold_ops.rows_per_run(target_books, "books"), "run_id", "left")
            .join(gold_ops.rows_per_run(target_genres, "genres"), "run_id", "left")
            .select("run_id", F.coalesce("books", F.lit(0)).cast("long").alias("books"),
                    F.coalesce("genres", F.lit(0)).cast("long").alias("genres")))
