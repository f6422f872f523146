"""Demand reports over the Silver tables of a table folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import demand, week_summaries
from shelfwatch.plans import params as P
from shelfwatch.plans.sql import window_rows_cte
from shelfwatch.session import scratch_path
from shelfwatch.sources.tables import read_table


def demand_change(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
                  weeks: int = P.DEFAULT_WEEKS) -> DataFrame:
    """Demand of every book, author and genre against the window before."""
    return demand.demand_change(read_table(spark, tables_dir, "book_appearances"),
                                read_table(spark, tables_dir, "book_data"), as_of, weeks)


def buyer_report(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
                 weeks: int = P.DEFAULT_WEEKS, k: int = P.TOP_BOOKS) -> DataFrame:
    """What buyers need to know of the top books of the week."""
    return demand.buyer_report(read_table(spark, tables_dir, "book_appearances"),
                               read_table(spark, tables_dir, "book_data"), as_of, weeks, k)


def list_overlap(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
                 weeks: int = P.DEFAULT_WEEKS, k: int = 20) -> DataFrame:
    """The pairs of lists that share the most books."""
    return demand.list_overlap(read_table(spark, tables_dir, "book_appearances"), as_of, weeks, k)


LIST_OVERLAP_SQL = (
    "WITH " + window_rows_cte(P.DEFAULT_AS_OF, P.DEFAULT_WEEKS)
    + ", l AS (SELECT DISTINCT list_id, id FROM win), p AS (SELECT a.list_id AS list_a, "
    "b.list_id AS list_b, COUNT(*) AS shared FROM l a JOIN l b ON a.id = b.id "
    "AND a.list_id < b.list_id GROUP BY 1, 2) SELECT CAST(ROW_NUMBER() OVER (ORDER BY shared DESC, "
    "list_a, list_b) AS INTEGER) AS rank, list_a, list_b, shared FROM p QUALIFY rank <= 20")


def top_books_window_sketch(spark: SparkSession, tables_dir: str, weeks: int = 104,
                            k: int = P.TOP_BOOKS, error: float = 0.0005,
                            summaries_dir: str | None = None) -> DataFrame:
    """Summarize every week once and answer the top books of all windows from that."""
    path = summaries_dir or scratch_path(spark, "week-summaries")
    found = week_summaries.summarize_weeks(read_table(spark, tables_dir, "book_appearances"), k, error)
    week_summaries.store_summaries(found, path)
    return week_summaries.top_books_of_windows(spark.read.schema(found.schema).parquet(path), weeks, k)
