"""Jobs over the fetched pages of a table folder (``crawl_pages``).

Extraction has no SQL counterpart here (SQL engines carry no HTML parser); it
is tested against pages the tests render from known rows. URL rules and the
status report have SQL statements.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import extract as ex
from shelfwatch.plans import params as P
from shelfwatch.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_pages")


def _rules(base: str) -> ex.PageRules:
    return ex.PageRules(base=base)


def valid_book_urls(spark: SparkSession, tables_dir: str, base: str = P.SITE_BASE) -> DataFrame:
    """Every fetched URL with whether it is a book page and its id."""
    return ex.valid_book_urls(_pages(spark, tables_dir), _rules(base))


VALID_BOOK_URLS_SQL = (
    "SELECT url, COALESCE(regexp_matches(url, "
    "'^https://books\\.example/book/show/([0-9]+)[\\p{L}\\p{Nd}_.\\-]*$'), false) AS valid, "
    "CASE WHEN regexp_matches(url, '^https://books\\.example/book/show/([0-9]+)"
    "[\\p{L}\\p{Nd}_.\\-]*$') THEN TRY_CAST(regexp_extract(url, "
    "'^https://books\\.example/book/show/([0-9]+)', 1) AS BIGINT) END AS id "
    "FROM (SELECT DISTINCT url FROM crawl_pages)")


def crawl_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes per day and page kind."""
    return ex.crawl_status_report(_pages(spark, tables_dir))


CRAWL_STATUS_REPORT_SQL = (
    "WITH k AS (SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*([^?#]*)', 1) "
    "AS path FROM crawl_pages), c AS (SELECT *, CASE WHEN starts_with(path, '/list/show/') "
    "THEN 'list' WHEN starts_with(path, '/shelf/show/') THEN 'shelf' "
    "WHEN starts_with(path, '/book/show/') THEN 'book' ELSE 'other' END AS kind FROM k) "
    "SELECT fetched_on, kind, COUNT(*) AS fetches, "
    "COUNT(*) FILTER (WHERE status = 200 AND COALESCE(length(html), 0) > 0) AS ok, "
    "COUNT(*) FILTER (WHERE status = 200 AND COALESCE(length(html), 0) = 0) AS empty, "
    "COUNT(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS failed, "
    "COUNT(*) FILTER (WHERE status IS NULL) AS no_response FROM c GROUP BY fetched_on, kind")


def extract_listing_links(spark: SparkSession, tables_dir: str,
                          base: str = P.SITE_BASE) -> DataFrame:
    """Every book link on fetched listing and shelf pages, in page order."""
    return ex.listing_links(_pages(spark, tables_dir), _rules(base))


def extract_shelf_links(spark: SparkSession, tables_dir: str, base: str = P.SITE_BASE) -> DataFrame:
    """For every genre of the dimension, the book links on its shelf page."""
    return ex.shelf_links(read_table(spark, tables_dir, "book_data"), _pages(spark, tables_dir),
                          _rules(base))


def extract_book_fields(spark: SparkSession, tables_dir: str, base: str = P.SITE_BASE) -> DataFrame:
    """Title, author, description, genres, rating and publication text of book pages."""
    return ex.book_fields(_pages(spark, tables_dir), _rules(base))


def extract_reviews(spark: SparkSession, tables_dir: str, base: str = P.SITE_BASE) -> DataFrame:
    """Review cards of book pages, with text and like count, in page order."""
    return ex.book_reviews(_pages(spark, tables_dir), _rules(base))


def follow_links(spark: SparkSession, tables_dir: str, base: str = P.SITE_BASE) -> DataFrame:
    """Each listed link with its fetches of the same day and the outcome."""
    return ex.follow_links(_pages(spark, tables_dir), _rules(base))


def collect_snapshot_elements(spark: SparkSession, tables_dir: str, day: date = P.COLLECT_DAY,
                              base: str = P.SITE_BASE) -> DataFrame:
    """One day's snapshot elements (without writing them)."""
    return ex.collect_snapshots(_pages(spark, tables_dir), day, _rules(base))
