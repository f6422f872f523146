"""Jobs over Bronze snapshot elements and the Silver tables of a table folder.

Each job takes ``(spark, tables_dir)`` plus parameters and returns a
DataFrame; jobs with a write step write below the session's shared checkpoint
folder unless given a target. Next to each job is a SQL statement computing the
same rows, used by the tests as an independent statement of the result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import silver as silver_ops
from shelfwatch.operators import snapshots as snap
from shelfwatch.plans import params as P
from shelfwatch.plans.sql import run_date_expr, window_rows_cte
from shelfwatch.session import scratch_path
from shelfwatch.sources import bronze
from shelfwatch.sources.tables import read_table, read_table_or_empty

_RUN = run_date_expr()
_GOOD = "book IS NOT NULL AND book.id IS NOT NULL"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_records")


# --- bronze_week_scan -------------------------------------------------------

def bronze_week_scan(spark: SparkSession, tables_dir: str, year: int = P.SCAN_YEAR,
                     week: int = P.SCAN_WEEK) -> DataFrame:
    """The elements of one ``year=/week=`` folder, padded or not, with folder values."""
    return bronze.week_folder(_records(spark, tables_dir), year, week)


BRONZE_WEEK_SCAN_SQL = (
    "SELECT * FROM (SELECT file_key, list_id, landed_at, book, reviews, "
    "TRY_CAST(regexp_extract(file_key, '(?:^|/)year=(\\d+)(?:/|$)', 1) AS INTEGER) AS dir_year, "
    "TRY_CAST(regexp_extract(file_key, '(?:^|/)week=(\\d+)(?:/|$)', 1) AS INTEGER) AS dir_week, "
    f"{_RUN} AS run_date FROM snapshot_records) "
    f"WHERE dir_year = {P.SCAN_YEAR} AND dir_week = {P.SCAN_WEEK}")


# --- flatten_snapshots ------------------------------------------------------

def flatten_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element as one row of book fields, stamped with its run's ISO week."""
    return snap.flatten_snapshots(_records(spark, tables_dir))


FLATTEN_SNAPSHOTS_SQL = (
    f"SELECT file_key, list_id, {_RUN} AS run_date, "
    f"CAST(isoyear({_RUN}) AS INTEGER) AS year, CAST(week({_RUN}) AS INTEGER) AS week, "
    "book.id AS id, book.title AS title, book.author AS author, "
    "book.description AS description, book.genres AS genres, book.rating AS rating, "
    "book.date AS pub_date, reviews FROM snapshot_records")


# --- snapshot_rejects -------------------------------------------------------

def snapshot_rejects(spark: SparkSession, tables_dir: str,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Write unloadable elements with their reason to a quarantine table and
    count them per file and reason, from what was written."""
    target = quarantine_dir or scratch_path(spark, "quarantine")
    bronze.write_quarantine(snap.rejected_elements(_records(spark, tables_dir)), target)
    written = spark.read.parquet(target)
    return snap.reject_counts(written)


SNAPSHOT_REJECTS_SQL = (
    "SELECT file_key, reason, MAX(list_id) AS list_id, COUNT(*) AS rows FROM ("
    "SELECT file_key, list_id, CASE WHEN book IS NULL THEN 'empty_element' "
    "WHEN book.id IS NULL THEN 'missing_id' END AS reason FROM snapshot_records) "
    "WHERE reason IS NOT NULL GROUP BY file_key, reason")


# --- weekly_appearances -----------------------------------------------------

def weekly_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appearance facts per (id, ISO year, ISO week, list) with the number of runs."""
    return snap.weekly_appearances(_records(spark, tables_dir))


WEEKLY_APPEARANCES_SQL = (
    f"SELECT book.id AS id, CAST(isoyear({_RUN}) AS INTEGER) AS year, "
    f"CAST(week({_RUN}) AS INTEGER) AS week, list_id, COUNT(DISTINCT {_RUN}) AS runs "
    f"FROM snapshot_records WHERE {_GOOD} GROUP BY 1, 2, 3, 4")


# --- new_books and known_book_ids -------------------------------------------

def new_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed books the dimension does not hold yet."""
    return snap.new_books(_records(spark, tables_dir),
                          read_table_or_empty(spark, tables_dir, "book_data"))


NEW_BOOKS_SQL = (
    f"SELECT book.id AS id, MIN({_RUN}) AS first_seen, COUNT(*) AS elements, "
    f"COUNT(DISTINCT list_id) AS lists FROM snapshot_records WHERE {_GOOD} "
    "AND book.id NOT IN (SELECT id FROM book_data WHERE id IS NOT NULL) GROUP BY book.id")


def known_book_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids the dimension holds; a dimension that does not exist yet holds none."""
    return snap.known_ids(read_table_or_empty(spark, tables_dir, "book_data"))


KNOWN_BOOK_IDS_SQL = "SELECT DISTINCT id FROM book_data WHERE id IS NOT NULL"


# --- snapshot_file_index and late_snapshots ---------------------------------

def snapshot_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot file with its run date, filed and true week, and a misfiling flag."""
    return snap.snapshot_file_index(_records(spark, tables_dir))


SNAPSHOT_FILE_INDEX_SQL = (
    "WITH f AS (SELECT file_key, MAX(list_id) AS list_id, COUNT(*) AS elements, "
    "MIN(landed_at) AS first_landed FROM snapshot_records GROUP BY file_key), "
    f"g AS (SELECT *, {_RUN} AS run_date FROM f) "
    "SELECT file_key, list_id, run_date, "
    "TRY_CAST(regexp_extract(file_key, '(?:^|/)year=(\\d+)(?:/|$)', 1) AS INTEGER) AS dir_year, "
    "TRY_CAST(regexp_extract(file_key, '(?:^|/)week=(\\d+)(?:/|$)', 1) AS INTEGER) AS dir_week, "
    "CAST(isoyear(run_date) AS INTEGER) AS iso_year, CAST(week(run_date) AS INTEGER) AS iso_week, "
    "printf('1bronze/list=%d/year=%d/week=%02d/%s.json', list_id, isoyear(run_date), "
    "week(run_date), strftime(run_date, '%Y-%m-%d')) AS canonical_key, "
    "file_key IS DISTINCT FROM printf('1bronze/list=%d/year=%d/week=%02d/%s.json', list_id, "
    "isoyear(run_date), week(run_date), strftime(run_date, '%Y-%m-%d')) AS misfiled, "
    "elements, first_landed FROM g")


def late_snapshots(spark: SparkSession, tables_dir: str,
                   grace_days: int = P.LATE_GRACE_DAYS) -> DataFrame:
    """Files that landed more than the grace period after their week ended."""
    return snap.late_snapshots(_records(spark, tables_dir), grace_days)


LATE_SNAPSHOTS_SQL = (
    f"WITH f AS (SELECT file_key, {_RUN} AS run_date, MIN(landed_at) AS landed_at "
    "FROM snapshot_records GROUP BY file_key), "
    "e AS (SELECT *, CAST(run_date - CAST(isodow(run_date) - 1 AS INTEGER) + 7 AS TIMESTAMPTZ) "
    "AS week_end FROM f) "
    "SELECT file_key, run_date, landed_at, "
    "CAST(floor((epoch(landed_at) - epoch(week_end)) / 86400) AS INTEGER) AS days_late FROM e "
    f"WHERE landed_at > week_end + INTERVAL {P.LATE_GRACE_DAYS} DAY")


# --- weighted_reviews_text and review_stats ---------------------------------

def weighted_reviews_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element's reviews as one text carrying every review's like count."""
    return snap.weighted_reviews_text(_records(spark, tables_dir))


WEIGHTED_REVIEWS_TEXT_SQL = (
    "SELECT file_key, list_id, book.id AS id, COALESCE(array_to_string(list_transform("
    "list_filter(COALESCE(reviews, []), lambda r: r.text IS NOT NULL AND r.likes IS NOT NULL), "
    "lambda r: '(' || CAST(r.likes AS VARCHAR) || ' likes) ' || r.text), ' | '), '') AS reviews_text "
    "FROM snapshot_records WHERE book IS NOT NULL")


def review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: elements, distinct review texts, reviews without likes, most likes."""
    return snap.review_stats(_records(spark, tables_dir))


REVIEW_STATS_SQL = (
    f"WITH g AS (SELECT book.id AS id, reviews FROM snapshot_records WHERE {_GOOD}), "
    "e AS (SELECT id, COUNT(*) AS elements FROM g GROUP BY id), "
    "r AS (SELECT id, u.r.text AS text, u.r.likes AS likes FROM g, UNNEST(g.reviews) AS u(r)), "
    "s AS (SELECT id, COUNT(DISTINCT text) AS distinct_reviews, "
    "COUNT(*) FILTER (WHERE likes IS NULL) AS null_likes, MAX(likes) AS max_likes FROM r "
    "WHERE text IS NOT NULL AND NOT regexp_matches(text, '^\\s*$') GROUP BY id) "
    "SELECT e.id, e.elements, COALESCE(s.distinct_reviews, 0) AS distinct_reviews, "
    "COALESCE(s.null_likes, 0) AS null_likes, s.max_likes FROM e LEFT JOIN s ON e.id = s.id")


# --- Silver checks ----------------------------------------------------------

def title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books whose dimension rows disagree on the title."""
    return silver_ops.title_changes(read_table(spark, tables_dir, "book_data"))


TITLE_CHANGES_SQL = (
    "SELECT id, list_sort(list_distinct(list(title))) AS titles, COUNT(*) AS rows "
    "FROM book_data WHERE id IS NOT NULL GROUP BY id "
    "HAVING COUNT(DISTINCT title) > 1")


def silver_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL ids, repeated rows, multi-version ids and orphan facts in Silver."""
    return silver_ops.silver_quality_report(read_table(spark, tables_dir, "book_data"),
                                            read_table(spark, tables_dir, "book_appearances"))


SILVER_QUALITY_REPORT_SQL = (
    "SELECT 'book_data' AS table_name, 'null_id' AS \"check\", "
    "COUNT(*) FILTER (WHERE id IS NULL) AS count FROM book_data "
    "UNION ALL SELECT 'book_data', 'repeated_rows', (SELECT COUNT(*) FROM book_data) - "
    "(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM book_data)) "
    "UNION ALL SELECT 'book_data', 'multi_version_ids', (SELECT COUNT(*) FROM (SELECT id FROM "
    "book_data WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) "
    "UNION ALL SELECT 'book_appearances', 'null_id', COUNT(*) FILTER (WHERE id IS NULL) "
    "FROM book_appearances "
    "UNION ALL SELECT 'book_appearances', 'repeated_rows', (SELECT COUNT(*) FROM "
    "book_appearances) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM book_appearances)) "
    "UNION ALL SELECT 'book_appearances', 'orphan_ids', (SELECT COUNT(DISTINCT id) FROM "
    "book_appearances WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM book_data "
    "WHERE id IS NOT NULL))")


def reconcile_silver_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week by week, stored appearance facts against those Bronze implies."""
    return silver_ops.reconcile_silver_weeks(read_table(spark, tables_dir, "book_appearances"),
                                             _records(spark, tables_dir))


RECONCILE_SILVER_WEEKS_SQL = (
    "WITH s AS (SELECT DISTINCT year, week, id, list_id FROM book_appearances "
    "WHERE id IS NOT NULL), "
    f"b AS (SELECT DISTINCT CAST(isoyear({_RUN}) AS INTEGER) AS year, "
    f"CAST(week({_RUN}) AS INTEGER) AS week, book.id AS id, list_id FROM snapshot_records "
    f"WHERE {_GOOD}), "
    "j AS (SELECT COALESCE(s.year, b.year) AS year, COALESCE(s.week, b.week) AS week, "
    "s.id IS NOT NULL AS in_s, b.id IS NOT NULL AS in_b FROM s FULL OUTER JOIN b "
    "ON s.year = b.year AND s.week = b.week AND s.id = b.id AND s.list_id = b.list_id) "
    "SELECT year, week, COUNT(*) FILTER (WHERE in_s) AS silver, "
    "COUNT(*) FILTER (WHERE in_b) AS bronze, "
    "COUNT(*) FILTER (WHERE in_b AND NOT in_s) AS missing_in_silver, "
    "COUNT(*) FILTER (WHERE in_s AND NOT in_b) AS extra_in_silver FROM j GROUP BY year, week")


def enrichment_redo_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows holding a fallback text although Bronze has material for it."""
    return silver_ops.enrichment_redo_candidates(read_table(spark, tables_dir, "book_data"),
                                                 _records(spark, tables_dir))


ENRICHMENT_REDO_CANDIDATES_SQL = (
    f"WITH g AS (SELECT book.id AS id, "
    "len(list_filter(COALESCE(reviews, []), lambda r: r.text IS NOT NULL AND r.likes IS NOT NULL)) "
    "> 0 AS rev, (COALESCE(length(book.description), 0) > 0 OR "
    f"COALESCE(len(book.genres), 0) > 0) AS dsc FROM snapshot_records WHERE {_GOOD}), "
    "m AS (SELECT id, bool_or(rev) AS rev, bool_or(dsc) AS dsc FROM g GROUP BY id), "
    "f AS (SELECT id, COUNT(*) FILTER (WHERE ai_reviews_summary = 'Sin reseñas') AS s, "
    "COUNT(*) FILTER (WHERE ai_description = 'Sin descripción') AS d FROM book_data "
    "WHERE id IS NOT NULL GROUP BY id) "
    "SELECT f.id, 'summary' AS reason, f.s AS rows FROM f JOIN m ON f.id = m.id "
    "WHERE f.s > 0 AND m.rev "
    "UNION ALL SELECT f.id, 'description', f.d FROM f JOIN m ON f.id = m.id "
    "WHERE f.d > 0 AND m.dsc")


# --- Week series ------------------------------------------------------------

def weeks_on_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: first and last week on a list, weeks present, lists, rows."""
    return silver_ops.weeks_on_list(read_table(spark, tables_dir, "book_appearances"))


WEEKS_ON_LIST_SQL = (
    "SELECT id, CAST(arg_min(year, year * 100 + week) AS INTEGER) AS first_year, "
    "CAST(arg_min(week, year * 100 + week) AS INTEGER) AS first_week, "
    "CAST(arg_max(year, year * 100 + week) AS INTEGER) AS last_year, "
    "CAST(arg_max(week, year * 100 + week) AS INTEGER) AS last_week, "
    "COUNT(DISTINCT (year, week)) AS weeks, COUNT(DISTINCT list_id) AS lists, "
    "COUNT(*) AS rows FROM book_appearances WHERE id IS NOT NULL GROUP BY id")


def _ordinal_sql(y: str, w: str) -> str:
    jan4 = f"make_date({y}, 1, 4)"
    return (f"CAST(((({jan4} - CAST(isodow({jan4}) - 1 AS INTEGER)) + 7 * ({w} - 1)) "
            "- DATE '1970-01-05') / 7 AS INTEGER)")


def longest_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: its longest run of consecutive ISO weeks on any list."""
    return silver_ops.longest_streaks(read_table(spark, tables_dir, "book_appearances"))


LONGEST_STREAKS_SQL = (
    "WITH w AS (SELECT DISTINCT id, year, week FROM book_appearances WHERE id IS NOT NULL), "
    f"o AS (SELECT id, year, week, {_ordinal_sql('year', 'week')} AS o FROM w), "
    "g AS (SELECT *, o - ROW_NUMBER() OVER (PARTITION BY id ORDER BY o) AS grp FROM o), "
    "s AS (SELECT id, grp, COUNT(*) AS len, MIN(o) AS so, MAX(o) AS eo, "
    "arg_min(year, o) AS sy, arg_min(week, o) AS sw FROM g GROUP BY id, grp), "
    "r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY len DESC, so ASC) AS rb, "
    "ROW_NUMBER() OVER (PARTITION BY id ORDER BY eo DESC) AS rc FROM s) "
    "SELECT b.id, CAST(b.len AS INTEGER) AS longest, CAST(b.sy AS INTEGER) AS start_year, "
    "CAST(b.sw AS INTEGER) AS start_week, CAST(c.len AS INTEGER) AS current "
    "FROM r b JOIN r c ON b.id = c.id AND b.rb = 1 AND c.rc = 1")


def new_entries_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: books listed, first-time entries and returning books."""
    return silver_ops.new_entries_per_week(read_table(spark, tables_dir, "book_appearances"))


NEW_ENTRIES_PER_WEEK_SQL = (
    "WITH w AS (SELECT DISTINCT id, year, week FROM book_appearances WHERE id IS NOT NULL), "
    "f AS (SELECT id, MIN(year * 100 + week) AS k FROM w GROUP BY id) "
    "SELECT w.year, w.week, COUNT(*) AS books, "
    "COUNT(*) FILTER (WHERE w.year * 100 + w.week = f.k) AS new_books, "
    "COUNT(*) - COUNT(*) FILTER (WHERE w.year * 100 + w.week = f.k) AS returning "
    "FROM w JOIN f ON w.id = f.id GROUP BY w.year, w.week")


def list_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list and week: books, previous week's books, added and dropped."""
    return silver_ops.list_churn(read_table(spark, tables_dir, "book_appearances"))


LIST_CHURN_SQL = (
    "WITH c AS (SELECT DISTINCT list_id, year, week, id FROM book_appearances "
    f"WHERE id IS NOT NULL), o AS (SELECT *, {_ordinal_sql('year', 'week')} AS o FROM c), "
    "lw AS (SELECT list_id, year, week, o, COUNT(*) AS books FROM o GROUP BY 1, 2, 3, 4), "
    "pw AS (SELECT list_id, o + 1 AS o, COUNT(*) AS prev_books FROM o GROUP BY 1, 2), "
    "ad AS (SELECT a.list_id, a.o, COUNT(*) AS added FROM o a WHERE NOT EXISTS (SELECT 1 FROM o b "
    "WHERE b.list_id = a.list_id AND b.o = a.o - 1 AND b.id = a.id) GROUP BY 1, 2), "
    "dr AS (SELECT b.list_id, b.o + 1 AS o, COUNT(*) AS dropped FROM o b WHERE NOT EXISTS "
    "(SELECT 1 FROM o a WHERE a.list_id = b.list_id AND a.o = b.o + 1 AND a.id = b.id) "
    "GROUP BY 1, 2) "
    "SELECT lw.list_id, lw.year, lw.week, lw.books, pw.prev_books, "
    "CASE WHEN pw.prev_books IS NULL THEN NULL ELSE COALESCE(ad.added, 0) END AS added, "
    "CASE WHEN pw.prev_books IS NULL THEN NULL ELSE COALESCE(dr.dropped, 0) END AS dropped "
    "FROM lw LEFT JOIN pw ON lw.list_id = pw.list_id AND lw.o = pw.o "
    "LEFT JOIN ad ON lw.list_id = ad.list_id AND lw.o = ad.o "
    "LEFT JOIN dr ON lw.list_id = dr.list_id AND lw.o = dr.o")


def genre_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listed books per genre for every week."""
    return silver_ops.genre_weekly_trend(read_table(spark, tables_dir, "book_appearances"),
                                         read_table(spark, tables_dir, "book_data"))


GENRE_WEEKLY_TREND_SQL = (
    "WITH w AS (SELECT DISTINCT year, week, id FROM book_appearances WHERE id IS NOT NULL), "
    "p AS (SELECT DISTINCT b.id, g.genre FROM book_data b, UNNEST(b.genres) AS g(genre) "
    "WHERE b.id IS NOT NULL AND g.genre IS NOT NULL) "
    "SELECT w.year, w.week, p.genre, COUNT(*) AS books FROM w JOIN p ON w.id = p.id "
    "GROUP BY 1, 2, 3")


# --- Estimates --------------------------------------------------------------

def approx_distinct_books_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listed books per week."""
    return silver_ops.approx_distinct_books_per_week(
        read_table(spark, tables_dir, "book_appearances"))


def approx_books_per_genre(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
                           weeks: int = P.DEFAULT_WEEKS) -> DataFrame:
    """Estimated distinct window books per genre."""
    return silver_ops.approx_books_per_genre(read_table(spark, tables_dir, "book_appearances"),
                                             read_table(spark, tables_dir, "book_data"),
                                             as_of, weeks)


def approx_top_books(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
                     weeks: int = P.DEFAULT_WEEKS,
                     share: float = P.HEAVY_HITTER_SHARE) -> DataFrame:
    """Books holding at least the given share of window appearances."""
    return silver_ops.approx_top_books(read_table(spark, tables_dir, "book_appearances"),
                                       as_of, weeks, share)


# Exact counterparts of the estimates, for checking the error bounds.
EXACT_DISTINCT_BOOKS_PER_WEEK_SQL = (
    "SELECT year, week, CAST(COUNT(DISTINCT id) AS DOUBLE) AS books_estimate "
    "FROM book_appearances WHERE id IS NOT NULL GROUP BY year, week")

EXACT_BOOKS_PER_GENRE_SQL = (
    "WITH " + window_rows_cte(P.DEFAULT_AS_OF, P.DEFAULT_WEEKS)
    + ", ids AS (SELECT DISTINCT id FROM win), p AS (SELECT DISTINCT b.id, g.genre FROM "
    "book_data b, UNNEST(b.genres) AS g(genre) WHERE b.id IS NOT NULL AND g.genre IS NOT NULL) "
    "SELECT p.genre, CAST(COUNT(*) AS DOUBLE) AS books_estimate FROM ids JOIN p "
    "ON ids.id = p.id GROUP BY p.genre")

EXACT_WINDOW_COUNTS_SQL = (
    "WITH " + window_rows_cte(P.DEFAULT_AS_OF, P.DEFAULT_WEEKS)
    + " SELECT id, COUNT(*) AS appearances, SUM(COUNT(*)) OVER () AS total FROM win GROUP BY id")
