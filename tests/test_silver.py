"""Snapshot and Silver jobs against their SQL statements, plus estimate bounds."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, duckdb_rows
from shelfwatch.plans import silver as jobs

CASES = [
    (jobs.bronze_week_scan, jobs.BRONZE_WEEK_SCAN_SQL),
    (jobs.flatten_snapshots, jobs.FLATTEN_SNAPSHOTS_SQL),
    (jobs.snapshot_rejects, jobs.SNAPSHOT_REJECTS_SQL),
    (jobs.weekly_appearances, jobs.WEEKLY_APPEARANCES_SQL),
    (jobs.new_books, jobs.NEW_BOOKS_SQL),
    (jobs.known_book_ids, jobs.KNOWN_BOOK_IDS_SQL),
    (jobs.snapshot_file_index, jobs.SNAPSHOT_FILE_INDEX_SQL),
    (jobs.late_snapshots, jobs.LATE_SNAPSHOTS_SQL),
    (jobs.weighted_reviews_text, jobs.WEIGHTED_REVIEWS_TEXT_SQL),
    (jobs.review_stats, jobs.REVIEW_STATS_SQL),
    (jobs.title_changes, jobs.TITLE_CHANGES_SQL),
    (jobs.silver_quality_report, jobs.SILVER_QUALITY_REPORT_SQL),
    (jobs.reconcile_silver_weeks, jobs.RECONCILE_SILVER_WEEKS_SQL),
    (jobs.enrichment_redo_candidates, jobs.ENRICHMENT_REDO_CANDIDATES_SQL),
    (jobs.weeks_on_list, jobs.WEEKS_ON_LIST_SQL),
    (jobs.longest_streaks, jobs.LONGEST_STREAKS_SQL),
    (jobs.new_entries_per_week, jobs.NEW_ENTRIES_PER_WEEK_SQL),
    (jobs.list_churn, jobs.LIST_CHURN_SQL),
    (jobs.genre_weekly_trend, jobs.GENRE_WEEKLY_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_job_matches_sql(spark, job, sql, folder, sf001, odd):
    tables = sf001 if folder == "sf0.01" else odd
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, folder, sf001, odd):
    tables = sf001 if folder == "sf0.01" else odd
    for job, sql in [(jobs.approx_distinct_books_per_week, jobs.EXACT_DISTINCT_BOOKS_PER_WEEK_SQL),
                     (jobs.approx_books_per_genre, jobs.EXACT_BOOKS_PER_GENRE_SQL)]:
        got = {tuple(r[:-1]): r[-1] for r in job(spark, tables).collect()}
        _, rows = duckdb_rows(tables, sql)
        exact = {tuple(r[:-1]): r[-1] for r in rows}
        assert set(got) == set(exact)
        for key, value in exact.items():
            assert abs(got[key] - value) <= 0.03 * value
    _, rows = duckdb_rows(tables, jobs.EXACT_WINDOW_COUNTS_SQL)
    total = rows[0][2] if rows else 0
    got = {r.id: r.appearances_estimate for r in jobs.approx_top_books(spark, tables).collect()}
    for ident, count, _ in rows:
        if count >= 0.01 * total:
            assert ident in got
            assert abs(got[ident] - count) <= 0.001 * total
        if count < 0.005 * total:
            assert ident not in got
