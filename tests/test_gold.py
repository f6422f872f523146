"""Gold jobs against their SQL statements, and the publish protocol."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from table_checks import assert_same_rows
from shelfwatch.operators import gold as gold_ops
from shelfwatch.plans import gold as jobs
from shelfwatch.sources.gold_store import BOOKS, GENRES, GoldStore

CASES = [
    (jobs.run_summary, jobs.RUN_SUMMARY_SQL),
    (jobs.latest_run_rankings, jobs.LATEST_RUN_RANKINGS_SQL),
    (jobs.check_gold_constraints, jobs.CHECK_GOLD_CONSTRAINTS_SQL),
    (jobs.delete_runs, jobs.DELETE_RUNS_SQL),
    (jobs.rank_movement, jobs.RANK_MOVEMENT_SQL),
    (jobs.genre_rank_movement, jobs.GENRE_RANK_MOVEMENT_SQL),
    (jobs.ranking_persistence, jobs.RANKING_PERSISTENCE_SQL),
    (jobs.genre_persistence, jobs.GENRE_PERSISTENCE_SQL),
    (jobs.audit_gold_runs, jobs.AUDIT_GOLD_RUNS_SQL),
    (jobs.export_gold_csv, jobs.EXPORT_GOLD_CSV_SQL),
    (jobs.register_catalog, jobs.REGISTER_CATALOG_SQL),
    (jobs.silver_to_gold, jobs.SILVER_TO_GOLD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_job_matches_sql(spark, job, sql, folder, sf001, odd):
    tables = sf001 if folder == "sf0.01" else odd
    assert_same_rows(job(spark, tables), tables, sql)


def test_delete_twice_changes_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "gold")
    first = sorted(map(tuple, jobs.delete_runs(spark, sf001, date(2025, 6, 1), target).collect()))
    again = sorted(map(tuple, jobs.delete_runs(spark, target, date(2025, 6, 1),
                                               str(tmp_path / "gold2")).collect()))
    assert first == again


def test_publish_appends_run_and_hides_unfinished_runs(spark, sf001, tmp_path):
    target = str(tmp_path / "gold")
    one = jobs.silver_to_gold(spark, sf001, date(2026, 1, 5), 5, target).collect()
    two = jobs.silver_to_gold(spark, sf001, date(2026, 1, 12), 5, target).collect()
    assert two[0].run_id == one[0].run_id + 1
    from shelfwatch.plans.rankings import top_books, top_genres
    assert one[0].books == top_books(spark, sf001, date(2026, 1, 5)).count()
    assert one[0].genres == top_genres(spark, sf001, date(2026, 1, 5)).count() == 20
    store = GoldStore(spark, target)
    # a ranking partition written without its runs row stays invisible
    from pyspark.sql import functions as F
    unfinished = (store.raw(BOOKS).where(F.col("run_id") == two[0].run_id)
                  .withColumn("run_id", F.col("run_id") + 100).checkpoint(eager=True))
    store.write_rankings(BOOKS, unfinished)
    assert store.raw(BOOKS).where(F.col("run_id") == two[0].run_id + 100).count() > 0
    assert store.published(BOOKS).where(f"run_id = {two[0].run_id + 100}").count() == 0
    assert store.published(GENRES).count() == 40


def test_ranking_registered_tables_equals_ranking_their_folder(spark, sf0001, tmp_path):
    jobs.register_catalog(spark, sf0001, "ranked_silver", str(tmp_path / "catalog"))
    by_name = jobs.catalog_to_gold(spark, "ranked_silver", str(tmp_path / "by-name")).first()
    jobs.silver_to_gold(spark, sf0001, target_dir=str(tmp_path / "by-path"))
    assert by_name.run_id == 1 and by_name.books > 0
    one, two = ([tuple(r) for r in GoldStore(spark, str(tmp_path / x)).published(BOOKS)
                 .select("rank", "id", "title", "appearances").orderBy("rank").collect()]
                for x in ("by-name", "by-path"))
    assert one == two


def test_publishing_does_not_list_the_folders_of_earlier_runs(spark, tmp_path):
    apps = spark.createDataFrame([(1, 2024, 10, 1), (1, 2024, 10, 2), (2, 2024, 10, 1)],
                                 "id long, year int, week int, list_id long")
    books = spark.createDataFrame([(1, "one", ["a"]), (2, "two", ["a", "b"])],
                                  "id long, title string, genres array<string>")
    earlier = range(1, 41)
    store = GoldStore(spark, str(tmp_path / "gold"))
    store.replace_all(
        spark.createDataFrame([(r, date(2024, 1, 1), 5) for r in earlier],
                              "run_id long, run_date date, weeks int"),
        spark.createDataFrame([(r, 1, 7, "seven", 3) for r in earlier],
                              "run_id long, rank int, id long, title string, appearances long"),
        spark.createDataFrame([(r, 1, "z", 3) for r in earlier],
                              "run_id long, rank int, genre string, books long"))
    for name, rows in [("book_data", books), ("book_appearances", apps)]:
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    jobs.register_catalog(spark, str(tmp_path), "few_books", str(tmp_path / "catalog"))
    sc = spark.sparkContext
    sc.setJobGroup("publish", "publish one run")
    try:
        got = jobs.rank_catalog_tables(spark, "few_books", store, date(2024, 3, 4)).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(r) for r in got} == {
        (41, "book", 1, 1, "one", None, 2), (41, "book", 2, 2, "two", None, 1),
        (41, "genre", 1, None, None, "a", 2), (41, "genre", 2, None, None, "b", 1)}
    # folders are listed by one task each once they are many
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("publish")
              for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < len(earlier)
    assert store.published(BOOKS).count() == len(earlier) + 2


def test_empty_window_publishes_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "gold")
    assert jobs.silver_to_gold(spark, sf001, date(2019, 1, 7), 5, target).count() == 0
    assert GoldStore(spark, target).runs().count() == 0


def test_rule_violation_blocks_the_run(spark, tmp_path):
    long_title = "x" * 256
    apps = spark.createDataFrame([(1, 2024, 10, 1), (2, 2024, 10, 1)],
                                 "id long, year int, week int, list_id long")
    books = spark.createDataFrame([(1, long_title, ["a"]), (2, "ok", ["b"])],
                                  "id long, title string, genres array<string>")
    store = GoldStore(spark, str(tmp_path / "gold"))
    runs = spark.createDataFrame([], "run_id long, run_date date, weeks int")
    with pytest.raises(jobs.GoldRulesViolated):
        jobs.publish_rankings(spark, apps, books, runs, store, date(2024, 3, 4))
    assert store.runs().count() == 0
    assert store.raw(BOOKS).count() == 0


def test_constraints_count_code_points(spark):
    runs = spark.createDataFrame([(1, date(2024, 1, 1), 5)], "run_id long, run_date date, weeks int")
    books = spark.createDataFrame([(1, 1, 1, "é" * 255, 3), (1, 2, 2, "é" * 256, 3),
                                   (9, 1, 1, None, 1)],
                                  "run_id long, rank int, id long, title string, appearances long")
    genres = spark.createDataFrame([], "run_id long, rank int, genre string, books long")
    got = {(r.table_name, r.rule): r.violations for r in
           gold_ops.check_gold_constraints(runs, books, genres).collect()}
    assert len(got) == 16
    assert got[("book_rankings", "title_length")] == 1
    assert got[("book_rankings", "run_exists")] == 1
    assert got[("book_rankings", "title_not_null")] == 1


def test_genre_movement_counts_best_rank_and_compares_with_the_run_before(spark):
    runs = spark.createDataFrame([(1, date(2026, 1, 5), 5), (2, date(2026, 1, 12), 5),
                                  (3, date(2026, 1, 19), 5)], "run_id long, run_date date, weeks int")
    # Run 1 stores Fantasy twice; a NULL genre and a row of an unknown run are ignored.
    genres = spark.createDataFrame(
        [(1, 1, "Fantasy", 9), (1, 3, "Fantasy", 5), (1, 2, "Horror", 7), (1, 4, None, 1),
         (2, 1, "Horror", 8), (2, 2, "Fantasy", 6), (3, 1, "Poetry", 4), (9, 1, "Fantasy", 1)],
        "run_id long, rank int, genre string, books long")
    got = sorted(map(tuple, gold_ops.rank_movement(runs, genres, key="genre").collect()))
    assert got == [(1, "Fantasy", 1, None, None, "new"), (1, "Horror", 2, None, None, "new"),
                   (2, "Fantasy", 2, 1, -1, "down"), (2, "Horror", 1, 2, 1, "up"),
                   (3, "Poetry", 1, None, None, "new")]


def test_genre_persistence_finds_the_longest_run_of_consecutive_runs(spark):
    runs = spark.createDataFrame([(r, date(2026, 1, 5) + timedelta(days=7 * (r - 1)), 5)
                                  for r in range(1, 6)],
                                 "run_id long, run_date date, weeks int")
    # Fantasy: runs 1, 2, 4, 5 (twice in run 4); Horror: run 3 only; a NULL genre is ignored.
    genres = spark.createDataFrame(
        [(1, 2, "Fantasy", 9), (2, 1, "Fantasy", 9), (4, 3, "Fantasy", 5), (4, 5, "Fantasy", 2),
         (5, 4, "Fantasy", 4), (3, 1, "Horror", 7), (3, 2, None, 1)],
        "run_id long, rank int, genre string, books long")
    got = sorted(map(tuple, gold_ops.ranking_persistence(runs, genres, key="genre").collect()))
    assert got == [("Fantasy", 4, 1, date(2026, 1, 5), date(2026, 2, 2), 2),
                   ("Horror", 1, 1, date(2026, 1, 19), date(2026, 1, 19), 1)]
