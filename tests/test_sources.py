"""Bronze files, the catalog and plan shapes."""

from __future__ import annotations

import json
import os
from datetime import date

from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.plans import rankings as ranking_jobs
from shelfwatch.sources.exports import register_tables
from shelfwatch.sources import bronze
from shelfwatch.sources.gold_store import GoldStore
from shelfwatch.operators import gold as gold_ops


def write_json(path, elements, indent=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        if indent:
            fh.write(json.dumps(elements, ensure_ascii=False, indent=indent))
        else:
            fh.write("\n".join(json.dumps(e, ensure_ascii=False) for e in elements))


def element(i, title="T"):
    # Made-up snapshot elements.
    return {"book": {"id": i, "title": title, "author": "a", "description": "", "genres": [],
                     "rating": None, "date": ""}, "reviews": []}


def test_week_folders_padded_or_not_read_alike(spark, tmp_path):
    root = str(tmp_path / "bronze")
    write_json(f"{root}/list=1/year=2025/week=05/2025-01-27.json", [element(1)], indent=2)
    write_json(f"{root}/list=2/year=2025/week=5/2025-01-28.json", [element(2)], indent=2)
    write_json(f"{root}/list=3/year=2025/week=06/2025-02-03.json", [element(3)], indent=2)
    got = bronze.scan_week(spark, root, 2025, 5, multi_line=True)
    assert sorted(r.book.id for r in got.collect()) == [1, 2]
    keys = sorted(r.file_key for r in got.collect())
    assert keys[0].endswith("week=05/2025-01-27.json")


def test_raw_control_characters_are_read(spark, tmp_path):
    path = str(tmp_path / "b" / "list=1" / "year=2025" / "week=05" / "2025-01-27.json")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"book": {"id": 7, "title": "tab\there"}, "reviews": []}\n')
    got = bronze.read_snapshot_files(spark, str(tmp_path / "b")).collect()
    assert got[0].book.id == 7 and got[0].book.title == "tab\there"


def test_a_snapshot_is_one_file_however_its_elements_are_spread(spark, tmp_path):
    rows = spark.createDataFrame([(i % 3, date(2026, 11, 2), element(i)["book"], []) for i in range(24)],
                                 schemas.SNAPSHOT_ELEMENT.simpleString().replace(
                                     "struct<book:", "struct<list_id:bigint,run_date:date,book:", 1))
    bronze.write_snapshots(rows.repartition(8), str(tmp_path / "b"))
    assert len(list((tmp_path / "b").rglob("part-*.json"))) == 3
    assert bronze.read_landed_snapshots(spark, str(tmp_path / "b")).count() == 24


def test_empty_and_broken_elements_become_rejects(spark, tmp_path):
    root = str(tmp_path / "b")
    write_json(f"{root}/list=1/year=2025/week=05/2025-01-27.json",
               [element(1), {}, {"book": {"title": "no id"}, "reviews": []}])
    from shelfwatch.operators.snapshots import rejected_elements
    reasons = sorted(r.reason for r in rejected_elements(
        bronze.read_snapshot_files(spark, root)).collect())
    assert reasons == ["empty_element", "missing_id"]


def test_snapshot_round_trip_and_same_date_replaces(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    rows = spark.createDataFrame(
        [(5, date(2024, 12, 30), element(1)["book"], [("ok", 3)]),
         (5, date(2024, 12, 30), element(2, "Café")["book"], [])],
        "list_id long, run_date date, book " + schemas.BOOK.simpleString()
        + ", reviews array<struct<text:string,likes:bigint>>")
    bronze.write_snapshots(rows, root)
    bronze.write_snapshots(rows.where(F.col("book.id") == 2), root)
    bronze.write_snapshots(rows.where(F.col("book.id") == 1)
                           .withColumn("run_date", F.lit(date(2025, 1, 2))), root)
    got = sorted((r.file_key, r.book.id, r.book.title) for r in
                 bronze.read_landed_snapshots(spark, root).collect())
    assert got == [("1bronze/list=5/year=2025/week=01/2024-12-30.json", 2, "Café"),
                   ("1bronze/list=5/year=2025/week=01/2025-01-02.json", 1, "T")]


def test_window_filter_reaches_the_scan_and_rankings_stay_in_the_jvm(spark, sf001):
    plan = ranking_jobs.top_books(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), Or(" in plan
    for job in (ranking_jobs.top_books, ranking_jobs.top_genres):
        text = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEvalPython" not in text


def test_partitioned_facts_are_pruned(spark, tmp_path, sf001):
    from shelfwatch.sources.silver_store import SilverStore
    from shelfwatch.sources.tables import read_table
    from shelfwatch.operators.windows import window_appearances
    store = SilverStore(spark, str(tmp_path / "silver"))
    store.replace_all(read_table(spark, sf001, "book_data"),
                      read_table(spark, sf001, "book_appearances"))
    plan = window_appearances(store.facts(), date(2026, 1, 5), 5)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1][:200]


def test_repartitioning_changes_no_ranking(spark, sf001):
    from shelfwatch.operators import rankings
    from shelfwatch.sources.tables import read_table
    apps = read_table(spark, sf001, "book_appearances")
    books = read_table(spark, sf001, "book_data")
    base = sorted(map(tuple, rankings.top_genres(apps, books, date(2026, 1, 5)).collect()))
    shuffled = sorted(map(tuple, rankings.top_genres(
        apps.repartition(13), books.repartition(3), date(2026, 1, 5)).collect()))
    assert base == shuffled


def test_publishable_runs_skip_bad_and_orphan_rows(spark):
    runs = spark.createDataFrame([(1, date(2024, 1, 1), 5), (2, date(2024, 1, 8), 5),
                                  (3, date(2024, 1, 15), 5)], "run_id long, run_date date, weeks int")
    books = spark.createDataFrame([(1, 1, 10, "ok", 3), (2, 1, 11, None, 3), (3, 1, 12, "a", 2),
                                   (3, 1, 13, "b", 2), (9, 1, 1, "x", 1)],
                                  "run_id long, rank int, id long, title string, appearances long")
    genres = spark.createDataFrame([(1, 1, "g" * 150, 2)],
                                   "run_id long, rank int, genre string, books long")
    got = sorted(r.run_id for r in gold_ops.publishable_runs(runs, books, genres).collect())
    assert got == [1]


def test_gold_store_reads_only_committed_runs(spark, tmp_path):
    store = GoldStore(spark, str(tmp_path / "gold"))
    rows = spark.createDataFrame([(1, 1, 10, "t", 3)],
                                 "run_id long, rank int, id long, title string, appearances long")
    store.write_rankings("book_rankings", rows)
    assert store.published("book_rankings").count() == 0
    store.append_runs(spark.createDataFrame([(1, date(2024, 1, 1), 5)],
                                            "run_id long, run_date date, weeks int"))
    assert store.published("book_rankings").count() == 1


def test_a_column_that_a_later_week_adds_shows_after_registering_again(spark, tmp_path):
    path = str(tmp_path / "facts")
    spark.range(3).write.parquet(f"{path}/week=1")
    register_tables(spark, "growing", str(tmp_path / "db"), {"facts": path})
    spark.range(2).selectExpr("id", "'x' AS note").write.parquet(f"{path}/week=2")
    register_tables(spark, "growing", str(tmp_path / "db"), {"facts": path})
    got = {(r.id, r.note, r.week) for r in spark.table("growing.facts").collect()}
    assert got == {(0, None, 1), (1, None, 1), (2, None, 1), (0, "x", 2), (1, "x", 2)}
