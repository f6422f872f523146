"""Streaming jobs over landing files the tests write, with restarts and replays."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import enrich
from shelfwatch.sources.silver_store import SilverStore
from shelfwatch.streaming import ingest, landing, monitors


def land(spark, folder, name, rows, stamp):
    """Write one landing file of made-up snapshot elements and date it."""
    df = spark.createDataFrame(rows, schemas.SNAPSHOT_RECORDS).coalesce(1)
    target = os.path.join(folder, f"_tmp_{name}")
    df.write.parquet(target)
    part = [f for f in os.listdir(target) if f.endswith(".parquet")][0]
    final = os.path.join(folder, f"{name}.parquet")
    os.rename(os.path.join(target, part), final)
    os.utime(final, (stamp, stamp))


def book(i):
    return {"id": i, "title": f"t{i}", "author": "a", "description": "d", "genres": ["g"],
            "rating": 4.0, "date": "2020"}


def key(run):
    return f"1bronze/list=7/year=2026/week=01/{run}.json"


def elements(run, landed, ids, extra=()):
    return [(key(run), 7, landed, book(i), [("r", 1)]) for i in ids] + list(extra)


@pytest.fixture
def folders(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return str(landing_dir), str(tmp_path / "work")


def test_counts_survive_restart_and_late_files(spark, folders):
    landing_dir, work = folders
    t0 = datetime(2026, 1, 5, 1)
    land(spark, landing_dir, "a", elements("2026-01-05", t0, [1, 2, 2]), 1_000)
    first = {(r.year, r.week): r for r in
             monitors.stream_weekly_counts(spark, landing_dir, work, 1).collect()}
    assert first[(2026, 2)].elements == 3 and first[(2026, 2)].books == 2
    # a second file for the same week, and a late file for an older week
    late = [("1bronze/list=8/year=2025/week=50/2025-12-08.json", 8, datetime(2026, 1, 20),
             None, None)]
    land(spark, landing_dir, "b", elements("2026-01-07", datetime(2026, 1, 7), [3], late), 2_000)
    again = {(r.year, r.week): r for r in
             monitors.stream_weekly_counts(spark, landing_dir, work, 1).collect()}
    assert (again[(2026, 2)].elements, again[(2026, 2)].books, again[(2026, 2)].files) == (4, 3, 2)
    assert (again[(2025, 50)].elements, again[(2025, 50)].rejects) == (1, 1)
    lates = {(r.year, r.week): r for r in
             monitors.late_arrival_counts(spark, landing_dir, work + "-late", 7, 1).collect()}
    assert (lates[(2025, 50)].late_files, lates[(2025, 50)].late_elements) == (1, 1)
    assert lates[(2026, 2)].late_files == 0


def test_replayed_batch_adds_nothing(spark, folders):
    landing_dir, work = folders
    land(spark, landing_dir, "a", elements("2026-01-05", datetime(2026, 1, 5), [1, 2]), 1_000)
    land(spark, landing_dir, "b", elements("2026-01-12", datetime(2026, 1, 12), [2, 3]), 2_000)
    state = os.path.join(work, "state")
    calls = {"n": 0}

    def flaky(df, batch_id):
        monitors_rows = monitors.reject_partials(df)
        landing.write_batch_state(monitors_rows, state, batch_id)
        calls["n"] += 1
        if batch_id == 1 and calls["n"] == 2:
            raise RuntimeError("executor lost after writing")

    stream = landing.landing_stream(spark, landing_dir, 1)
    with pytest.raises(Exception):
        landing.run_available(stream, os.path.join(work, "checkpoint"), flaky, "flaky")
    landing.run_available(landing.landing_stream(spark, landing_dir, 1),
                          os.path.join(work, "checkpoint"), flaky, "flaky")
    got = monitors.reject_monitor_from(landing.read_state(
        spark, state, "landed_day date, elements long, empty_elements long, missing_ids long"))
    assert sorted((r.landed_day.day, r.elements) for r in got.collect()) == [(5, 2), (12, 2)]


def test_ingest_loads_late_files_without_dropping_facts(spark, folders, tmp_path):
    landing_dir, work = folders
    store = SilverStore(spark, str(tmp_path / "silver"))
    land(spark, landing_dir, "a", elements("2026-01-05", datetime(2026, 1, 5), [1, 2]), 1_000)
    model = enrich.offline_digest_model
    ingest.incremental_ingest(spark, landing_dir, work, store, model, 1)
    second_file = [("1bronze/list=9/year=2026/week=02/2026-01-08.json", 9, datetime(2026, 2, 1),
                    book(1), [])]
    land(spark, landing_dir, "b", second_file, 2_000)
    facts = ingest.incremental_ingest(spark, landing_dir, work, store, model, 1)
    assert sorted((r.id, r.list_id) for r in facts.collect()) == [(1, 7), (1, 9), (2, 7)]
    assert store.dimension().groupBy("id").count().where(F.col("count") > 1).count() == 0
    assert store.dimension().count() == 2


def test_a_late_file_only_adds_what_its_week_lacks(spark, folders, tmp_path):
    landing_dir, work = folders
    store, model = SilverStore(spark, str(tmp_path / "silver")), enrich.offline_digest_model
    land(spark, landing_dir, "a", elements("2026-01-05", datetime(2026, 1, 5), [1, 2]), 1_000)
    land(spark, landing_dir, "b", elements("2026-01-12", datetime(2026, 1, 12), [2, 3]), 2_000)
    ingest.incremental_ingest(spark, landing_dir, work, store, model)

    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "silver").glob("book_*/**/*.parquet")}

    before = files()
    late = [*elements("2026-01-06", datetime(2026, 2, 1), [1, 4]), ("no-date.json", 7, datetime(2026, 2, 1), book(9), []),
            ("1bronze/list=7/year=2026/week=02/2026-01-06.json", 7, datetime(2026, 2, 1), None, None)]
    land(spark, landing_dir, "c", late, 3_000)
    facts = ingest.incremental_ingest(spark, landing_dir, work, store, model).collect()
    assert sorted((r.week, r.id) for r in facts) == [(2, 1), (2, 2), (2, 4), (3, 2), (3, 3)]
    assert before.items() <= files().items()
    rejected = spark.read.parquet(os.path.join(work, "rejected_elements"))
    assert sorted(r.reason for r in rejected.where("batch_id = 1").collect()) == ["empty_element"]
    batch = spark.read.parquet(landing_dir)
    ingest.merge_arrivals(batch, store, model)
    ingest.merge_arrivals(batch, store, model)
    assert sorted(store.facts().collect()) == sorted({*store.facts().collect()}) and store.facts().count() == 5
    assert sorted(r.id for r in store.dimension().collect()) == [1, 2, 3, 4]


def test_a_batch_that_fails_half_way_is_finished_by_its_replay(spark, folders, tmp_path):
    landing_dir, work = folders
    store, real = SilverStore(spark, str(tmp_path / "silver")), SilverStore.add_facts
    land(spark, landing_dir, "a", elements("2026-01-05", datetime(2026, 1, 5), [1, 2]), 1_000)

    def fails(self, rows, weeks):
        real(self, rows.where("id = 1"), weeks)
        raise RuntimeError("lost after writing a part")

    SilverStore.add_facts = fails
    try:
        with pytest.raises(Exception):
            ingest.incremental_ingest(spark, landing_dir, work, store, enrich.offline_digest_model)
    finally:
        SilverStore.add_facts = real
    facts = ingest.incremental_ingest(spark, landing_dir, work, store, enrich.offline_digest_model)
    assert sorted(r.id for r in facts.collect()) == [1, 2]
    assert sorted(r.id for r in store.dimension().collect()) == [1, 2]
