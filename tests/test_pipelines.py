"""Loads, the model stage, rebuilds, backfills and collection."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from shelfwatch import schemas
from shelfwatch.operators import enrich
from shelfwatch.plans import pipelines as jobs
from shelfwatch.sources.silver_store import SilverStore


@pytest.mark.parametrize("job,sql", [
    (jobs.summarize_reviews, jobs.SUMMARIZE_REVIEWS_SQL),
    (jobs.generate_description, jobs.GENERATE_DESCRIPTION_SQL),
    (jobs.rebuild_silver, jobs.REBUILD_SILVER_SQL)], ids=["summary", "description", "rebuild"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pipeline_job_matches_sql(spark, job, sql, folder, sf001, odd):
    tables = sf001 if folder == "sf0.01" else odd
    assert_same_rows(job(spark, tables), tables, sql)


def book(i, title="T", reviews=None, genres=("g",), description="d"):
    return {"id": i, "title": title, "author": "A", "description": description,
            "genres": list(genres) if genres is not None else None, "rating": 4.0,
            "date": "May 1 2020"}


def records(spark, rows):
    """rows: (file_key, list_id, landed, book dict or None, reviews list or None)."""
    data = [(k, lst, landed, b, r) for k, lst, landed, b, r in rows]
    return spark.createDataFrame(data, schemas.SNAPSHOT_RECORDS)


KEY_W45 = "1bronze/list=7/year=2026/week=45/2026-11-02.json"
KEY_W45B = "1bronze/list=7/year=2026/week=45/2026-11-05.json"
KEY_W46 = "1bronze/list=7/year=2026/week=46/2026-11-09.json"
LANDED = datetime(2026, 11, 2, 1, 0)


def sample(spark):
    # Snapshot elements made up for the tests.
    return records(spark, [
        (KEY_W45, 7, LANDED, book(1, "First"), [("good", 3), ("b", None)]),
        (KEY_W45, 7, LANDED, book(1, "First"), [("good", 3), ("b", None)]),
        (KEY_W45B, 7, LANDED, book(1, "Later"), []),
        (KEY_W45, 7, LANDED, book(2, reviews=None, genres=[], description=""), None),
        (KEY_W45, 7, LANDED, None, None),
        (KEY_W45, 7, LANDED, {**book(3), "id": None}, []),
        (KEY_W46, 7, LANDED, book(1, "Changed"), [("x", 1)]),
        (KEY_W46, 8, LANDED, book(4, "Four"), [("y", 2)]),
    ])


def counting_model(spark, fail_on: str | None = None):
    calls = spark.sparkContext.accumulator(0)

    def model(prompt: str) -> str:
        calls.add(1)
        if fail_on is not None and fail_on in prompt:
            raise RuntimeError("model unavailable")
        return "resumen"
    return model, calls


def test_week_load_is_idempotent_and_calls_model_once_per_new_book(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path / "silver"))
    elements = sample(spark)
    model, calls = counting_model(spark)
    facts = jobs.bronze_to_silver(spark, elements, store, 2026, 45, model)
    assert sorted((r.id, r.list_id) for r in facts.collect()) == [(1, 7), (2, 7)]
    dim = {r.id: r for r in store.dimension().collect()}
    assert set(dim) == {1, 2}
    assert dim[1].title == "First"
    assert dim[1].ai_reviews_summary == "resumen"
    assert dim[2].ai_reviews_summary == enrich.FALLBACK_SUMMARY
    assert dim[2].ai_description == enrich.FALLBACK_DESCRIPTION
    # book 1: two prompts; book 2: no reviews and no genres or description, so no call
    assert calls.value == 2
    before = sorted(map(tuple, store.facts().collect()))
    jobs.bronze_to_silver(spark, elements, store, 2026, 45, model)
    assert calls.value == 2
    assert store.dimension().count() == 2
    assert sorted(map(tuple, store.facts().collect())) == before
    jobs.bronze_to_silver(spark, elements, store, 2026, 46, model)
    assert store.dimension().count() == 3
    assert sorted(r.week for r in store.facts().collect()) == [45, 45, 46, 46]


def test_failed_call_gives_fallback_for_that_row_only(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path / "silver"))
    model, _ = counting_model(spark, fail_on="(2 likes) y")
    jobs.bronze_to_silver(spark, sample(spark), store, 2026, 46, model)
    dim = {r.id: r for r in store.dimension().collect()}
    assert dim[4].ai_reviews_summary == enrich.FALLBACK_SUMMARY
    assert dim[4].ai_description == "resumen"
    assert dim[1].ai_reviews_summary == "resumen"
    redo = store.enrichment_errors().collect()
    assert [(r.id, r.summary_status, r.description_status) for r in redo] == [(4, "error", "ok")]


def test_reviews_text_skips_reviews_without_likes(spark):
    df = spark.createDataFrame([([("a", 3), ("b", None)],), (None,), ([],)],
                               "reviews array<struct<text:string,likes:bigint>>")
    from shelfwatch.operators.snapshots import render_reviews
    got = [r.t for r in df.select(render_reviews("reviews").alias("t")).collect()]
    assert got == ["(3 likes) a", "", ""]


def test_replies_are_kept_whole_and_prompts_end_with_the_reviews(spark):
    seen = []
    elements = sample(spark)
    books = enrich.representative_elements(elements.where(F.col("book.id") == 4))
    out = enrich.enrich_books(books, lambda p: "uno dos tres cuatro").collect()
    assert out[0].ai_reviews_summary == "uno dos tres cuatro"
    prompts = books.select(enrich.summary_prompt("reviews").alias("p")).collect()
    seen.append(prompts[0].p)
    assert seen[0].endswith("(2 likes) y")


def test_backfill_reports_each_week(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path / "silver"))
    model, calls = counting_model(spark)
    got = {(r.year, r.week): r for r in
           jobs.backfill(spark, sample(spark), store, (2026, 44), (2026, 46), model).collect()}
    assert (got[(2026, 44)].elements, got[(2026, 44)].new_books) == (0, 0)
    assert (got[(2026, 45)].elements, got[(2026, 45)].rejects, got[(2026, 45)].appearances,
            got[(2026, 45)].new_books) == (6, 2, 2, 2)
    assert (got[(2026, 46)].appearances, got[(2026, 46)].new_books) == (2, 1)
    first_calls = calls.value
    jobs.backfill(spark, sample(spark), store, (2026, 44), (2026, 46), model)
    assert calls.value == first_calls
    assert store.dimension().count() == 3


def test_original_snapshot_files_load_into_silver(spark, tmp_path):
    # Made-up files of one indented array each; the last two are filed under their calendar year.
    def element(i):
        return {"book": book(i, f"T{i}"), "reviews": [{"text": "good", "likes": 3}]}
    files = {"list=7/year=2026/week=45/2026-11-02.json": [element(1), {}],
             "list=8/year=2026/week=45/2026-11-04.json": [element(1), element(2)],
             "list=7/year=2025/week=01/2025-12-29.json": [element(3)],
             "list=7/year=2024/week=1/2024-12-30.json": [element(4)]}
    for name, content in files.items():
        path = tmp_path / "bronze" / name
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps(content, indent=2), encoding="utf-8")
    store, root = SilverStore(spark, str(tmp_path / "silver")), str(tmp_path / "bronze")
    model = enrich.offline_digest_model
    facts = jobs.load_snapshot_files(spark, root, store, 2026, 45, model)
    assert sorted((r.id, r.list_id) for r in facts.collect()) == [(1, 7), (1, 8), (2, 8)]
    assert sorted((r.id, r.title) for r in store.dimension().collect()) == [(1, "T1"), (2, "T2")]
    assert [r.reason for r in store.side("rejected_elements").collect()] == ["empty_element"]
    facts = jobs.load_snapshot_files(spark, root, store, 2026, 1, model)
    assert [(r.id, r.list_id) for r in facts.collect()] == [(3, 7)]


def test_rebuild_keeps_first_appearance(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path / "silver"))
    got = {r.id: r for r in jobs.rebuild(spark, sample(spark), store,
                                          enrich.offline_digest_model).collect()}
    assert got[1].title == "First" and got[1].first_seen == date(2026, 11, 2)
    assert store.dimension().count() == 3
    assert store.facts().count() == 4


def test_week_by_week_loads_equal_a_rebuild(spark, sf001, tmp_path):
    from shelfwatch.sources.tables import read_table
    from shelfwatch.operators.snapshots import with_run_week
    weeks = [(2026, w) for w in range(40, 46)]
    elements = (with_run_week(read_table(spark, sf001, "snapshot_records"))
                .where(F.col("year") == 2026).where(F.col("week").between(40, 45))
                .drop("run_date", "year", "week"))
    loaded = SilverStore(spark, str(tmp_path / "loaded"))
    for y, w in reversed(weeks[3:]):
        jobs.load_weeks(spark, elements, loaded, [(y, w)], enrich.offline_digest_model)
    for y, w in weeks[:3]:
        jobs.load_weeks(spark, elements, loaded, [(y, w)], enrich.offline_digest_model)
    rebuilt = SilverStore(spark, str(tmp_path / "rebuilt"))
    jobs.rebuild(spark, elements, rebuilt, enrich.offline_digest_model)
    facts = sorted(map(tuple, loaded.facts().collect()))
    assert facts == sorted(map(tuple, rebuilt.facts().collect()))
    assert loaded.dimension().count() == rebuilt.dimension().count()
    assert (sorted(r.id for r in loaded.dimension().collect())
            == sorted(r.id for r in rebuilt.dimension().collect()))


def test_reviews_without_likes_can_be_shown_with_a_given_count(spark):
    df = spark.createDataFrame([([("a", 3), ("b", None), (None, 1)],)],
                               "reviews array<struct<text:string,likes:bigint>>")
    from shelfwatch.operators.snapshots import render_reviews
    got = df.select(render_reviews("reviews", missing_likes=0).alias("t")).first().t
    assert got == "(3 likes) a | (0 likes) b"


def test_loading_known_books_again_appends_them_again(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path / "silver"))
    elements = sample(spark)
    jobs.load_weeks(spark, elements, store, [(2026, 45)], enrich.offline_digest_model)
    jobs.load_weeks(spark, elements, store, [(2026, 45)], enrich.offline_digest_model,
                    skip_known=False)
    ids = sorted(r.id for r in store.dimension().collect())
    assert ids == [1, 1, 2, 2]
    assert sorted(r.week for r in store.facts().collect()) == [45, 45]


def test_calendar_year_basis_files_the_new_year_week_under_the_old_year(spark):
    from shelfwatch.operators.snapshots import with_run_week
    df = spark.createDataFrame([("1bronze/year=2025/week=01/2025-12-29.json",),
                                ("1bronze/year=2026/week=02/2026-01-05.json",)], "file_key string")
    iso = [(r.year, r.week) for r in with_run_week(df).orderBy("file_key").collect()]
    cal = [(r.year, r.week) for r in
           with_run_week(df, year_basis="calendar").orderBy("file_key").collect()]
    assert iso == [(2026, 1), (2026, 2)]
    assert cal == [(2025, 1), (2026, 2)]


def test_a_reload_clears_what_the_week_no_longer_has(spark, tmp_path):
    store = SilverStore(spark, str(tmp_path / "silver"))
    kept = spark.createDataFrame([(1, 7, 2026, 45)], "id long, list_id long, year int, week int")
    store.replace_weeks("book_appearances", kept, [(2026, 45)])
    assert store.facts().count() == 1
    store.replace_weeks("book_appearances", kept.where("id = 0"), [(2026, 45)])
    assert store.facts().count() == 0
