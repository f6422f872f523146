"""The load pipelines: Bronze elements into Silver, the model stage, rebuilds,
backfills and the whole weekly run.

Loads are idempotent: a week's facts replace that week's partition, its
rejects replace that week's quarantine partition, and only ids the dimension
does not hold yet get a (single) dimension row. Model replies are kept in the
store as they come, so a load that runs again asks only for those still missing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import weeks as wk
from shelfwatch.operators import dimension, enrich
from shelfwatch.operators import extract as ex
from shelfwatch.operators import snapshots as snap
from shelfwatch.plans import params as P
from shelfwatch.plans.gold import publish_rankings
from shelfwatch.session import scratch_path, stored
from shelfwatch.sources import bronze
from shelfwatch.sources.gold_store import GoldStore
from shelfwatch.sources.reply_store import STATUS_ERROR, ReplyStore
from shelfwatch.sources.silver_store import FACTS, REJECTS, SilverStore, by_week
from shelfwatch.sources.tables import read_table, read_table_or_empty


class NothingCollected(RuntimeError):
    """A collection produced no loadable element, so nothing was stored."""


# --- loading weeks ------------------------------------------------------------

def week_elements(elements: DataFrame, weeks: list[tuple[int, int]]) -> DataFrame:
    """Elements whose run date lies in one of the ISO ``weeks``, with run week columns."""
    return snap.with_run_week(elements).where(wk.in_weeks("year", "week", weeks))


def add_new_books(elements: DataFrame, store: SilverStore, model: enrich.Model,
                  skip_known: bool = True) -> str:
    """Append a dimension row for each book of ``elements`` that the store lacks.

    With ``skip_known=False``, known books get one too. Returns the location of
    the enriched rows in the store's log.
    """
    stage = store.new_enrichment_batch()
    fresh = (enrich.new_books_of(elements, store.dimension()) if skip_known
             else enrich.representative_elements(elements))
    enrich.enrich_books(fresh, model, store.replies()).write.parquet(stage)
    store.append_dimension(enrich.dimension_rows(elements.sparkSession.read.parquet(stage)))
    return stage


def load_weeks(spark: SparkSession, elements: DataFrame, store: SilverStore,
               weeks: list[tuple[int, int]], model: enrich.Model,
               skip_known: bool = True) -> dict:
    """Load whole ISO weeks of snapshot elements into the Silver ``store``.

    Rejects (NULL book or id) replace the weeks' quarantine partitions; new ids
    (absent from the dimension) are enriched once into a new batch of the
    store's enrichment log, and appended from there as one dimension row each
    (failed model calls stay findable in the log, see
    :meth:`SilverStore.enrichment_errors`); the weeks' facts, one row per
    distinct (id, list_id), replace their partitions. Returns the location of
    the enrichment batch.

    ``skip_known=False`` enriches and appends every book of the weeks again,
    known or not (the dimension then holds one row per load of a book, which
    the rankings accept).
    """
    in_weeks = week_elements(elements, weeks)
    rejects = snap.rejected_elements(in_weeks).select(
        "file_key", "list_id", "landed_at", "book", "reviews", "reason", "year", "week")
    store.replace_weeks(REJECTS, rejects, weeks)

    stage = add_new_books(in_weeks, store, model, skip_known)
    facts = (in_weeks.where(snap.is_good())
             .select(F.col("book.id").alias("id"), "list_id", "year", "week").distinct())
    store.replace_weeks(FACTS, facts.select("id", "list_id", "year", "week"), weeks)
    return {"staged": stage}


def bronze_to_silver(spark: SparkSession, elements: DataFrame, store: SilverStore, year: int,
                     week: int, model: enrich.Model) -> DataFrame:
    """Load ISO week (year, week) and return that week's facts as stored after the load."""
    load_weeks(spark, elements, store, [(year, week)], model)
    return (store.facts().where((F.col("year") == year) & (F.col("week") == week))
            .select("id", "year", "week", "list_id"))


def load_snapshot_files(spark: SparkSession, root: str, store: SilverStore, year: int,
                        week: int, model: enrich.Model) -> DataFrame:
    """Load ISO week (year, week) from snapshot files in their original layout.

    ``root`` holds ``list=/year=/week=`` folders with one indented JSON array
    per file. Returns that week's facts as stored after the load.
    """
    elements = bronze.read_original_week(spark, root, year, week)
    return bronze_to_silver(spark, elements, store, year, week, model)


def load_snapshot_archive(spark: SparkSession, root: str, store: SilverStore,
                          model: enrich.Model) -> DataFrame:
    """Load every original snapshot file below ``root``, be it one week or many.

    The file name's date tells a file's ISO week. Returns the loaded weeks'
    facts as stored after the load.
    """
    stage = scratch_path(spark, "snapshot-files")
    files = bronze.read_original_archive(spark, root)
    # A task reads few files; gathered, their elements don't become as many small files again.
    files.hint("rebalance", "file_key").write.parquet(stage)
    elements = spark.read.schema(files.schema).parquet(stage)
    weeks = [(r.year, r.week) for r in snap.with_run_week(elements).where("year IS NOT NULL")
             .select("year", "week").distinct().collect()]
    load_weeks(spark, elements, store, weeks, model)
    return store.facts().where(wk.in_weeks("year", "week", weeks)).select("id", "year", "week", "list_id")


def backfill(spark: SparkSession, elements: DataFrame, store: SilverStore,
             first: tuple[int, int], last: tuple[int, int], model: enrich.Model) -> DataFrame:
    """Load every ISO week from ``first`` to ``last`` in order, one load per week.

    The range is read from ``elements`` once and kept by run week, so each load
    opens only its own week. Returns one row per week of the range, weeks
    without elements included:
    elements, rejects, distinct (id, list_id) facts, and new books, that is
    ids first seen in the range that week and unknown to the dimension before
    the backfill started.
    """
    weeks = iso_weeks_between(first, last)
    known_before = store.dimension().where(F.col("id").isNotNull()).select("id").distinct()
    known_before = known_before.checkpoint(eager=True)
    in_range, stage = week_elements(elements, weeks), scratch_path(spark, "backfill")
    by_week(in_range).write.partitionBy("year", "week").parquet(stage)
    kept = spark.read.schema(in_range.schema).parquet(stage)
    for y, w in weeks:
        load_weeks(spark, kept.where((F.col("year") == y) & (F.col("week") == w)), store,
                   [(y, w)], model)
    return backfill_report(spark, kept, known_before, weeks)


def backfill_report(spark: SparkSession, elements: DataFrame, known_before: DataFrame,
                    weeks: list[tuple[int, int]]) -> DataFrame:
    """Per week of a range: elements, rejects, facts and first-time books."""
    in_range = week_elements(elements, weeks)
    good = in_range.where(snap.is_good()).select(F.col("book.id").alias("id"), "list_id",
                                                 "year", "week")
    per_week = in_range.groupBy("year", "week").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(~snap.is_good()).alias("rejects"))
    facts = good.select("year", "week", "id", "list_id").distinct().groupBy("year", "week").agg(
        F.count(F.lit(1)).alias("appearances"))
    first_week = (good.withColumn("_k", wk.week_key("year", "week"))
                  .groupBy("id").agg(F.min_by(F.struct("year", "week"), "_k").alias("_f"))
                  .join(known_before, "id", "left_anti")
                  .groupBy(F.col("_f.year").alias("year"), F.col("_f.week").alias("week"))
                  .agg(F.count(F.lit(1)).alias("new_books")))
    all_weeks = spark.createDataFrame(weeks, "year int, week int")
    return (all_weeks.join(per_week, ["year", "week"], "left")
            .join(facts, ["year", "week"], "left")
            .join(first_week, ["year", "week"], "left")
            .select("year", "week",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ["elements", "rejects", "appearances", "new_books"]]))


def iso_weeks_between(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """ISO weeks from ``first`` to ``last`` inclusive, in order."""
    start = date.fromisocalendar(first[0], first[1], 1)
    stop = date.fromisocalendar(last[0], last[1], 1)
    out = []
    while start <= stop:
        y, w, _ = start.isocalendar()
        out.append((y, w))
        start += timedelta(days=7)
    return out


# --- model stage jobs -----------------------------------------------------------

def _week_new_books(spark: SparkSession, tables_dir: str, year: int, week: int) -> DataFrame:
    records = read_table(spark, tables_dir, "snapshot_records")
    known = read_table_or_empty(spark, tables_dir, "book_data")
    return enrich.new_books_of(week_elements(records, [(year, week)]), known)


def _week_texts(spark: SparkSession, tables_dir: str, week: tuple[int, int], kind: str,
                model: enrich.Model, replies_dir: str | None, errors_dir: str | None) -> DataFrame:
    """One generated text per new book of a week; failed ids are recorded apart."""
    requests = enrich.text_requests(_week_new_books(spark, tables_dir, *week)).where(F.col("kind") == kind)
    return _texts(requests, model, replies_dir, errors_dir)


def _texts(requests: DataFrame, model: enrich.Model, replies_dir: str | None,
           errors_dir: str | None) -> DataFrame:
    spark = requests.sparkSession
    replies = ReplyStore(spark, replies_dir or scratch_path(spark, "replies"))
    texts = stored(replies.answer(stored(requests, "requests"), model, enrich.FALLBACKS), "texts")
    (texts.where(F.col("status") == STATUS_ERROR).select("id", "kind", "status")
     .write.mode("overwrite").parquet(errors_dir or scratch_path(spark, "enrichment-errors")))
    return texts


def summarize_reviews(spark: SparkSession, tables_dir: str, year: int = P.LOAD_YEAR,
                      week: int = P.LOAD_WEEK, model: enrich.Model = enrich.offline_digest_model,
                      replies_dir: str | None = None, errors_dir: str | None = None) -> DataFrame:
    """A Spanish reader-sentiment summary for each new book of ISO week (year, week).

    ``model`` defaults to the offline digest stand-in, for dry runs; pass the
    real model callable in production, and the folder that keeps its replies.
    ``errors_dir`` gets the ids whose call failed in this run.
    """
    texts = _week_texts(spark, tables_dir, (year, week), "summary", model, replies_dir, errors_dir)
    return texts.select("id", F.col("text").alias("summary"), "status")


def generate_description(spark: SparkSession, tables_dir: str, year: int = P.LOAD_YEAR,
                         week: int = P.LOAD_WEEK, model: enrich.Model = enrich.offline_digest_model,
                         replies_dir: str | None = None, errors_dir: str | None = None) -> DataFrame:
    """A Spanish promotional description for each new book of ISO week (year, week).

    The parameters are those of :func:`summarize_reviews`.
    """
    texts = _week_texts(spark, tables_dir, (year, week), "description", model, replies_dir, errors_dir)
    return texts.select("id", F.col("text").alias("description"), "status")


def enrich_archive(spark: SparkSession, tables_dir: str, model: enrich.Model = enrich.offline_digest_model,
                   replies_dir: str | None = None, errors_dir: str | None = None) -> DataFrame:
    """Both generated texts for every book of the snapshot archive.

    Replies are kept in ``replies_dir`` as they come, so the job can stop at any
    point; run again with the same folder, it asks only for what is missing.
    """
    elements = read_table(spark, tables_dir, "snapshot_records")
    return _texts(enrich.archive_requests(elements), model, replies_dir, errors_dir).select("id", "kind", "status", "text")


# A book's first element; ties by its fields, NULL lowest.
_FIRST_ELEMENT = ", ".join(f"{column} NULLS FIRST" for column in (
    "run_date", "landed_at", "file_key", "book.rating", "book.title", "book.author", "book.date",
    "book.genres", "book.description", "reviews"))


def _new_books_sql(year: int, week: int) -> str:
    run = ("TRY_CAST(regexp_extract(file_key, '(\\d{4}-\\d{2}-\\d{2})\\.json$', 1) AS DATE)")
    return (
        f"WITH e AS (SELECT book.id AS id, {run} AS run_date, landed_at, file_key, book, reviews "
        "FROM snapshot_records WHERE book IS NOT NULL AND book.id IS NOT NULL), "
        f"w AS (SELECT * FROM e WHERE isoyear(run_date) = {year} AND week(run_date) = {week} "
        "AND id NOT IN (SELECT id FROM book_data WHERE id IS NOT NULL)), "
        "r AS (SELECT id, book, reviews FROM w QUALIFY ROW_NUMBER() OVER (PARTITION BY id "
        f"ORDER BY {_FIRST_ELEMENT}) = 1), "
        "p AS (SELECT id, COALESCE(array_to_string(list_transform(list_filter(COALESCE(reviews, "
        "[]), lambda x: x.text IS NOT NULL AND x.likes IS NOT NULL), lambda x: '(' || "
        "CAST(x.likes AS VARCHAR) || ' likes) ' || x.text), ' | '), '') AS rt, "
        "COALESCE(array_to_string(book.genres, ', '), '') AS gt, "
        "COALESCE(book.description, '') AS dt FROM r)")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


SUMMARIZE_REVIEWS_SQL = (
    _new_books_sql(P.LOAD_YEAR, P.LOAD_WEEK)
    + " SELECT id, CASE WHEN rt = '' THEN " + _sql_literal(enrich.FALLBACK_SUMMARY)
    + " ELSE md5(" + _sql_literal(enrich.SUMMARY_INSTRUCTION) + " || rt) END AS summary, "
    "CASE WHEN rt = '' THEN 'empty' ELSE 'ok' END AS status FROM p")

GENERATE_DESCRIPTION_SQL = (
    _new_books_sql(P.LOAD_YEAR, P.LOAD_WEEK)
    + " SELECT id, CASE WHEN gt = '' AND dt = '' THEN "
    + _sql_literal(enrich.FALLBACK_DESCRIPTION)
    + " ELSE md5(" + _sql_literal(enrich.DESCRIPTION_INSTRUCTION)
    + f" || {_sql_literal(enrich.GENRES_LABEL)} || gt || {_sql_literal(enrich.DESCRIPTION_LABEL)}"
    " || dt) END AS description, "
    "CASE WHEN gt = '' AND dt = '' THEN 'empty' ELSE 'ok' END AS status FROM p")

ENRICH_ARCHIVE_SQL = (
    "WITH e AS (SELECT book.id AS id, array_to_string(list_transform(list_filter(COALESCE(reviews, []), "
    "lambda x: x.text IS NOT NULL AND x.likes IS NOT NULL), lambda x: '(' || CAST(x.likes AS VARCHAR) "
    "|| ' likes) ' || x.text), ' | ') AS rt, COALESCE(array_to_string(book.genres, ', '), '') AS gt, "
    "COALESCE(book.description, '') AS dt, len(list_filter(COALESCE(book.genres, []), lambda g: g <> '')) > 0 "
    "AS labelled FROM snapshot_records WHERE book IS NOT NULL AND book.id IS NOT NULL), "
    "p AS (SELECT id, 'summary' AS kind, MAX(" + _sql_literal(enrich.SUMMARY_INSTRUCTION)
    + " || rt) FILTER (WHERE rt <> '') AS prompt, " + _sql_literal(enrich.FALLBACK_SUMMARY)
    + " AS fallback FROM e GROUP BY id UNION ALL SELECT id, 'description', MAX("
    + _sql_literal(enrich.DESCRIPTION_INSTRUCTION) + " || " + _sql_literal(enrich.GENRES_LABEL) + " || gt || "
    + _sql_literal(enrich.DESCRIPTION_LABEL) + " || dt) FILTER (WHERE labelled OR dt <> ''), "
    + _sql_literal(enrich.FALLBACK_DESCRIPTION) + " FROM e GROUP BY id) "
    "SELECT id, kind, CASE WHEN prompt IS NULL THEN 'empty' ELSE 'ok' END AS status, "
    "COALESCE(md5(prompt), fallback) AS text FROM p")


# --- rebuild ----------------------------------------------------------------------

def rebuild(spark: SparkSession, elements: DataFrame, store: SilverStore,
            model: enrich.Model) -> DataFrame:
    """Recompute both Silver tables from every element, replacing them.

    Each good id's dimension row comes from its first appearance (earliest run
    date, then earliest landing, then smallest file key), enriched once; the
    facts are one row per distinct (id, ISO year, ISO week, list_id). Returns
    the rebuilt dimension with first_seen.
    """
    reps = enrich.representative_elements(elements)
    stage = scratch_path(spark, "rebuilt")
    enrich.enrich_books(reps, model, store.replies()).write.parquet(stage)
    staged = spark.read.parquet(stage)
    facts = snap.weekly_appearances(elements).select("id", "list_id", "year", "week")
    store.replace_all(enrich.dimension_rows(staged), facts)
    return staged.select("id", "first_seen", F.col("book.title").alias("title"),
                         F.col("book.author").alias("author"),
                         F.col("book.rating").alias("rating"),
                         F.col("book.date").alias("pub_date"),
                         F.col("book.genres").alias("genres"))


def rebuild_silver(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                   model: enrich.Model = enrich.offline_digest_model) -> DataFrame:
    """Rebuild Silver from every snapshot element into ``target_dir``.

    ``model`` defaults to the offline digest stand-in, for dry runs.
    """
    store = SilverStore(spark, target_dir or scratch_path(spark, "silver"))
    return rebuild(spark, read_table(spark, tables_dir, "snapshot_records"), store, model)


REBUILD_SILVER_SQL = (
    "WITH e AS (SELECT book.id AS id, TRY_CAST(regexp_extract(file_key, "
    "'(\\d{4}-\\d{2}-\\d{2})\\.json$', 1) AS DATE) AS run_date, landed_at, file_key, book, reviews "
    "FROM snapshot_records WHERE book IS NOT NULL AND book.id IS NOT NULL), "
    "r AS (SELECT id, run_date AS first_seen, book AS b FROM e "
    f"QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY {_FIRST_ELEMENT}) = 1) "
    "SELECT id, first_seen, b.title AS title, b.author AS author, b.rating AS rating, "
    "b.date AS pub_date, b.genres AS genres FROM r")


# --- repairs ----------------------------------------------------------------------

def repair_silver(store: SilverStore) -> DataFrame:
    """Replace both Silver tables by one row per book and per appearance.

    Generated texts are kept, none is generated. Returns the repaired dimension.
    """
    facts = store.facts().where(F.col("id").isNotNull()).select("id", "list_id", "year", "week").distinct()
    store.replace_all(stored(dimension.merged_books(store.dimension()), "merged-books"),
                      stored(facts, "distinct-facts"))
    return store.dimension()


def redo_enrichment(store: SilverStore, records: DataFrame, model: enrich.Model) -> DataFrame:
    """Generate the texts that stored books lack although ``records`` has material.

    The model is called once per prompt that has no saved reply. A reply replaces the fallback
    in all rows of its id; after a failed call the fallback stays for the next run.
    """
    prompts = stored(dimension.redo_prompts(store.dimension(), records), "redo-prompts")
    texts = store.replies().answer(prompts.select("id", F.col("reason").alias("kind"), "prompt"), model, enrich.FALLBACKS)
    replies = stored(texts.withColumnRenamed("kind", "reason"), "redo-replies")
    store.replace_dimension(stored(dimension.with_new_texts(store.dimension(), replies), "redone-books"))
    return prompts.join(replies, ["id", "reason"]).select("id", "reason", "rows", "status", "text")


# --- collection and the weekly run ------------------------------------------------

def list_id_of(list_url) -> F.Column:
    """The list id in a listing URL ``.../list/show/<id>.<Slug>``."""
    return F.regexp_extract(list_url, r"/list/show/([0-9]+)", 1).try_cast("long")


def collect(spark: SparkSession, crawl_pages: DataFrame, day: date, bronze_root: str,
            rules: ex.PageRules = ex.DEFAULT_RULES) -> DataFrame:
    """Collect one day's snapshot elements and store the good ones as snapshots.

    Each listing's good elements become one snapshot under its list, year and
    week folders (the same date replaces its snapshot, another date adds one);
    rejected links are written apart with their reason. When no element is
    good, nothing is written and :class:`NothingCollected` is raised. Returns
    the collected rows (good and rejected), read back from what was written.
    """
    rows = ex.collect_snapshots(crawl_pages, day, rules)
    stage = scratch_path(spark, "collected")
    rows.write.parquet(stage)
    collected = spark.read.parquet(stage)
    if collected.where("ok").isEmpty():
        raise NothingCollected(f"no loadable element was collected on {day}")
    good = collected.where("ok").select(
        list_id_of(F.col("list_url")).alias("list_id"), F.lit(day).alias("run_date"),
        F.struct(F.col("id"), "title", "author", "description", "genres", "rating",
                 F.col("pub_date").alias("date")).alias("book"), "reviews")
    bronze.write_snapshots(good, f"{bronze_root.rstrip('/')}/snapshots")
    rejected = collected.where(~F.col("ok")).select(
        "list_url", "pos", "url", "id", F.lit(day).alias("run_date"),
        F.when(F.col("id").isNull(), F.lit("invalid_url")).otherwise(F.lit("page_not_fetched"))
        .alias("reason"))
    rejected.write.mode("append").parquet(f"{bronze_root.rstrip('/')}/{REJECTS}")
    return collected


def collect_snapshots(spark: SparkSession, tables_dir: str, day: date = P.COLLECT_DAY,
                      bronze_root: str | None = None, base: str = P.SITE_BASE) -> DataFrame:
    """Collect and store the snapshot elements of one day of the folder's crawl."""
    root = bronze_root or scratch_path(spark, "bronze")
    return collect(spark, read_table(spark, tables_dir, "crawl_pages"), day, root,
                   ex.PageRules(base=base))


def weekly_refresh(spark: SparkSession, crawl_pages: DataFrame, monday: date, bronze_root: str,
                   silver: SilverStore, gold: GoldStore, gold_runs: DataFrame,
                   model: enrich.Model, weeks: int = P.DEFAULT_WEEKS,
                   rules: ex.PageRules = ex.DEFAULT_RULES) -> DataFrame:
    """Collect the week's pages, load the week into Silver, rank and publish.

    Every day of the ISO week of ``monday`` that has pages is collected; the
    stored snapshots of that week are loaded; the rankings as of ``monday``
    are published. A failing step raises and stops the later ones.
    """
    monday = monday - timedelta(days=monday.weekday())
    days = [r.fetched_on for r in crawl_pages.where(
        F.col("fetched_on").between(F.lit(monday), F.lit(monday + timedelta(days=6))))
        .select("fetched_on").distinct().collect()]
    for day in sorted(days):
        collect(spark, crawl_pages, day, bronze_root, rules)
    y, w, _ = monday.isocalendar()
    landed = bronze.read_landed_snapshots(spark, f"{bronze_root.rstrip('/')}/snapshots")
    load_weeks(spark, landed, silver, [(y, w)], model)
    return publish_rankings(spark, silver.facts(), silver.dimension(), gold_runs, gold, monday,
                            weeks)
