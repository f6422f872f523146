"""Streaming monitors and rankings kept current as snapshot files land.

Each job pre-aggregates every micro-batch (per week, file, id or landing day)
into its state table and answers from the state, so replays and late files
are handled the same way: a late file for an old week simply adds its partial
rows to that week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import weeks as wk
from shelfwatch.operators import snapshots as snap
from shelfwatch.operators.rankings import ranked
from shelfwatch.streaming.landing import (landing_stream, read_state, run_available,
                                          write_batch_state)


def _paths(work_dir: str) -> tuple[str, str]:
    root = work_dir.rstrip("/")
    return f"{root}/checkpoint", f"{root}/state"


# --- per-week counts --------------------------------------------------------

_WEEKLY_STATE = ("year int, week int, file_key string, list_id long, id long, "
                 "elements long, rejects long")


def weekly_partials(batch: DataFrame) -> DataFrame:
    """A batch's rows per (ISO week, file, list, id): elements and rejects."""
    dated = snap.with_run_week(batch)
    return (dated.select("year", "week", "file_key", "list_id",
                         F.col("book.id").alias("id"), (~snap.is_good()).alias("_bad"))
            .groupBy("year", "week", "file_key", "list_id", "id")
            .agg(F.count(F.lit(1)).alias("elements"),
                 F.count_if("_bad").alias("rejects")))


def weekly_counts_from(state: DataFrame) -> DataFrame:
    """Per ISO week: elements, rejects, distinct books, lists and files."""
    return (state.groupBy("year", "week")
            .agg(F.sum("elements").cast("long").alias("elements"),
                 F.sum("rejects").cast("long").alias("rejects"),
                 F.count_distinct("id").alias("books"),
                 F.count_distinct("list_id").alias("lists"),
                 F.count_distinct("file_key").alias("files")))


def stream_weekly_counts(spark: SparkSession, landing_dir: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-week element, reject, book, list and file counts as files land."""
    checkpoint, state = _paths(work_dir)
    run_available(landing_stream(spark, landing_dir, max_files_per_trigger), checkpoint,
                  lambda df, bid: write_batch_state(weekly_partials(df), state, bid),
                  "weekly_counts")
    return weekly_counts_from(read_state(spark, state, _WEEKLY_STATE))


# --- trailing-window top books ----------------------------------------------

_TOP_STATE = "id long, year int, week int, list_id long"


def window_pairs(batch: DataFrame, as_of: date, weeks: int) -> DataFrame:
    """A batch's distinct (id, ISO week, list) of good elements in the window."""
    pairs = wk.trailing_weeks(wk.parse_date(as_of), weeks)
    return (snap.with_run_week(batch.where(snap.is_good()))
            .where(wk.in_weeks("year", "week", pairs))
            .select(F.col("book.id").alias("id"), "year", "week", "list_id").distinct())


def top_from_pairs(state: DataFrame, k: int) -> DataFrame:
    """Ids ranked by distinct (list, week) pairs, then id; the first k."""
    counts = (state.select("id", "year", "week", "list_id").distinct()
              .groupBy("id").agg(F.count(F.lit(1)).alias("appearances")))
    return ranked(counts, [F.desc("appearances"), F.asc("id")], k).select(
        "rank", "id", "appearances")


def stream_top_books(spark: SparkSession, landing_dir: str, work_dir: str, as_of: date,
                     weeks: int = 5, k: int = 10,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The top k books of the trailing window, from landing files."""
    checkpoint, state = _paths(work_dir)
    run_available(landing_stream(spark, landing_dir, max_files_per_trigger), checkpoint,
                  lambda df, bid: write_batch_state(window_pairs(df, as_of, weeks), state, bid),
                  "top_books")
    return top_from_pairs(read_state(spark, state, _TOP_STATE), k)


# --- late arrivals ------------------------------------------------------------

_LATE_STATE = "file_key string, landed_at timestamp, elements long"


def file_partials(batch: DataFrame) -> DataFrame:
    """A batch's rows per file: earliest landing and element count."""
    return batch.groupBy("file_key").agg(F.min("landed_at").alias("landed_at"),
                                         F.count(F.lit(1)).alias("elements"))


def late_counts_from(state: DataFrame, grace_days: int) -> DataFrame:
    """Per ISO week of the run date: files, late files and elements of late files."""
    per_file = state.groupBy("file_key").agg(F.min("landed_at").alias("landed_at"),
                                             F.sum("elements").cast("long").alias("elements"))
    run_date = wk.run_date_from_key("file_key")
    limit = wk.week_end(run_date) + F.make_dt_interval(F.lit(grace_days))
    flagged = per_file.select(
        wk.iso_year(run_date).alias("year"), wk.iso_week(run_date).alias("week"),
        "elements", (F.col("landed_at") > limit).alias("_late"))
    return (flagged.groupBy("year", "week")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_if("_late").alias("late_files"),
                 F.coalesce(F.sum(F.when(F.col("_late"), F.col("elements"))), F.lit(0))
                 .cast("long").alias("late_elements")))


def late_arrival_counts(spark: SparkSession, landing_dir: str, work_dir: str,
                        grace_days: int = 7,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per week, how many files and elements landed more than ``grace_days`` late."""
    checkpoint, state = _paths(work_dir)
    run_available(landing_stream(spark, landing_dir, max_files_per_trigger), checkpoint,
                  lambda df, bid: write_batch_state(file_partials(df), state, bid),
                  "late_arrivals")
    return late_counts_from(read_state(spark, state, _LATE_STATE), grace_days)


# --- rejects per landing day ------------------------------------------------------

_REJECT_STATE = "landed_day date, elements long, empty_elements long, missing_ids long"


def reject_partials(batch: DataFrame) -> DataFrame:
    """A batch's elements and rejects per UTC landing day."""
    return (batch.groupBy(F.date_from_unix_date(
        F.floor(F.unix_seconds("landed_at") / 86400).cast("int")).alias("landed_day"))
            .agg(F.count(F.lit(1)).alias("elements"),
                 F.count_if(F.col("book").isNull()).alias("empty_elements"),
                 F.count_if(F.col("book").isNotNull() & F.col("book.id").isNull())
                 .alias("missing_ids")))


def reject_monitor_from(state: DataFrame) -> DataFrame:
    totals = state.groupBy("landed_day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["elements", "empty_elements", "missing_ids"]])
    return totals.withColumn(
        "reject_share",
        ((F.col("empty_elements") + F.col("missing_ids")) / F.col("elements")).cast("double"))


def stream_reject_monitor(spark: SparkSession, landing_dir: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Elements and rejects per landing day, kept current as files land."""
    checkpoint, state = _paths(work_dir)
    run_available(landing_stream(spark, landing_dir, max_files_per_trigger), checkpoint,
                  lambda df, bid: write_batch_state(reject_partials(df), state, bid),
                  "reject_monitor")
    return reject_monitor_from(read_state(spark, state, _REJECT_STATE))
