"""Gold: ranking runs and their book and genre rows.

A run is one row of ``ranking_runs``; its book and genre rows refer to it by
``run_id``. The steps here count, check, compare and prune those tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators import rankings
from shelfwatch.schemas import GENRE_MAX_CHARS, TITLE_MAX_CHARS


def rows_per_run(rankings_df: DataFrame, name: str) -> DataFrame:
    """Ranking rows per run id, repeats counted."""
    return rankings_df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))


def run_summary(runs: DataFrame, book_rankings: DataFrame, genre_rankings: DataFrame) -> DataFrame:
    """Every run with its numbers of book and genre rows, 0 when it has none.

    Each child table is counted on its own before the joins, so a run shows
    10 and 20, not their product.
    """
    return (runs.join(rows_per_run(book_rankings, "books"), "run_id", "left")
            .join(rows_per_run(genre_rankings, "genres"), "run_id", "left")
            .select("run_id", "run_date", "weeks",
                    F.coalesce("books", F.lit(0)).cast("long").alias("books"),
                    F.coalesce("genres", F.lit(0)).cast("long").alias("genres")))


def latest_run_rankings(runs: DataFrame, book_rankings: DataFrame) -> DataFrame:
    """Book ranking rows of the greatest run id in ``runs``.

    The latest id is a scalar subquery, evaluated once and compared as a
    literal; a greater id present only in the rankings does not count.
    """
    latest = runs.select(F.max("run_id")).scalar()
    return book_rankings.where(F.col("run_id") == latest)


def runs_kept(runs: DataFrame, before: date) -> DataFrame:
    """Runs dated on or after ``before``."""
    return runs.where(~(F.col("run_date") < F.lit(before)))


def rows_of_runs(rankings_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Ranking rows whose run exists: the foreign key, applied as a semi-join."""
    return rankings_df.join(runs.select("run_id"), "run_id", "left_semi")


def _violations(table: str, rule: str, count_col) -> DataFrame:
    return count_col.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                            F.col("violations").cast("long").alias("violations"))


def _count_if(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(cond).alias("violations"))


def _duplicates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows beyond the first in each group sharing the key; NULL keys ignored."""
    cond = None
    for k in keys:
        term = F.col(k).isNotNull()
        cond = term if cond is None else cond & term
    return (df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations")))


def _orphans(df: DataFrame, runs: DataFrame) -> DataFrame:
    return (df.where(F.col("run_id").isNotNull())
            .join(runs.where(F.col("run_id").isNotNull()).select("run_id").distinct(),
                  "run_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("violations")))


def check_gold_constraints(runs: DataFrame, book_rankings: DataFrame,
                           genre_rankings: DataFrame) -> DataFrame:
    """The sixteen Gold rules with their violation counts, zeros included.

    Keys, NOT NULL rules, foreign keys to the runs table and text limits in
    characters (code points): title at most 255, genre at most 150.
    """
    parts = [
        _violations("ranking_runs", "run_id_not_null", _count_if(runs, F.col("run_id").isNull())),
        _violations("ranking_runs", "run_id_unique", _duplicates(runs, ["run_id"])),
        _violations("ranking_runs", "run_date_not_null",
                    _count_if(runs, F.col("run_date").isNull())),
        _violations("ranking_runs", "weeks_not_null", _count_if(runs, F.col("weeks").isNull())),
    ]
    for table, df, text, limit, count in [
            ("book_rankings", book_rankings, "title", TITLE_MAX_CHARS, "appearances"),
            ("genre_rankings", genre_rankings, "genre", GENRE_MAX_CHARS, "books")]:
        parts += [
            _violations(table, "run_id_not_null", _count_if(df, F.col("run_id").isNull())),
            _violations(table, "run_exists", _orphans(df, runs)),
            _violations(table, "rank_unique", _duplicates(df, ["run_id", "rank"])),
            _violations(table, f"{text}_not_null", _count_if(df, F.col(text).isNull())),
            _violations(table, f"{text}_length", _count_if(df, F.char_length(text) > limit)),
            _violations(table, f"{count}_not_null", _count_if(df, F.col(count).isNull())),
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _run_order(runs: DataFrame) -> DataFrame:
    """Runs numbered in run_id order. The runs table holds one row per
    ranking run (a handful per week), so numbering it in one partition is cheap."""
    return (runs.select("run_id", "run_date").where(F.col("run_id").isNotNull()).distinct()
            .withColumn("seq", F.row_number().over(Window.orderBy("run_id"))))


def rank_movement(runs: DataFrame, rankings_df: DataFrame, key: str = "id") -> DataFrame:
    """How each ranked entry moved since the run immediately before, in run order.

    ``key`` names the ranked entry: ``id`` for the book ranking, ``genre``
    for the genre ranking. An entry stored twice in one run counts at its
    best rank.
    """
    order = _run_order(runs)
    prev_of = order.select("run_id", F.lag("run_id").over(Window.orderBy("seq"))
                           .alias("prev_run_id"))
    best = (rankings_df.where(F.col(key).isNotNull())
            .join(order.select("run_id"), "run_id", "left_semi")
            .groupBy("run_id", key).agg(F.min("rank").alias("rank")))
    prev = best.select(F.col("run_id").alias("prev_run_id"), key,
                       F.col("rank").alias("prev_rank"))
    moved = (best.join(prev_of, "run_id", "inner")
             .join(prev, ["prev_run_id", key], "left"))
    change = F.col("prev_rank") - F.col("rank")
    return moved.select(
        "run_id", key, F.col("rank").cast("int").alias("rank"),
        F.col("prev_rank").cast("int").alias("prev_rank"), change.cast("int").alias("change"),
        F.when(F.col("prev_rank").isNull(), "new").when(change > 0, "up")
        .when(change < 0, "down").otherwise("same").alias("movement"))


def ranking_persistence(runs: DataFrame, rankings_df: DataFrame, key: str = "id") -> DataFrame:
    """Per ranked entry (``key``: ``id`` for books, ``genre`` for genres): runs
    listing it, best rank, first and last run date and its longest streak of
    consecutive runs (in run_id order over all runs).

    An entry is listed at most once per run, so the per-entry window below
    holds at most one row per run, however often it was ranked.
    """
    order = _run_order(runs)
    listed = (rankings_df.where(F.col(key).isNotNull())
              .join(order, "run_id", "inner")
              .groupBy(key, "run_id", "seq", "run_date").agg(F.min("rank").alias("rank")))
    islands = listed.withColumn(
        "_g", F.col("seq") - F.row_number().over(Window.partitionBy(key).orderBy("seq")))
    streaks = islands.groupBy(key, "_g").agg(F.count(F.lit(1)).alias("_len"))
    per_key = listed.groupBy(key).agg(
        F.count(F.lit(1)).alias("runs"), F.min("rank").cast("int").alias("best_rank"),
        F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"))
    longest = streaks.groupBy(key).agg(F.max("_len").cast("long").alias("longest_streak"))
    return per_key.join(longest, key, "inner").select(
        key, "runs", "best_rank", "first_run_date", "last_run_date", "longest_streak")


def audit_gold_runs(runs: DataFrame, book_rankings: DataFrame, appearances: DataFrame,
                    book_data: DataFrame, k: int = 10) -> DataFrame:
    """Every run's stored book ranking against one recomputed from Silver, rank by rank.

    All runs are recomputed in one job: each run's trailing weeks come from
    its date and window length, and the weekly counts are joined to them.
    When a rank was stored more than once, the row with the smallest id is
    taken, and among equal ids the smallest count.
    """
    ww = rankings.window_weeks_of_runs(runs).checkpoint(eager=True)
    # The run-week table has one row per run and week of its window; its
    # size is measured before it is offered for broadcast.
    n_weeks = ww.count()
    n_runs = ww.select("run_id").distinct().count()
    recomputed = rankings.top_books_per_window(appearances, book_data, ww, "run_id", k,
                                               n_runs, None, n_weeks).select(
        "run_id", "rank", F.col("id").alias("recomputed_id"),
        F.col("appearances").alias("recomputed_appearances"))
    stored = (rows_of_runs(book_rankings, runs)
              .groupBy("run_id", "rank")
              .agg(F.min("id").alias("stored_id"),
                   F.min_by("appearances", F.struct(F.col("id").isNull(), F.col("id"),
                                                    F.col("appearances").isNull(),
                                                    F.col("appearances")))
                   .alias("stored_appearances")))
    both = stored.join(recomputed, ["run_id", "rank"], "full_outer")
    match = (F.col("stored_id").isNotNull() & F.col("recomputed_id").isNotNull()
             & F.col("stored_appearances").isNotNull()
             & F.col("recomputed_appearances").isNotNull()
             & (F.col("stored_id") == F.col("recomputed_id"))
             & (F.col("stored_appearances") == F.col("recomputed_appearances")))
    return both.select("run_id", "rank", "stored_id", "stored_appearances", "recomputed_id",
                       "recomputed_appearances", F.coalesce(match, F.lit(False)).alias("match"))


def publishable_runs(runs: DataFrame, book_rankings: DataFrame,
                     genre_rankings: DataFrame) -> DataFrame:
    """Runs whose every ranking row passes the target database's rules.

    A run qualifies when it has a runs row, every book row has a non-NULL
    title of at most 255 characters, every genre row a genre of at most 150
    characters (both NOT NULL), and no (run_id, rank) repeats within either
    ranking.
    """
    def bad_runs(df: DataFrame, text: str, limit: int, nullable: bool) -> DataFrame:
        bad_text = F.char_length(text) > limit
        if not nullable:
            bad_text = F.col(text).isNull() | bad_text
        per_rank = df.groupBy("run_id", "rank").agg(
            F.count(F.lit(1)).alias("_n"), F.max(bad_text.cast("int")).alias("_bad"))
        return (per_rank.where((F.col("_n") > 1) | (F.col("_bad") > 0))
                .select("run_id").distinct())

    ok = runs.where(F.col("run_id").isNotNull())
    ok = ok.join(bad_runs(book_rankings, "title", TITLE_MAX_CHARS, False), "run_id", "left_anti")
    ok = ok.join(bad_runs(genre_rankings, "genre", GENRE_MAX_CHARS, False), "run_id", "left_anti")
    return ok
