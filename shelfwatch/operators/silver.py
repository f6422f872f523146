"""Checks and week-series analytics over the Silver tables.

Series steps first reduce appearance rows to distinct (id, week) or
(list, week, id) pairs, so per-book windows only ever hold one row per week a
book was listed, however many lists or reloads repeated it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import weeks as wk
from shelfwatch.operators import rankings, snapshots, windows

FALLBACK_SUMMARY = "Sin reseñas"
FALLBACK_DESCRIPTION = "Sin descripción"


def _ids(appearances: DataFrame) -> DataFrame:
    return appearances.where(F.col("id").isNotNull())


def title_changes(book_data: DataFrame) -> DataFrame:
    """Ids whose dimension rows carry more than one distinct non-NULL title."""
    per_id = _ids(book_data).groupBy("id").agg(
        F.array_sort(F.collect_set("title")).alias("titles"),
        F.count(F.lit(1)).alias("rows"))
    return per_id.where(F.size("titles") > 1).select("id", "titles", "rows")


def _repeated_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first among rows equal in every column (NULLs equal)."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("count")))


def silver_quality_report(book_data: DataFrame, appearances: DataFrame) -> DataFrame:
    """Six counts that should be zero before ranking (some are expected not to be).

    book_data: NULL ids, exactly repeated rows, ids with several rows.
    book_appearances: NULL ids, exactly repeated rows, ids without a dimension row.
    """
    def one(table: str, check: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                         F.col("count").cast("long").alias("count"))

    null_books = book_data.agg(F.count_if(F.col("id").isNull()).alias("count"))
    multi = (_ids(book_data).groupBy("id").count().where("count > 1")
             .agg(F.count(F.lit(1)).alias("count")))
    null_apps = appearances.agg(F.count_if(F.col("id").isNull()).alias("count"))
    orphans = (_ids(appearances).select("id").distinct()
               .join(snapshots.known_ids(book_data), "id", "left_anti")
               .agg(F.count(F.lit(1)).alias("count")))
    parts = [
        one("book_data", "null_id", null_books),
        one("book_data", "repeated_rows", _repeated_rows(book_data)),
        one("book_data", "multi_version_ids", multi),
        one("book_appearances", "null_id", null_apps),
        one("book_appearances", "repeated_rows", _repeated_rows(appearances)),
        one("book_appearances", "orphan_ids", orphans),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weeks_on_list(appearances: DataFrame) -> DataFrame:
    """Per id: first and last stored week, distinct weeks, distinct lists, rows."""
    rows = _ids(appearances).withColumn("_key", wk.week_key("year", "week"))
    first = F.min_by(F.struct("year", "week"), "_key")
    last = F.max_by(F.struct("year", "week"), "_key")
    return (rows.groupBy("id")
            .agg(first.alias("_first"), last.alias("_last"),
                 F.count_distinct("year", "week").alias("weeks"),
                 F.count_distinct("list_id").alias("lists"),
                 F.count(F.lit(1)).alias("rows"))
            .select("id", F.col("_first.year").alias("first_year"),
                    F.col("_first.week").alias("first_week"),
                    F.col("_last.year").alias("last_year"),
                    F.col("_last.week").alias("last_week"),
                    "weeks", "lists", "rows"))


def _id_weeks(appearances: DataFrame) -> DataFrame:
    """Distinct (id, year, week) with the week's consecutive ordinal."""
    return (_ids(appearances).select("id", "year", "week").distinct()
            .withColumn("_o", wk.week_ordinal("year", "week")))


def longest_streaks(appearances: DataFrame) -> DataFrame:
    """Per id: its longest run of consecutive ISO weeks, where it starts, and
    the length of the run ending at its latest week.

    Gaps and islands: within an id, ``ordinal - row_number`` is constant along
    a run of consecutive weeks, so each run becomes one group.
    """
    weeks = _id_weeks(appearances)
    order = Window.partitionBy("id").orderBy("_o")
    islands = (weeks.withColumn("_g", F.col("_o") - F.row_number().over(order))
               .groupBy("id", "_g")
               .agg(F.count(F.lit(1)).cast("int").alias("_len"),
                    F.min("_o").alias("_start_o"), F.max("_o").alias("_end_o"),
                    F.min_by(F.struct("year", "week"), "_o").alias("_start")))
    per_id = islands.groupBy("id").agg(
        F.max("_len").alias("longest"),
        F.max_by("_len", "_end_o").alias("current"),
        F.min_by("_start", F.struct(-F.col("_len"), F.col("_start_o"))).alias("_best"))
    return per_id.select("id", "longest", F.col("_best.year").alias("start_year"),
                         F.col("_best.week").alias("start_week"), "current")


def new_entries_per_week(appearances: DataFrame) -> DataFrame:
    """Per stored week: distinct books, those listed for the first time, returning ones."""
    weeks = (_ids(appearances).select("id", "year", "week").distinct()
             .withColumn("_key", wk.week_key("year", "week")))
    first = F.min("_key").over(Window.partitionBy("id"))
    flagged = weeks.withColumn("_new", (F.col("_key") == first).cast("long"))
    return (flagged.groupBy("year", "week")
            .agg(F.count(F.lit(1)).alias("books"), F.sum("_new").alias("new_books"))
            .select("year", "week", "books", "new_books",
                    (F.col("books") - F.col("new_books")).alias("returning")))


def list_churn(appearances: DataFrame) -> DataFrame:
    """Per list and week: distinct books, previous week's books, added and dropped.

    The list's week set is outer-joined to the same set shifted one week
    forward on (list_id, week ordinal, id); a row only on the shifted side is
    a drop, one only on the current side an addition.
    """
    cur = (_ids(appearances).select("list_id", "year", "week", "id").distinct()
           .withColumn("_o", wk.week_ordinal("year", "week")))
    prev = cur.select("list_id", (F.col("_o") + 1).alias("_o"), "id",
                      F.lit(1).alias("_in_prev"))
    now = cur.withColumn("_in_cur", F.lit(1))
    both = now.join(prev, ["list_id", "_o", "id"], "full_outer")
    in_cur = F.col("_in_cur").isNotNull()
    in_prev = F.col("_in_prev").isNotNull()
    agg = (both.groupBy("list_id", "_o")
           .agg(F.max("year").alias("year"), F.max("week").alias("week"),
                F.count_if(in_cur).alias("books"),
                F.count_if(in_prev).alias("_prev"),
                F.count_if(in_cur & ~in_prev).alias("_added"),
                F.count_if(in_prev & ~in_cur).alias("_dropped"))
           .where(F.col("books") > 0))
    has_prev = F.col("_prev") > 0
    return agg.select(
        "list_id", "year", "week", "books",
        F.when(has_prev, F.col("_prev")).alias("prev_books"),
        F.when(has_prev, F.col("_added")).alias("added"),
        F.when(has_prev, F.col("_dropped")).alias("dropped"))


def genre_weekly_trend(appearances: DataFrame, book_data: DataFrame) -> DataFrame:
    """Distinct listed books per genre for every stored week."""
    ids = _ids(appearances).select("year", "week", "id").distinct()
    return (ids.join(rankings.book_genres(book_data), "id", "inner")
            .groupBy("year", "week", "genre").agg(F.count(F.lit(1)).alias("books")))


def reconcile_silver_weeks(appearances: DataFrame, records: DataFrame) -> DataFrame:
    """Per week: stored facts, facts implied by Bronze, and the differences.

    Facts are distinct (id, list_id) per week on both sides; one full outer
    join on (year, week, id, list_id) gives all four counts.
    """
    silver = (_ids(appearances).select("year", "week", "id", "list_id").distinct()
              .withColumn("_s", F.lit(1)))
    bronze = (snapshots.weekly_appearances(records).select("year", "week", "id", "list_id")
              .withColumn("_b", F.lit(1)))
    both = silver.join(bronze, ["year", "week", "id", "list_id"], "full_outer")
    in_s, in_b = F.col("_s").isNotNull(), F.col("_b").isNotNull()
    return (both.groupBy("year", "week")
            .agg(F.count_if(in_s).alias("silver"), F.count_if(in_b).alias("bronze"),
                 F.count_if(in_b & ~in_s).alias("missing_in_silver"),
                 F.count_if(in_s & ~in_b).alias("extra_in_silver")))


def enrichment_redo_candidates(book_data: DataFrame, records: DataFrame) -> DataFrame:
    """Ids holding a fallback text although some good element gives material for it.

    'summary': a row has the review fallback and an element has a review with
    text and likes. 'description': a row has the description fallback and an
    element has a non-empty description or genres.
    """
    good = records.where(snapshots.is_good()).select(
        F.col("book.id").alias("id"),
        F.exists(F.coalesce("reviews", F.array()),
                 lambda r: r["text"].isNotNull() & r["likes"].isNotNull()).alias("_rev"),
        ((F.coalesce(F.length("book.description"), F.lit(0)) > 0)
         | (F.coalesce(F.size("book.genres"), F.lit(0)) > 0)).alias("_desc"))
    material = good.groupBy("id").agg(F.bool_or("_rev").alias("_rev"),
                                      F.bool_or("_desc").alias("_desc"))
    fallbacks = _ids(book_data).groupBy("id").agg(
        F.count_if(F.col("ai_reviews_summary") == FALLBACK_SUMMARY).alias("_s"),
        F.count_if(F.col("ai_description") == FALLBACK_DESCRIPTION).alias("_d"))
    both = fallbacks.where((F.col("_s") > 0) | (F.col("_d") > 0)).join(material, "id", "inner")
    summary = both.where((F.col("_s") > 0) & F.col("_rev")).select(
        "id", F.lit("summary").alias("reason"), F.col("_s").alias("rows"))
    description = both.where((F.col("_d") > 0) & F.col("_desc")).select(
        "id", F.lit("description").alias("reason"), F.col("_d").alias("rows"))
    return summary.unionByName(description)


# ---------------------------------------------------------------------------
# Cheap estimates.

# Size of the HyperLogLog sketches, as log2 of the number of buckets. With
# 2^16 buckets the relative standard error is about 0.4%, so the 3% bound is
# about seven standard errors away. Small groups stay in the sketch's exact
# sparse mode, so most groups cost far less than the full array.
SKETCH_LG_K = 16


def distinct_estimate(col: str) -> Column:
    """Aggregate: estimated number of distinct values, from a HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def approx_distinct_books_per_week(appearances: DataFrame) -> DataFrame:
    """Estimated distinct ids per stored week, from a HyperLogLog sketch per week."""
    return (_ids(appearances).groupBy("year", "week")
            .agg(distinct_estimate("id").alias("books_estimate")))


def approx_books_per_genre(appearances: DataFrame, book_data: DataFrame, as_of: date,
                           weeks: int = 5) -> DataFrame:
    """Estimated distinct window books per genre label.

    The dimension's (id, label) pairs are semi-joined to the window ids, which
    never multiplies rows, and each label keeps a sketch instead of a set.
    """
    window_ids = windows.window_appearances(appearances, as_of, weeks).select("id")
    labels = (_ids(book_data).select("id", F.explode("genres").alias("genre"))
              .where(F.col("genre").isNotNull())
              .join(window_ids, "id", "left_semi"))
    return labels.groupBy("genre").agg(distinct_estimate("id").alias("books_estimate"))


def approx_top_books(appearances: DataFrame, as_of: date, weeks: int = 5,
                     share: float = 0.01) -> DataFrame:
    """Ids holding at least ``share`` of the window's rows.

    Counts are partial aggregates summed per id, so their error is zero, well
    inside the allowed ``0.001 * N``; the total N is a scalar subquery, so no
    row is joined to it.
    """
    window = windows.window_appearances(appearances, as_of, weeks)
    counts = rankings.count_appearances(window)
    total = window.select(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("appearances") >= F.lit(share) * total)
            .select("id", F.col("appearances").cast("double").alias("appearances_estimate")))
