"""Steps over Bronze snapshot elements: flattening, rejects, facts and file checks.

An element is one listed book of one snapshot file. The run date comes from the
file name (``.../<YYYY-MM-DD>.json``) and places the element in an ISO week,
whatever year and week folder the file was filed under.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import keys
from shelfwatch.functions import weeks as wk

BOOK_FIELDS = ["id", "title", "author", "description", "genres", "rating", "date"]

REASON_EMPTY = "empty_element"
REASON_NO_ID = "missing_id"


def is_good() -> Column:
    """An element that can be loaded: it has a book and the book has an id."""
    return F.col("book").isNotNull() & F.col("book.id").isNotNull()


def reject_reason() -> Column:
    """Why an element cannot be loaded, or NULL when it can."""
    return (F.when(F.col("book").isNull(), F.lit(REASON_EMPTY))
            .when(F.col("book.id").isNull(), F.lit(REASON_NO_ID)))


def with_run_week(records: DataFrame, year_basis: str = "iso") -> DataFrame:
    """Add ``run_date`` and its ISO ``year`` and ``week``.

    ``year_basis="calendar"`` pairs the ISO week with the calendar year of the
    run date instead, the key snapshot folders are filed under (so Monday
    2025-12-29 is 2025 week 1, not 2026 week 1).
    """
    if year_basis not in ("iso", "calendar"):
        raise ValueError("year_basis must be 'iso' or 'calendar'")
    run_date = wk.run_date_from_key("file_key")
    year = wk.iso_year("run_date") if year_basis == "iso" else wk.calendar_year("run_date")
    return (records.withColumn("run_date", run_date)
            .withColumn("year", year)
            .withColumn("week", wk.iso_week("run_date")))


def in_iso_week(records: DataFrame, year: int, week: int) -> DataFrame:
    """Elements whose run date lies in ISO week (year, week)."""
    return with_run_week(records).where((F.col("year") == year) & (F.col("week") == week))


def flatten_snapshots(records: DataFrame) -> DataFrame:
    """One row per element with the book fields lifted to columns.

    ``date`` becomes ``pub_date``; reviews stay nested. Nothing is trimmed,
    parsed or defaulted, and a NULL book keeps its row with NULL fields.
    """
    dated = with_run_week(records)
    return dated.select(
        "file_key", "list_id", "run_date", "year", "week",
        *[F.col(f"book.{f}").alias("pub_date" if f == "date" else f) for f in BOOK_FIELDS],
        "reviews")


def rejected_elements(records: DataFrame) -> DataFrame:
    """Elements that cannot be loaded, each with its reason: the quarantine rows."""
    return (records.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull()))


def reject_counts(records: DataFrame) -> DataFrame:
    """Rejected elements counted per file and reason."""
    return (rejected_elements(records)
            .groupBy("file_key", "reason")
            .agg(F.max("list_id").alias("list_id"), F.count(F.lit(1)).alias("rows"))
            .select("file_key", "reason", "list_id", "rows"))


def weekly_appearances(records: DataFrame) -> DataFrame:
    """Appearance facts: one row per (id, ISO year, ISO week, list_id) over good elements.

    ``runs`` counts the distinct run dates of that week on which the id was on
    that list; repeated rows, links listed twice and second files of a week add
    no rows.
    """
    good = with_run_week(records.where(is_good())).select(
        F.col("book.id").alias("id"), "year", "week", "list_id", "run_date")
    return (good.groupBy("id", "year", "week", "list_id")
            .agg(F.count_distinct("run_date").alias("runs")))


def known_ids(book_data: DataFrame) -> DataFrame:
    """Distinct non-NULL ids of the dimension."""
    return book_data.where(F.col("id").isNotNull()).select("id").distinct()


def new_books(records: DataFrame, book_data: DataFrame) -> DataFrame:
    """Good ids the dimension does not hold, with first run date, elements and lists.

    The elements are aggregated per id first, so the anti-join sees one row
    per id; NULL ids never count as new and never block one.
    """
    good = with_run_week(records.where(is_good())).select(
        F.col("book.id").alias("id"), "run_date", "list_id")
    per_id = good.groupBy("id").agg(
        F.min("run_date").alias("first_seen"),
        F.count(F.lit(1)).alias("elements"),
        F.count_distinct("list_id").alias("lists"))
    return per_id.join(known_ids(book_data), "id", "left_anti")


def snapshot_file_index(records: DataFrame) -> DataFrame:
    """One row per snapshot file: run date, filed and true ISO week, misfiling flag."""
    per_file = records.groupBy("file_key").agg(
        F.max("list_id").alias("list_id"),
        F.count(F.lit(1)).alias("elements"),
        F.min("landed_at").alias("first_landed"))
    run_date = wk.run_date_from_key("file_key")
    out = (per_file
           .withColumn("run_date", run_date)
           .withColumn("dir_year", keys.dir_year("file_key"))
           .withColumn("dir_week", keys.dir_week("file_key"))
           .withColumn("iso_year", wk.iso_year("run_date"))
           .withColumn("iso_week", wk.iso_week("run_date"))
           .withColumn("canonical_key", keys.canonical_key("list_id", "run_date")))
    return out.select(
        "file_key", "list_id", "run_date", "dir_year", "dir_week", "iso_year", "iso_week",
        "canonical_key",
        (~F.col("file_key").eqNullSafe(F.col("canonical_key"))).alias("misfiled"),
        "elements", "first_landed")


def file_landing(records: DataFrame, grace_days: int) -> DataFrame:
    """Per file: run date, earliest landing, end of its week and whether it is late.

    A week ends at 24:00 UTC on its Sunday; a file is late when it first landed
    more than ``grace_days`` after that.
    """
    per_file = records.groupBy("file_key").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("elements"))
    run_date = wk.run_date_from_key("file_key")
    return (per_file.withColumn("run_date", run_date)
            .withColumn("week_end", wk.week_end("run_date"))
            .withColumn("late", F.col("landed_at") >
                        F.col("week_end") + F.make_dt_interval(F.lit(grace_days))))


def late_snapshots(records: DataFrame, grace_days: int = 7) -> DataFrame:
    """Files that landed more than ``grace_days`` after their week ended."""
    seconds = F.unix_timestamp("landed_at") - F.unix_timestamp("week_end")
    return (file_landing(records, grace_days).where("late")
            .select("file_key", "run_date", "landed_at",
                    F.floor(seconds / 86400).cast("int").alias("days_late")))


def render_reviews(reviews, missing_likes: int | None = None) -> Column:
    """Reviews as one text: ``(N likes) TEXT`` joined with `` | `` in array order.

    Reviews with NULL text are left out, and so are reviews with NULL likes
    unless ``missing_likes`` gives the count to show for them. A NULL, empty or
    unusable array gives the empty string, never NULL.
    """
    reviews = F.col(reviews) if isinstance(reviews, str) else reviews

    def likes(r):
        return r["likes"] if missing_likes is None else F.coalesce(
            r["likes"], F.lit(missing_likes).cast("long"))
    usable = F.filter(reviews, lambda r: r["text"].isNotNull() & likes(r).isNotNull())
    rendered = F.transform(usable, lambda r: F.concat(
        F.lit("("), likes(r).cast("string"), F.lit(" likes) "), r["text"]))
    return F.coalesce(F.concat_ws(" | ", rendered), F.lit(""))


def weighted_reviews_text(records: DataFrame) -> DataFrame:
    """Each element with a book, with its reviews rendered as one weighted text."""
    return (records.where(F.col("book").isNotNull())
            .select("file_key", "list_id", F.col("book.id").alias("id"),
                    render_reviews("reviews").alias("reviews_text")))


def is_blank(text: Column) -> Column:
    """NULL, empty or only (Unicode) white space."""
    return text.isNull() | F.regexp_like(text, F.lit(r"(?U)^\s*$"))


def review_stats(records: DataFrame) -> DataFrame:
    """Per good id: elements, distinct non-blank review texts, NULL likes, max likes."""
    good = records.where(is_good()).select(F.col("book.id").alias("id"), "reviews")
    elements = good.groupBy("id").agg(F.count(F.lit(1)).alias("elements"))
    reviews = (good.select("id", F.explode("reviews").alias("r"))
               .select("id", F.col("r.text").alias("text"), F.col("r.likes").alias("likes"))
               .where(~is_blank(F.col("text"))))
    stats = reviews.groupBy("id").agg(
        F.count_distinct("text").alias("distinct_reviews"),
        F.count_if(F.col("likes").isNull()).alias("null_likes"),
        F.max("likes").alias("max_likes"))
    return (elements.join(stats, "id", "left")
            .select("id", "elements",
                    F.coalesce("distinct_reviews", F.lit(0)).alias("distinct_reviews"),
                    F.coalesce("null_likes", F.lit(0)).alias("null_likes"),
                    "max_likes"))


def week_records(records: DataFrame, year: int, week: int) -> DataFrame:
    """Elements filed under folder ``year=<year>`` and a ``week=`` folder equal to ``week``.

    The folder value is read as an integer, so padded and unpadded folder
    names both match; the folder year is taken as filed, uncorrected.
    """
    return (records
            .withColumn("dir_year", keys.dir_year("file_key"))
            .withColumn("dir_week", keys.dir_week("file_key"))
            .where((F.col("dir_year") == year) & (F.col("dir_week") == week))
            .withColumn("run_date", wk.run_date_from_key("file_key")))
