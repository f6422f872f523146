"""Small weekly summaries of appearances that answer the top books of any window.

A week's summary keeps the exact counts of the books that hold more than a
share ``error`` of its rows, and of its ``k`` most listed books. Summaries are
added up over a window; a book then misses at most ``error`` of the window's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import weeks as wk
from shelfwatch.operators.rankings import weekly_counts


def summarize_weeks(appearances: DataFrame, k: int = 10, error: float = 0.0005) -> DataFrame:
    """``(year, week, id, n)``: at most ``k + 1 / error`` books per existing ISO week."""
    monday = wk.week_monday("year", "week")
    counts = weekly_counts(appearances.where((wk.iso_year(monday) == F.col("year"))
                                             & (wk.iso_week(monday) == F.col("week"))))
    totals = counts.groupBy("year", "week").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("year", "week").orderBy(F.desc("n"), F.asc("id"))
    first = (counts.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k)
             .select("year", "week", "id", "n"))
    frequent = (counts.join(totals, ["year", "week"]).where(F.col("n") > error * F.col("total"))
                .select("year", "week", "id", "n"))
    return first.unionByName(frequent).distinct()


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write summaries below ``path``; stored weeks that ``summaries`` lacks stay as they are."""
    (summaries.repartition("year", "week").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "week").parquet(path))


def top_books_of_windows(summaries: DataFrame, weeks: int = 104, k: int = 10) -> DataFrame:
    """The top ``k`` books of the ``weeks`` ISO weeks up to each summarized week.

    ``k`` is at most that of the summaries.
    """
    rows = summaries.withColumn("at", wk.week_ordinal("year", "week"))
    ends = rows.select(F.col("at").alias("end")).distinct()
    counts = (rows.select("id", "n", F.explode(F.sequence("at", F.col("at") + (weeks - 1))).alias("end"))
              .join(ends, "end", "left_semi").groupBy("end", "id").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("end").orderBy(F.desc("n"), F.asc("id"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select(wk.ordinal_year("end").alias("end_year"), wk.ordinal_week("end").alias("end_week"),
                    "rank", "id", F.col("n").cast("double").alias("appearances_estimate")))
