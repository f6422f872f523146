"""The trailing-week window shared by every ranking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import weeks as wk


def window_appearances(appearances: DataFrame, as_of: date, weeks: int = 5) -> DataFrame:
    """Appearance rows whose stored (year, week), read as an ISO week, lies in
    the ``weeks`` ISO weeks ending with the week of ``as_of``.

    The window crosses year ends and includes week 53 where the year has one.
    Rows with a NULL id are left out; every other row is kept unchanged,
    repeats included. The predicate is a disjunction of literal equalities on
    ``year`` and ``week``, so it reaches the Parquet scan (and prunes
    ``year=/week=`` partitions when the table is partitioned).
    """
    pairs = wk.trailing_weeks(wk.parse_date(as_of), weeks)
    return appearances.where(F.col("id").isNotNull() & wk.in_weeks("year", "week", pairs))


def window_appearances_as_coded(appearances: DataFrame, as_of: date, weeks: int = 5) -> DataFrame:
    """The original job's window: stored year equal to as_of's ISO year and
    stored week from ``V - weeks`` to ``V`` inclusive, so ``weeks + 1`` weeks
    that stop at the start of the year. Kept for parity checks only."""
    y, lo, hi = wk.as_coded_weeks(wk.parse_date(as_of), weeks)
    return appearances.where(
        F.col("id").isNotNull() & (F.col("year") == F.lit(y))
        & F.col("week").between(F.lit(lo), F.lit(hi)))
