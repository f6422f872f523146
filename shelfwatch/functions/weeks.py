"""ISO-week arithmetic as column expressions, plus the window bounds.

Weeks are ISO 8601 weeks: Monday to Sunday, week 1 holds the year's first
Thursday, and some years have a week 53. Everything here is a built-in Spark
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import operator
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday used as the origin of the week ordinal.
_ORIGIN_MONDAY = date(1970, 1, 5)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_year(d) -> Column:
    """ISO year of a date (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d) -> Column:
    """ISO week number of a date, 1 to 53."""
    return F.weekofyear(_col(d)).cast("int")


def calendar_year(d) -> Column:
    """Calendar year of a date, the year basis snapshot folders are filed under."""
    return F.year(_col(d)).cast("int")


def monday_of(d) -> Column:
    """The Monday that starts the ISO week containing ``d``."""
    d = _col(d)
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def week_monday(year, week) -> Column:
    """The Monday of ISO week (year, week); week 1 is the week holding 4 January."""
    jan4 = F.make_date(_col(year), F.lit(1), F.lit(4))
    first_monday = monday_of(jan4)
    return F.date_add(first_monday, ((_col(week) - 1) * 7).cast("int"))


def week_ordinal(year, week) -> Column:
    """A consecutive number for ISO weeks: the week after (Y, W) has ordinal + 1.

    So the week after (Y, 52) is (Y, 53) when year Y has 53 weeks, else (Y+1, 1).
    """
    return (F.datediff(week_monday(year, week), F.lit(_ORIGIN_MONDAY)) / 7).cast("int")


def ordinal_of(day: date) -> int:
    """:func:`week_ordinal` of the week that contains ``day``."""
    return (day - _ORIGIN_MONDAY).days // 7


def ordinal_monday(ordinal) -> Column:
    """The Monday of the week with the given ordinal."""
    return F.date_add(F.lit(_ORIGIN_MONDAY), (_col(ordinal) * 7).cast("int"))


def ordinal_year(ordinal) -> Column:
    """ISO year of the week with the given ordinal."""
    return iso_year(ordinal_monday(ordinal))


def ordinal_week(ordinal) -> Column:
    """ISO week number of the week with the given ordinal."""
    return iso_week(ordinal_monday(ordinal))


def week_key(year, week) -> Column:
    """``year * 100 + week``: orders weeks and compares them in one number."""
    return _col(year) * 100 + _col(week)


def run_date_from_key(file_key) -> Column:
    """The run date: the ``YYYY-MM-DD`` file name at the end of a snapshot key."""
    return F.regexp_extract(_col(file_key), r"(\d{4}-\d{2}-\d{2})\.json$", 1).try_cast("date")


def week_end(d) -> Column:
    """The end of the ISO week of ``d``: 24:00 UTC on its Sunday, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(F.date_add(monday_of(d), 7)).cast("long") * 86400)


# ---------------------------------------------------------------------------
# Window bounds. These are parameters, computed once from the as-of date and
# inlined as literals, so Catalyst folds them and pushes them into the scans.


def trailing_weeks(as_of: date, weeks: int) -> list[tuple[int, int]]:
    """The ``weeks`` ISO weeks ending with the week containing ``as_of``, oldest first."""
    if weeks < 1:
        raise ValueError("weeks must be at least 1")
    monday = as_of - timedelta(days=as_of.weekday())
    out = []
    for back in range(weeks - 1, -1, -1):
        y, w, _ = (monday - timedelta(days=7 * back)).isocalendar()
        out.append((y, w))
    return out


def in_weeks(year, week, pairs: list[tuple[int, int]]) -> Column:
    """True when (year, week) is one of ``pairs``.

    Each run of following weeks of a year is one range on the plain columns,
    so the condition stays short, Parquet can push it down, and a table
    partitioned by year and week is pruned to exactly those folders.
    """
    year, week = _col(year), _col(week)
    runs: list[list[int]] = []
    for y, w in sorted(set(pairs)):
        if runs and runs[-1][0] == y and runs[-1][2] == w - 1:
            runs[-1][2] = w
        else:
            runs.append([y, w, w])
    terms = [(year == y) & week.between(first, last) for y, first, last in runs]
    return reduce(operator.or_, terms) if terms else F.lit(False)


def as_coded_weeks(as_of: date, weeks: int) -> tuple[int, int, int]:
    """The original job's window: ISO year Y of as_of, weeks V - weeks .. V."""
    y, v, _ = as_of.isocalendar()
    return y, v - weeks, v


def parse_date(value) -> date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))
