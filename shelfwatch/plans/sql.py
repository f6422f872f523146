"""Building blocks for the plain SQL statements that state what jobs return.

Each job module keeps, next to the job, a SQL statement (for an embedded SQL
engine such as DuckDB, over the tables registered as views under their names)
that computes the same result without Spark. The test suite runs both and
compares them.
"""

from __future__ import annotations

from datetime import date


def window_weeks_cte(as_of: date, weeks: int) -> str:
    """A CTE ``wk(y, w)`` holding the trailing ISO weeks ending with as_of's week."""
    return (
        "wk AS (SELECT DISTINCT CAST(isoyear(d) AS INTEGER) AS y, "
        "CAST(week(d) AS INTEGER) AS w FROM ("
        f"SELECT CAST(DATE '{as_of.isoformat()}' - CAST(isodow(DATE '{as_of.isoformat()}') - 1 AS INTEGER)"
        f" - 7 * CAST(i AS INTEGER) AS DATE) AS d FROM range({weeks}) t(i)))"
    )


def window_rows_cte(as_of: date, weeks: int) -> str:
    """CTEs ``wk`` and ``win``: the appearance rows in the trailing window."""
    return (
        window_weeks_cte(as_of, weeks)
        + ", win AS (SELECT a.id, a.year, a.week, a.list_id FROM book_appearances a "
        "JOIN wk ON a.year = wk.y AND a.week = wk.w WHERE a.id IS NOT NULL)"
    )


def run_date_expr(file_key: str = "file_key") -> str:
    """The run date of a snapshot key: its ``YYYY-MM-DD.json`` file name."""
    return f"TRY_CAST(regexp_extract({file_key}, '(\\d{{4}}-\\d{{2}}-\\d{{2}})\\.json$', 1) AS DATE)"
