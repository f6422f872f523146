"""Snapshot file keys: ``1bronze/list=<id>/year=<YYYY>/week=<W>/<YYYY-MM-DD>.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import weeks as wk

# Layout of a snapshot file key; the week folder is written with two digits.
SNAPSHOT_KEY_FORMAT = "1bronze/list=%d/year=%d/week=%02d/%s.json"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dir_year(file_key) -> Column:
    """The ``year=`` folder value as an integer."""
    return F.regexp_extract(_col(file_key), r"(?:^|/)year=(\d+)(?:/|$)", 1).try_cast("int")


def dir_week(file_key) -> Column:
    """The ``week=`` folder value as an integer, so ``week=05`` and ``week=5`` are both 5."""
    return F.regexp_extract(_col(file_key), r"(?:^|/)week=(\d+)(?:/|$)", 1).try_cast("int")


def canonical_key(list_id, run_date) -> Column:
    """The key a file should have: ISO year and two-digit ISO week of its run date."""
    run_date = _col(run_date)
    return F.format_string(SNAPSHOT_KEY_FORMAT, _col(list_id), wk.iso_year(run_date),
                           wk.iso_week(run_date), F.date_format(run_date, "yyyy-MM-dd"))
