"""Default parameters of the jobs when they are run without arguments."""

from __future__ import annotations

from datetime import date

# The Monday the rankings are computed as of by default. Its five-week window
# (2025-W50 to 2026-W02) crosses a year end.
DEFAULT_AS_OF = date(2026, 1, 5)
DEFAULT_WEEKS = 5
TOP_BOOKS = 10
TOP_GENRES = 20

# Range of Mondays for the ranking history.
HISTORY_FIRST = date(2025, 11, 3)
HISTORY_LAST = date(2026, 2, 23)

# A late file lands more than this many days after its week ended.
LATE_GRACE_DAYS = 7

# The ISO week loaded by the single-week Silver jobs by default.
LOAD_YEAR = 2026
LOAD_WEEK = 45

# The site every relative link of a crawl is resolved against.
SITE_BASE = "https://books.example"

# The day of fetched pages the collection job reads by default.
COLLECT_DAY = date(2026, 12, 21)

# Runs dated before this day are removed by the retention job.
DELETE_BEFORE = date(2025, 1, 1)

# The folder (year=, week=) read by the single-folder Bronze scan by default.
SCAN_YEAR = 2025
SCAN_WEEK = 9

# Share of window appearances a book must hold to count as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01
