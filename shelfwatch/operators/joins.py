"""Join helpers that broadcast only sides with a known size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have, by its bound, to be broadcast. The
# bound comes from parameters (k, number of weeks), never from the data.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is bounded by ``max_rows``.

    ``max_rows`` must be a bound the caller can prove (for example ``k`` for a
    top-k result). Above :data:`BROADCAST_ROW_LIMIT` the side is left to the
    planner, which falls back to a shuffle join (and AQE may still switch to a
    broadcast once it has measured the real size).
    """
    if 0 <= max_rows <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df
