"""Compare a DataFrame with SQL over the same tables."""

from __future__ import annotations

import math
import os

TABLES = ["crawl_pages", "snapshot_records", "book_data", "book_appearances",
          "ranking_runs", "book_rankings", "genre_rankings"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the folder's tables, registered as views."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_row_value(x) for x in r) for r in rows]


def _row_value(v):
    from pyspark.sql import Row
    if isinstance(v, Row):
        return {k: _row_value(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_row_value(x) for x in v]
    return v


def assert_same_rows(df, tables_dir: str, sql: str):
    """The DataFrame and the SQL return the same columns and the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    left = sorted((tuple(_norm(x) for x in r) for r in s_rows), key=key)
    right = sorted((tuple(_norm(x) for x in r) for r in d_rows), key=key)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        assert a == b, f"{a} != {b}"
