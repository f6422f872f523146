"""Column functions against plain Python computations over many generated values."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from shelfwatch.functions import keys
from shelfwatch.functions import text as tx
from shelfwatch.functions import weeks as wk


def test_iso_week_functions_match_python(spark):
    rng = random.Random(7)
    days = [date(1999, 12, 20) + timedelta(days=rng.randrange(0, 12000)) for _ in range(3000)]
    days += [date(y, 12, d) for y in range(2015, 2030) for d in (28, 29, 30, 31)]
    days += [date(y, 1, d) for y in range(2015, 2030) for d in (1, 2, 3, 4)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(
        "d", wk.iso_year("d").alias("y"), wk.iso_week("d").alias("w"),
        wk.monday_of("d").alias("m"),
        wk.week_ordinal(wk.iso_year("d"), wk.iso_week("d")).alias("o"),
        wk.ordinal_year(wk.week_ordinal(wk.iso_year("d"), wk.iso_week("d"))).alias("oy"),
        wk.ordinal_week(wk.week_ordinal(wk.iso_year("d"), wk.iso_week("d"))).alias("ow"),
        wk.week_monday(wk.iso_year("d"), wk.iso_week("d")).alias("wm"))
    for r in df.collect():
        y, w, _ = r.d.isocalendar()
        monday = r.d - timedelta(days=r.d.weekday())
        assert (r.y, r.w) == (y, w)
        assert r.m == monday == r.wm
        assert r.o == (monday - date(1970, 1, 5)).days // 7
        assert (r.oy, r.ow) == (y, w)


def test_trailing_weeks_are_consecutive_and_end_with_as_of():
    rng = random.Random(11)
    for _ in range(500):
        as_of = date(2000, 1, 1) + timedelta(days=rng.randrange(0, 11000))
        weeks = rng.randrange(1, 60)
        got = wk.trailing_weeks(as_of, weeks)
        assert len(got) == weeks
        assert got[-1] == as_of.isocalendar()[:2]
        mondays = [date.fromisocalendar(y, w, 1) for y, w in got]
        assert all(b - a == timedelta(days=7) for a, b in zip(mondays, mondays[1:]))


def python_likes(label):
    """A plain statement of the like-count rule, for comparison."""
    if label is None:
        return None
    body = label.replace("likes", "").strip()
    try:
        if "," in body:
            return int(body.replace(",", ""))
        if "k" in body:
            return int(float(body.replace("k", "")) * 1000)
        return int(body)
    except ValueError:
        return None


def test_like_counts_match_the_plain_rule(spark):
    rng = random.Random(3)
    labels = ["142 likes", "1,234 likes", "2.5k likes", "3k likes", "0 likes", "32.3k likes",
              "1,2k likes", "k likes", " likes", "12.k likes", ".5k likes", None]
    for _ in range(400):
        n = rng.randrange(0, 2_000_000)
        style = rng.randrange(3)
        if style == 0:
            labels.append(f"{n} likes")
        elif style == 1:
            labels.append(f"{n:,} likes")
        else:
            labels.append(f"{n / 1000:.1f}k likes")
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r.v for r in df.select(tx.parse_likes(F.col("label")).alias("v")).collect()]
    assert got == [python_likes(x) for x in labels]


def test_snapshot_key_parts(spark):
    df = spark.createDataFrame([("1bronze/list=7/year=2024/week=01/2024-12-30.json", 7),
                                ("1bronze/list=7/year=2027/week=53/2027-01-02.json", 7),
                                ("1bronze/list=9/year=2025/week=5/2025-01-28.json", 9),
                                ("not a key", 1)], "file_key string, list_id long")
    got = df.select(keys.dir_year("file_key").alias("y"), keys.dir_week("file_key").alias("w"),
                    wk.run_date_from_key("file_key").alias("d"),
                    keys.canonical_key("list_id", wk.run_date_from_key("file_key")).alias("c")
                    ).collect()
    assert [(r.y, r.w) for r in got] == [(2024, 1), (2027, 53), (2025, 5), (None, None)]
    assert got[0].c == "1bronze/list=7/year=2025/week=01/2024-12-30.json"
    assert got[1].c == "1bronze/list=7/year=2026/week=53/2027-01-02.json"
    assert got[2].c == "1bronze/list=9/year=2025/week=05/2025-01-28.json"
    assert got[3].d is None


def test_week_membership_is_exact_for_short_and_long_lists(spark):
    rng = random.Random(7)
    grid = [(y, w) for y in (2024, 2025, 2026) for w in range(1, 54)] + [(None, 3), (2025, None)]
    rows = spark.createDataFrame(grid, "year int, week int")
    for size in (0, 1, 5, 16, 17, 120):
        chosen = rng.sample([p for p in grid if None not in p], size)
        got = sorted((r.year, r.week) for r in
                     rows.where(wk.in_weeks("year", "week", chosen)).collect())
        assert got == sorted(chosen)
    plan = rows.where(wk.in_weeks("year", "week", grid[:120]))._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert plan.upper().count(" OR ") <= 3  # one range per year


def test_long_week_lists_reject_impossible_weeks(spark):
    rows = spark.createDataFrame([(2024, 152), (2025, 52), (2025, 1)], "year int, week int")
    weeks = [(2025, w) for w in range(2, 53)]
    assert [tuple(r) for r in rows.where(wk.in_weeks("year", "week", weeks)).collect()] == [(2025, 52)]
