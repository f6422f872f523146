"""Gold jobs: publishing runs, and reading, checking, pruning and exporting them.

Each job takes ``(spark, tables_dir)`` plus parameters. Jobs that write take a
target folder, and default to a fresh folder below the session's shared
checkpoint folder. Next to each job is a SQL statement computing the same rows
where one can be stated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch import schemas
from shelfwatch.functions.weeks import parse_date
from shelfwatch.operators import gold as gold_ops
from shelfwatch.operators import rankings as rank_ops
from shelfwatch.plans import params as P
from shelfwatch.plans.rankings import TOP_BOOKS_SQL, TOP_GENRES_SQL
from shelfwatch.session import scratch_path
from shelfwatch.sources import exports
from shelfwatch.sources.gold_store import BOOKS, GENRES, RUNS, GoldStore, next_run_id
from shelfwatch.sources.tables import read_table, table_path


def _gold(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, RUNS), read_table(spark, tables_dir, BOOKS),
            read_table(spark, tables_dir, GENRES))


class GoldRulesViolated(RuntimeError):
    """Ranking rows break a Gold rule, so the run is not published."""


# --- run_summary and latest_run_rankings ------------------------------------

def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run with the number of book and genre rows it published."""
    return gold_ops.run_summary(*_gold(spark, tables_dir))


RUN_SUMMARY_SQL = (
    "SELECT r.run_id, r.run_date, r.weeks, COALESCE(b.n, 0) AS books, "
    "COALESCE(g.n, 0) AS genres FROM ranking_runs r "
    "LEFT JOIN (SELECT run_id, COUNT(*) AS n FROM book_rankings GROUP BY run_id) b "
    "ON r.run_id = b.run_id "
    "LEFT JOIN (SELECT run_id, COUNT(*) AS n FROM genre_rankings GROUP BY run_id) g "
    "ON r.run_id = g.run_id")


def latest_run_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book ranking rows of the most recent run."""
    return gold_ops.latest_run_rankings(read_table(spark, tables_dir, RUNS),
                                        read_table(spark, tables_dir, BOOKS))


LATEST_RUN_RANKINGS_SQL = (
    "SELECT * FROM book_rankings WHERE run_id = (SELECT MAX(run_id) FROM ranking_runs)")


# --- check_gold_constraints -------------------------------------------------

def check_gold_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the Gold keys, NOT NULL rules, foreign keys and length limits."""
    return gold_ops.check_gold_constraints(*_gold(spark, tables_dir))


def _gold_rules_sql() -> str:
    def dup(table: str, keys: str) -> str:
        nn = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
        return (f"(SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM {table} "
                f"WHERE {nn} GROUP BY {keys}))")

    def orphans(table: str) -> str:
        return (f"(SELECT COUNT(*) FROM {table} t WHERE t.run_id IS NOT NULL AND NOT EXISTS "
                "(SELECT 1 FROM ranking_runs r WHERE r.run_id = t.run_id))")

    def nulls(table: str, col: str) -> str:
        return f"(SELECT COUNT(*) FROM {table} WHERE {col} IS NULL)"

    rows = [
        ("ranking_runs", "run_id_not_null", nulls("ranking_runs", "run_id")),
        ("ranking_runs", "run_id_unique", dup("ranking_runs", "run_id")),
        ("ranking_runs", "run_date_not_null", nulls("ranking_runs", "run_date")),
        ("ranking_runs", "weeks_not_null", nulls("ranking_runs", "weeks")),
    ]
    for table, text, limit, count in [("book_rankings", "title", 255, "appearances"),
                                      ("genre_rankings", "genre", 150, "books")]:
        rows += [
            (table, "run_id_not_null", nulls(table, "run_id")),
            (table, "run_exists", orphans(table)),
            (table, "rank_unique", dup(table, "run_id, rank")),
            (table, f"{text}_not_null", nulls(table, text)),
            (table, f"{text}_length",
             f"(SELECT COUNT(*) FROM {table} WHERE length({text}) > {limit})"),
            (table, f"{count}_not_null", nulls(table, count)),
        ]
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{r}' AS rule, CAST({q} AS BIGINT) AS violations"
        for t, r, q in rows)


CHECK_GOLD_CONSTRAINTS_SQL = _gold_rules_sql()


# --- delete_runs ------------------------------------------------------------

def delete_runs(spark: SparkSession, tables_dir: str, before: date = P.DELETE_BEFORE,
                target_dir: str | None = None) -> DataFrame:
    """Delete runs dated before ``before`` with all their ranking rows.

    The Gold tables of ``tables_dir`` are rewritten into ``target_dir`` without
    the deleted runs and without ranking rows whose run does not exist; the
    remaining book rows are returned, read back from the rewritten table.
    Running it again with the same date changes nothing.
    """
    runs, books, genres = _gold(spark, tables_dir)
    kept = gold_ops.runs_kept(runs, before)
    store = GoldStore(spark, target_dir or scratch_path(spark, "gold"))
    store.replace_all(kept, gold_ops.rows_of_runs(books, kept),
                      gold_ops.rows_of_runs(genres, kept))
    return store.raw(BOOKS).select(*[f.name for f in read_table(spark, tables_dir, BOOKS)
                                     .schema.fields])


DELETE_RUNS_SQL = (
    "SELECT b.* FROM book_rankings b WHERE b.run_id IN (SELECT run_id FROM ranking_runs "
    f"WHERE NOT (run_date < DATE '{P.DELETE_BEFORE.isoformat()}'))")


# --- rank_movement and ranking_persistence ----------------------------------

def rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each ranked book moved between consecutive runs."""
    return gold_ops.rank_movement(read_table(spark, tables_dir, RUNS),
                                  read_table(spark, tables_dir, BOOKS))


def _rank_movement_sql(table: str, key: str) -> str:
    return (
        "WITH o AS (SELECT run_id, LAG(run_id) OVER (ORDER BY run_id) AS prev_run_id "
        "FROM (SELECT DISTINCT run_id FROM ranking_runs WHERE run_id IS NOT NULL)), "
        f"b AS (SELECT run_id, {key}, MIN(rank) AS rank FROM {table} WHERE {key} IS NOT NULL "
        f"AND run_id IN (SELECT run_id FROM o) GROUP BY run_id, {key}) "
        f"SELECT b.run_id, b.{key}, CAST(b.rank AS INTEGER) AS rank, "
        "CAST(p.rank AS INTEGER) AS prev_rank, "
        "CAST(p.rank - b.rank AS INTEGER) AS change, CASE WHEN p.rank IS NULL THEN 'new' "
        "WHEN p.rank - b.rank > 0 THEN 'up' WHEN p.rank - b.rank < 0 THEN 'down' ELSE 'same' END "
        "AS movement FROM b JOIN o ON b.run_id = o.run_id LEFT JOIN b p "
        f"ON p.run_id = o.prev_run_id AND p.{key} = b.{key}")


RANK_MOVEMENT_SQL = _rank_movement_sql(BOOKS, "id")


def genre_rank_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each ranked genre moved between consecutive runs."""
    return gold_ops.rank_movement(read_table(spark, tables_dir, RUNS),
                                  read_table(spark, tables_dir, GENRES), key="genre")


GENRE_RANK_MOVEMENT_SQL = _rank_movement_sql(GENRES, "genre")


def ranking_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ranked book: how often, how well and how long it stayed ranked."""
    return gold_ops.ranking_persistence(read_table(spark, tables_dir, RUNS),
                                        read_table(spark, tables_dir, BOOKS))


def _persistence_sql(table: str, key: str) -> str:
    return (
        "WITH o AS (SELECT run_id, run_date, ROW_NUMBER() OVER (ORDER BY run_id) AS seq "
        "FROM (SELECT DISTINCT run_id, run_date FROM ranking_runs WHERE run_id IS NOT NULL)), "
        f"l AS (SELECT b.{key}, o.run_id, o.seq, o.run_date, MIN(b.rank) AS rank FROM {table} b "
        f"JOIN o ON b.run_id = o.run_id WHERE b.{key} IS NOT NULL GROUP BY 1, 2, 3, 4), "
        f"g AS (SELECT {key}, seq - ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY seq) AS grp "
        "FROM l), "
        f"s AS (SELECT {key}, MAX(n) AS longest FROM (SELECT {key}, grp, COUNT(*) AS n FROM g "
        f"GROUP BY {key}, grp) GROUP BY {key}) "
        f"SELECT l.{key}, COUNT(*) AS runs, CAST(MIN(l.rank) AS INTEGER) AS best_rank, "
        "MIN(l.run_date) AS first_run_date, MAX(l.run_date) AS last_run_date, "
        f"CAST(MAX(s.longest) AS BIGINT) AS longest_streak FROM l JOIN s ON l.{key} = s.{key} "
        f"GROUP BY l.{key}")


RANKING_PERSISTENCE_SQL = _persistence_sql(BOOKS, "id")


def genre_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ranked genre: how often, how well and how long it stayed ranked."""
    return gold_ops.ranking_persistence(read_table(spark, tables_dir, RUNS),
                                        read_table(spark, tables_dir, GENRES), key="genre")


GENRE_PERSISTENCE_SQL = _persistence_sql(GENRES, "genre")


# --- audit_gold_runs --------------------------------------------------------

def audit_gold_runs(spark: SparkSession, tables_dir: str, k: int = P.TOP_BOOKS) -> DataFrame:
    """Every stored run's book ranking compared rank by rank with a recomputation."""
    return gold_ops.audit_gold_runs(read_table(spark, tables_dir, RUNS),
                                    read_table(spark, tables_dir, BOOKS),
                                    read_table(spark, tables_dir, "book_appearances"),
                                    read_table(spark, tables_dir, "book_data"), k)


AUDIT_GOLD_RUNS_SQL = (
    "WITH ww AS (SELECT r.run_id, CAST(isoyear(m) AS INTEGER) AS y, CAST(week(m) AS INTEGER) AS w "
    "FROM ranking_runs r, LATERAL (SELECT CAST(r.run_date - CAST(isodow(r.run_date) - 1 AS INTEGER) "
    "- 7 * CAST(i AS INTEGER) AS DATE) AS m FROM range(r.weeks) t(i))), "
    "c AS (SELECT ww.run_id, a.id, COUNT(*) AS n FROM book_appearances a JOIN ww "
    "ON a.year = ww.y AND a.week = ww.w WHERE a.id IS NOT NULL GROUP BY ww.run_id, a.id), "
    "t AS (SELECT id, MAX(title) AS title FROM book_data WHERE id IS NOT NULL GROUP BY id), "
    "rk AS (SELECT run_id, id, n, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY n DESC, id) "
    "AS rnk FROM c), "
    f"rc AS (SELECT rk.run_id, CAST(rk.rnk AS INTEGER) AS rank, rk.id, rk.n FROM rk "
    f"JOIN t ON rk.id = t.id WHERE rk.rnk <= {P.TOP_BOOKS}), "
    "st AS (SELECT run_id, rank, MIN(id) AS sid, "
    "first(appearances ORDER BY id ASC NULLS LAST, appearances ASC NULLS LAST) AS sa FROM "
    "book_rankings WHERE run_id IN (SELECT run_id FROM ranking_runs) GROUP BY run_id, rank) "
    "SELECT COALESCE(st.run_id, rc.run_id) AS run_id, COALESCE(st.rank, rc.rank) AS rank, "
    "st.sid AS stored_id, st.sa AS stored_appearances, rc.id AS recomputed_id, "
    "rc.n AS recomputed_appearances, COALESCE(st.sid = rc.id AND st.sa = rc.n, false) AS match "
    "FROM st FULL OUTER JOIN rc ON st.run_id = rc.run_id AND st.rank = rc.rank")


# --- export_gold_csv --------------------------------------------------------

EXPORT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("run_date", T.DateType()),
    T.StructField("weeks", T.IntegerType()), T.StructField("kind", T.StringType()),
    T.StructField("rank", T.IntegerType()), T.StructField("item", T.StringType()),
    T.StructField("count", T.LongType()),
])


def gold_report_rows(runs: DataFrame, books: DataFrame, genres: DataFrame) -> DataFrame:
    """Ranking rows of existing runs with their run attributes, books and genres together."""
    r = runs.select("run_id", "run_date", "weeks")
    b = books.select("run_id", F.lit("book").alias("kind"), "rank",
                     F.col("title").alias("item"), F.col("appearances").alias("count"))
    g = genres.select("run_id", F.lit("genre").alias("kind"), "rank",
                      F.col("genre").alias("item"), F.col("books").alias("count"))
    return (b.unionByName(g).join(r, "run_id", "inner")
            .select(*[f.name for f in EXPORT_SCHEMA.fields]))


def export_gold_csv(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Export ranking rows with their run attributes as CSV; return them read back."""
    target = target_dir or scratch_path(spark, "gold-csv")
    exports.write_csv(gold_report_rows(*_gold(spark, tables_dir)), target)
    return exports.read_csv(spark, target, EXPORT_SCHEMA)


EXPORT_GOLD_CSV_SQL = (
    "SELECT r.run_id, r.run_date, r.weeks, x.kind, x.rank, x.item, x.count FROM ("
    "SELECT run_id, 'book' AS kind, rank, title AS item, appearances AS count FROM book_rankings "
    "UNION ALL SELECT run_id, 'genre', rank, genre, books FROM genre_rankings) x "
    "JOIN ranking_runs r ON x.run_id = r.run_id")


# --- register_catalog -------------------------------------------------------

def register_catalog(spark: SparkSession, tables_dir: str, database: str = "silver",
                     location: str | None = None) -> DataFrame:
    """Register book_data and book_appearances by name and profile them."""
    exports.register_tables(
        spark, database, location or scratch_path(spark, "catalog"),
        {"book_data": table_path(tables_dir, "book_data"),
         "book_appearances": table_path(tables_dir, "book_appearances")})
    return (exports.table_profile(spark, f"{database}.book_data", [])
            .unionByName(exports.table_profile(spark, f"{database}.book_appearances",
                                               ["year", "week"])))


REGISTER_CATALOG_SQL = (
    "SELECT 'book_data' AS table_name, 8 AS columns, COUNT(*) AS rows, CAST(0 AS BIGINT) AS "
    "partitions FROM book_data UNION ALL SELECT 'book_appearances', 4, COUNT(*), "
    "(SELECT COUNT(*) FROM (SELECT DISTINCT year, week FROM book_appearances "
    "WHERE year IS NOT NULL AND week IS NOT NULL)) FROM book_appearances")


# --- silver_to_gold ---------------------------------------------------------

def publish_rankings(spark: SparkSession, appearances: DataFrame, book_data: DataFrame,
                     gold_runs: DataFrame, store: GoldStore, as_of: date,
                     weeks: int = P.DEFAULT_WEEKS, k_books: int = P.TOP_BOOKS,
                     k_genres: int = P.TOP_GENRES) -> DataFrame:
    """Rank books and genres as of ``as_of`` and publish them as one run.

    The rankings are computed once and materialised in the checkpoint folder;
    they are checked against the Gold rules (a violation raises
    :class:`GoldRulesViolated` and nothing is written); when both are empty
    nothing is written and no row is returned. Otherwise both ranking
    partitions of the new run are written, and the runs row last, which is
    what makes the run visible. Returns the run with its row counts, read back.
    """
    books = rank_ops.top_books(appearances, book_data, as_of, weeks, k_books).checkpoint(eager=True)
    genres = rank_ops.top_genres(appearances, book_data, as_of, weeks,
                                 k_genres).checkpoint(eager=True)
    n_books = books.count()
    n_genres = genres.count()
    if n_books == 0 and n_genres == 0:
        return spark.createDataFrame([], "run_id long, run_date date, weeks int, "
                                         "books long, genres long")
    bad = (books.where(F.col("title").isNull()
                       | (F.char_length("title") > gold_ops.TITLE_MAX_CHARS)).count()
           + genres.where(F.col("genre").isNull()
                          | (F.char_length("genre") > gold_ops.GENRE_MAX_CHARS)).count())
    if bad:
        raise GoldRulesViolated(f"{bad} ranking rows break the Gold rules; run not published")
    run_id = max(next_run_id(gold_runs), next_run_id(store.runs()))
    store.clear_run(run_id)
    store.write_rankings(BOOKS, books.withColumn("run_id", F.lit(run_id).cast("long")))
    store.write_rankings(GENRES, genres.withColumn("run_id", F.lit(run_id).cast("long")))
    run_row = spark.createDataFrame([(run_id, parse_date(as_of), weeks)],
                                    "run_id long, run_date date, weeks int")
    store.append_runs(run_row)
    published = store.runs().where(F.col("run_id") == run_id)
    return gold_ops.run_summary(published, store.published_run(BOOKS, run_id),
                                store.published_run(GENRES, run_id))


def silver_to_gold(spark: SparkSession, tables_dir: str, as_of: date = P.DEFAULT_AS_OF,
                   weeks: int = P.DEFAULT_WEEKS, target_dir: str | None = None) -> DataFrame:
    """Rank the window ending with as_of's week and publish it as a new Gold run.

    Run ids continue after the largest id of the folder's ``ranking_runs``;
    the run is written to ``target_dir``.
    """
    store = GoldStore(spark, target_dir or scratch_path(spark, "gold"))
    return publish_rankings(spark, read_table(spark, tables_dir, "book_appearances"),
                            read_table(spark, tables_dir, "book_data"),
                            read_table(spark, tables_dir, RUNS), store, as_of, weeks)


def catalog_to_gold(spark: SparkSession, database: str, target_dir: str,
                    as_of: date = P.DEFAULT_AS_OF, weeks: int = P.DEFAULT_WEEKS) -> DataFrame:
    """Rank the Silver tables registered under ``database`` and publish a new Gold run.

    Run ids continue after the largest one in ``target_dir``.
    """
    store = GoldStore(spark, target_dir)
    return publish_rankings(spark, spark.table(f"{database}.book_appearances"),
                            spark.table(f"{database}.book_data"), store.runs(), store, as_of, weeks)


def rank_catalog_tables(spark: SparkSession, database: str, store: GoldStore,
                        as_of: date = P.DEFAULT_AS_OF, weeks: int = P.DEFAULT_WEEKS,
                        k_books: int = P.TOP_BOOKS, k_genres: int = P.TOP_GENRES) -> DataFrame:
    """Rank the Silver tables registered under ``database``, publish the run in
    ``store`` and return its stored ranking rows (none if nothing was ranked)."""
    run = publish_rankings(spark, spark.table(f"{database}.book_appearances"),
                           spark.table(f"{database}.book_data"), store.runs(), store, as_of, weeks,
                           k_books, k_genres).first()
    books, genres = (store.published_run(name, run.run_id) if run
                     else spark.createDataFrame([], schemas.TABLES[name]) for name in (BOOKS, GENRES))
    none = F.lit(None)
    books = books.select(
        "run_id", F.lit("book").alias("kind"), "rank", "id", "title",
        none.cast("string").alias("genre"), F.col("appearances").alias("count"))
    return books.unionByName(genres.select(
        "run_id", F.lit("genre").alias("kind"), "rank", none.cast("long").alias("id"),
        none.cast("string").alias("title"), "genre", F.col("books").alias("count")))


SILVER_TO_GOLD_SQL = (
    f"WITH b AS ({TOP_BOOKS_SQL}), g AS ({TOP_GENRES_SQL}) "
    "SELECT (SELECT COALESCE(MAX(run_id), 0) + 1 FROM ranking_runs) AS run_id, "
    f"DATE '{P.DEFAULT_AS_OF.isoformat()}' AS run_date, {P.DEFAULT_WEEKS} AS weeks, "
    "(SELECT COUNT(*) FROM b) AS books, (SELECT COUNT(*) FROM g) AS genres "
    "WHERE (SELECT COUNT(*) FROM b) + (SELECT COUNT(*) FROM g) > 0")
