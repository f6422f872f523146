"""Gold tables stored as Parquet: a runs table and two ranking tables.

Ranking rows are partitioned by ``run_id``. A run is published by writing its
two ranking partitions first and appending its runs row last; readers only see
ranking rows whose run has a runs row, so a run that failed half-way is
invisible and can simply be written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch import schemas
from shelfwatch.sources.tables import read_table_or_empty

RUNS = "ranking_runs"
BOOKS = "book_rankings"
GENRES = "genre_rankings"


class GoldStore:
    """The three Gold tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """A table as stored (all rows, including unpublished ranking rows)."""
        return read_table_or_empty(self.spark, self.root, name)

    def runs(self) -> DataFrame:
        return self.raw(RUNS)

    def published(self, name: str) -> DataFrame:
        """Ranking rows of runs that have a runs row."""
        return self.raw(name).join(self.runs().select("run_id"), "run_id", "left_semi")

    def published_run(self, name: str, run_id: int) -> DataFrame:
        """One run's rows of :meth:`published`; the folders of other runs are not listed."""
        rows = read_table_or_empty(self.spark, self.root, name, f"run_id={run_id}")
        return rows.join(self.runs().select("run_id"), "run_id", "left_semi")

    def clear_run(self, run_id: int) -> None:
        """Empty a run's partitions of both rankings, which an earlier failure may have left."""
        for name in (BOOKS, GENRES):
            schema = T.StructType([f for f in schemas.TABLES[name].fields if f.name != "run_id"])
            (self.spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite")
             .parquet(f"{self.path(name)}/run_id={run_id}"))

    def write_rankings(self, name: str, rows: DataFrame) -> None:
        """Replace the partitions of the runs present in ``rows``."""
        cols = [f.name for f in schemas.TABLES[name].fields]
        (rows.select(*cols).repartition("run_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(self.path(name)))

    def append_runs(self, runs: DataFrame) -> None:
        """Commit runs: append their runs rows, making their ranking rows visible."""
        runs.select("run_id", "run_date", "weeks").write.mode("append").parquet(self.path(RUNS))

    def replace_all(self, runs: DataFrame, books: DataFrame, genres: DataFrame) -> None:
        """Rewrite all three tables (used when runs are deleted).

        The inputs are materialised through the checkpoint folder first, so
        rewriting a table that they were read from is safe.
        """
        runs, books, genres = (df.checkpoint(eager=True) for df in (runs, books, genres))
        for name, df in [(BOOKS, books), (GENRES, genres)]:
            cols = [f.name for f in schemas.TABLES[name].fields]
            (df.select(*cols).repartition("run_id").write.mode("overwrite")
             .partitionBy("run_id").parquet(self.path(name)))
        runs.select("run_id", "run_date", "weeks").write.mode("overwrite").parquet(self.path(RUNS))


def next_run_id(runs: DataFrame) -> int:
    """1 + the largest run id, or 1 when there are no runs (one writer assumed)."""
    return int(runs.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0])
