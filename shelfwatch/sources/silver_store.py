"""Silver stored as Parquet: the book dimension and the weekly appearance facts.

``book_data`` is appended to (one row per new book); ``book_appearances`` is
partitioned by ``year`` and ``week`` and a load replaces only the partitions
of the weeks it loaded. Side tables (rejects, failed model calls) sit beside
them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions.weeks import in_weeks
from shelfwatch.sources.reply_store import ReplyStore
from shelfwatch.sources.tables import is_missing_path, read_table_or_empty

DIMENSION = "book_data"
FACTS = "book_appearances"
REJECTS = "rejected_elements"
ENRICHMENT_LOG = "enrichment_log"


def by_week(df: DataFrame) -> DataFrame:
    """Gather each (year, week) before a write partitioned by week; large weeks are split."""
    return df.hint("rebalance", "year", "week")


class SilverStore:
    """The Silver tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def dimension(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.root, DIMENSION)

    def facts(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.root, FACTS)

    def replies(self) -> ReplyStore:
        """All replies of the model, kept beside the tables."""
        return ReplyStore(self.spark, self.root)

    def append_dimension(self, rows: DataFrame) -> None:
        cols = [f.name for f in schemas.BOOK_DATA.fields]
        rows.select(*cols).write.mode("append").parquet(self.path(DIMENSION))

    def add_facts(self, rows: DataFrame, weeks: list[tuple[int, int]]) -> None:
        """Append the distinct ``rows`` that the facts of ``weeks`` don't hold yet.

        Only the keys of those weeks are read, and no stored file is rewritten.
        """
        cols = ["id", "list_id", "year", "week"]
        held = self.facts().where(in_weeks("year", "week", weeks)).select(*cols)
        (by_week(rows.select(*cols).subtract(held)).write.mode("append")
         .partitionBy("year", "week").parquet(self.path(FACTS)))

    def _weeks_held(self, name: str, weeks: set[tuple[int, int]]) -> set[tuple[int, int]]:
        """Those of ``weeks`` for which table ``name`` has rows."""
        try:
            table = self.spark.read.parquet(self.path(name))
        except AnalysisException as err:
            if is_missing_path(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return set()
            raise
        found = table.where(in_weeks("year", "week", list(weeks))).select("year", "week").distinct()
        return {(r.year, r.week) for r in found.collect()}

    def replace_weeks(self, name: str, rows: DataFrame, weeks: list[tuple[int, int]]) -> None:
        """Replace the ``year=/week=`` partitions of ``weeks`` in table ``name``; others stay.

        Weeks without rows are left empty; those that held none cost nothing.
        ``rows`` holds no other weeks.
        """
        filled = {(r.year, r.week) for r in rows.select("year", "week").distinct().collect()}
        for year, week in sorted(self._weeks_held(name, set(weeks) - filled)):
            (rows.where(F.lit(False)).drop("year", "week").coalesce(1).write.mode("overwrite")
             .parquet(f"{self.path(name)}/year={year}/week={week}"))
        (by_week(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "week").parquet(self.path(name)))

    def replace_all(self, dimension: DataFrame, facts: DataFrame) -> None:
        """Rewrite both tables (a rebuild)."""
        self.replace_dimension(dimension)
        (by_week(facts.select("id", "list_id", "year", "week")).write.mode("overwrite")
         .partitionBy("year", "week").parquet(self.path(FACTS)))

    def replace_dimension(self, dimension: DataFrame) -> None:
        """Rewrite the dimension, from rows that are not read from it."""
        cols = [f.name for f in schemas.BOOK_DATA.fields]
        dimension.select(*cols).write.mode("overwrite").parquet(self.path(DIMENSION))

    def new_enrichment_batch(self) -> str:
        """A fresh folder of the enrichment log for one load's model replies."""
        return f"{self.path(ENRICHMENT_LOG)}/batch={uuid.uuid4().hex}"

    def enrichment_log(self) -> DataFrame:
        """Every enriched row of every load, with its model statuses."""
        return self.spark.read.parquet(self.path(ENRICHMENT_LOG))

    def enrichment_errors(self) -> DataFrame:
        """Ids whose model call failed, with the load batch: the redo list."""
        log = self.enrichment_log()
        failed = (F.col("summary_status") == "error") | (F.col("description_status") == "error")
        return log.where(failed).select("id", "first_seen", "summary_status",
                                        "description_status", "batch")

    def side(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
