"""Remove lines that an earlier document already holds.

Line keys are kept in sorted runs, bucketed by key, in levels. Documents come
in batches of rising ``doc_id``: each batch looks its keys up in the runs,
drops what they hold, and adds its new keys as a run of its own. When a level
has ``fanout`` runs, they are merged into one run of the next level, so a batch
meets few runs however many came before it. All steps are DataFrame operations.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged
from shelfwatch.session import scratch_path
from shelfwatch.sources.tables import table_path

BLANKS = " \t\n\x0b\x0c\r"
KEY = ["key_a", "key_b"]


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def lines_of(text: Column) -> Column:
    """The text split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Levelled sorted runs of line keys, each with the first document that held it."""

    def __init__(self, spark: SparkSession, fanout: int = 2):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, keys: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self.buckets, *KEY).write.format("parquet")
         .bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", scratch_path(self.spark, "line-run")).saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)

    def add(self, lines: DataFrame) -> DataFrame:
        """Take a batch of ``lines(doc_id, position, key_a, key_b)`` whose documents
        follow all earlier ones; return the ``(doc_id, position)`` to drop."""
        keys = lines.groupBy(*KEY).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        keys = keys.withColumn("holder", F.lit(None).cast("long"))
        for name in [x for level in self.levels for x in level]:
            run = self.spark.table(name).select(*KEY, F.col("first").alias("found"))
            keys = (keys.join(run, KEY, "left")
                    .withColumn("holder", F.coalesce("holder", "found")).drop("found"))
        keys = staged(keys, "line-keys")
        shared = (keys.where("holder IS NOT NULL OR first < last")
                  .select(*KEY, F.coalesce("holder", "first").alias("holder")))
        dropped = staged(lines.join(shared, KEY).where("doc_id > holder")
                         .select("doc_id", "position"), "dropped-lines")
        self._write(keys.where("holder IS NULL").select(*KEY, "first"), 0)
        for level, names in enumerate(self.levels):
            if len(names) >= self.fanout:
                merged = self.spark.table(names[0])
                for name in names[1:]:
                    merged = merged.unionByName(self.spark.table(name))
                self.levels[level] = []
                self._write(merged, level + 1)
                for name in names:
                    self.spark.sql(f"DROP TABLE {name}")
        return dropped

    def close(self) -> None:
        """Forget the runs' names; their files stay in the shared folder."""
        for name in [x for level in self.levels for x in level]:
            self.spark.sql(f"DROP TABLE {name}")
        self.levels = [[]]


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, plus ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` code points that several documents hold
    keeps its lines only in the document with the smallest ``doc_id``; there
    all of them stay. Other lines stay. Null and empty texts count as one empty
    line and come back empty. Rows that repeat a ``doc_id`` lose the same line
    positions; rows without ``doc_id`` stay as they are. Other columns pass
    through, save ``n_lines`` and ``n_dropped``, which are replaced. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    batch = sum((F.when(F.col("doc_id") > c, 1).otherwise(0) for c in sorted(set(cuts))), F.lit(0))
    lines = (docs.where("doc_id IS NOT NULL")
             .select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("position", "line"))
             .select("doc_id", "position", line_key(F.col("line")).alias("line"))
             .where(F.length("line") >= min_chars)
             .select("doc_id", "position", F.xxhash64("line").alias("key_a"),
                     F.xxhash64(F.lit(1), "line").alias("key_b"), batch.alias("batch")))
    lines = staged(lines, "lines")
    runs, dropped = LineRuns(spark), None
    for k in range(len(set(cuts)) + 1):
        new = runs.add(lines.where(F.col("batch") == k).drop("batch"))
        dropped = new if dropped is None else dropped.unionByName(new)
    runs.close()
    # one flag per line up to the last dropped one, looked up by position below
    gap = lambda p, i: p - F.when(i > 0, F.get("at", i - 1)).otherwise(-1) - 1
    marks = (dropped.distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list("position")).alias("at"))
             .select(F.col("doc_id").alias("marked_id"), F.size("at").cast("long").alias("marked"),
                     F.split(F.array_join(F.transform("at", lambda p, i: F.concat(
                         F.repeat(F.lit("0"), gap(p, i)), F.lit("1"))), ""), "").alias("flags")))
    # qualified names, so that columns of docs may have any name
    text, flags = F.col("d.text"), F.col("m.flags")
    kept = F.array_join(F.filter(lines_of(text), lambda line, i: F.coalesce(
        F.get(flags, i) != "1", F.lit(True))), "\n")
    columns = {c: F.col(f"d.`{c}`") for c in docs.columns}
    columns |= {"text": F.when(flags.isNull(), F.coalesce(text, F.lit(""))).otherwise(kept),
                "n_lines": F.size(lines_of(text)).cast("long"),
                "n_dropped": F.coalesce("m.marked", F.lit(0).cast("long"))}
    return (docs.alias("d").join(marks.alias("m"), F.col("d.doc_id") == F.col("m.marked_id"), "left")
            .select(*[value.alias(name) for name, value in columns.items()]))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its lines, the dropped ones, a digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                    F.sha2("text", 256).alias("kept_sha256"))
