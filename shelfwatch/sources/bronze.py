"""Bronze snapshot files: reading folders of them, writing them, quarantining.

On disk a snapshot is a JSON file per list and run date under
``<root>/list=<id>/year=<YYYY>/week=<WW>/``. Files written here are JSON Lines
(one element per line, splittable by Spark); files in the original layout hold
one indented JSON array per file and need ``multi_line=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch import schemas
from shelfwatch.functions import keys
from shelfwatch.functions import weeks as wk
from shelfwatch.operators import snapshots as snap


def week_folder(records: DataFrame, year: int, week: int) -> DataFrame:
    """Elements of the ``year=<year>/week=<week>`` folder of a landed-elements table.

    The week folder is compared as an integer, so ``week=05`` and ``week=5``
    both match 5. The folder year is the one the file was filed under.
    """
    return snap.week_records(records, year, week).select(
        "file_key", "list_id", "landed_at", "book", "reviews", "dir_year", "dir_week",
        "run_date")


def read_snapshot_files(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read snapshot JSON files permissively with the explicit element schema.

    Raw control characters inside strings are accepted. A file whose JSON is
    broken yields rows with NULL fields; those are caught as rejects by their
    NULL book or id, not by a corrupt-record column. Folder names become
    ``list``, ``year`` and ``week`` columns through partition discovery, which
    reads ``week=05`` and ``week=5`` alike as 5; ``file_key`` is the path
    relative to ``path`` and ``landed_at`` the file's modification time.
    """
    df = (spark.read.schema(schemas.SNAPSHOT_ELEMENT)
          .option("multiLine", multi_line)
          .option("mode", "PERMISSIVE")
          .option("allowUnquotedControlChars", True)
          .option("recursiveFileLookup", False)
          .json(path))
    root = path.rstrip("/") + "/"
    return df.select(
        "*", F.replace(F.col("_metadata.file_path"), F.lit(_uri(root)), F.lit("")).alias("file_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"))


def _uri(path: str) -> str:
    return path if "://" in path else "file://" + path


def scan_week(spark: SparkSession, root: str, year: int, week: int,
              multi_line: bool = False) -> DataFrame:
    """Read only the files of folder year/week under ``root``, padded or not.

    The filter is on partition columns discovered from the folder names, so
    Spark lists and opens only the matching folders.
    """
    df = read_snapshot_files(spark, root, multi_line)
    return df.where((F.col("year") == year) & (F.col("week") == week))


def read_original_week(spark: SparkSession, root: str, year: int, week: int) -> DataFrame:
    """Landed elements of the original files that can belong to ISO week (year, week).

    Original files hold one indented JSON array each, and around New Year their
    ``year=`` folder may be the calendar year. So the neighbouring years'
    folders of the same week number are read too; the run date in ``file_key``
    tells which elements belong to the week.
    """
    files = read_snapshot_files(spark, root, multi_line=True)
    return (files.where((F.col("week") == week) & F.col("year").between(year - 1, year + 1))
            .select("file_key", F.col("list").cast("long").alias("list_id"), "landed_at",
                    "book", "reviews"))


def read_original_archive(spark: SparkSession, root: str) -> DataFrame:
    """Landed elements of all original files below ``root``, however its folders are nested.

    ``list_id`` comes from the path's ``list=`` folder. A broken file gives one
    element without book.
    """
    df = (spark.read.schema(schemas.SNAPSHOT_ELEMENT).option("multiLine", True)
          .option("mode", "PERMISSIVE").option("allowUnquotedControlChars", True)
          .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").json(root))
    path = F.col("_metadata.file_path")
    return df.select(
        path.alias("file_key"), F.regexp_extract(path, r"/list=(\d+)/", 1).try_cast("long").alias("list_id"),
        F.col("_metadata.file_modification_time").alias("landed_at"), "book", "reviews")


def write_snapshots(elements: DataFrame, root: str) -> None:
    """Write snapshot elements under ``list=/year=/week=/run=`` folders.

    ``elements`` needs ``list_id``, ``run_date``, ``book`` and ``reviews``. The
    folders are the ISO year and ISO week of the run date. Dynamic partition
    overwrite replaces only the folders present in ``elements``: the same run
    date replaces its snapshot, another date adds one. NULL fields are written
    out, so every element keeps all keys. Each snapshot is gathered in one task
    and becomes one file.
    """
    out = (elements
           .withColumn("list", F.col("list_id"))
           .withColumn("year", wk.iso_year("run_date"))
           .withColumn("week", F.lpad(wk.iso_week("run_date").cast("string"), 2, "0"))
           .withColumn("run", F.date_format("run_date", "yyyy-MM-dd"))
           .select("book", "reviews", "list", "year", "week", "run"))
    tasks = elements.sparkSession.sparkContext.defaultParallelism
    (out.repartition(tasks, "list", "run").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", False)
     .partitionBy("list", "year", "week", "run")
     .json(root))


def read_landed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots written by :func:`write_snapshots`, as landed elements.

    Columns match a landed-elements table: ``file_key`` (the snapshot's key in
    the original layout, rebuilt from its folders), ``list_id``, ``landed_at``
    (the file's modification time), ``book`` and ``reviews``.
    """
    schema = T.StructType(list(schemas.SNAPSHOT_ELEMENT.fields) + [
        T.StructField("list", T.LongType()), T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()), T.StructField("run", T.DateType())])
    df = (spark.read.schema(schema)
          .option("mode", "PERMISSIVE")
          .option("allowUnquotedControlChars", True)
          .json(root))
    return df.select(
        F.format_string(keys.SNAPSHOT_KEY_FORMAT, F.col("list"), F.col("year"), F.col("week"),
                        F.date_format("run", "yyyy-MM-dd")).alias("file_key"),
        F.col("list").alias("list_id"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "book", "reviews")


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Append rejected elements, with their reason, to the quarantine table."""
    rejects.write.mode("append").parquet(path)
