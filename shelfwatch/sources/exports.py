"""File exports for reporting tools, and catalog registration of Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect: RFC 4180 quoting (a quote inside a value is doubled), UTF-8,
# values kept exactly, line breaks inside quoted values allowed.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row under ``path`` (replacing it)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with their declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def register_tables(spark: SparkSession, database: str, location: str,
                    tables: dict[str, str]) -> None:
    """Register (or refresh) Parquet tables under ``database`` in the session catalog.

    New tables are created over their existing files, with the columns of all
    files together. Tables already registered are refreshed, or registered anew
    if their files have come to hold other columns. Partitioned ones have new
    ``key=value`` folders recovered as partitions.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, path in tables.items():
        full = f"{database}.{name}"
        files = spark.read.option("mergeSchema", "true").parquet(path)
        if spark.catalog.tableExists(full):
            spark.catalog.refreshTable(full)
            if _location(spark, full) != _normal(path) or _types(spark.table(full)) != _types(files):
                spark.sql(f"DROP TABLE {full}")  # the table is external, so its files stay
        if not spark.catalog.tableExists(full):
            spark.catalog.createTable(full, path=path, source="parquet", mergeSchema="true")
        if any(c.isPartition for c in spark.catalog.listColumns(full)):
            spark.catalog.recoverPartitions(full)
            spark.catalog.refreshTable(full)


def _types(df: DataFrame) -> dict[str, str]:
    return dict(df.dtypes)


def _normal(path: str) -> str:
    path = path.rstrip("/")
    return path[len("file:"):] if path.startswith("file:") else path


def _location(spark: SparkSession, full_name: str) -> str | None:
    """Storage location of a registered table (dropping a URI's file scheme)."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect():
        if row.col_name == "Location":
            return _normal(row.data_type)
    return None


def table_profile(spark: SparkSession, full_name: str, partition_cols: list[str]) -> DataFrame:
    """One row: table name, top-level columns, rows and distinct partition values."""
    df = spark.table(full_name)
    short = full_name.split(".")[-1]
    parts = (F.count_distinct(*[F.col(c) for c in partition_cols]) if partition_cols
             else F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("rows"), parts.cast("long").alias("partitions")).select(
        F.lit(short).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("columns"),
        "rows", "partitions")
