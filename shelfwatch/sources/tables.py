"""Read the named tables of a table folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfwatch import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, partition: str | None = None) -> DataFrame:
    """Read one table with its declared schema, so scans never infer.

    Columns are selected by name, which lets Catalyst prune every column a
    query does not use right at the Parquet scan. With ``partition``
    (``key=value``), only that folder of a partitioned table is listed and read.
    """
    schema = schemas.TABLES.get(name)
    path = table_path(root, name)
    try:
        df = (spark.read.parquet(path) if partition is None
              else spark.read.option("basePath", path).parquet(f"{path}/{partition}"))
    except AnalysisException as err:
        # a partitioned table whose rows were all removed has no file to take types from
        if schema is None or "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table_or_empty(spark: SparkSession, root: str, name: str,
                        partition: str | None = None) -> DataFrame:
    """Like :func:`read_table`, but a table or partition that does not exist yet reads as empty.

    Only a missing path counts as "not there yet"; every other failure is
    raised, so a broken table is never mistaken for an empty one.
    """
    try:
        df = read_table(spark, root, name, partition)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], schemas.TABLES[name])
        raise


def is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    code = cond() if callable(cond) else getattr(err, "getErrorClass", lambda: None)()
    if code == "PATH_NOT_FOUND":
        return True
    return "Path does not exist" in str(err)
