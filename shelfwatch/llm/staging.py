"""Narrow intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and an
    expensive input is computed once however often it is used.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with a ``number`` from 0 by the columns of ``order``.

    Each task numbers its own range of the sorted rows; only the sizes of the
    ranges, one row a task, come together to tell where each begins.
    """
    place = F.monotonically_increasing_id()  # the task above 33 bits, the row within it below
    rows = staged(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), name)
    part = F.shiftright("_place", 33)
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    starts = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start"))
    return (rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("number", F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1))
            .drop("_place", "_part", "_start", "_rows"))
