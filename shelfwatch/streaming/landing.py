"""Structured Streaming over landing snapshot files.

Landed snapshot elements arrive as Parquet files in a landing folder (columns
of :data:`shelfwatch.schemas.SNAPSHOT_RECORDS`). A job reads them as a file
stream, oldest file first, and handles each micro-batch with ``foreachBatch``:
it writes the batch's partial aggregates into a state table partitioned by
``batch_id``. Answers are aggregates over that state table.

Restarts: the stream's checkpoint records which files each batch read, so a
restarted job resumes after the last committed batch. A batch that failed half
way is replayed with the same files and the same id, and its state partition
is overwritten (dynamic partition overwrite), so a replay adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas


def landing_stream(spark: SparkSession, landing_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed elements, oldest files first."""
    reader = spark.readStream.schema(schemas.SNAPSHOT_RECORDS).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def write_batch_state(df: DataFrame, path: str, batch_id: int,
                      partition_by: tuple[str, ...] = ()) -> None:
    """Store a batch's partial result under ``batch_id=<id>``, replacing a replay's.

    ``partition_by`` names columns to partition by ahead of the batch id, so
    later reads of some of their values open only those folders.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches' partial results (empty before the first batch)."""
    try:
        return spark.read.parquet(path).drop("batch_id")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_available(stream: DataFrame, checkpoint_dir: str,
                  handler: Callable[[DataFrame, int], None], name: str) -> None:
    """Process every file landed so far, batch by batch, then stop."""
    query = (stream.writeStream.queryName(name)
             .option("checkpointLocation", checkpoint_dir)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
