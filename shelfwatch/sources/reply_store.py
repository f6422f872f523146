"""Model replies kept for good, so that no prompt is paid for twice.

Replies are stored under the SHA-256 of their prompt. New prompts are dealt to
many small tasks, and each task's replies are committed as soon as it ends. A
job that stops, for whatever reason, and runs again looks up what is saved and
sends only the rest, and two books with the same prompt share one call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import scratch_path
from shelfwatch.sources.tables import read_table_or_empty, table_path

REPLIES = "model_replies"
STATUS_OK, STATUS_EMPTY, STATUS_ERROR = "ok", "empty", "error"

#: Tasks of one Spark job, unless the calls at once are limited.
TASKS_PER_JOB = 1_000
#: With version 2, files of finished tasks stay when their job fails.
TASKS_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

Model = Callable[[str], str]


def _caller(model: Model) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """One call per row of ``(key, prompt)``; a failed call concerns its own row only."""
    def call(prompt: str) -> tuple[str, str | None, str | None]:
        try:
            reply = model(prompt)
        except Exception as err:
            return STATUS_ERROR, None, repr(err)
        if reply is None:
            return STATUS_ERROR, None, "no reply"
        return STATUS_OK, str(reply), None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *call(prompt)) for key, prompt in zip(batch["key"], batch["prompt"])]
            yield pd.DataFrame(rows, columns=["key", "status", "reply", "error"])

    return run


class ReplyStore:
    """Replies below the folder ``root``, which all executors reach.

    ``calls_per_commit`` is about how many calls a crash can cost, in all tasks
    that run at the time; ``parallel_calls`` is how many tasks call the model at
    once (by default one per core). With a limit of its own, a Spark job has no
    more tasks than that; otherwise few jobs send all prompts.
    """

    def __init__(self, spark: SparkSession, root: str, calls_per_commit: int = 2_000,
                 parallel_calls: int | None = None):
        self.spark, self.root = spark, root
        self.parallel_calls = parallel_calls or spark.sparkContext.defaultParallelism
        self.calls_per_task = max(1, calls_per_commit // self.parallel_calls)
        self.tasks_per_job = parallel_calls or max(TASKS_PER_JOB, self.parallel_calls)

    def calls(self) -> DataFrame:
        """Every call ever committed: ``key``, ``status``, ``reply``, ``error``."""
        return read_table_or_empty(self.spark, self.root, REPLIES)

    def saved(self) -> DataFrame:
        return self.calls().where(F.col("status") == STATUS_OK).select("key", "reply")

    def failed(self) -> DataFrame:
        """Prompts whose calls have all failed so far, with their errors."""
        failed = self.calls().where(F.col("status") == STATUS_ERROR).groupBy("key")
        return (failed.agg(F.count(F.lit(1)).alias("attempts"), F.max("error").alias("error"))
                .join(self.saved().select("key"), "key", "left_anti"))

    def ask(self, prompts: DataFrame, model: Model) -> None:
        """Send each of ``prompts(key, prompt)`` that has no saved reply, once."""
        chunks = -(-prompts.count() // (self.calls_per_task * self.tasks_per_job))
        if not chunks:
            return
        wanted = prompts.where("prompt IS NOT NULL").groupBy("key").agg(F.min("prompt").alias("prompt"))
        # An inner join lets the smaller side be broadcast, so a few new prompts
        # don't shuffle the keys of all replies.
        known = self.saved().select("key").join(wanted.select("key"), "key")
        queue = scratch_path(self.spark, "prompts")
        (wanted.join(known, "key", "left_anti")
         .withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks)).cast("int"))
         .hint("rebalance", "chunk").write.partitionBy("chunk").parquet(queue))
        pending = self.spark.read.schema("key string, prompt string, chunk int").parquet(queue)
        for chunk, calls in pending.groupBy("chunk").count().orderBy("chunk").collect():
            tasks = min(self.tasks_per_job, max(self.parallel_calls, -(-calls // self.calls_per_task)))
            (pending.where(F.col("chunk") == chunk).select("key", "prompt")
             .repartition(tasks)
             .mapInPandas(_caller(model), "key string, status string, reply string, error string")
             .write.mode("append").options(**TASKS_COMMIT).parquet(table_path(self.root, REPLIES)))

    def answer(self, requests: DataFrame, model: Model, fallbacks: dict[str, str]) -> DataFrame:
        """``(id, kind, text, status)`` for every row of ``requests(id, kind, prompt)``.

        Without a prompt, the text is the kind's fallback and the status ``empty``;
        after a failed call, the fallback and ``error``, and the next run tries
        again. ``requests`` is read several times, so it should be stored.
        """
        keyed = requests.withColumn("key", F.sha2("prompt", 256))
        self.ask(keyed.select("key", "prompt"), model)
        # repeated only where two jobs asked at the same time
        replies = (self.saved().join(keyed.select("key").distinct(), "key")
                   .groupBy("key").agg(F.min("reply").alias("reply")))
        fallback = F.create_map(*[F.lit(x) for pair in fallbacks.items() for x in pair])
        return keyed.join(replies, "key", "left").select(
            "id", "kind", F.coalesce("reply", fallback[F.col("kind")]).alias("text"),
            F.when(F.col("reply").isNotNull(), F.lit(STATUS_OK)).when(F.col("prompt").isNull(), F.lit(STATUS_EMPTY))
            .otherwise(F.lit(STATUS_ERROR)).alias("status"))
