"""Continuous loading of landing snapshot files into Silver.

A micro-batch adds only what Silver doesn't hold yet: the appearances that their
week lacks, and a dimension row for each new id. It reads its own elements and
the stored keys of the weeks that it touches, however much landed before. A late
file therefore adds to its old week, and a replayed batch finds everything there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import enrich
from shelfwatch.operators import snapshots as snap
from shelfwatch.plans.pipelines import add_new_books
from shelfwatch.session import stored
from shelfwatch.sources.silver_store import REJECTS, SilverStore
from shelfwatch.streaming.landing import landing_stream, read_state, run_available, write_batch_state


def merge_arrivals(batch: DataFrame, store: SilverStore, model: enrich.Model) -> DataFrame:
    """Add a batch of landed elements to ``store``; return the ISO weeks it touches.

    Elements without a run date belong to no week and are left out.
    """
    dated = snap.with_run_week(batch).where("year IS NOT NULL")
    facts = stored(dated.where(snap.is_good())
                   .select(F.col("book.id").alias("id"), "list_id", "year", "week").distinct(), "arrived-facts")
    # The span of run dates in one batch bounds the number of its weeks.
    weeks = facts.select("year", "week").distinct()
    add_new_books(dated, store, model)
    store.add_facts(facts, [(r.year, r.week) for r in weeks.collect()])
    return weeks


def incremental_ingest(spark: SparkSession, landing_dir: str, work_dir: str,
                       store: SilverStore, model: enrich.Model,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Carry every landed file into ``store``; return the facts of all loaded weeks.

    Stopping at any point and running again with the same ``work_dir`` resumes
    from the last committed batch and ends with the same tables. Elements that
    can't be loaded are kept in ``work_dir``, with the reason.
    """
    root = work_dir.rstrip("/")
    touched_path = f"{root}/touched_weeks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_state(snap.rejected_elements(batch), f"{root}/{REJECTS}", batch_id)
        write_batch_state(merge_arrivals(batch, store, model), touched_path, batch_id)

    run_available(landing_stream(spark, landing_dir, max_files_per_trigger), f"{root}/checkpoint",
                  handle, "incremental_ingest")
    touched_all = read_state(spark, touched_path, "year int, week int").select("year", "week").distinct()
    return (store.facts().join(touched_all, ["year", "week"], "left_semi")
            .select("id", "year", "week", "list_id"))
