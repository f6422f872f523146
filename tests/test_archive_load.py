"""Loading a folder of snapshot files, one of them cut short. All files are made up for the test."""

from __future__ import annotations

import json
from pathlib import Path

from shelfwatch.operators.enrich import offline_digest_model
from shelfwatch.plans.pipelines import load_snapshot_archive
from shelfwatch.session import checkpoint_root
from shelfwatch.sources.silver_store import REJECTS, SilverStore


def test_a_broken_file_is_set_aside_and_the_others_load(spark, tmp_path):
    element = lambda i, title: {"book": {"id": i, "title": title, "author": "A", "description": "", "genres": ["x"],
                                         "rating": 4.5, "date": ""}, "reviews": [{"text": "good", "likes": 2}]}
    files = {"list=7/year=2026/week=45/2026-11-02.json": json.dumps([element(1, "One"), element(2, "Two")]),
             "list=8/year=2026/week=46/2026-11-09.json": json.dumps([element(1, "One again"), {}]),
             "list=9/year=2026/week=45/2026-11-03.json": json.dumps([element(3, "Three")])[:40]}
    for name, text in files.items():
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True)
        path.write_text(text, encoding="utf-8")
    store = SilverStore(spark, str(tmp_path / "silver"))
    for _ in range(2):  # loading again changes nothing
        facts = load_snapshot_archive(spark, str(tmp_path / "files"), store, offline_digest_model)
        assert sorted(map(tuple, facts.select("id", "year", "week", "list_id").collect())) == [
            (1, 2026, 45, 7), (1, 2026, 46, 8), (2, 2026, 45, 7)]
        assert sorted((r.id, r.title) for r in store.dimension().collect()) == [(1, "One"), (2, "Two")]
        rejects = {(r.list_id, r.week) for r in store.side(REJECTS).collect()}
        assert rejects == {(8, 46), (9, 45)}  # a failed page is stored as {}


def test_many_small_files_are_kept_as_few(spark, tmp_path):
    for i in range(60):
        path = tmp_path / "files" / f"list={i}/year=2026/week=45/2026-11-02.json"
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps([{"book": {"id": i, "title": "T"}, "reviews": []}]), encoding="utf-8")
    kept = Path(checkpoint_root(spark).removeprefix("file:")) / "shelfwatch"
    before = set(kept.glob("snapshot-files-*"))
    facts = load_snapshot_archive(spark, str(tmp_path / "files"), SilverStore(spark, str(tmp_path / "silver")),
                                  offline_digest_model)
    assert facts.count() == 60
    [stage] = set(kept.glob("snapshot-files-*")) - before
    assert len(list(stage.glob("part-*"))) == 1
