"""Line dedup against plain Python, host reputation and archives on odd tables made up for the tests."""

import gzip
import io
import random
from collections import defaultdict
from datetime import datetime, timezone

from shelfwatch.llm import archives, host_reputation, line_dedup


def without_repeats(rows, least):
    """Each key stays in the smallest document that holds it."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or doc_id == min(holders[key(x)])]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_line_dedup_equals_plain_python(spark):
    rng = random.Random(5)
    lines = ["", " ", "ab", "ABC", "abc ", "\tabc", "Äbc", "äbc", "abcd\r", "x" * 500, "last line", "LAST line\x0b"]
    rows = [(i * 7 - 50, rng.choice([None, "", "\n", *["\n".join(rng.choices(lines, k=rng.randrange(1, 9)))] * 7]))
            for i in range(120)]
    docs = spark.createDataFrame([(i, t, "a", 1, 2, 3) for i, t in rows],
                                 "doc_id long, text string, flags string, marked int, n_lines int, marked_id int")
    got = line_dedup.dedup_lines(docs, min_chars=3).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == without_repeats(rows, 3)
    assert {(r.flags, r.marked, r.marked_id) for r in got} == {("a", 1, 3)} and len(got) == len(rows)
    assert line_dedup.dedup_lines(docs.where("false")).isEmpty()


def test_hosts_without_labels_are_judged_by_their_domain_then_suffix(spark):
    outcomes = ([(f"h{i}.bad.net", 0) for i in range(20)] * 20 + [(f"h{i}.good.net", 1) for i in range(20)] * 20
                + [("x.fair.de", i % 2) for i in range(40)] + [(f"s{i}.awful", 0) for i in range(300)] + [(None, 1), ("h1.bad.net", None)])
    labelled = spark.createDataFrame(outcomes, "host string, good int")
    urls = ["http://new.bad.net/", "http://new.good.net/", "http://h1.bad.net/", "http://new.awful/", "http://new.unknown/", None, "x://", "x://"]
    pages = spark.createDataFrame([(i, u, "clash", "c", "c") for i, u in enumerate(urls)],
                                  "page_id long, url string, highest string, known string, domain string")
    got = host_reputation.judge_urls(pages, labelled, []).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "block", "block", "allow", "allow", "allow", "allow"]
    assert {r.highest for r in got} == {"clash"} and got[4].reputation is None and got[0].reputation < 0.1
    none = host_reputation.judge_urls(pages, labelled.where("false"), [])
    assert {r.verdict for r in none.collect()} == {"allow"}
    assert host_reputation.judge_urls(pages.where("false"), labelled, []).isEmpty()


def test_every_record_has_the_fields_that_archives_require(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>"), (2, None, None), (None, "x", "y")], "page_id long, url string, html string")
    archives.write_captures(pages, str(tmp_path / "warc"), captured_at=datetime(2026, 5, 1, 12, tzinfo=timezone.utc))
    data = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.gz"))
    fields = [f for f, _ in archives.parse_records(io.BytesIO(data))]
    assert len(fields) == 6 and {f["warc-date"] for f in fields} == {"2026-05-01T12:00:00Z"}
    assert all({"warc-type", "warc-record-id", "content-length"} <= f.keys() for f in fields)
    archives.write_captures(pages.where("false"), str(tmp_path / "none"))
    assert archives.assemble(archives.read_records(spark, str(tmp_path / "none"))).isEmpty()
