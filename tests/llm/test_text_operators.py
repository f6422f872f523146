"""The text operators against plain Python and the libraries they stand for.

All texts here are made up for the tests.
"""

import base64
import gzip
import hashlib
import io
import os

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import (archives, decontamination, host_reputation, line_dedup, main_text, near_duplicates,
                            perplexity, pieces, token_files, toxicity)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su", "ta", "vo") for b in ("ra", "den", "lis", "mo", "pek", "tu")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, copied, edited, blank, null and very long texts, and a column with a clashing name."""
    long = prose(1, 400)
    edited = long.split()
    edited[200] = "changed"
    rows = [(1, long), (2, long), (3, " ".join(edited)), (4, prose(2, 300)), (5, None), (6, ""), (7, " \n"),
            (8, "short text"), (9, prose(3, 12_000)), (10, "x" * 40_000)]
    return spark.createDataFrame([(d, t, "en", 0.5) for d, t in rows], "doc_id long, text string, lang string, score double")


def test_near_duplicates_join_copies_and_edited_texts(docs):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9, 10: 10}
    assert near_duplicates.near_duplicates(docs.where("false")).count() == 0


def test_near_duplicates_inside_a_large_group_of_one_template(spark):
    rng = np.random.default_rng(8)
    word = lambda n: [f"w{x}" for x in rng.integers(0, 100_000, n)]
    template = word(240)
    rows = [(i, template + word(60)) for i in range(160)]
    for i in range(100, 160):
        edited = list(rows[i][1])
        for at in range(20, 300, 56):  # five words: 25 of 296 n-grams differ, similarity 0.84
            edited[at] = "changed"
        rows.append((i + 100, edited))
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i - 100 if i >= 200 else i for i, _ in rows}


def test_banded_alignment_equals_the_full_table():
    rng = np.random.default_rng(5)
    for _ in range(200):
        a, b = (rng.integers(0, 6, rng.integers(1, 30)).tolist() for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = max(table[i, j] + (x == y), table[i, j + 1], table[i + 1, j])
        assert near_duplicates.aligned(a, b, len(a), len(b)) == table[-1, -1]


def test_repeated_lines_stay_in_the_first_document(spark):
    rows = [(3, "A shared line here\nown"), (1, "x\n a SHARED line here\t\na shared line here"), (2, None), (4, "own\nown\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.dedup_lines(docs).collect()}
    assert got == {1: (rows[1][1], 3, 0), 2: ("", 1, 0), 3: ("own", 2, 1), 4: ("own\nown\n", 3, 0)}


def test_pieces_equal_the_library_and_decode_to_the_text(docs):
    model = pieces.read_model()
    library = pieces.PieceCodec(model).library
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = pieces.decode(pieces.encode(docs, model, chunk_chars=7_001), model).collect()
    assert {r.doc_id: (r.ids, r.text) for r in got} == {d: (library.encode(t), t) for d, t in texts.items()}


def test_items_are_found_whole_and_edited(spark):
    item = prose(11, 40).split()
    edited = [("other" if i % 8 == 3 else w) for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, prose(12, 90) + " " + " ".join(item)), (2, " ".join(edited)), (3, prose(13, 200)),
                                  (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, items).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7] == 1 and 0.7 < got[2, 7] < 1
    assert decontamination.find_leaks(docs, items.where("false")).count() == 0


@pytest.mark.parametrize("beside", [0, 1, 30])
def test_densely_edited_items_are_found(spark, beside):
    item = prose(21, 45).split()
    edited = [(f"other{i}" if i % 5 == 4 else w) for i, w in enumerate(item)]
    rows = [(1, prose(22, 60) + " " + " ".join(edited))] + [(2 + k, " ".join(item)) for k in range(beside)]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.score for r in decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert set(got) == {d for d, _ in rows} and 0.65 < got[1] < 0.8


def test_insults_with_other_endings_and_inserted_characters_score_high():
    rng = np.random.default_rng(3)
    bags = [(set(rng.choice(WORDS, 12)) | ({"grumblefink"} if k % 3 == 0 else set()), int(k % 3 == 0)) for k in range(300)]
    model = toxicity.fit(bags)
    score = lambda text: model.probability(np.array([toxicity.three_highest(
        model.word_scores(sorted(toxicity.fragments(text))).tolist())]))[0]
    assert score(prose(4, 30) + " grumblefink") >= 0.7
    assert score("grumblefinks") > score("grumb-lefink") > score(prose(5, 30))
    assert "idea" in toxicity.fragments("an i d e a now")
    assert score("") < 0.7


def test_token_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [5], [2 ** 32 - 1, 0] * 300, rng.integers(0, 50_000, 5_000), [7] * 256 + [2 ** 31]):
        ids = np.array(ids, dtype=np.uint32)
        assert np.array_equal(token_files.unpack(token_files.pack(ids)), ids)


def test_captures_come_back_with_their_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/\n", None)],
                                  "page_id long, url string, html string")
    archives.write_captures(pages, str(tmp_path / "warc"))
    got = {r.response.record_id: r for r in archives.assemble(archives.read_records(spark, str(tmp_path / "warc"))).collect()}
    first, second, third = (got[f"<urn:capture:response:{i}>"] for i in (1, 2, 3))
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert (first.response.record_type, first.response.refers_to) == ("revisit", "<urn:capture:response:2>")
    assert second.response.payload == "<p>é</p>".encode() and second.response.payload_digest == digest
    assert first.response.payload_bytes == 9 and third.response.payload_bytes == 0
    assert third.request.target_uri == "http://b.example/%0A" and third.metadata is not None
    text = b"".join(gzip.open(os.path.join(tmp_path / "warc", f)).read() for f in os.listdir(tmp_path / "warc") if f.endswith(".gz"))
    assert len(list(archives.parse_records(io.BytesIO(text)))) == 9


def test_rules_and_reputation(spark):
    pages = spark.createDataFrame([(1, "http://A.bad.com/x?y"), (2, "http://good.com/de/1"), (3, None), (4, "no url")],
                                  "page_id long, url string")
    outcomes = spark.createDataFrame([("a.bad.com", 0)] * 40 + [("good.com", 1)] * 40, "host string, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
           host_reputation.judge_urls(pages, outcomes, host_reputation.RULES).collect()}
    assert got == {1: ("a.bad.com", "/x", None, "block"), 2: ("good.com", "/de/1", "com/de/", "block"),
                   3: ("", "", None, "allow"), 4: ("", "", None, "allow")}


def test_counts_of_odd_texts():
    got = perplexity.base_counts(pa.array(["a b c d e a b c d e", None, "x #\n\nx #\n", "é\u00a0é"]))
    assert got["n_words"].tolist() == [10, 0, 4, 1] and got["word_chars"].tolist() == [10, 0, 4, 3]
    assert got["n_symbols"].tolist() == [0, 0, 2, 0] and got["n_dup_lines"].tolist() == [0, 0, 1, 0]
    assert got["n_repeat_words"].tolist() == [10, 0, 0, 0]


def test_quality_of_empty_and_null_rows(spark, docs):
    got = {r.doc_id: r for r in perplexity.judge(docs).collect()}
    assert len(got) == 10 and got[4].kept and got[5].base_failed and not got[6].kept


def test_a_bad_text_of_a_rare_length_is_not_kept(spark):
    # random letters, made up for the test; no other text is as long
    letters = np.random.default_rng(6).choice(list("abcdefghijklmnopqrstuvwxyz"), (900, 6))
    rows = [(i, prose(100 + i, 120), "en") for i in range(150)] + [(900, " ".join(map("".join, letters)), "en")]
    got = {r.doc_id: r.kept for r in perplexity.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not got[900] and sum(got.values()) > 140


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = ("<body><nav>menu</nav><article><header><h1>T &amp; t</h1></header><p>one<br>two<p class='ad'>buy<p>three"
              "<div class='comments'>me too</div></article><footer>end</footer>")
    plain = "<body><p>Site name</p><p>{}</p><p>All pages end so</p></body>"
    pages = spark.createDataFrame([(1, "http://a.example/1", marked), (2, "http://b.example/1", plain.format("first")),
                                   (3, "http://b.example/2", plain.format("second")), (4, None, None)],
                                  "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in main_text.extract_text(pages).collect()}
    assert got[1] == "T & t\n\none two\n\nthree" and got[4] == ""
    assert main_text.common_lines(["a", "x", "b", "c"], ["a", "b", "y", "c"]) == {0, 2, 3}
    assert (got[2], got[3]) == ("first", "second")
