"""Template lines of pages that mark no article, on small sites made up for the tests."""

import random

import pytest

from shelfwatch.llm import main_text
from shelfwatch.llm.staging import numbered

SCHEMA = "page_id long, url string, html string, host string, lines int, digest string"


def longest_common(a, b):
    """Length of a longest common subsequence, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(max(row[j] + 1 if x == y else 0, row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (rng.sample("abcdefghij", rng.randrange(10)) for _ in range(2))  # lines that don't repeat
        found = sorted(main_text.common_lines(a, b))
        rest = iter(b)
        assert len(found) == longest_common(a, b) and all(a[i] in rest for i in found)


def site(host, n, rng):
    """Pages of one template with a line of their own; some are equal, in runs and apart."""
    own = [f"{host} own {rng.choice([k, k // 4, 7])}" for k in range(n)]
    return [(f"http://{host}/{k:04}", ["Site " + host, x, "All rights"]) for k, x in enumerate(own)]


@pytest.mark.parametrize("parts", [1, 7])
def test_pages_lose_their_template_however_they_are_dealt(spark, parts):
    rng = random.Random(parts)
    pages = site("a.example", 60, rng) + site("b.example", 2, random.Random(1)) + [("http://alone.example/", ["Only", "page"])]
    pages += [(None, ["no url", "x"]), (None, ["no url", "y"]), ("http://empty.example/", [])]
    pages += pages[:3]  # repeated rows
    rows = [(i, url, "".join(f"<p>{x}</p>" for x in lines), "h", 1, "d") for i, (url, lines) in enumerate(pages)]
    rng.shuffle(rows)
    rows.append((-1, "http://a.example/0001", None, "h", 1, "d"))
    got = main_text.extract_text(spark.createDataFrame(rows, SCHEMA).repartition(parts)).collect()
    want = {i: lines[1] if len(lines) == 3 else "\n\n".join(lines) for i, (_, lines) in enumerate(pages)}
    want |= {i: lines[1] for i, (url, lines) in enumerate(pages) if url is None} | {-1: ""}
    assert len(got) == len(rows) and {r.page_id: r.text for r in got} == want


def test_articles_that_neighbours_share_are_template(spark):
    offer = "<article><h2>Offer</h2><p>Buy now</p></article>"
    rows = [(i, f"http://a.example/{i}", f"<p>Top</p><article><p>Text {i}</p><p>Same licence</p></article>{offer}") for i in range(3)]
    rows.append((3, "http://a.example/3", "<p>Top</p><p>No article</p>"))
    rows.append((4, "http://b.example/", "<article><p>Alone</p></article>" + offer))
    got = main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Text {i}\n\nSame licence" for i in range(3)} | {
        3: "No article", 4: "Alone\n\nOffer\n\nBuy now"}


def test_neighbours_across_blocks_and_an_empty_table(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i:03}", ["top", str(i), "end"]) for i in range(50)],
                                  "page_id long, url string, lines array<string>")
    for block in (1, 3, 1000):
        got = main_text.without_template(pages, block).collect()
        assert {r.page_id: r.lines for r in got} == {i: [str(i)] for i in range(50)}
    assert main_text.extract_text(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(5_000).selectExpr("id * 7919 % 5000 AS x", "id % 3 AS y").repartition(9)
    got = numbered(rows, ["y", "x"], "numbered").collect()
    assert [(r.y, r.x) for r in sorted(got, key=lambda r: r.number)] == sorted((r.y, r.x) for r in got)
    assert sorted(r.number for r in got) == list(range(5_000))
