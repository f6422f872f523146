"""Extraction from fetched pages built by the tests, including awkward markup."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions import text as tx
from shelfwatch.functions import urls
from shelfwatch.operators import extract as ex
from shelfwatch.operators.html import Sel, Targets, page_elements

BASE = "https://books.example"
DAY = date(2026, 11, 2)
SCHEMA = "url string, status int, html string, fetched_on date"

# Pages below are made up for the tests.
BOOK_PAGE = (
    "<html><head><script>var x = \"</p>\";</script></head><body>"
    "<!-- a comment <h1 data-testid='bookTitle'>Not this</h1> -->"
    "<h1 class='T' data-testid='bookTitle'>  The <b>Sea</b> &amp; <i>Sky</i> </h1>"
    "<h1 data-testid='bookTitle'>Second title</h1>"
    "<div class='ContributorLinksList'><a href='/author/show/1.x'>"
    "<span class='ContributorLink__name' data-testid='name'>Ana Pérez</span></a></div>"
    "<div class='RatingStatistics__rating'>4.25</div>"
    "<div data-testid='description'><div><span class='Formatted'>Line one.<br>Line two.</span>"
    "</div><span class='Formatted'>second</span></div>"
    "<div data-testid='genresList'><ul>"
    "<a class='Button'><span class='Button__labelItem'>Fantasy</span></a>"
    "<a class='Button'><span class='Button__labelItem'>Poetry</span></a>"
    "<button class='Button'><span class='Button__labelItem'>...more</span></button></ul></div>"
    "<p data-testid='publicationInfo'>First published January 1, 2020</p>"
    "<div class='ReviewsList'>"
    "<article class='ReviewCard'><div class='ReviewText__content'><span>Loved it</span></div>"
    "<footer class='SocialFooter'><span class='Button__labelItem'>1,234 likes</span>"
    "<span class='Button__labelItem'>3 comments</span></footer></article>"
    "<article class='ReviewCard'><div class='ReviewText__content'>No likes here</div>"
    "<footer class='SocialFooter'><span class='Button__labelItem'>2 comments</span></footer>"
    "</article>"
    "<article class='ReviewCard'><div class='ReviewText__content'>   </div>"
    "<footer class='SocialFooter'><span class='Button__labelItem'>9 likes</span></footer>"
    "</article>"
    "<article class='ReviewCard'><div class='ReviewText__content'>Short &lt;3</div>"
    "<footer class='SocialFooter'><span class='Button__labelItem'>2.5k likes</span></footer>"
    "</article></div><footer><p>About<p>Terms</footer></body></html>")

LIST_PAGE = (
    "<html><body><nav><a href='/book/show/9'>nav link</a></nav><table>"
    "<tr><td><a class='bookTitle' href='/book/show/12.The_Sea'>The Sea</a>"
    "<a class='authorName' href='/author/show/3'>A</a></td></tr>"
    "<tr><td><a class='bookTitle x' href='/book/show/77'>Other</a></td></tr>"
    "<tr><td><a class='bookTitle' href='/book/show/12.The_Sea'>Again</a></td></tr>"
    "<tr><td><a class='bookTitle'>No href</a></td></tr>"
    "<tr><td><a class='bookTitle' href='/author/show/5.Someone'>Author as book</a></td></tr>"
    "<tr><td><a class='bookTitle' href='/book/show/41?q=a&amp;b=c'>Query</a></td></tr>"
    "</table></body></html>")


def pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def found(html, wanted, scopes=None):
    return [(e.names, e.text, e.scopes) for e in page_elements(html, Targets(wanted, scopes or {}))]


def test_element_text_strips_and_joins_nodes():
    a = {"a": (Sel(classes=("t",)),)}
    assert found("<h1 class='t'>a <b>b</b> &amp; c</h1>", a) == [(["a"], "ab& c", ())]
    assert found("<p class='t'><script>no</script><!-- no -->yes<style>x</style></p>", a) == [(["a"], "yes", ())]
    assert found("", a) == found(None, a) == found("<h1>none</h1>", a) == []


def test_selectors_follow_the_tags_around_an_element():
    wanted = {"deep": (Sel("div"), Sel(testid="m"), Sel("b")), "b": (Sel("b"),)}
    html = "<b>1</b><div><i data-testid=m><u><b>2</b></u></i><b>3</b></div><p data-testid=m><b>4</b>"
    assert found(html, wanted) == [(["b"], "1", ()), (["deep", "b"], "2", ()), (["b"], "3", ()), (["b"], "4", ())]
    assert found("<div class='x'><div class='x'>y</div></div>", {"in": (Sel("div"), Sel(classes=("x",)))}) == [(["in"], "y", ())]
    nested = "<b>0</b><div>a<div><b>1</b></div><b>2</b></div>"
    assert found(nested, {"b": (Sel("b"),)}, {"box": Sel("div")}) == [
        (["b"], "0", (None,)), (["b"], "1", (2,)), (["b"], "2", (1,))]


def test_listing_links_in_page_order(spark):
    crawl = pages(spark, [
        (f"{BASE}/list/show/1.Best", 200, LIST_PAGE, DAY),
        (f"{BASE}/list/show/1.Best", 200, LIST_PAGE, DAY),  # identical repeat counts once
        (f"{BASE}/list/show/2.Down", 503, None, DAY),
        (f"{BASE}/list/show/3.Empty", 200, "", DAY),
        (f"{BASE}/shelf/show/poetry", 200, LIST_PAGE, DAY),
    ])
    got = ex.listing_links(crawl).where(F.col("page_url").endswith("1.Best")).orderBy("pos")
    assert [(r.pos, r.url) for r in got.collect()] == [
        (1, f"{BASE}/book/show/12.The_Sea"), (2, f"{BASE}/book/show/77"),
        (3, f"{BASE}/book/show/12.The_Sea"), (4, f"{BASE}/author/show/5.Someone"),
        (5, f"{BASE}/book/show/41?q=a&b=c")]
    assert ex.listing_links(crawl).where(F.col("page_url").contains("shelf")).count() == 5
    assert ex.listing_links(crawl).where(F.col("page_url").contains("Empty")).count() == 0


def test_book_fields_and_defaults(spark):
    crawl = pages(spark, [
        (f"{BASE}/book/show/12.The_Sea", 200, BOOK_PAGE, DAY),
        (f"{BASE}/book/show/13", 200, "", DAY),
        (f"{BASE}/book/show/14", 200, "<div class='RatingStatistics__rating'>N/A</div>", DAY),
        (f"{BASE}/book/show/15", 404, "gone", DAY),
        (f"{BASE}/author/show/16", 200, BOOK_PAGE, DAY),
    ])
    got = {r.id: r for r in ex.book_fields(crawl).collect()}
    assert set(got) == {12, 13, 14}
    b = got[12]
    assert b.title == "TheSea&Sky"
    assert b.author == "Ana Pérez"
    assert b.description == "Line one.Line two."
    assert b.genres == ["Fantasy", "Poetry"]
    assert b.rating == 4.25
    assert b.pub_date == "January 1 2020"
    empty = got[13]
    assert (empty.title, empty.author, empty.description, empty.genres, empty.rating,
            empty.pub_date) == ("", "", "", [], None, "")
    assert got[14].rating is None


def test_reviews_order_likes_and_dropped_cards(spark):
    crawl = pages(spark, [(f"{BASE}/book/show/12", 200, BOOK_PAGE, DAY)])
    got = [(r.pos, r.text, r.likes) for r in ex.book_reviews(crawl).orderBy("pos").collect()]
    assert got == [(1, "Loved it", 1234), (2, "No likes here", None), (3, "Short <3", 2500)]


@pytest.mark.parametrize("label,expected", [
    ("142 likes", 142), ("1,234 likes", 1234), ("2.5k likes", 2500), ("3k likes", 3000),
    ("0 likes", 0), ("32.3k likes", 32299), ("1,2k likes", None), ("abc likes", None),
    (None, None)])
def test_parse_likes(spark, label, expected):
    df = spark.createDataFrame([(label,)], "label string")
    assert df.select(tx.parse_likes(F.col("label")).alias("v")).first().v == expected


def test_first_likes_label_is_case_sensitive(spark):
    df = spark.createDataFrame([(["1 like", "5 Likes", "7 likes", "9 likes"],), ([],)],
                               "labels array<string>")
    got = [r.v for r in df.select(tx.first_likes_label(F.col("labels")).alias("v")).collect()]
    assert got == ["7 likes", None]


@pytest.mark.parametrize("url,valid,ident", [
    (f"{BASE}/book/show/12345", True, 12345),
    (f"{BASE}/book/show/12.Café", True, 12),
    (f"{BASE}/book/show/12-a?x=1", False, None),
    (f"{BASE}/book/show/12-a/more", False, None),
    (f"{BASE}/book/show/", False, None),
    (f"{BASE}/author/show/12.Name", False, None),
    ("https://books.example/Book/show/1", False, None),
])
def test_book_url_rule(spark, url, valid, ident):
    df = spark.createDataFrame([(url,)], "url string")
    r = df.select(urls.is_book_url("url", BASE).alias("v"), urls.book_id("url", BASE).alias("i")).first()
    assert (r.v, r.i) == (valid, ident)


def test_follow_links_keeps_failed_pages(spark):
    crawl = pages(spark, [
        (f"{BASE}/list/show/1.Best", 200, LIST_PAGE, DAY),
        (f"{BASE}/book/show/12.The_Sea", 503, None, DAY),
        (f"{BASE}/book/show/12.The_Sea", 200, BOOK_PAGE, DAY),
        (f"{BASE}/book/show/77", 404, "", DAY),
    ])
    got = {r.pos: (r.fetches, r.status, r.body_empty) for r in ex.follow_links(crawl).collect()}
    assert got == {1: (2, 200, False), 2: (1, 404, None), 3: (2, 200, False),
                   4: (0, None, None), 5: (0, None, None)}


def test_collect_snapshots_sets_failures_apart(spark):
    crawl = pages(spark, [
        (f"{BASE}/list/show/1.Best", 200, LIST_PAGE, DAY),
        (f"{BASE}/book/show/12.The_Sea", 200, BOOK_PAGE, DAY),
        (f"{BASE}/book/show/77", 200, BOOK_PAGE, date(2026, 11, 3)),
    ])
    got = {r.pos: r for r in ex.collect_snapshots(crawl, DAY).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1].ok and got[1].id == 12 and got[1].title == "TheSea&Sky"
    assert [(x.text, x.likes) for x in got[1].reviews] == [
        ("Loved it", 1234), ("No likes here", None), ("Short <3", 2500)]
    assert not got[2].ok and got[2].id == 77 and got[2].title is None
    assert got[3].ok
    assert not got[4].ok and got[4].id is None
    assert not got[5].ok and got[5].id is None


def test_shelf_links_follow_genre_labels(spark):
    crawl = pages(spark, [(f"{BASE}/shelf/show/science-fiction", 200, LIST_PAGE, DAY)])
    books = spark.createDataFrame([(1, ["Science Fiction", "science fiction", "Poetry"])],
                                  "id long, genres array<string>")
    got = ex.shelf_links(books, crawl).groupBy("genre").count().collect()
    assert {(r.genre, r["count"]) for r in got} == {("Science Fiction", 5), ("science fiction", 5)}


@pytest.mark.parametrize("name", ["VALID_BOOK_URLS_SQL", "CRAWL_STATUS_REPORT_SQL"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_jobs_match_sql(spark, name, folder, sf001, odd):
    from table_checks import assert_same_rows
    from shelfwatch.plans import crawl
    tables = sf001 if folder == "sf0.01" else odd
    job = getattr(crawl, name[:-4].lower())
    assert_same_rows(job(spark, tables), tables, getattr(crawl, name))
