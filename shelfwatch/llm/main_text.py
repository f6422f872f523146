"""Extract the main text of web pages.

Scripts, menus, adverts, forms and comments are cut by their elements. Every
page is then compared with the pages next to it by URL path on the same host:
lines are aligned by longest common subsequence, and shared lines are taken for
the site's template. Marked articles check this: one with a line of its own is
main text as a whole, one without any is a part of the template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.host_reputation import url_parts
from shelfwatch.llm.staging import numbered, staged
from shelfwatch.llm.words import pieces
from shelfwatch.sources.tables import table_path

#: Elements that begin and end a block of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre
section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without main text.
CUT = set("""script style head title noscript template nav aside footer form menu iframe object svg canvas
audio video button select textarea dialog""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words of a class, id or role that mark an element without main text.
MARKS = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|
modal|overlay|newsletter|subscri\w*|social|shar(?:e|ing)|related|recommend\w*|sidebar|menu|nav|navbar|navigation|
breadcrumbs?|footer|masthead|comments?|disqus|repl(?:y|ies)|respond|widget|toolbar|login|signup|search|pagination|
pager|copyright|complementary|contentinfo|hidden)(?:[\s_-]|$)""".replace("\n", ""), re.IGNORECASE)
WHITE = re.compile(r"\s+")


class Page(NamedTuple):
    """Blocks of text in page order, and the number of each one's innermost article element (0: none)."""

    lines: list[str]
    articles: list[int]


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []  # elements inside a cut one, which is the first
        self.articles: list[tuple[str, int]] = []  # open ones, by tag and number
        self.begun = 0
        self.text: list[str] = []
        self.found: list[tuple[int, str]] = []

    def end_block(self) -> None:
        text = WHITE.sub(" ", "".join(self.text)).strip()
        if text:
            self.found.append((self.articles[-1][1] if self.articles else 0, text))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open:
            if self.open == ["p"] and tag in BLOCKS:  # a paragraph ends where the next block starts
                self.open = []
            else:
                if tag == self.open[0]:
                    self.open.append(tag)
                return
        if tag in BLOCKS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        outer = tag in ("html", "body", "main") or tag == "article" and "comment" not in marks.lower()
        if tag in CUT or tag == "header" and not self.articles or not outer and (hidden or MARKS.search(marks)):
            self.open = [tag]
        elif tag in ("article", "main"):
            self.begun += 1
            self.articles.append((tag, self.begun))

    def in_article(self, tag: str) -> bool:
        return any(tag == x for x, _ in self.articles)

    def handle_endtag(self, tag: str) -> None:
        if self.open:
            if tag == self.open[0]:
                self.open.pop()
            elif tag in ("body", "html") or self.in_article(tag):  # a cut element was never closed
                self.open = []
            else:
                return
            if self.open or not self.in_article(tag):
                return
        if tag in BLOCKS:
            self.end_block()
        if self.in_article(tag):
            while self.articles.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.open:
            self.text.append(data)


def read_page(html: str | None) -> Page:
    """The text blocks of a page that its structure doesn't cut."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return Page([text for _, text in parser.found], [article for article, _ in parser.found])


def common_lines(a: list, b: list) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of lines.

    The n-th of equal lines matches the n-th of the other page, which keeps the
    work in proportion to the lines.
    """
    def numbered(lines: list) -> list[tuple]:
        seen: Counter = Counter()
        out = []
        for line in lines:
            out.append((line, seen[line]))
            seen[line] += 1
        return out

    at = {x: i for i, x in enumerate(numbered(b))}
    pairs = [(i, at[x]) for i, x in enumerate(numbered(a)) if x in at]
    ends: list[int] = []  # smallest end in b of a subsequence of each length
    last: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        n = bisect_left(ends, j)
        before.append(last[n - 1] if n else -1)
        ends[n:n + 1], last[n:n + 1] = [j], [k]
    found, k = set(), last[-1] if last else -1
    while k >= 0:
        found.add(pairs[k][0])
        k = before[k]
    return found


def template_lines(articles: list[int], shared: set[int]) -> list[int]:
    """Positions of a page's template lines, given those that it shares with its neighbours.

    Shared lines inside an article stay if the article has a line of its own, or
    if no article has one. Lines outside count only on pages that mark no article.
    """
    if not any(articles):
        return sorted(shared)
    own = {x for i, x in enumerate(articles) if x and i not in shared}
    return [i for i, x in enumerate(articles) if x and own and x not in own]


def read_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, lines, articles)`` of all pages, see :class:`Page`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            found = [read_page(html) for html in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"),
                                   pa.array([x.lines for x in found], pa.list_(pa.string())),
                                   pa.array([x.articles for x in found], pa.list_(pa.int32()))],
                                  names=["page_id", "url", "lines", "articles"])

    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInArrow(read, "page_id long, url string, lines array<string>, articles array<int>"))


def without_template(pages: DataFrame, block: int = 1000) -> DataFrame:
    """``pages(page_id, url, lines)`` without the lines of their site's template.

    ``articles``, if there, tells each line's article, see :func:`template_lines`.
    Pages of one host with equal lines count as one page, at the smallest of
    their paths. These are numbered by host and path and compared with the one
    before and the one after on the same host, so neighbours always differ and
    don't depend on how Spark deals the rows. Tasks get whole blocks of
    ``block`` numbers and a copy of the page on either side of the block. Only
    hashes of the lines move for this, and the texts stay where they are if few
    pages lose a line.
    """
    if "articles" not in pages.columns:
        pages = pages.withColumn("articles", F.transform("lines", lambda _: F.lit(0)))
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", "url", "lines", "articles", host.alias("host"), path.alias("path"),
                         F.unhex(F.sha2(F.array_join("lines", "\n"), 256)).alias("digest"))
    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    distinct = numbered(pages.where("size(lines) > 0").withColumn("hashes", hashes).groupBy("host", "digest").agg(
        F.min("path").alias("path"), F.first("hashes").alias("lines"), F.collect_set("articles").alias("layouts")),
        ["host", "path", "digest"], "distinct-pages")
    home = F.floor(F.col("number") / block)
    blocks = F.array_distinct(F.transform(F.array(F.lit(0), F.lit(-1), F.lit(1)),
                                          lambda step: F.floor((F.col("number") + step) / block)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict | None]:
            for batch in batches:
                for part in range(0, batch.num_rows, 100):
                    yield from batch.slice(part, 100).to_pylist()
            yield None  # lets the last page out

        def done(held: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.string(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            return pa.record_batch([pa.array([x[k] for x in held], kind) for k, kind in enumerate(kinds)],
                                   names=["host", "digest", "articles", "template"])

        before = this = None
        held: list[tuple] = []
        for after in rows():
            if this is not None and this["own"]:
                shared = set().union(*(common_lines(this["lines"], x["lines"]) for x in (before, after)
                                       if x is not None and x["host"] == this["host"] and abs(x["number"] - this["number"]) == 1))
                held += [(this["host"], this["digest"], articles, template) for articles in this["layouts"]
                         if (template := template_lines(articles, shared))]
                if len(held) >= 100:
                    yield done(held)
                    held = []
            before, this = this, after
        yield done(held)

    found = staged(distinct.select("host", "digest", "lines", "layouts", "number", home.alias("home"), F.explode(blocks).alias("block"))
                   .withColumn("own", F.col("block") == F.col("home"))
                   .repartition("block").sortWithinPartitions("block", "number")
                   .select("host", "digest", "lines", "layouts", "number", "own")
                   .mapInArrow(compare, "host string, digest binary, articles array<int>, template array<int>"), "template-lines")
    marked = F.exists("articles", lambda x: x > 0)
    main = F.filter("lines", lambda _, i: (~marked | (F.get("articles", i) > 0))
                    & ~F.coalesce(F.array_contains("template", i), F.lit(False)))
    return pages.join(found, ["host", "digest", "articles"], "left").select("page_id", "url", main.alias("lines"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of all pages: the blocks of their main text, an empty line between them.

    All pages are compared with their neighbours, see :func:`without_template`;
    one that has its host to itself keeps all its lines, and equal pages don't
    delete each other. Null or empty HTML gives an empty text. Pages with a null
    URL count as one host. Repeated rows stay. Extra columns are ignored. An
    empty table gives an empty result.
    """
    texts = without_template(staged(read_pages(pages), "read-pages"))
    return texts.select("page_id", "url", F.array_join("lines", "\n\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of ``pages`` with its main text and the text's length."""
    texts = extract_text(spark.read.parquet(table_path(tables_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
