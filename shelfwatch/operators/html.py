"""Wanted elements of fetched pages, found while the pages are parsed.

Each page is parsed once, on the executors, by a small helper around the
standard library's ``html.parser`` inside ``mapInArrow``. Selectors are given by
name. As a start tag comes in, the parser knows how far each selector has got in
the tags around it, so it sees at once which ones the new element completes.
Only those elements leave the task, with their names, text and enclosing cards
or footers. Taking the first or all matches and grouping them is ordinary Spark
column logic.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PAGE_KEY = ["url", "fetched_on", "digest"]

# Elements that never have content or an end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "param", "source", "track", "wbr"}
# Elements whose content is not text of the page.
_RAW = {"script", "style"}
# Start tags that close an open paragraph, and the elements a paragraph cannot
# be closed across.
_CLOSES_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset",
             "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
             "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
_P_SCOPE = {"html", "body", "table", "td", "th", "caption", "button", "object", "template"}


@dataclass(frozen=True)
class Sel:
    """A simple selector: optional tag, required classes and optional test id."""

    tag: str | None = None
    classes: tuple[str, ...] = ()
    testid: str | None = None

    def matches(self, tag: str, classes: list[str], testid: str | None) -> bool:
        return ((self.tag is None or self.tag == tag)
                and (self.testid is None or self.testid == testid)
                and all(c in classes for c in self.classes))


class Targets(NamedTuple):
    """What to look for: by name, selectors to match from the outside in.

    ``wanted`` elements are returned. ``scopes`` are elements that hold others,
    such as cards: each wanted element names the innermost one around it.
    """

    wanted: Mapping[str, tuple[Sel, ...]]
    scopes: Mapping[str, Sel] = {}


class _Steps:
    """All selectors of some targets, one step for each element they pass through."""

    def __init__(self, targets: Targets):
        self.scopes = len(targets.scopes)
        self.steps = [(sel, (name, at), (name, at - 1) if at else None, at == len(path) - 1)
                      for name, path in targets.wanted.items() for at, sel in enumerate(path)]
        self.steps += [(sel, at, None, False) for at, sel in enumerate(targets.scopes.values())]
        # pages use the same tags and classes over and over
        self.matched = lru_cache(maxsize=10_000)(self._matched)

    def _matched(self, tag: str, classes: str | None, testid: str | None) -> list:
        """``(step, step before it, last)`` for each selector that an element
        matches, whatever is around it."""
        names = (classes or "").split()
        return [tuple(rest) for sel, *rest in self.steps if sel.matches(tag, names, testid)]


class Element(NamedTuple):
    """A wanted element: its place in the page, the names it matches, its text."""

    idx: int
    names: list[str]
    href: str | None
    text: str
    scopes: tuple[int | None, ...]


class _Open(NamedTuple):
    """An open element. ``reached`` holds the steps of selectors that it and the
    elements around it have matched; ``found`` is its place among the results."""

    tag: str
    reached: frozenset[tuple[str, int]]
    scopes: tuple[int | None, ...]
    found: int | None
    first_text: int


class _Finder(HTMLParser):
    """Collects the wanted elements of one page."""

    def __init__(self, steps: _Steps):
        super().__init__(convert_charrefs=True)
        self.steps = steps
        self.stack: list[_Open] = []
        self.raw = 0  # open elements whose content is not text
        self.count = 0
        self.texts: list[str] = []
        self.pending: list[str] = []  # one text node, which the parser may report in pieces
        self.found: list[Element] = []

    def _pop_to(self, pos: int) -> None:
        while len(self.stack) > pos:
            self._close(self.stack.pop())

    def _close(self, el: _Open) -> None:
        self.raw -= el.tag in _RAW
        if el.found is not None:
            self.found[el.found] = self.found[el.found]._replace(text="".join(self.texts[el.first_text:]))

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, void=tag in _VOID)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, void=True)

    def _start(self, tag, attrs, void):
        self._end_text()
        if tag in _CLOSES_P:
            for pos in range(len(self.stack) - 1, -1, -1):
                open_tag = self.stack[pos].tag
                if open_tag == "p":
                    self._pop_to(pos)
                    break
                if open_tag in _P_SCOPE:
                    break
        reached, scopes = (self.stack[-1].reached, self.stack[-1].scopes) if self.stack else (
            frozenset(), (None,) * self.steps.scopes)
        href = testid = found = None
        classes = None
        for name, value in attrs:
            if name == "class":
                classes = value
            elif name == "data-testid":
                testid = value
            elif name == "href":
                href = value or ""
        matched = self.steps.matched(tag, classes, testid)
        if matched:
            done = [step for step, after, last in matched if last and (after is None or after in reached)]
            if done:
                found = len(self.found)
                self.found.append(Element(self.count, [name for name, _ in done], href, "", scopes))
            inner = list(scopes)
            for step, after, last in matched:
                if isinstance(step, int):
                    inner[step] = self.count
                elif not last and (after is None or after in reached):
                    reached = reached | {step}
            scopes = tuple(inner)
        if void:
            self.count += 1
            return
        self.stack.append(_Open(tag, reached, scopes, found, len(self.texts)))
        self.raw += tag in _RAW
        self.count += 1

    def handle_endtag(self, tag):
        self._end_text()
        for pos in range(len(self.stack) - 1, -1, -1):
            if self.stack[pos].tag == tag:
                self._pop_to(pos)
                return

    def handle_data(self, data):
        if not self.raw:
            self.pending.append(data)

    def handle_comment(self, data):
        self._end_text()

    def _end_text(self) -> None:
        stripped = "".join(self.pending).strip()
        if stripped:
            self.texts.append(stripped)
        self.pending = []

    def finish(self) -> list[Element]:
        self.close()
        self._end_text()
        self._pop_to(0)
        return self.found


def page_elements(html: str | None, targets: Targets | _Steps) -> list[Element]:
    """The wanted elements of one page, in document order."""
    if not html:
        return []
    finder = _Finder(targets if isinstance(targets, _Steps) else _Steps(targets))
    finder.feed(html)
    return finder.finish()


def elements(pages: DataFrame, key_cols: list[str], targets: Targets) -> DataFrame:
    """One row per wanted element of every page: ``key_cols``, the fields of
    :class:`Element`, and a column per scope with that scope's place.

    ``pages`` needs ``html`` and ``key_cols``. The HTML never leaves the task
    that read it.
    """
    fields = [T.StructField("idx", T.IntegerType()), T.StructField("names", T.ArrayType(T.StringType())),
              T.StructField("href", T.StringType()), T.StructField("text", T.StringType()),
              *[T.StructField(name, T.IntegerType()) for name in targets.scopes]]
    schema = T.StructType([*[pages.schema[c] for c in key_cols], *fields])
    types = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = _Steps(targets)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):  # pages leave in small batches
                part = batch.slice(start, 64)
                found = [(at, *el[:-1], *el.scopes) for at, html in enumerate(part.column("html"))
                         for el in page_elements(html.as_py(), steps)]
                if found:
                    page, *columns = zip(*found)
                    keys = [part.column(c).take(pa.array(page)) for c in key_cols]
                    yield pa.record_batch([*keys, *[pa.array(c, types.field(f.name).type)
                                                    for c, f in zip(columns, fields)]], schema=types)

    return pages.select(*key_cols, "html").mapInArrow(parse, schema)


def named(name: str) -> Column:
    """The element row matches the selector called ``name``."""
    return F.array_contains("names", name)


def first_text(match: Column) -> Column:
    """Aggregate: text of the first matching element in document order."""
    return F.min_by(F.col("text"), F.when(match, F.col("idx")))


def all_texts(match: Column) -> Column:
    """Aggregate: texts of all matching elements in document order."""
    ordered = F.array_sort(F.collect_list(F.when(match, F.struct("idx", "text"))))
    return F.transform(ordered, lambda s: s["text"])
