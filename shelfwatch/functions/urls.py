"""URL rules: book-page validity, book ids, page kinds and shelf pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path prefixes of the page kinds of a crawl.
KIND_PREFIXES = {"list": "/list/show/", "shelf": "/shelf/show/", "book": "/book/show/"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quote(text: str) -> str:
    """Quote text for a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def book_url_pattern(base: str) -> str:
    """A whole book URL: prefix, ASCII digits (the id), then an optional slug of
    Unicode letters, digits, underscores, dots and hyphens; no query string,
    fragment or further slash."""
    return "^" + _quote(base.rstrip("/") + "/book/show/") + r"([0-9]+)[\p{L}\p{Nd}_.\-]*\z"


def is_book_url(url, base: str) -> Column:
    """True when ``url`` is a book page URL under ``base`` (never NULL)."""
    return F.coalesce(F.regexp_like(_col(url), F.lit(book_url_pattern(base))), F.lit(False))


def book_id(url, base: str) -> Column:
    """The full digit run after the book prefix, as a long; NULL when invalid."""
    digits = F.regexp_extract(_col(url), book_url_pattern(base), 1)
    return F.when(is_book_url(url, base), digits.try_cast("long"))


def url_path(url) -> Column:
    """The path of an absolute URL (between the host and any ``?`` or ``#``)."""
    return F.regexp_extract(_col(url), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def page_kind(url) -> Column:
    """'list', 'shelf', 'book' or 'other', from the URL path."""
    path = url_path(url)
    kind = F.lit("other")
    for name, prefix in reversed(list(KIND_PREFIXES.items())):
        kind = F.when(path.startswith(prefix), F.lit(name)).otherwise(kind)
    return kind


def absolute_url(base: str, href) -> Column:
    """The site base followed by the link target as written (no URL resolution)."""
    return F.concat(F.lit(base.rstrip("/")), _col(href))


def shelf_url(base: str, genre) -> Column:
    """A genre's shelf page: the label lower-cased, spaces replaced by ``-``."""
    return F.concat(F.lit(base.rstrip("/") + "/shelf/show/"),
                    F.replace(F.lower(_col(genre)), F.lit(" "), F.lit("-")))
