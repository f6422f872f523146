"""Extraction jobs over a table of fetched pages ``(url, status, html, fetched_on)``.

Pages are parsed once, and only elements that a link, a book field or a review
card needs come out (:mod:`shelfwatch.operators.html`); they are then aggregated
per page. Identical repeated fetches collapse because they share a
page key (url, day and a SHA-256 digest of the body); when one URL has
different bodies on one day, one body is chosen: a non-empty one, then the
greatest digest.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions import text as tx
from shelfwatch.functions import urls
from shelfwatch.operators import rankings
from shelfwatch.operators.html import PAGE_KEY, Sel, Targets, all_texts, elements, first_text, named


@dataclass(frozen=True)
class PageRules:
    """Where the fields of a crawl's pages are found.

    The defaults are the markup of the book site the pipeline was built for:
    listing links are ``a.bookTitle``; on a book page the title is
    ``h1[data-testid=bookTitle]``, the author
    ``span.ContributorLink__name[data-testid=name]``, the description
    ``div[data-testid=description] .Formatted``, the genre labels
    ``div[data-testid=genresList] .Button__labelItem``, the rating
    ``div.RatingStatistics__rating``, the publication text
    ``p[data-testid=publicationInfo]``; a review is an ``article.ReviewCard``
    with its text in ``.ReviewText__content`` and its labels in
    ``span.Button__labelItem`` of its ``footer.SocialFooter``.
    """

    base: str = "https://books.example"
    link: Sel = Sel("a", ("bookTitle",))
    title: Sel = Sel("h1", testid="bookTitle")
    author: Sel = Sel("span", ("ContributorLink__name",), "name")
    description_box: Sel = Sel("div", testid="description")
    description: Sel = Sel(classes=("Formatted",))
    genres_box: Sel = Sel("div", testid="genresList")
    genre: Sel = Sel(classes=("Button__labelItem",))
    rating: Sel = Sel("div", ("RatingStatistics__rating",))
    published: Sel = Sel("p", testid="publicationInfo")
    card: Sel = Sel("article", ("ReviewCard",))
    card_text: Sel = Sel(classes=("ReviewText__content",))
    card_footer: Sel = Sel("footer", ("SocialFooter",))
    footer_label: Sel = Sel("span", ("Button__labelItem",))

    def links(self) -> Targets:
        return Targets({"link": (self.link,)})

    def book(self) -> Targets:
        """What a book page's fields and review cards are made of."""
        return Targets({
            "title": (self.title,), "author": (self.author,),
            "description": (self.description_box, self.description),
            "genre": (self.genres_box, self.genre), "rating": (self.rating,), "published": (self.published,),
            "card_text": (self.card, self.card_text), "footer": (self.card, self.card_footer),
            "label": (self.card, self.card_footer, self.footer_label),
        }, {"card": self.card, "card_footer": self.card_footer})


DEFAULT_RULES = PageRules()


def with_kind(pages: DataFrame) -> DataFrame:
    return pages.withColumn("kind", urls.page_kind("url"))


def ok_pages(crawl_pages: DataFrame, kinds: tuple[str, ...], day: date | None = None) -> DataFrame:
    """Pages with status 200 of the given kinds (and day), keyed by url, day and digest."""
    pages = with_kind(crawl_pages).where((F.col("status") == 200) & F.col("kind").isin(*kinds))
    if day is not None:
        pages = pages.where(F.col("fetched_on") == F.lit(day))
    return pages.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))


def chosen_bodies(pages: DataFrame) -> DataFrame:
    """One page key per (url, day): a non-empty body first, then the greatest digest."""
    keyed = pages.select(*PAGE_KEY, (F.coalesce(F.length("html"), F.lit(0)) > 0).alias("_full"))
    return (keyed.groupBy("url", "fetched_on")
            .agg(F.max_by("digest", F.struct("_full", "digest")).alias("digest")))


def chosen_keys(pages: DataFrame) -> DataFrame:
    """The page keys of the chosen bodies; a narrow table, no HTML in it."""
    return chosen_bodies(pages).select(*PAGE_KEY)


def _elements_of(pages: DataFrame, targets: Targets) -> DataFrame:
    """The wanted elements of the chosen bodies of ``pages``, each once.

    Pages are parsed in the task that read them; only the wanted elements are
    shuffled (to drop identical repeats and unchosen bodies), never the page
    bodies themselves.
    """
    return (elements(pages, PAGE_KEY, targets)
            .join(chosen_keys(pages), PAGE_KEY, "left_semi")
            .dropDuplicates([*PAGE_KEY, "idx"]))


# --- links ----------------------------------------------------------------

def listing_links(crawl_pages: DataFrame, rules: PageRules = DEFAULT_RULES,
                  kinds: tuple[str, ...] = ("list", "shelf"), day: date | None = None) -> DataFrame:
    """Every book link (``rules.link`` with an href) on listing pages, in page order.

    ``page_url, fetched_on, pos, url``: pos is 1-based, links repeated on a
    page are all kept, and url is the site base followed by the href as written.
    """
    pages = ok_pages(crawl_pages, kinds, day)
    links = _elements_of(pages, rules.links()).where(F.col("href").isNotNull())
    order = Window.partitionBy(*PAGE_KEY).orderBy("idx")
    return links.select(
        F.col("url").alias("page_url"), "fetched_on",
        F.row_number().over(order).cast("int").alias("pos"),
        urls.absolute_url(rules.base, F.col("href")).alias("url"))


def shelf_links(book_data: DataFrame, crawl_pages: DataFrame,
                rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """For every genre label of the dimension, the book links on its shelf page.

    A label's shelf page is its lower-cased label with spaces as ``-``; labels
    that map to the same page each get its rows.
    """
    genres = (rankings.book_genres(book_data).select("genre").distinct()
              .withColumn("page_url", urls.shelf_url(rules.base, F.col("genre"))))
    links = listing_links(crawl_pages, rules, ("shelf",))
    return genres.join(links, "page_url", "inner").select("genre", "fetched_on", "pos", "url")


def valid_book_urls(crawl_pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Every distinct URL with whether it is a book page and its book id."""
    return (crawl_pages.select("url").distinct()
            .select("url", urls.is_book_url("url", rules.base).alias("valid"),
                    urls.book_id("url", rules.base).alias("id")))


def crawl_status_report(crawl_pages: DataFrame) -> DataFrame:
    """Fetch outcomes per day and page kind: ok, empty, failed and no response."""
    status, html = F.col("status"), F.col("html")
    is_ok = status == 200
    empty = F.coalesce(F.length(html), F.lit(0)) == 0
    return (with_kind(crawl_pages).groupBy("fetched_on", "kind")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_if(is_ok & ~empty).alias("ok"),
                 F.count_if(is_ok & empty).alias("empty"),
                 F.count_if(status.isNotNull() & (status != 200)).alias("failed"),
                 F.count_if(status.isNull()).alias("no_response")))


# --- book pages -------------------------------------------------------------

def book_pages(crawl_pages: DataFrame, rules: PageRules = DEFAULT_RULES,
               day: date | None = None) -> DataFrame:
    """200 fetches of valid book URLs, with their page key (all bodies; the
    extraction steps keep the chosen body per URL and day)."""
    return ok_pages(crawl_pages, ("book",), day).where(urls.is_book_url("url", rules.base))


def book_elements(pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """The elements any book-page field or review needs, parsed once.

    Card footers count for their position only, so their text, which repeats
    the labels, is dropped before the shuffle.
    """
    return _elements_of(pages, rules.book()).withColumn("text", F.when(F.col("names") != F.array(F.lit("footer")), F.col("text")))


def fields_from_elements(pages: DataFrame, els: DataFrame,
                         rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Book fields per page; missing elements give '' and [] and an empty body
    only defaults. Rating is NULL unless it is a plain decimal number."""
    per_page = els.groupBy(*PAGE_KEY).agg(
        first_text(named("title")).alias("title"),
        first_text(named("author")).alias("author"),
        first_text(named("description")).alias("description"),
        all_texts(named("genre")).alias("_genres"),
        first_text(named("rating")).alias("_rating"),
        first_text(named("published")).alias("_published"))
    keys = chosen_keys(pages).select(*PAGE_KEY, urls.book_id("url", rules.base).alias("id"))
    g = F.coalesce(F.col("_genres"), F.array().cast("array<string>"))
    genres = F.when(F.size(g) > 1, F.slice(g, 1, F.size(g) - 1)).otherwise(g)
    return keys.join(per_page, PAGE_KEY, "left").select(
        *PAGE_KEY, "id",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("author", F.lit("")).alias("author"),
        F.coalesce("description", F.lit("")).alias("description"),
        genres.alias("genres"),
        tx.parse_rating(F.col("_rating")).alias("rating"),
        F.coalesce(tx.clean_pub_date(F.col("_published")), F.lit("")).alias("pub_date"))


def reviews_from_elements(els: DataFrame) -> DataFrame:
    """Review cards per page: ``page key, pos, text, likes`` in document order.

    A card's text is that of its first text element; its likes come from the
    first label containing ``likes`` in its first footer. Cards without text
    are dropped and the rest numbered from 1.
    """
    in_card = els.where(F.col("card").isNotNull())
    card_key = [*PAGE_KEY, "card"]
    footer_idx = F.when(named("footer"), F.col("idx"))
    in_card = in_card.withColumn("_first_footer",
                                 F.min(footer_idx).over(Window.partitionBy(*card_key)))
    label = named("label") & (F.col("card_footer") == F.col("_first_footer"))
    cards = in_card.groupBy(*card_key).agg(
        first_text(named("card_text")).alias("text"),
        all_texts(label).alias("_labels"))
    kept = cards.where(F.coalesce(F.length("text"), F.lit(0)) > 0)
    order = Window.partitionBy(*PAGE_KEY).orderBy("card")
    return kept.select(*PAGE_KEY, F.row_number().over(order).cast("int").alias("pos"), "text",
                       tx.parse_likes(tx.first_likes_label(F.col("_labels"))).alias("likes"))


def book_fields(crawl_pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """One row of extracted fields per fetched book page and day."""
    pages = book_pages(crawl_pages, rules)
    fields = fields_from_elements(pages, book_elements(pages, rules), rules)
    return fields.select("url", "fetched_on", "id", "title", "author", "description", "genres",
                         "rating", "pub_date")


def book_reviews(crawl_pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """One row per non-empty review card of every fetched book page and day."""
    pages = book_pages(crawl_pages, rules)
    return reviews_from_elements(book_elements(pages, rules)).select(
        "url", "fetched_on", "pos", "text", "likes")


# --- following links ----------------------------------------------------------

def follow_links(crawl_pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Each link of a listing page paired with the fetches of its URL that day.

    Fetches are counted per (url, day) first, so the join sees one row per
    link and a failed fetch never removes a link.
    """
    links = listing_links(crawl_pages, rules, ("list",))
    fetches = crawl_pages.groupBy("url", "fetched_on").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.when(F.col("status") == 200, F.lit(1))).alias("_has_ok"),
        F.max("status").alias("_max_status"),
        F.max(F.when(F.col("status") == 200,
                     F.coalesce(F.length("html"), F.lit(0)) > 0)).alias("_ok_full"))
    joined = links.join(fetches, ["url", "fetched_on"], "left")
    status = F.when(F.col("_has_ok") == 1, F.lit(200)).otherwise(F.col("_max_status"))
    return joined.select(
        "page_url", "fetched_on", "pos", "url",
        F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"),
        status.cast("int").alias("status"),
        F.when(status == 200, ~F.col("_ok_full")).alias("body_empty"))


# --- snapshot elements --------------------------------------------------------

REVIEWS_TYPE = "array<struct<text:string,likes:bigint>>"


def collect_snapshots(crawl_pages: DataFrame, day: date,
                      rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Snapshot elements of one day: one row per link of every listing page.

    Each link with a valid book URL is paired with that day's book page; the
    row carries the extracted fields and reviews and ``ok = true``. Invalid
    links and links without a 200 fetch that day keep a row with ``ok = false``
    and NULL fields. Book pages are parsed once for fields and reviews.
    """
    links = listing_links(crawl_pages, rules, ("list",), day)
    pages = book_pages(crawl_pages, rules, day)
    els = book_elements(pages, rules)
    fields = fields_from_elements(pages, els, rules)
    reviews = (reviews_from_elements(els)
               .groupBy(*PAGE_KEY)
               .agg(F.array_sort(F.collect_list(F.struct("pos", "text", "likes"))).alias("_r"))
               .select(*PAGE_KEY, F.transform("_r", lambda r: F.struct(
                   r["text"].alias("text"), r["likes"].alias("likes"))).alias("reviews")))
    book = (fields.join(reviews, PAGE_KEY, "left")
            .select(F.col("url").alias("_page"),
                    *[c for c in ["title", "author", "description", "genres", "rating",
                                  "pub_date"]],
                    F.coalesce("reviews", F.array().cast(REVIEWS_TYPE)).alias("reviews")))
    valid = urls.is_book_url(F.col("url"), rules.base)
    joined = links.join(book, (F.col("url") == F.col("_page")) & valid, "left")
    ok = F.col("_page").isNotNull()
    return joined.select(
        F.col("page_url").alias("list_url"), "pos", "url",
        urls.book_id(F.col("url"), rules.base).alias("id"),
        *[F.when(ok, F.col(c)).alias(c) for c in
          ["title", "author", "description", "genres", "rating", "pub_date"]],
        F.when(ok, F.col("reviews")).cast(REVIEWS_TYPE).alias("reviews"),
        ok.alias("ok"))
