"""Parsing of scraped text: ratings, publication text, like counts, prompts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rating(text) -> Column:
    """Digits with an optional point and more digits (``4.23``) as a double; else NULL."""
    text = _col(text)
    return F.when(F.regexp_like(text, F.lit(r"^[0-9]+(\.[0-9]+)?$")), text.try_cast("double"))


def clean_pub_date(text) -> Column:
    """Publication text with ``First published `` and every comma removed."""
    return F.replace(F.replace(_col(text), F.lit("First published "), F.lit("")),
                     F.lit(","), F.lit(""))


def first_likes_label(labels) -> Column:
    """The first label containing ``likes`` (case-sensitive; ``1 like`` does not match)."""
    return F.get(F.filter(_col(labels), lambda x: x.contains("likes")), 0)


def parse_likes(label) -> Column:
    """A like count from its label: ``142``, ``1,234``, ``2.5k`` (× 1000, truncated).

    ``likes`` is removed and the rest trimmed. With a comma the commas are
    removed and an integer read; otherwise with a ``k`` it is removed and a
    decimal read and multiplied by 1000 in double arithmetic, then truncated;
    otherwise an integer is read. Anything unreadable gives NULL.
    """
    body = F.regexp_replace(F.replace(_col(label), F.lit("likes"), F.lit("")),
                            r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    integer = r"^[+-]?[0-9]+$"
    decimal = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
    no_commas = F.replace(body, F.lit(","), F.lit(""))
    no_k = F.replace(body, F.lit("k"), F.lit(""))
    return (F.when(body.contains(","),
                   F.when(F.regexp_like(no_commas, F.lit(integer)), no_commas.try_cast("long")))
            .when(body.contains("k"),
                  F.when(F.regexp_like(no_k, F.lit(decimal)),
                         (no_k.try_cast("double") * F.lit(1000.0)).cast("long")))
            .otherwise(F.when(F.regexp_like(body, F.lit(integer)), body.try_cast("long"))))


def genres_text(genres) -> Column:
    """Genre labels joined with a comma and a space (NULL array gives '')."""
    return F.coalesce(F.concat_ws(", ", _col(genres)), F.lit(""))
