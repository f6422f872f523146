"""Judge URLs by rules and by the reputation of their host.

Labelled page outcomes give each host a share of good pages. A host with few
labels says little, so its share is shrunk towards its registered domain's,
that towards its suffix's, and that towards the overall share, each through a
beta prior whose weight is estimated from how much the units of that level
differ. A host is blocked when even the upper bound of its share is low.
All steps are DataFrame operations.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.tables import table_path

#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "or.jp",
                 "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.nz", "co.za"]


class Rule(NamedTuple):
    """``verdict`` for the host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null URL or one without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def registered_domain(host: Column) -> tuple[Column, Column]:
    """The domain that was registered, and the suffix it was registered under."""
    suffix = F.when(F.substring_index(host, ".", -2).isin(LONG_SUFFIXES), F.substring_index(host, ".", -2)
                    ).otherwise(F.substring_index(host, ".", -1))
    labels = F.size(F.split(suffix, r"\.")) + 1
    return F.array_join(F.slice(F.split(host, r"\."), -F.least(labels, F.size(F.split(host, r"\."))),
                                labels), "."), suffix


def _prior_weight(units: DataFrame) -> float:
    """How many labels the next level up is worth, by the moments of ``units(good, n)``."""
    row = units.agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("good").alias("good"),
                    F.sum(F.col("n") * F.col("n")).alias("n2"),
                    F.sum(F.col("good") * F.col("good") / F.col("n")).alias("spread")).first()
    if row.k < 2 or not 0 < row.good < row.n:
        return 10.0
    share = row.good / row.n
    within = share * (1 - share)
    typical = (row.n - row.n2 / row.n) / (row.k - 1)
    between = (row.spread - row.n * share ** 2) / (row.k - 1)
    alike = (between / within - 1) / max(typical - 1, 1e-9)
    return min(max(1 / alike - 1, 1.0), 1000.0) if alike > 0 else 1000.0


def reputations(outcomes: DataFrame, z: float = 2.0) -> dict[str, DataFrame]:
    """Per level (host, domain, suffix): ``(unit, mean, lowest, highest)``.

    ``outcomes(host, good)`` holds one row per labelled page, ``good`` being 0 or
    1; repeated rows all count. The bounds lie ``z`` posterior standard
    deviations from the mean. Rows without host or outcome are left out.
    """
    domain, suffix = registered_domain(F.col("host"))
    hosts = (outcomes.where("host IS NOT NULL AND host <> '' AND good IS NOT NULL")
             .groupBy("host").agg(F.sum("good").cast("double").alias("good"), F.count("*").alias("n"))
             .withColumn("domain", domain).withColumn("suffix", suffix))
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    found, above = {}, None
    for level, keys in (("suffix", ["suffix"]), ("domain", ["domain", "suffix"]), ("host", ["host", "domain", "suffix"])):
        units = hosts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        weight = _prior_weight(units)
        units = (units.withColumn("prior", F.lit((total[0] or 0) / (total[1] or 1))) if above is None
                 else units.join(above, keys[1]))
        units = units.withColumn("mean", (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight))
        above = units.select(level, F.col("mean").alias("prior"))
        deviation = z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + weight + 1))
        found[level] = units.select(F.col(level).alias("unit"), "mean", (F.col("mean") - deviation).alias("lowest"),
                                    (F.col("mean") + deviation).alias("highest"))
    return found


def judge_hosts(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``(host, known)`` for each of ``hosts(host)``: the reputation ``known(mean, highest)``
    of the host, else of its registered domain, else of its suffix, else null."""
    domain, suffix = registered_domain(F.col("host"))
    judged = hosts.select("host", domain.alias("domain"), suffix.alias("suffix")).withColumn(
        "known", F.lit(None).cast("struct<mean: double, highest: double>"))
    for level, units in reputations(outcomes).items():  # from suffix to host, the closer one wins
        judged = (judged.join(units.select(F.col("unit").alias(level), F.struct("mean", "highest").alias("closer")),
                              level, "left")
                  .withColumn("known", F.coalesce("closer", "known")).drop("closer"))
    return judged.select("host", "known")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], least: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``reputation``.

    The longest fitting rule decides. Without one, a page is blocked if the
    share of good pages of its host has an upper bound below ``least``. A host
    without labels is judged by its registered domain, then by its suffix; if
    those have none either, it is allowed, as are null URLs and those without a
    host. Repeated rows stay, an empty table gives an empty result. Columns of
    these names are replaced; all others pass through.
    """
    host, path = url_parts(F.col("url"))
    pages = (pages.drop("host", "path", "rule", "verdict", "reputation")
             .withColumn("host", host).withColumn("path", path))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # later ones are longer and win
        fits = (((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    pages = pages.withColumn("rule", rule).withColumn("verdict", verdict)
    judged = judge_hosts(pages.select("host").distinct(), outcomes)
    own = F.when(F.col("j.known.highest") < least, "block").otherwise("allow")
    # qualified names, so that columns of pages may have any name
    return (pages.alias("p").join(judged.alias("j"), F.col("p.host") == F.col("j.host"), "left")
            .select(*[F.col(f"p.`{c}`") for c in pages.columns if c != "verdict"],
                    F.coalesce("p.verdict", own).alias("verdict"), F.col("j.known.mean").alias("reputation")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of ``pages`` with its verdict.

    A page's path names the document it shows (``/en/123``), whose quality
    label is the page's outcome.
    """
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where("quality IN (0, 1)")
    host, path = url_parts(F.col("url"))
    shown = pages.select(host.alias("host"), F.regexp_extract(path, r"^/[a-z]+/(\d{1,18})", 1).alias("doc_id"))
    outcomes = (shown.where("doc_id <> ''").withColumn("doc_id", F.col("doc_id").cast("long"))
                .join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id"))
    return judge_urls(pages, outcomes, RULES).select("page_id", "host", "path", "rule", "verdict", "reputation")
