"""Held-out perplexity against a plain Kneser-Ney model, and the texts it has to reject.

All texts here are made up for the tests.
"""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import perplexity

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta", "vo") for b in ("ra", "den", "lis", "mo", "pek", "tu")]
SCHEMA = "doc_id long, text string, lang string"


def prose(seed: int, n: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def noise(seed: int, n: int = 200) -> str:
    letters = np.random.default_rng(seed).choice(list("abcdefghijklmnopqrstuvwxyz"), (n, 6))
    return " ".join(map("".join, letters))


def plain_model(text: bytes):
    """Interpolated modified Kneser-Ney over bytes with dictionaries."""
    counts = {5: Counter(text[i:i + 5] for i in range(len(text) - 4))}
    for k in (4, 3, 2, 1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    cuts, totals, spares = {}, defaultdict(int), defaultdict(float)
    for k, grams in counts.items():
        n = [sum(c == i for c in grams.values()) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] + n[2] else None
        for i, usual in ((1, 0.5), (2, 1.0), (3, 1.5)):
            d = i - (i + 1) * y * n[i + 1] / n[i] if n[i] and y is not None else None
            cuts[k, i] = d if d is not None and 0 < d < i else usual
        for gram, c in grams.items():
            totals[gram[:-1]] += c
            spares[gram[:-1]] += cuts[k, min(c, 3)]

    def p(gram: bytes) -> float:
        below = p(gram[1:]) if len(gram) > 1 else 1 / 256
        total = totals.get(gram[:-1], 0)
        if not total:
            return below
        c = counts[len(gram)][gram]
        return (c - (cuts[len(gram), min(c, 3)] if c else 0) + spares[gram[:-1]] * below) / total
    return p


def test_probabilities_equal_a_plain_model(spark):
    text, other = prose(1).encode(), (prose(2, 20) + " unseen words").encode()
    seen = Counter(text[i:i + 5] for i in range(len(text) - 4))
    asked = {other[i:i + 5] for i in range(len(other) - 4)} | set(seen)
    rows = [("m", int.from_bytes(gram, "big"), seen[gram]) for gram in asked]
    got = perplexity.probabilities(spark.createDataFrame(rows, "model string, gram long, n long")).collect()
    p = plain_model(text)
    assert len(got) == len(asked)
    assert {r.gram: r.p for r in got} == pytest.approx({int.from_bytes(g, "big"): p(g) for g in asked})


def test_random_letters_are_rejected_in_any_language(spark):
    rows = [(i, prose(100 + i), "en") for i in range(100)] + [(900, noise(1), "en"), (901, noise(2), "xx"), (902, prose(7), "yy")]
    got = {r.doc_id: r.kept for r in perplexity.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not got[900] and not got[901] and got[902] and sum(got.values()) >= 98


def test_slices_odd_rows_and_empty_tables(spark):
    rows = [(i, prose(i), "en") for i in range(30)] + [(3, prose(3), "en"), (None, prose(40), None), (50, None, "en"), (51, "", None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("total", F.lit("x")).withColumn("fold", F.lit(None))
    one, many = (sorted(perplexity.judge(docs, slice_size=size).collect(), key=str) for size in (1 << 22, 300))
    assert len(one) == len(many) == len(rows)
    for a, b in zip(sorted(one, key=lambda r: (str(r.doc_id), r.lang)), sorted(many, key=lambda r: (str(r.doc_id), r.lang))):
        assert (a.doc_id, a.kept, a.base_failed) == (b.doc_id, b.kept, b.base_failed)
        assert a.log_perplexity == pytest.approx(b.log_perplexity)
    assert perplexity.judge(docs.where("false")).count() == 0
