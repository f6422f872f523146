"""Benchmark items in documents against a plain search of every pair, on texts made up for the tests."""

import random

import pytest

from shelfwatch.llm import decontamination

DOCS = "doc_id long, text string, item_id string, score int, words int"
ITEMS = "item_id long, text string, doc_id int"


def best_alignment(item, text):
    """Smith-Waterman over the whole text, by the full table."""
    best, row = 0.0, [0.0] * (len(text) + 1)
    for word in item:
        new = [0.0]
        for j, other in enumerate(text):
            new.append(max(0.0, row[j] + (1 if word == other else -0.5), row[j + 1] - 0.5, new[j] - 0.5))
        row = new
        best = max(best, *row)
    return best / len(item)


def edited(words, rng):
    """Some words exchanged, left out or added; none next to the first three, which stay."""
    out = list(words[:3])
    for word in words[3:]:
        out += rng.choice([[word]] * 7 + [["changed"], [], [word, "added"]])
    return out


@pytest.mark.parametrize("block_words", [2_000_000, 60])
def test_leaks_equal_a_search_of_every_pair(spark, block_words):
    rng = random.Random(9)
    prose = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = {i: prose(rng.randrange(4, 30)) for i in range(12)}
    items[12] = items[3]  # the same item twice
    docs = {}
    for d in range(60):
        text = prose(rng.randrange(0, 80))
        if d % 2:
            at = rng.randrange(len(text) + 1)
            text[at:at] = edited(items[rng.randrange(12)], rng)
        docs[d] = text
    want = {}
    for d, text in docs.items():
        triples = set(zip(text, text[1:], text[2:]))
        for i, item in items.items():
            score = best_alignment(item, text)
            if score >= 0.5 and triples & set(zip(item, item[1:], item[2:])):
                want[d, i] = pytest.approx(score)
    rows = [(d, rng.choice([" ", "\n", "\t "]).join(text).upper(), "x", 1, 2) for d, text in docs.items()]
    table = spark.createDataFrame([(i, " ".join(item), 5) for i, item in items.items()], ITEMS)
    found = decontamination.find_leaks(spark.createDataFrame(rows, DOCS), table, block_words=block_words).collect()
    assert len(found) == len(want) > 25 and {(r.doc_id, r.item_id): r.score for r in found} == want


def test_items_of_one_or_two_words_fill_a_line(spark):
    rows = [(1, "some prose\n Yes \tindeed\nmore"), (2, "they said yes indeed and left"), (3, "yes"), (4, None), (5, ""), (5, "yes"), (5, "\nYES\nyes\n")]
    docs = spark.createDataFrame([(d, t, "x", 1, 2) for d, t in rows], DOCS)
    items = spark.createDataFrame([(1, "yes indeed", 1), (2, "Yes", 1), (3, "", 1), (4, " \n", 1), (5, None, 1)], ITEMS)
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in found) == [(1, 1, 1.0), (3, 2, 1.0), (5, 2, 1.0), (5, 2, 1.0)]
    assert decontamination.find_leaks(docs.where("false"), items).isEmpty()
