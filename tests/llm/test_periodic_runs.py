"""Runs against a search of every period, on texts made up for the tests."""

import re

import numpy as np

from shelfwatch.llm import periodic_runs


def every_run(words, min_length):
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(min_length, 2 * q) and j > i:
                runs.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def check(spark, texts, min_length):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = periodic_runs.find_runs(docs, min_length=min_length).collect()
    assert [r.doc_id for r in got] == list(range(len(texts)))
    for r, text in zip(got, texts):
        words = re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")
        runs = every_run(words, min_length)
        assert [tuple(x) for x in r.runs] == runs, text
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_random_texts_of_few_words(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list("abc")[:rng.integers(1, 4)], rng.integers(0, 60))) for _ in range(300)]
    for min_length in (2, 5, 12):
        check(spark, texts, min_length)


def test_odd_texts(spark):
    moves = ["a"]
    for _ in range(9):  # a sequence that never holds three rounds of anything
        moves += ["b" if m == "a" else "a" for m in moves]
    fib = ["a", "ab"]
    while len(fib[-1]) < 500:
        fib.append(fib[-1] + fib[-2])
    phrase = "the same seven words come up again "
    texts = [None, "", " \n\t", "one", "x " * 3000, " ".join(moves), " ".join(fib[-1]), "ä ö\tü\n" * 9,
             "".join(f"{i} {phrase}" for i in range(200)), phrase * 40, "Case case " * 8, phrase * 40]
    check(spark, texts, 12)


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.find_runs(docs).count() == 0
    assert periodic_runs.run_summary(docs).count() == 0


def test_summary_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "p " + "a b c " * 5 + "q " + "d " * 15), (2, "no run")], "doc_id long, text string")
    one, two = periodic_runs.run_summary(docs).orderBy("doc_id").collect()
    assert one[1:6] == (2, 1, 15, 3, 5000)
    assert two[1:6] == (0, None, None, None, None) and len(two.runs_sha256) == 64
