"""Near-duplicate classes against a comparison of all pairs. All texts are made up for the tests."""

import numpy as np

from shelfwatch.llm import near_duplicates


def classes_by_all_pairs(texts: dict[int, str], least: float, size: int) -> dict[int, int]:
    """Smallest id of each group of texts linked by an aligned share of at least ``least``."""
    def grams(text):
        words = text.lower().split()
        return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])

    def alike(a, b):
        if not a or not b:
            return a == b
        table = np.zeros((len(a) + 1, len(b) + 1), dtype=int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        return table[-1, -1] / (len(a) + len(b) - table[-1, -1]) >= least

    found = {i: i for i in texts}
    parts = {i: grams(text) for i, text in texts.items()}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and found[a] != found[b] and alike(parts[a], parts[b]):
                low, high = sorted((found[a], found[b]))
                found = {i: low if c == high else c for i, c in found.items()}
    return found


def test_classes_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(17)
    word = lambda n: [f"w{x}" for x in rng.integers(0, 500, n)]
    texts: dict[int, str] = {}
    for family in range(12):
        template = word(30 + 3 * family)
        for copy in range(6):
            text = list(template)
            for _ in range(copy):  # the further a copy, the more edits, up to far below the limit
                text[rng.integers(0, len(text))] = "edited"
            texts[100 * family + copy] = " ".join(text)
    texts |= {5000: texts[100], 5001: "", 5002: " \t", 5003: "two words", 5004: "Two  WORDS"}
    rows = [(i, text, 1) for i, text in texts.items()] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    wanted = classes_by_all_pairs(texts, 0.8, 5)
    assert set(got) == set(wanted)
    assert all(wanted[i] == wanted[c] for i, c in got.items()), "texts that aren't alike were joined"
    assert sum(got[i] == c for i, c in wanted.items()) >= 0.9 * len(wanted)


def test_a_repeated_id_joins_the_copies_of_all_its_texts(spark):
    rows = [(5, "one text of this id"), (5, "another text of it"), (7, "another text of it"), (3, "one text of this id"), (9, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()))
    assert got == [(3, 3), (5, 3), (7, 3), (9, 9)]
