"""Score texts for toxicity with a subsequence string kernel.

The kernel compares two words by the character patterns they share, gaps
allowed and damped by their length, so an insult with other endings, dropped
or inserted characters stays close to the known one. Labelled texts say only
that some word in them is an insult. Training therefore alternates between
fitting a support vector machine on words and choosing, in each toxic text, the
words that explain its label. A Nyström map through landmark words keeps the
fit small; the fitted machine is linear in the patterns, so it is folded into
one weight per pattern before texts are scored.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.words import pieces
from shelfwatch.sources.tables import table_path

#: Offsets of the characters after the first one: triples and fives, with and without gaps.
SHAPES = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4),
          (1, 2, 3, 4), (1, 2, 3, 5), (1, 2, 4, 5), (1, 3, 4, 5), (2, 3, 4, 5)]
DECAY = 0.7
BITS = 16
BUCKETS = 1 << BITS
CACHED_WORDS = 400_000
SPELLED = re.compile(r"(?<!\S)(?:\S\s+){3,}\S(?!\S)")


def fragments(text: str | None) -> set[str]:
    """The distinct words of a text in lower case; letters set apart count as one word."""
    text = (text or "").lower()
    found = set(text.split())
    if sum(len(w) == 1 for w in found) > 2:
        found.update("".join(m.split()) for m in SPELLED.findall(text))
    return found


def patterns(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words at once: the word, the bucket and the weight of each gapped pattern.

    Weights of a word have a sum of squares of 1.
    """
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    codes = np.frombuffer(("\x02" + "\x03\x02".join(words) + "\x03").encode("utf-32-le", "surrogatepass"),
                          dtype=np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    out = []
    for shape in SHAPES:
        last = shape[-1]
        first = np.flatnonzero(word[:-last] == word[last:]) if len(word) > last else np.zeros(0, dtype=np.int64)
        mixed = codes[first] + np.uint64(len(shape))
        for offset in shape:
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[first + offset]
            mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        out.append((word[first], (mixed >> np.uint64(64 - BITS)).astype(np.int64),
                    np.full(len(first), DECAY ** (last - len(shape)))))
    word, bucket, weight = (np.concatenate(x) for x in zip(*out))
    norms = np.sqrt(np.bincount(word, weight ** 2, minlength=len(words)))
    return word, bucket, weight / norms[word]


@dataclass
class ToxicityModel:
    """``weights`` per pattern bucket, and a logistic ``curve`` over a text's three highest words."""

    weights: np.ndarray
    curve: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        scores = [np.zeros(0)]
        for i in range(0, len(words), 10_000):
            part = words[i:i + 10_000]
            word, bucket, weight = patterns(part)
            scores.append(np.bincount(word, weight * self.weights[bucket], minlength=len(part)))
        return np.concatenate(scores)

    def probability(self, highest: np.ndarray) -> np.ndarray:
        """From rows of three word scores, highest first."""
        return 1 / (1 + np.exp(-np.clip(highest @ self.curve[:-1] + self.curve[-1], -30, 30)))


def three_highest(scores: list[float]) -> list[float]:
    """The three highest scores, at least 0 each, highest first."""
    return sorted((*scores, 0.0, 0.0, 0.0), reverse=True)[:3]


def _curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, moved so that 0.7 parts the labels best."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([0.02] * (x.shape[1] - 1) + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
    margin = x @ w
    low, high = np.sort(margin[y == 0]), np.sort(margin[y == 1])
    tries = np.unique(margin)
    middle = (tries[1:] + tries[:-1]) / 2 if len(tries) > 1 else tries
    errors = np.searchsorted(high, middle) + len(low) - np.searchsorted(low, middle)
    w[-1] += math.log(0.7 / 0.3) - float(np.median(middle[errors == errors.min()]))
    return w


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        inside = y * (x @ w) < 1
        xs = x[inside] * cost[inside, None]
        new = np.linalg.solve(xs.T @ x[inside] + ridge * np.eye(x.shape[1]), xs.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _insults(bags: list[set[str]], clean_texts: int) -> Counter:
    """Words of toxic texts only that can't be there by chance, with their number of texts.

    Near copies of a text count once. Words so common that chance would put one
    of them in a clean text come first; then those that three or more of the
    still unexplained texts share.
    """
    distinct = {min(map(lambda w: zlib.crc32(w.encode("utf-8", "surrogatepass")), words)): words for words in bags}
    left, found = list(distinct.values()), Counter()
    counts = Counter(w for words in left for w in words)
    least = math.log(10 * len(counts) + 10) / math.log(1 + clean_texts / len(left))
    found.update({w: n for w, n in counts.items() if n >= max(3, least)})
    for least in (3, 2, 1):
        while True:
            left = [words for words in left if words.isdisjoint(found)]
            counts = Counter(w for words in left for w in words)
            word, n = max(counts.items(), key=lambda x: (x[1], x[0]), default=("", 0))
            if n < least:
                break
            found[word] = n
        if found:
            break
    return found


def fit(bags: list[tuple[set[str], int]], landmarks: int = 200, rounds: int = 3,
        negatives: int = 10_000) -> ToxicityModel:
    """Learn from texts given as (distinct words, 1 if toxic else 0).

    Every fifth clean text is kept to place the threshold. Without texts of
    both labels every text scores 0.
    """
    clean_bags = [words for words, label in bags if not label]
    kept, learned = clean_bags[::5], [x for i, x in enumerate(clean_bags) if i % 5]
    clean = Counter(w for words in learned for w in words)
    toxic_bags = [own for words, label in bags if label and (own := {w for w in words if w not in clean})]
    model = ToxicityModel(np.zeros(BUCKETS), np.array([0.0, 0.0, 0.0, -30.0]))
    if not toxic_bags or not clean:
        return model
    bad = _insults(toxic_bags, len(learned))
    common = sorted(clean, key=lambda w: (-clean[w], w))
    picked = np.random.default_rng(7).permutation(len(common))[:negatives]
    benign = sorted({*common[:negatives // 4], *(common[i] for i in picked)})
    centres = [w for w, _ in bad.most_common(landmarks // 2)]
    centres += [benign[i] for i in picked[:landmarks - len(centres)] % len(benign)]
    word, bucket, weight = patterns(centres)
    features = np.zeros((BUCKETS, len(centres)), dtype=np.float32)
    np.add.at(features, (bucket, word), weight)
    values, vectors = np.linalg.eigh((features.T @ features).astype(np.float64))
    sound = values > 1e-6 * values.max()
    to_map = vectors[:, sound] / np.sqrt(values[sound])

    def mapped(words: list[str]) -> np.ndarray:
        out = []
        for i in range(0, len(words), 500):
            part = words[i:i + 500]
            word, bucket, weight = patterns(part)
            order = np.argsort(word, kind="stable")
            starts = np.searchsorted(word[order], np.arange(len(part)))
            out.append(np.add.reduceat(features[bucket[order]] * weight[order, None].astype(np.float32), starts))
        return np.column_stack([np.concatenate(out) @ to_map, np.ones(len(words))])

    x_benign, suspects = mapped(benign), sorted(set().union(*toxic_bags))
    used = set(benign)
    for _ in range(rounds):
        names = sorted(bad)
        x = np.concatenate([mapped(names), x_benign])
        y = np.repeat([1.0, -1.0], [len(names), len(x_benign)])
        share = np.sqrt([bad[w] for w in names])
        cost = np.concatenate([share / share.sum(), np.full(len(x_benign), 1 / len(benign))]) * 5000
        w = _support_vectors(x, y, cost)
        model.weights = features @ (to_map @ w[:-1])
        scores = dict(zip(suspects, model.word_scores(suspects)))
        tops = [max(words, key=lambda x: (scores[x], x)) for words in toxic_bags]
        # a text that no word on the toxic side explains counts as wrongly labelled
        bad |= Counter(x for x in tops if scores[x] + w[-1] > 0)
        # clean words that look like insults sharpen the next fit
        lures = [common[i] for i in np.argsort(-model.word_scores(common))[:negatives // 10]]
        if lures := [x for x in lures if x not in used]:
            used.update(lures)
            x_benign = np.concatenate([x_benign, mapped(lures)])
    every = sorted(set(suspects).union(*kept))
    scores = dict(zip(every, model.word_scores(every)))
    highest = [three_highest([scores[w] for w in words]) for words in [*toxic_bags, *kept]]
    model.curve = _curve(np.array(highest), np.repeat([1.0, 0.0], [len(toxic_bags), len(kept)]))
    return model


def train(docs: DataFrame, labels: DataFrame, toxic: int = 1200, clean: int = 2500) -> ToxicityModel:
    """Fit on at most ``toxic`` and ``clean`` labelled texts, chosen by a hash of their id.

    The fit runs in one task, whose memory the two bounds limit whatever the size
    of the tables; only the fitted weights reach the driver. Repeated labels of a
    document count as toxic if one of them does; rows that repeat a ``doc_id``
    are all learned from.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for k, n in ((1, toxic), (0, clean))]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most toxic + clean rows

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = [" ".join(sorted(fragments(x))) for x in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(words, pa.string()), batch.column("toxic").cast(pa.int64())],
                                  names=["words", "toxic"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one: dict[str, str] = {}  # equal words share one string
        bags = [({one.setdefault(w, w) for w in words.split()}, label)
                for batch in batches for words, label in zip(*(c.to_pylist() for c in batch.columns))]
        model = fit(sorted(bags, key=lambda x: (x[1], min(x[0], default=""), len(x[0]))))
        yield pa.record_batch([pa.array([model.weights.tolist()]), pa.array([model.curve.tolist()])],
                              names=["weights", "curve"])

    fitted = (docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
              .mapInArrow(bag, "words string, toxic long").repartition(1)
              .mapInArrow(learn, "weights array<double>, curve array<double>").first())
    if fitted is None:
        return fit([])
    return ToxicityModel(np.array(fitted.weights), np.array(fitted.curve))


def score_texts(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 if at least ``threshold``).

    Null and empty texts get the score of a text without suspicious words.
    Columns of these names are replaced; all others pass through.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in pieces(batches, "text", 4 << 20):
            bags = [fragments(x) for x in batch.column("text").to_pylist()]
            if len(known) > CACHED_WORDS:
                known.clear()
            new = list(set().union(*bags).difference(known))
            known.update(zip(new, model.word_scores(new).tolist()))
            top = np.array([three_highest(nlargest(3, map(known.__getitem__, words))) for words in bags])
            p = model.probability(top)
            yield pa.record_batch([*batch.columns, pa.array(p), pa.array((p >= threshold).astype(np.int32))],
                                  names=[*batch.schema.names, "score", "predicted"])

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with its toxicity.

    Labels of documents whose ``crc32(doc_id) mod 3`` is 1 are never learned
    from, so their rows (``held_out``) measure the accuracy.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs, labels.where(~held_out))
    scored = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", "predicted")
