"""Judge documents by simple counts and by their perplexity.

Spark counts all runs of five UTF-8 bytes, by language, in all documents that
pass the simple rules, and turns the counts into interpolated modified
Kneser-Ney probabilities with DataFrame operations. The texts are dealt into two
folds by their hash. A text is scored by the model of the other fold, so neither
the text itself nor its exact copies make it look familiar.

The model is a pair of arrays sorted by the 64-bit hash of language and n-gram. It grows
with the corpus and is applied in slices of bounded size.
A document's perplexity has to lie inside the band of its language and length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged
from shelfwatch.llm.words import SPACE, find_words, mix, pieces, text_buffers, windows
from shelfwatch.sources.tables import table_path

ORDER = 5
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of all texts in lower case, and where each text's begin and end.

    N-grams that span two texts are there too, outside all of these ranges.
    """
    data, offsets = text_buffers(pc.utf8_lower(texts))
    n = max(len(data) - ORDER + 1, 0)
    grams = np.zeros(n, dtype=np.uint64)
    for j in range(ORDER):
        grams <<= np.uint64(8)
        grams |= data[j:j + n]
    return grams, np.minimum(offsets[:-1], n), np.minimum(np.maximum(offsets[1:] - ORDER + 1, offsets[:-1]), n)


def _name_hashes(names: pa.Array) -> np.ndarray:
    """A 64-bit number per row for its language and fold, which sets its n-grams apart from others'."""
    codes = pc.dictionary_encode(names)
    found = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in codes.dictionary.to_pylist()]
    return np.array(found or [0], dtype=np.uint64)[codes.indices.to_numpy(zero_copy_only=False)]


def count_grams(docs: DataFrame, most_repeated: int, fewest_words: int) -> DataFrame:
    """``(lang, gram, n0, n1)``: counts by fold over all texts that pass the base rules.

    Each task sends every n-gram once for a language and fold.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in pieces(batches, "text", 1 << 20):
            counts = base_counts(batch.column("text"))
            batch = batch.filter(pa.array(~fails_base(counts["n_words"], counts["n_repeat_words"], most_repeated, fewest_words)))
            for lang in pc.unique(batch.column("lang")).to_pylist():
                for fold in (0, 1):
                    part = batch.filter(pc.and_(pc.equal(batch.column("lang"), lang), pc.equal(batch.column("fold"), fold)))
                    grams, begin, end = _grams(part.column("text"))
                    inside = np.zeros(len(grams) + 1, dtype=np.int8)
                    np.add.at(inside, begin, 1)
                    np.add.at(inside, end, -1)
                    keys, n = np.unique(grams[np.cumsum(inside[:-1]) > 0], return_counts=True)
                    if (lang, fold) in totals:
                        before, m = totals[lang, fold]
                        keys, at = np.unique(np.concatenate([before, keys]), return_inverse=True)
                        n = np.bincount(at, np.concatenate([m, n]), len(keys)).astype(np.int64)
                    totals[lang, fold] = keys, n
        for (lang, fold), (keys, n) in totals.items():
            for i in range(0, len(keys), 100_000):
                part = slice(i, i + 100_000)
                size = len(keys[part])
                yield pa.record_batch([pa.array([lang] * size), pa.array(np.full(size, fold, dtype=np.int32)),
                                       pa.array(keys[part].astype(np.int64)), pa.array(n[part])],
                                      names=["lang", "fold", "gram", "n"])

    return (docs.select("text", "lang", "fold").mapInArrow(count, "lang string, fold int, gram long, n long")
            .groupBy("lang", "gram").agg(*[F.sum(F.when(F.col("fold") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in (0, 1)]))


def _discount(n: Column, steps: list[Column]) -> Column:
    """What modified Kneser-Ney takes from a count, given how many n-grams occur 1 to 4 times."""
    y = F.try_divide(steps[0], steps[0] + 2 * steps[1])
    found = [F.lit(k) - F.try_divide((k + 1) * y * steps[k], steps[k - 1]) for k in (1, 2, 3)]
    usual = (0.5, 1.0, 1.5)  # for counts too few to estimate from
    one, two, more = (F.coalesce(F.when((d > 0) & (d < k), d), F.lit(u)) for k, (d, u) in enumerate(zip(found, usual), 1))
    return F.when(n == 1, one).when(n == 2, two).otherwise(more)


def probabilities(grams: DataFrame) -> DataFrame:
    """``grams(model, gram, n, ...)`` with ``p``, the probability of the last byte given the ones before.

    An n-gram with a count of 0 is not part of its model but has its probability
    worked out too, from the longest part of it that the model holds.
    """
    levels = {ORDER: grams}
    for k in range(ORDER - 1, 0, -1):  # a lower order counts the distinct bytes in front
        levels[k] = (levels[k + 1].groupBy("model", F.col("gram").bitwiseAND((1 << 8 * k) - 1).alias("gram"))
                     .agg(F.count_if(F.col("n") > 0).alias("n")))
    lower = None
    for k in range(1, ORDER + 1):
        level = levels[k]
        steps = level.groupBy("model").agg(*[F.count_if(F.col("n") == i).alias(f"_n{i}") for i in (1, 2, 3, 4)])
        context = Window.partitionBy("model", F.shiftright("gram", 8))
        cut = F.when(F.col("n") == 0, 0.0).otherwise(_discount(F.col("n"), [F.col(f"_n{i}") for i in (1, 2, 3, 4)]))
        level = (level.join(steps, "model").withColumn("_cut", cut)
                 .withColumn("_total", F.sum("n").over(context)).withColumn("_spare", F.sum("_cut").over(context))
                 .withColumn("_suffix", F.col("gram").bitwiseAND((1 << 8 * (k - 1)) - 1)))
        level = level.withColumn("_below", F.lit(1 / 256)) if lower is None else level.join(lower, ["model", "_suffix"])
        p = (F.col("n") - F.col("_cut") + F.col("_spare") * F.col("_below")) / F.col("_total")
        level = level.select(*levels[k].columns, F.when(F.col("_total") > 0, p).otherwise(F.col("_below")).alias("p"))
        lower = level.select("model", F.col("gram").alias("_suffix"), F.col("p").alias("_below"))
    return level


def _held_out(counts: DataFrame, few: DataFrame) -> DataFrame:
    """``(lang, fold, gram, p)``: each fold's n-grams with their probability in the other fold's model.

    Languages in ``few`` have too few texts for a model and share one of all languages.
    """
    def by_fold(rows: DataFrame, model: Column) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(i).alias("fold"), F.col(f"n{1 - i}").alias("n"), (F.col(f"n{i}") > 0).alias("asked"))
                                   for i in (0, 1)])).alias("_f")
        return (rows.select("*", each).select("*", "_f.*").drop("_f", "n0", "n1")
                .withColumn("model", F.concat(F.col("fold").cast("string"), model)))

    own = by_fold(counts.join(few, "lang", "left_anti"), F.concat(F.lit("="), F.col("lang")))
    found = probabilities(own).where("asked").select("lang", "fold", "gram", "p")
    rare = counts.join(few, "lang", "left_semi")
    if rare.isEmpty():
        return found
    everything = by_fold(counts.groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), F.lit("*"))
    shared = probabilities(everything).select("fold", "gram", "p")
    return found.unionByName(by_fold(rare, F.lit("*")).where("asked").select("lang", "fold", "gram")
                             .join(shared, ["fold", "gram"]).select("lang", "fold", "gram", "p"))


def _keyed(found: DataFrame) -> DataFrame:
    """``(key, logp)``: the model under the hashes by which tasks look n-grams up."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column("gram").to_numpy(zero_copy_only=False).astype(np.uint64)
            yield pa.record_batch([pa.array(mix(grams ^ _name_hashes(batch.column("name"))).view(np.int64)), batch.column("logp")],
                                  names=["key", "logp"])

    return (found.select(F.concat(F.col("fold").cast("string"), "lang").alias("name"), "gram", F.log("p").cast("float").alias("logp"))
            .mapInArrow(keys, "key long, logp float"))


def base_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines, and words in repeated windows."""
    words = find_words(texts, lower=False)
    data, offsets = text_buffers(texts)

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    runs, first = windows(words.row, words.hash, WINDOW)
    keys = runs ^ mix(words.row[first].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    repeated = first[order[same[1:] | same[:-1]]]
    cover = np.zeros(len(words.row) + 1, dtype=np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + WINDOW, -1)
    lines = []
    for text in texts.to_pylist():
        worded = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        lines.append(len(worded) - len(set(worded)))
    return {"n_words": np.bincount(words.row, minlength=len(texts)),
            "word_chars": per_row(~SPACE[data] & (data & 0xC0 != 0x80)), "n_symbols": per_row(SYMBOLS[data]),
            "n_dup_lines": np.array(lines, dtype=np.int64),
            "n_repeat_words": np.bincount(words.row[np.cumsum(cover[:-1]) > 0], minlength=len(texts))}


def fails_base(n_words, n_repeat_words, most_repeated: int, fewest_words: int):
    """Whether texts have too few words or repeat too many; for arrays and for columns."""
    return (n_words < fewest_words) | (100 * n_repeat_words > most_repeated * n_words)


def _log_sums(docs: DataFrame, model: DataFrame, most_repeated: int, fewest_words: int) -> DataFrame:
    """Per document its base counts, ``n_grams``, and ``total``, the sum of the logarithms that ``model`` holds for them."""
    part = model.orderBy("key").toArrow()  # one slice
    shared = docs.sparkSession.sparkContext.broadcast((part.column("key").to_numpy(), part.column("logp").to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logp = shared.value
        for batch in pieces(batches, "text", 1 << 20):
            counts = base_counts(batch.column("text"))
            failed = fails_base(counts["n_words"], counts["n_repeat_words"], most_repeated, fewest_words)
            grams, begin, end = _grams(batch.column("text"))
            sizes = np.diff(np.append(np.minimum(begin, len(grams)), len(grams)))
            wanted, at = np.unique(mix(grams ^ np.repeat(_name_hashes(batch.column("name")), sizes)).view(np.int64),
                                   return_inverse=True)
            values = np.zeros(len(wanted))
            if len(keys):
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                values[:] = np.where(keys[place] == wanted, logp[place], 0.0)
            sums = np.concatenate([[0.0], np.cumsum(values[at])])
            yield pa.record_batch([batch.column("doc_id"), batch.column("lang"), batch.column("row_key"),
                                   *[pa.array(counts[x].astype(np.int64)) for x in COUNTS], pa.array(failed),
                                   pa.array((end - begin).astype(np.int64)), pa.array(sums[end] - sums[begin])],
                                  names=["doc_id", "lang", "row_key", *COUNTS, "base_failed", "n_grams", "total"])

    return docs.mapInArrow(score, "doc_id long, lang string, row_key long, " + ", ".join(f"{x} long" for x in COUNTS)
                           + ", base_failed boolean, n_grams long, total double")


def judge(docs: DataFrame, width: float = 4.0, most_repeated: int = 20, fewest_words: int = 10,
          fewest_texts: int = 10, slice_size: int = 1 << 22) -> DataFrame:
    """One row per document with its counts, ``log_perplexity``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``fewest_words`` words, or over ``most_repeated``
    percent of them in a repeated window of five. Such texts don't count for the
    model or the bands and have no ``log_perplexity``. The band of a language and
    length (by doubling) is the median of the logarithm of perplexity, plus and
    minus ``width`` times half the distance between its quartiles, and at least
    0.1. Lengths with fewer than ``fewest_texts`` texts have the band of their
    whole language, and languages with fewer have the model and the band of all
    texts, so a rare one doesn't set its own.

    The model is applied in slices of about ``slice_size`` n-grams, which bounds
    the memory of a task; a model of several slices takes as many passes over
    the texts. A null or empty text has no words and fails. A null ``lang`` is a
    language of its own. Repeated rows are judged alike; extra columns are ignored.
    An empty table gives an empty result.
    """
    docs = (docs.select("doc_id", "text", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
            .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int"))
            .withColumn("name", F.concat(F.col("fold").cast("string"), "lang"))
            .withColumn("row_key", F.xxhash64("doc_id", "text", "lang")))
    # written first, so that joins know how small it is and leave the n-grams where they are
    few = staged(docs.groupBy("lang").count().where(F.col("count") < fewest_texts).select("lang"), "rare-languages")
    counts = staged(count_grams(docs, most_repeated, fewest_words), "byte-grams")
    model = staged(_keyed(_held_out(counts, few)), "byte-model")
    slices = max(1, -(-model.count() // slice_size))
    cuts = [(i << 64) // slices - (1 << 63) for i in range(slices)] + [1 << 63]
    parts = [_log_sums(docs, model.where(F.col("key").between(low, high - 1)), most_repeated, fewest_words)
             for low, high in zip(cuts, cuts[1:])]
    scored = staged(parts[0], "scored")
    if slices > 1:
        rest = [part.select("row_key", "total", F.lit(i).alias("slice")) for i, part in enumerate(parts[1:])]
        sums = rest[0]
        for part in rest[1:]:
            sums = sums.union(part)
        sums = (sums.dropDuplicates(["row_key", "slice"]).groupBy("row_key").agg(F.sum("total").alias("more")))
        scored = staged(scored.join(sums, "row_key").withColumn("total", F.col("total") + F.col("more")).drop("more"), "scored")
    scored = (scored.withColumn("length", F.floor(F.log2(F.greatest("n_words", F.lit(1)))))
              .withColumn("log_perplexity", F.when(~F.col("base_failed") & (F.col("n_grams") > 0), -F.col("total") / F.col("n_grams"))))
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 1000).alias("q")
    passed = scored.where("NOT base_failed")
    by_length, by_lang = (passed.groupBy(*by).agg(quartiles, F.count("*").alias("n")).where(F.col("n") >= fewest_texts).drop("n")
                          for by in (["lang", "length"], ["lang"]))
    overall = passed.agg(quartiles).first().q or [None] * 3
    q = F.coalesce("q", "q_lang", F.array(*[F.lit(x).cast("double") for x in overall]))
    reach = F.greatest(width * (q[2] - q[0]) / 2, F.lit(0.1))
    inside = F.coalesce(F.abs(F.col("log_perplexity") - q[1]) <= reach, F.lit(True))
    return (scored.join(by_length, ["lang", "length"], "left").join(by_lang.withColumnRenamed("q", "q_lang"), "lang", "left")
            .withColumn("kept", ~F.col("base_failed") & inside)
            .select("doc_id", *COUNTS, "base_failed", "kept", "log_perplexity", "lang"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` with its counts and whether it is kept."""
    return judge(spark.read.parquet(table_path(tables_dir, "documents")))
