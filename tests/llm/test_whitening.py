"""Whitening against numpy on small tables made up for the tests."""

import numpy as np
import pytest

from shelfwatch.llm import whitening
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, x string, deviation string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "other", "clash") for i, v in enumerate(vectors)], SCHEMA)


def fitted(df, components=16):
    return whitening.fit(df.select(whitening.fixed_point(F.col("embedding")).alias("x")), components)


def test_equals_numpy_and_counts_repeated_vectors_once(spark):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors = [*base.tolist(), *base[:50].tolist(), None, [0.1] * 5 + [None], [0.1] * 5 + [float("nan")],
               [0.1] * 5 + [float("inf")], [0.5], []]
    df = table(spark, vectors)
    model, error = fitted(df, 4)
    x = np.unique(np.floor(base.astype(float) * 64).astype(np.int64) + 1_000_000, axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert model.n == len(x) and error < 1e-9
    assert np.allclose(model.variances, values[::-1][:4])
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    rows = {r.vec_id: r for r in whitening.whiten(df, model).collect()}
    assert sorted(rows) == list(range(250)) and rows[0].x == "other"
    for i, v in enumerate(np.concatenate([base, base[:50]])):
        y = [int(e) + 1_000_000 for e in np.floor(v.astype(float) * 64)]
        want = np.abs((y - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
        assert np.allclose(np.abs(rows[i].whitened), want, atol=1e-6)
        assert rows[i].deviation == sum((len(x) * e - int(s)) ** 2 for e, s in zip(y, x.sum(axis=0)))


def test_sums_stay_exact_for_large_entries(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.uniform(-1e9, 1e9, size=(50, 3))).astype(np.float32)
    model, error = fitted(table(spark, vectors.tolist()))
    x = [[int(e * 64) + 1_000_000 for e in v] for v in vectors.astype(float)]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    exact = [[sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in x) / n ** 3 for j in range(3)] for i in range(3)]
    assert np.allclose(model.variances, np.linalg.eigh(np.array(exact))[0][::-1], rtol=1e-12)
    assert error < 1e-9
    assert [r.deviation for r in whitening.whiten(table(spark, vectors.tolist()), model).collect()] == [None] * 50


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_tables_without_two_different_vectors_have_no_components(spark, vectors):
    df = table(spark, vectors)
    model, error = fitted(df)
    assert (len(model.variances), error) == (0, 0.0)
    assert [r.whitened for r in whitening.whiten(df, model).collect()] == [[] for v in vectors if v]


def test_flat_directions_are_no_components(spark):
    vectors = [[float(i), 2.0 * i, 7.0] for i in range(20)]
    model, error = fitted(table(spark, vectors))
    assert len(model.variances) == 1 and model.explained[0] == pytest.approx(1) and error < 1e-9
