"""Whiten embedding vectors with a covariance that is summed exactly.

Entries become fixed-point integers, so every sum below is exact whatever the
order in which tasks deliver it. The model is fitted on each distinct vector
once. Squares are summed for every dimension and for the sum of every two
dimensions; ``var(a + b) - var(a) - var(b)`` is twice the covariance of a and b,
which gives the whole matrix for the eigenvectors. Only sums, as many as the
matrix has entries, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.llm.staging import staged
from shelfwatch.sources.tables import table_path

SCALE = 64
OFFSET = 1_000_000
# Entries from here on have no fixed-point form and count as not finite.
LARGEST = 2.0 ** 31
# Directions with less than this share of the largest variance hold rounding only.
FLAT = 1e-9


class Whitening(NamedTuple):
    """A fitted model: ``n`` distinct vectors whose mean is ``centre + rest / n``."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def shifted(self, x: np.ndarray) -> np.ndarray:
        return x - self.centre

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of fixed-point vectors, one row each."""
        return (self.shifted(x) - self.rest / max(self.n, 1)) @ self.directions / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """``sum((n * x - S) ** 2)`` of each vector, null where it exceeds a long."""
        y = self.shifted(x)
        if len(y) and (float(np.abs(y).max()) + 1) ** 2 * float(self.n) ** 2 * y.shape[1] > 2.0 ** 62:
            y = y.astype(object)
        found = ((self.n * y - self.rest) ** 2).sum(axis=1).tolist()
        return [v if v < 1 << 63 else None for v in found]


def fixed_point(vector: Column) -> Column:
    """``floor(64 * entry) + 1000000`` for each entry; null for a vector that is
    null or holds a null or non-finite entry."""
    sound = F.forall(vector, lambda e: e.isNotNull() & (F.abs(e) < LARGEST))
    return F.when(sound, F.transform(vector, lambda e: F.floor(e.cast("double") * SCALE) + OFFSET))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, values: Callable[[np.ndarray], np.ndarray],
            exact: bool = True) -> list:
    """Add up ``values(matrix)`` over all vectors: once per task, then by position."""
    kind = pa.decimal128(38, 0) if exact else pa.float64()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = values(_matrix(batch.column(0), width))
                new = new.astype(object) if exact else new
                total = new if total is None else total + new
        if total is not None:
            entries = [Decimal(v) for v in total] if exact else total
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(entries, kind)],
                                  names=["at", "total"])

    parts = vectors.mapInArrow(partial, f"at int, total {'decimal(38,0)' if exact else 'double'}")
    rows = parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    return [int(r.total) if exact else r.total for r in rows]


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of squares of each dimension, then of each sum of two dimensions."""
    def values(x: np.ndarray) -> np.ndarray:
        y = x - centre
        if 4 * float(np.abs(y).max()) ** 2 * len(y) > 2.0 ** 62:
            y = y.astype(object)
        pairs = [((y[:, i:i + 1] + y[:, i + 1:]) ** 2).sum(axis=0) for i in range(y.shape[1] - 1)]
        return np.concatenate([(y ** 2).sum(axis=0), *pairs])
    return values


def _covariance(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from exact sums, each entry rounded once."""
    width = len(rest)
    spread = [n * q - r * r for q, r in zip(squares, rest)]
    out, at = np.zeros((width, width)), width
    for i in range(width):
        out[i, i] = spread[i] / (n * n)
        for j in range(i + 1, width):
            both = n * squares[at] - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - spread[i] - spread[j]) / (2 * n * n)
            at += 1
    return out


def fit(vectors: DataFrame, components: int = 16) -> tuple[Whitening, float]:
    """Fit on ``vectors(x)`` of fixed-point entries; also return the identity error.

    That error is the largest entry of the whitened vectors' covariance minus
    the identity, measured over the vectors themselves. Null vectors are left
    out, repeated ones count once. If lengths differ, the most common one counts
    (the longest of several). Directions without variance are no components, so
    a table without two different vectors gives none.
    """
    distinct = staged(vectors.where("size(x) > 0").select("x").distinct(), "distinct-vectors")
    sizes = distinct.groupBy(F.size("x").alias("width")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    if first is None:
        none = np.zeros(0)
        return Whitening(0, none, none, np.zeros((0, 0)), none, none), 0.0
    width, n = first["width"], first["count"]
    distinct = distinct.where(F.size("x") == width)
    sums = _summed(distinct, width, lambda x: x.sum(axis=0))
    centre = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s % n for s in sums]
    covariance = _covariance(n, rest, _summed(distinct, width, _squares(centre)))
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > FLAT * max(variances.max(), 0)]
    directions = directions[:, order]
    if len(order):
        directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), range(len(order))])
    model = Whitening(n, centre, np.array(rest, dtype=np.int64), directions, variances[order],
                      variances[order] / max(np.trace(covariance), np.finfo(float).tiny))
    return model, _identity_error(distinct, model)


def _identity_error(vectors: DataFrame, model: Whitening) -> float:
    k = len(model.variances)
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        z = model.project(x)
        return np.concatenate([(z.T @ z).ravel(), z.sum(axis=0)])

    sums = np.array(_summed(vectors, len(model.centre), products, exact=False)) / model.n
    return float(np.abs(sums[:-k].reshape(k, k) - np.outer(sums[-k:], sums[-k:]) - np.eye(k)).max())


def whiten(table: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``table`` with ``deviation`` (squared distance from the mean, times ``n`` squared)
    and ``whitened`` (one coordinate per component).

    Rows whose vector is null, holds a null or non-finite entry or has another
    length than the model are dropped. Repeated rows stay. Other columns pass
    through, save two of the names above, which are replaced.
    """
    width = len(model.centre)
    kept = [f for f in table.schema.fields if f.name not in ("deviation", "whitened")]
    schema = T.StructType([*kept, T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(batch.num_columns - 1), width)
            z = model.project(x)
            ends = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            yield pa.record_batch(
                [*batch.columns[:-1], pa.array(model.deviation(x), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(z.ravel()))], names=schema.names)

    x = fixed_point(table[column])
    return (table.select(*[table[f.name] for f in kept], x.alias("fixed_point_vector"))
            .where((F.size("fixed_point_vector") == width) & (F.size("fixed_point_vector") > 0))
            .mapInArrow(project, schema))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector of ``embeddings`` and component: its whitened coordinate.

    Components are numbered from 1 by falling variance; ``explained`` is the
    component's share of the whole variance.
    """
    table = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    model, error = fit(table.select(fixed_point(F.col("embedding")).alias("x")))
    shares = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    return (whiten(table, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))
