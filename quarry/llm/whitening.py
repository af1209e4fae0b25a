"""Whitening of embeddings: components without correlation and of variance one.

The sums of all entries and of their products are exact integers. They give the
integer scatter matrix, whose characteristic polynomial is computed exactly
(``quarry.llm.spectrum``), so equal and zero variances are recognised as such.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.spectrum import UNIT, characteristic_polynomial, largest_roots, unit_eigenvectors
from quarry.llm.vectors import finite_vectors

# Scaled entries beyond this count as not finite: sums of their products then fit decimals of 38 digits.
LARGEST = 1 << 40
ROWS = 4096


def _matrix(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    return np.asarray(batch["vector"].flatten()).reshape(-1, dim)


def _scatter(vectors: DataFrame, dim: int) -> tuple[int, list[int], list[list[int]]]:
    """The number of vectors n, the sums S of their entries x, and n * sum(x x') - S S', all exact."""
    rows, columns = np.triu_indices(dim + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim + 1, dim + 1), object)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                x = _matrix(batch.slice(at, ROWS), dim)
                x = np.hstack([np.ones((len(x), 1)), x])  # the first row and column hold n and the sums
                exact = float(np.abs(x).max()) ** 2 * ROWS < 2**53
                product = (x.T @ x).astype(np.int64) if exact else x.astype(np.int64).astype(object)
                total += product.astype(object) if exact else product.T @ product
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(rows))), pa.array([Decimal(int(v)) for v in total[rows, columns]], pa.decimal128(38, 0))],
            names=["cell", "value"])

    sums = dict(vectors.select("vector").mapInArrow(add, "cell long, value decimal(38, 0)")
                .groupBy("cell").agg(F.sum("value")).collect())
    whole = np.zeros((dim + 1, dim + 1), object)
    for i, (row, column) in enumerate(zip(rows, columns)):
        whole[row, column] = whole[column, row] = int(sums[i])
    n, total = whole[0, 0], whole[0, 1:]
    return n, total.tolist(), (n * whole[1:, 1:] - np.outer(total, total)).tolist()


def _identity_error(whitened: DataFrame, used: np.ndarray, n: int) -> float | None:
    """The largest entry of the covariance of the ``used`` components minus the identity."""
    if not len(used):
        return None

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(used) + 1, len(used) + 1))
        for batch in batches:
            w = np.asarray(batch["whitened"].flatten()).reshape(len(batch), -1)[:, used]
            w = np.hstack([np.ones((len(w), 1)), w])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.reshape(-1))],
                                         names=["cell", "value"])

    sums = np.zeros((len(used) + 1) ** 2)
    for cell, value in whitened.select("whitened").mapInArrow(add, "cell long, value double") \
            .groupBy("cell").agg(F.sum("value")).collect():
        sums[cell] = value
    sums = sums.reshape(len(used) + 1, -1) / n
    covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    return float(np.abs(covariance - np.eye(len(used))).max())


def whitened_vectors(vectors: DataFrame, most: int = 32, scale: int = 64, id_column: str = "vec_id",
                     column: str = "embedding") -> DataFrame:
    """The first ``most`` whitened components of every vector, one row each.

    An entry c counts as the integer x = floor(``scale`` * c). Components are unit
    eigenvectors of the covariance of x (divisor n), numbered from 1 by falling
    variance. Returns the id, ``component``, the number ``n`` of vectors, ``deviation``
    (the exact sum of (n * x - S)^2 over the dimensions, S being the sums of x; null
    beyond the range of a long), ``whitened`` (x minus its mean, projected on the component, over the
    root of its variance), ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened components is from the identity).

    Vectors that are null, empty, without an id or hold a null, non-finite or huge entry take
    no part, nor do those of another dimension than most (of equally common ones, the largest
    counts). A component without variance has null for ``whitened``; without any
    variance ``explained`` and ``identity_error`` are null too. Repeated rows count again.
    """
    schema = f"{id_column} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    whole = finite_vectors(vectors, id_column, column) \
        .withColumn("vector", F.transform("vector", lambda c: F.floor(c * scale).cast("double"))) \
        .where(F.forall("vector", lambda x: F.abs(x) < LARGEST))
    common = whole.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dim = common["dim"]
    whole = whole.where(F.size("vector") == dim)
    n, total, scatter = _scatter(whole, dim)
    roots = largest_roots(characteristic_polynomial(scatter), most)
    trace = sum(scatter[i][i] for i in range(dim))
    # The variance of x along a component is root / n^2.
    deviations = np.array([(root / (1 << UNIT)) ** 0.5 / n for root in roots])
    used = np.flatnonzero(deviations > 0)
    weights = unit_eigenvectors(scatter, roots) / np.where(deviations > 0, deviations, np.nan)
    small = n * LARGEST < 2**62

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(total, object)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                x = _matrix(part, dim).astype(np.int64)
                apart = x * n - sums.astype(np.int64) if small else x.astype(object) * n - sums
                if float(np.abs(apart).max()) ** 2 * dim < 2**62:
                    squares = pa.array((apart.astype(np.int64) ** 2).sum(axis=1))
                else:
                    squares = (apart.astype(object) ** 2).sum(axis=1)
                    squares = pa.array([int(v) if v < 2**63 else None for v in squares], pa.int64())
                w = (apart / n).astype(float) @ weights
                yield pa.RecordBatch.from_arrays([part["id"], squares, pa.array(list(w), pa.list_(pa.float64()))],
                                                 names=["id", "deviation", "whitened"])

    found = whole.mapInArrow(project, "id long, deviation long, whitened array<double>")
    shares = [root / (trace << UNIT) if trace else None for root in roots]
    explained = F.array(*(F.lit(s).cast("double") for s in shares))
    return (found.select(F.col("id").alias(id_column), "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(id_column, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"), explained[F.col("place")].alias("explained"),
                    F.lit(_identity_error(found, used, n)).cast("double").alias("identity_error")))
