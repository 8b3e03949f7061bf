"""Whitening of embeddings along their principal components.

Each task reduces its centred vectors to one triangular factor, block by block,
and the factors are stacked and reduced again until one is left. Its singular
values and vectors give the directions; no matrix ever holds more than a block
of vectors, and no covariance is formed, which would square the rounding errors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bidiagonal import bidiagonalise, right_vectors, squared_singular_values
from tidewater.llm.tables import stored
from tidewater.llm.vectors import matrix, most_components, usable_vectors
from tidewater.session import read_table

BLOCK_VALUES = 1 << 20
FACTORS_AT_ONCE = 32
EXACT_LONG = 2**62
LARGEST = 2**63 - 1
# Directions whose variance is below this part of the largest hold rounding errors only.
LEAST_VARIANCE = 1e-20


@dataclass
class Whitening:
    """A fitted whitening: the number of vectors and their sums, variances from the largest, unit directions as columns."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows along the directions, each scaled to variance 1."""
        return (rows - self.sums / max(self.n, 1)) @ self.directions / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """The exact sum of ``(n x - sum)^2`` over the dimensions of whole-number rows, held at the largest long."""
        sums = self.sums.tolist()
        largest = self.n * int(np.abs(rows).max(initial=0)) + max((abs(s) for s in sums), default=0)
        if largest * largest * max(1, rows.shape[1]) < EXACT_LONG:
            apart = self.n * rows.astype(np.int64) - self.sums
            return np.einsum("ij,ij->i", apart, apart)
        return np.array([min(LARGEST, sum((self.n * int(x) - s) ** 2 for x, s in zip(row, sums))) for row in rows.tolist()], np.int64)


def whole_vectors(rows: DataFrame, scale: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(id, x array<long>)`` with ``floor(scale * component)``; unusable vectors are left out, shorter ones end in zeros."""
    vectors = usable_vectors(rows, id_column, vector_column)
    dimensions = most_components(vectors)
    whole = F.transform("vector", lambda c: F.floor(c * F.lit(float(scale))).cast("long"))
    padded = F.when(F.size("vector") < dimensions, F.concat(whole, F.array_repeat(F.lit(0).cast("long"), dimensions - F.size("vector")))).otherwise(whole)
    return vectors.select("id", padded.alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    size = max(1, BLOCK_VALUES // dimensions)
    for batch in batches:
        for at in range(0, len(batch), size):
            yield matrix(batch.column(0)[at : at + size], dimensions)


def _triangular(rows: DataFrame, centre: np.ndarray) -> np.ndarray:
    """The triangular factor of all ``rows (x)`` less ``centre``.

    Every task leaves one factor. While they are many, tasks reduce them in
    groups, so the driver gets ``FACTORS_AT_ONCE`` small matrices at most.
    """
    dimensions = len(centre)

    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, dimensions))
        for block in blocks:
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_arrays([pa.array([factor.tobytes()], pa.binary())], ["factor"])

    whole = lambda batches: (np.frombuffer(f.as_buffer()).reshape(-1, dimensions) for b in batches for f in b.column(0))
    factors = stored(rows.select("x").mapInArrow(lambda batches: reduce(b - centre for b in _blocks(batches, dimensions)), "factor binary"), "factors")
    while (count := factors.count()) > FACTORS_AT_ONCE:
        dealt = factors.repartition(math.ceil(count / FACTORS_AT_ONCE))
        factors = stored(dealt.mapInArrow(lambda batches: reduce(whole(batches)), "factor binary"), "factors")
    found = [np.frombuffer(r.factor).reshape(-1, dimensions) for r in factors.collect()]
    last = np.linalg.qr(np.vstack([np.zeros((dimensions, dimensions)), *found]), mode="r")
    return last


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Fit the ``components`` directions of largest variance to all of ``vectors (x array<long>)``.

    Vectors without any variance in common leave fewer directions, or none.
    """
    width = F.max(F.size("x"))
    n, dimensions = vectors.agg(F.count("*"), width).first()
    if not n:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = np.zeros(dimensions, np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimensions, np.int64)
        for batch in batches:
            total += batch.column(0).flatten().to_numpy().reshape(-1, dimensions).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), pa.array(total)], ["dimension", "total"])

    for r in vectors.select("x").mapInArrow(add, "dimension long, total long").groupBy("dimension").agg(F.sum("total").alias("total")).collect():
        sums[r.dimension] = r.total
    a, b, turned = bidiagonalise(_triangular(vectors, sums / n))
    squares = squared_singular_values(a, b)
    kept = squares[:components][squares[:components] > LEAST_VARIANCE * max(squares[0], 1.0)]
    return Whitening(n, sums, kept / n, turned @ right_vectors(a, b, kept), float(squares.sum()) / n)


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """The largest absolute entry of the covariance of the whitened ``vectors (x)`` minus the identity."""
    k, dimensions = len(fit.variances), len(fit.sums)
    if not k:
        return 0.0

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for block in _blocks(batches, dimensions):
            white = np.column_stack([np.ones(len(block)), fit.apply(block)])
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    total = np.zeros((k + 1) ** 2)
    for r in vectors.select("x").mapInArrow(moments, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[r.place] = r.total
    total = total.reshape(k + 1, k + 1) / fit.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``(id, component, deviation, whitened)`` for each of ``vectors (id, x)`` and direction, numbered from 1.

    ``deviation`` is the exact squared distance from the mean, times ``n^2``.
    Rows that share an id are whitened one by one.
    """
    k, dimensions = len(fit.variances), len(fit.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, BLOCK_VALUES // max(1, dimensions))
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                rows = part.column(1).flatten().to_numpy().reshape(-1, dimensions)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.repeat(np.arange(len(part)), k))),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                        pa.array(np.repeat(fit.deviations(rows), k)),
                        pa.array(fit.apply(rows).ravel()),
                    ],
                    ["id", "component", "deviation", "whitened"],
                )

    return vectors.select("id", "x").mapInArrow(run, "id long, component int, deviation long, whitened double")


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """Every embedding along the four directions of largest variance, each scaled to variance 1.

    Copies count once in the fit. Each row also says how much of the total
    variance its component explains, and how far the whitened vectors'
    covariance is from the identity.
    """
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), 256)
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, components)
    share = F.get(F.lit((fit.variances / (fit.total_variance or 1.0)).tolist()).cast("array<double>"), F.col("component") - 1)
    return whiten(vectors, fit).select(
        F.col("id").alias("vec_id"),
        "component",
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        share.alias("explained"),
        F.lit(identity_error(distinct, fit)).alias("identity_error"),
    )
