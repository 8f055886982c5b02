"""Whitened principal components of vectors, from exact integer sums.

Components are scaled to whole numbers, so that sums over any number of tasks are exact in any order. Cross-covariances
follow from variances alone: the variance of the sum of two dimensions is that of each plus twice their
covariance. One pass adds up the dimensions, a second the squares of every centred dimension and of every sum of two;
what is left to the driver has one value per pair of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
#: Vectors whose squares are added up at once.
BLOCK_ROWS = 4096
#: Scaled components beyond this are cut to it, so that their squares can be added up.
LARGEST = 1 << 40
#: Largest deviation that is told apart.
MOST = 10 ** 38 - 1


def is_sound(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def scaled(vectors: pa.Array) -> np.ndarray:
    """Rows of whole numbers: ``SCALE`` times each component, rounded down, plus ``OFFSET``."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(flat, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1) + OFFSET


def _exact_sums(values: np.ndarray, squares: bool) -> list[int]:
    """Column sums of whole numbers, or of their squares, without overflow."""
    most = int(np.abs(values).max(initial=0))
    if (most ** 2 if squares else most) * max(1, len(values)) >= 1 << 63:
        values = values.astype(object)
    return [int(x) for x in (values * values if squares else values).sum(0)]


def _add_up(vectors: DataFrame, measure) -> list[int]:
    """Sums over all rows of the whole numbers that ``measure`` gives for a block of scaled vectors.

    Tasks pass on high and low halves, which Spark adds up as plain longs."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list[int] = []
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                found = measure(scaled(batch.column(0).slice(start, BLOCK_ROWS)))
                total = [a + b for a, b in zip(total, found)] if total else found
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int64()), pa.array([x >> 40 for x in total], pa.int64()),
                 pa.array([x & (1 << 40) - 1 for x in total], pa.int64())], ["place", "high", "low"])

    parts = vectors.mapInArrow(work, "place long, high long, low long")
    sums = parts.groupBy("place").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    return [(r["high"] << 40) + r["low"] for r in sorted(sums, key=lambda r: r["place"])]


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors: exact sums per dimension, and the components' directions by falling variance."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """Each dimension's mean, as the nearest whole number and n times the rest."""
        near = [(2 * s + self.n) // (2 * self.n) for s in self.sums]
        return np.array(near, np.int64), np.array([s - self.n * c for s, c in zip(self.sums, near)], np.int64)

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened components of scaled vectors."""
        near, rest = self.centre()
        return ((rows - near) - rest / self.n) @ self.directions / np.sqrt(self.values)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """For each scaled vector the sum over dimensions of (n * x - sum)^2, exact."""
        near, rest = self.centre()
        far = rows - near
        if max(int(np.abs(far).max(initial=0)), self.n) ** 2 * far.shape[1] >= 1 << 62:
            far, rest = far.astype(object), rest.astype(object)
        squares, crossed = ((far * x).sum(1).astype(object) for x in (far, rest))
        constant = sum(int(x) ** 2 for x in rest)
        return [int(self.n ** 2 * a - 2 * self.n * b + constant) for a, b in zip(squares, crossed)]


def covariances(n: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """Covariance matrix from the sums and sums of squares of d dimensions and of their d * (d - 1) / 2 pair sums.

    Numerators are whole numbers; each entry is rounded once."""
    d = len(sums)
    one, two = np.triu_indices(d, 1)
    scatter = [n * q - s * s for q, s in zip(squares[:d], sums)]
    out = np.diag([x / (n * n) for x in scatter])
    for i, j, q in zip(one.tolist(), two.tolist(), squares[d:]):
        out[i, j] = out[j, i] = (n * q - (sums[i] + sums[j]) ** 2 - scatter[i] - scatter[j]) / (2 * n * n)
    return out


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    return vectors.where(is_sound(F.col(vector_col)))


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn from every sound vector; None if there is none.

    Vectors have to have one length; if they don't, those of the most frequent one count (of several, the largest).
    Components without variance can't be whitened and are left out.
    """
    sound = _usable(vectors, vector_col)
    common = sound.groupBy(F.size(vector_col).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if common is None:
        return None
    d, n = common
    rows = sound.where(F.size(vector_col) == d).select(F.col(vector_col).cast("array<double>").alias("v"))
    sums = _add_up(rows, lambda x: _exact_sums(x, squares=False))
    near = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)

    def squares(x: np.ndarray) -> list[int]:
        x = x - near
        return _exact_sums(x, squares=True) + [q for i in range(d - 1) for q in _exact_sums(x[:, i:i + 1] + x[:, i + 1:], squares=True)]

    matrix = covariances(n, [s - n * int(c) for s, c in zip(sums, near)], _add_up(rows, squares))
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1], directions[:, ::-1]
    some = int((values[:components] > max(values[0], 0) * d * np.finfo(float).eps).sum())
    return Whitening(n, tuple(sums), values[:some].copy(), directions[:, :some].copy(), values[:some] / matrix.trace())


def identity_error(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured over all of them."""
    k = len(fitted.values)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                white = fitted.project(scaled(batch.column(0).slice(start, BLOCK_ROWS)))
                total += np.vstack([white.sum(0), white.T @ white])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int64()), pa.array(total.ravel())], ["place", "x"])

    rows = _usable(vectors, vector_col).where(F.size(vector_col) == len(fitted.sums)).select(
        F.col(vector_col).cast("array<double>").alias("v"))
    found = rows.mapInArrow(work, "place long, x double").groupBy("place").agg(F.sum("x").alias("x")).collect()
    total = np.array([r["x"] for r in sorted(found, key=lambda r: r["place"])]).reshape(k + 1, k) / fitted.n
    return float(np.abs(total[1:] - np.outer(total[0], total[0]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every sound vector of the fitted length: its id, ``deviation`` and ``whitened``, one value per component.

    ``deviation`` is exact: the sum over dimensions of (n * x - sum)^2, for scaled components x. Repeated rows and null ids
    are returned as they are; vectors that are null or empty, or hold a null or non-finite component, are left out.
    """
    kind = vectors.schema[id_col].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                rows = scaled(part.column(1))
                white = fitted.project(rows)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([min(x, MOST) for x in fitted.deviations(rows)], pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(ends, white.ravel())], ["id", "deviation", "whitened"])

    rows = _usable(vectors, vector_col).where(F.size(vector_col) == len(fitted.sums)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.mapInArrow(work, f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", id_col)


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        components: int = COMPONENTS) -> DataFrame:
    """One row per sound vector and component: id, component, n, deviation, whitened, explained, identity_error.

    Components are numbered from 1 by falling variance; ``explained`` is a component's share of all variance.
    A deviation beyond the range of a long is null. Without any sound vector, or without variance, there are no rows.
    """
    fitted = fit_whitening(vectors, vector_col, components)
    if fitted is None:
        fitted = Whitening(0, (), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    error = identity_error(vectors, fitted, vector_col) if len(fitted.values) else 0.0
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    rows = whiten(vectors, fitted, id_col, vector_col).select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        id_col, (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def whiten_embedding_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whitened components of all ``embeddings``."""
    return whitened_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
