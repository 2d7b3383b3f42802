"""Whitening embedding vectors along their strongest principal components.

Spark reduces the vectors to one covariance matrix, whose size depends on the
number of dimensions only.  Its eigenvectors come from spectral
divide-and-conquer: the polar factor of the matrix less a shift tells the
directions above the shift from those below it, and each side is split again
until single directions remain.  Polar factors come from the dynamically
weighted Halley iteration on QR factors (QDWH).  The few components then travel to
all tasks, which project the vectors in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import with_value
from cadenza.operators.keys import stage
from cadenza.sources.tables import read_input

EPS = float(np.finfo(np.float64).eps)
# Vectors are compared and summed as whole multiples of 1 / STEPS.
STEPS = 256


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its sign, with eigenvalues 1 and -1."""
    x, identity = a / np.linalg.norm(a), np.eye(len(a))
    # A lower bound of the singular values of x; it rises to 1 within a few steps.
    low = EPS
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        weight = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.concatenate((np.sqrt(c) * x, identity)))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:len(a)] @ q[len(a):].T
        change, x = np.linalg.norm(new - x), (new + new.T) / 2
        low = min(1.0 - EPS, low * (weight + b * square) / (1 + c * square))
        if change < len(a) * EPS ** 0.5 and low > 1 - 1e-8:
            break
    return x


def split_spectrum(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the directions above and below a shift; None if all eigenvalues are equal.

    The mean eigenvalue lies between the smallest and the largest.  If it happens
    to be an eigenvalue itself, the polar factor is no sign, and another shift is
    tried.
    """
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if n == 1 or spread <= 8 * EPS * scale:
        return None
    random = np.random.default_rng(0).standard_normal((n, n))
    for nudge in (0.0, 0.11, -0.13, 0.29, -0.31, 0.53, -0.57):
        above = (polar_factor(a - (mean + nudge * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(above))
        if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-10 * n:
            start, _ = np.linalg.qr(above @ random[:, :rank])
            basis, _ = np.linalg.qr(above @ start, mode="complete")
            return basis[:, :rank], basis[:, rank:]
    return None


def principal_components(a: np.ndarray, wanted: int, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """At least ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = scale or float(np.linalg.norm(a))
    bases = split_spectrum(a, scale)
    if bases is None:
        return np.diag(a).copy(), np.eye(len(a))
    values, vectors = [], []
    for basis in bases:
        if sum(map(len, values)) < wanted:
            inner = basis.T @ a @ basis
            found, inside = principal_components((inner + inner.T) / 2, wanted - sum(map(len, values)), scale)
            values.append(found)
            vectors.append(basis @ inside)
    return np.concatenate(values), np.concatenate(vectors, axis=1)


@dataclass(frozen=True)
class Whitening:
    """What the fit found: ``projection`` has a column per component, scaled to unit variance."""

    count: int
    sums: list[int]
    explained: list[float]
    projection: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.count for s in self.sums])


def _matrix(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    return batch.column(name).flatten().to_numpy().reshape(len(batch), -1).astype(np.float64)


def _products(mean: np.ndarray, projection: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((projection.shape[1],) * 2)
        for batch in batches:
            centred = (_matrix(batch) - mean) @ projection
            total += centred.T @ centred
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["i", "j", "v"])
    return run


def covariance(fit: DataFrame, count: int, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The covariance of ``fit`` after projection, with divisor ``count``; tasks send one matrix each."""
    sums = fit.mapInArrow(_products(mean, projection), "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    out = np.zeros((projection.shape[1],) * 2)
    for row in sums.collect():
        out[row["i"], row["j"]] = row["v"] / count
    return (out + out.T) / 2


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, x): vectors in whole steps, without those that are NULL, empty or hold a NULL, NaN or infinity."""
    entry = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(entry, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))) & ~F.isnan(c))
    return table.where(F.coalesce(finite, F.lit(False)) & (F.size(entry) > 0)).select(
        "vec_id", F.transform(entry, lambda c: F.floor(c * STEPS).cast("bigint")).alias("x"))


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on each distinct ``x`` of ``vectors`` once, so that copies do not weigh more; None without vectors.

    All vectors must have the same length.  Components along which the vectors do not vary are left out,
    so there can be fewer than ``components``.
    """
    fit = stage(vectors.select("x").distinct(), "distinct-vectors")
    width = fit.agg(F.min(F.size("x")), F.max(F.size("x")), F.count(F.lit(1))).first()
    if not width[2]:
        return None
    if width[0] != width[1]:
        raise ValueError(f"vectors have between {width[0]} and {width[1]} entries")
    # One row of sums, as wide as a vector.
    sums = [int(s) for s in fit.agg(*[F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(width[0])]).first()]
    mean = np.array([s / width[2] for s in sums])
    matrix = covariance(fit, width[2], mean, np.eye(width[0]))
    values, axes = principal_components(matrix, components)
    total = float(np.trace(matrix))
    kept = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > len(matrix) * EPS * total]
    projection = axes[:, kept] / np.sqrt(values[kept])
    error = np.abs(covariance(fit, width[2], mean, projection) - np.eye(len(kept))).max(initial=0.0) if kept else 0.0
    return Whitening(width[2], sums, [float(values[i]) / total for i in kept], projection, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (vec_id, x) with ``whitened``: an entry per component, of mean 0 and variance 1 over the fit."""
    mean, projection = model.mean, model.projection

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = (_matrix(batch) - mean) @ projection
            starts = pa.array(np.arange(len(batch) + 1) * out.shape[1], pa.int32())
            column = pa.ListArray.from_arrays(starts, pa.array(out.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("x"), column], ["vec_id", "x", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(run, f"vec_id {dict(vectors.dtypes)['vec_id']}, x array<bigint>, whitened array<double>")


def _deviation(x: Column, model: Whitening) -> Column:
    """Squared distance of ``x`` from the mean in exact whole numbers, times the squared count; NULL beyond 64 bits."""
    sums = F.array(*[F.lit(s) for s in model.sums])
    parts = F.zip_with(x, sums, lambda c, s: F.try_subtract(F.try_multiply(c, F.lit(model.count).cast("bigint")), s))
    return F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, p: F.try_add(total, F.try_multiply(p, p)))


def whitening_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """A row per usable embedding and component, with the fit's figures; repeated rows are all returned."""
    vectors = usable_vectors(read_input(spark, input_dir, "embeddings"))
    model = fit_whitening(vectors)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None or not model.explained:
        return spark.createDataFrame([], schema)
    rows = whiten(vectors, model).select("vec_id", _deviation(F.col("x"), model).alias("deviation"),
                                         F.posexplode("whitened").alias("place", "whitened"))
    explained = with_value(F.array(*[F.lit(e) for e in model.explained]), lambda e: F.get(e, F.col("place")))
    return rows.select("vec_id", (F.col("place") + 1).cast("int").alias("component"),
                       F.lit(model.count).cast("bigint").alias("n"), "deviation", "whitened",
                       explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
