"""Whitening of vectors: projections on the main axes of a table, each with variance 1.

The scatter of the centred vectors is factored by Cholesky with pivots. One-sided Jacobi rotations
then turn the factor's columns until they stand at right angles. Their squared lengths are the
eigenvalues of the scatter, and their directions its eigenvectors, so no eigenvalue is lost to
squaring the scatter again.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.vector_sums import extent, finite_vectors, scaled, summed

#: Factor that turns components into whole numbers.
SCALE = 64
COMPONENTS = 32


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = ``scatter``: lower triangular but for the order of its rows.

    Each step takes the dimension with the most variance left. It ends when only rounding is left,
    so L has as many columns as the scatter has rank.
    """
    left, columns = scatter.astype(float), []
    noise = len(scatter) * np.finfo(float).eps * np.trace(scatter)
    for _ in range(len(scatter)):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= noise:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        columns.append(column)
        left = left - np.outer(column, column)
        left[pivot], left[:, pivot] = 0.0, 0.0
    return np.array(columns).reshape(len(columns), len(scatter)).T


def rotated_to_right_angles(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal.

    A sweep meets every pair once, in rounds of disjoint pairs that are rotated together.
    """
    columns = np.c_[factor, np.zeros((len(factor), factor.shape[1] % 2))]
    half = columns.shape[1] // 2
    seats = np.arange(2 * half)
    for _ in range(most_sweeps):
        largest = 0.0
        for _ in range(2 * half - 1):
            a, b = seats[:half], seats[half:][::-1]
            one, two = columns[:, a], columns[:, b]
            squares, others, mixed = (one * one).sum(0), (two * two).sum(0), (one * two).sum(0)
            scale = np.sqrt(squares * others)
            turn = np.abs(mixed) > 1e-15 * scale
            largest = max(largest, float((np.abs(mixed)[turn] / scale[turn]).max(initial=0.0)))
            slope = (others - squares) / np.where(turn, 2 * mixed, 1.0)
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, a], columns[:, b] = cosine * (one - tangent * two), cosine * (two + tangent * one)
            seats = np.r_[seats[0], seats[-1], seats[1:-1]]
        if largest < 1e-14:
            break
    return columns


class Whitening(NamedTuple):
    """What was learned from ``n`` vectors: per dimension the ``sums`` of their whole numbers, the
    components as rows and their eigenvalues, largest first, and the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float

    def centred(self, vectors: pa.Array) -> np.ndarray:
        """Whole numbers less their mean. The mean's whole part goes first, which is exact."""
        whole = self.sums // max(self.n, 1)
        return scaled(vectors, SCALE, len(self.sums)) - whole - (self.sums - whole * self.n) / max(self.n, 1)

    def whitened(self, vectors: pa.Array) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from all ``vectors`` in two passes: sums first, then products of centred vectors.

    Directions without variance get no component, so there may be fewer than asked for.
    """
    n, wide = extent(vectors)
    sums = summed(vectors, lambda batch: scaled(batch, SCALE, wide).sum(0), (wide,), "long")
    found = Whitening(n, sums, np.zeros((0, wide)), np.zeros(0), 0.0)
    variance = summed(vectors, lambda batch: (x := found.centred(batch)).T @ x, (wide, wide)) / max(n, 1)
    columns = rotated_to_right_angles(pivoted_cholesky(variance))
    lengths = np.sqrt((columns ** 2).sum(0))
    best = [i for i in np.argsort(-lengths, kind="stable") if lengths[i] > 0][:components]
    return found._replace(components=(columns[:, best] / lengths[best]).T, eigenvalues=lengths[best] ** 2, total=float(np.trace(variance)))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors, whose mean is 0, and the identity."""
    size = len(fitted.eigenvalues)
    covariance = summed(vectors, lambda batch: (x := fitted.whitened(batch)).T @ x, (size, size)) / max(fitted.n, 1)
    return float(np.abs(covariance - np.eye(size)).max(initial=0.0))


def deviation(vector: Column, fitted: Whitening) -> Column:
    """Sum over the dimensions of (n * x - sum)^2, exact whatever the number of vectors."""
    n, whole = fitted.n, fitted.sums // max(fitted.n, 1)
    rest = fitted.sums - whole * n
    constant = sum(int(r) ** 2 for r in rest)

    def run(vectors: pa.Array) -> pa.Array:
        x = scaled(vectors, SCALE, len(whole)) - whole
        fits = n * (int(np.abs(x).max(initial=0)) + 1) * x.shape[1] < 1 << 63
        mixed = x @ rest if fits else x.astype(object) @ rest.astype(object)
        exact = (n * n * a - 2 * n * int(b) + constant for a, b in zip((x * x).sum(1).tolist(), mixed.tolist()))
        return pa.array(map(Decimal, exact), pa.decimal128(38))
    return F.arrow_udf(run, "decimal(38,0)")(vector)


def whiten(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Projections of all vectors on the ``components`` axes with the most variance, scaled to variance 1.

    Returns one row per vector and component: vec_id, component (from 1), n (vectors learned from),
    deviation (decimal, see ``deviation``), whitened, explained (the component's share of the total
    variance) and identity_error (how far the covariance of all results is from the identity, at most).
    Components count as floor(64 * x).

    Vectors that are NULL or hold a NULL or non-finite component are left out. Rows that repeat a
    vec_id, or have none, are vectors of their own. Shorter vectors are filled up with zeros, and
    components beyond 262,144 either way count as that. Directions without variance have no
    component, so a table of equal vectors, a single one or none gives no rows.
    """
    vectors = finite_vectors(rows, vector, F.col(vec_id).alias("vec_id"))
    fitted = fit_whitening(vectors, components)
    error = identity_error(vectors, fitted)

    def project(batch: pa.Array) -> pa.Array:
        values, size = fitted.whitened(batch), len(fitted.eigenvalues)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * size), pa.array(values.ravel()))

    explained = F.array(*(F.lit(float(e / fitted.total)) for e in fitted.eigenvalues)).cast("array<double>")
    done = vectors.select("vec_id", deviation(F.col("vector"), fitted).alias("deviation"),
                          F.posexplode(F.arrow_udf(project, "array<double>")("vector")).alias("place", "whitened"))
    return done.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
