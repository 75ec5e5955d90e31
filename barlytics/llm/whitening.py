"""Whitening embeddings: centred, rotated to their principal components, each with variance one.

The components come from a QR decomposition of the centred rows, not from their
covariance, whose small eigenvalues would drown in rounding. R is found by
shifted CholeskyQR: every pass over the rows adds up a Gram matrix in each task,
factors the sum, and makes the rows more orthogonal by solving with the factors
so far. The first factor is shifted, so it exists however close to dependent
the columns are. The singular values of the composed R are those of the rows.

Only matrices as wide and high as a vector is long leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 3
ROUNDING = np.finfo(np.float64).eps
# Components with a smaller share of the largest deviation are rounding errors.
LEAST_DEVIATION = 1e-10
# Rows handled at a time.
BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` found: the number of vectors, their sums, and components by falling variance.

    ``directions`` has one unit vector a column, ``variances`` its variance
    (divisor: the number of vectors), ``total_variance`` that of all directions.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    def apply(self, rows: np.ndarray, components: int | None = None) -> np.ndarray:
        return (rows - self.mean) @ self.directions[:, :components] / np.sqrt(self.variances[:components])


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            yield np.asarray(batch.column(0).slice(at, BLOCK).flatten(), dtype=np.float64).reshape(-1, width)


def gram(vectors: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the outer product of ``change(row)`` with itself.

    ``vectors`` has one column of arrays of ``width`` numbers. Each task sends
    one matrix; Spark adds them up entry by entry.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for block in _blocks(batches, width):
            rows = change(block)
            total = total + rows.T @ rows
        if np.ndim(total):
            lines = pa.array(list(total), type=pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), type=pa.int32()), lines], names=["line", "entries"])

    entries = vectors.mapInArrow(partial, "line int, entries array<double>").select("line", F.posexplode("entries").alias("place", "value"))
    summed = entries.groupBy("line", "place").agg(F.sum("value").alias("value")).toPandas()
    size = int(summed["line"].max()) + 1 if len(summed) else width
    out = np.zeros((size, size))
    out[summed["line"], summed["place"]] = summed["value"]
    return out


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the vectors of the most frequent length, the longer one if two are as frequent."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            lengths = np.asarray(batch.column(0).value_lengths())
            for length in np.unique(lengths).tolist():
                rows = np.asarray(batch.column(0).filter(pa.array(lengths == length)).flatten(), dtype=np.float64).reshape(-1, length)
                own = found.setdefault(length, [0, 0.0])
                own[0] += len(rows)
                own[1] = own[1] + rows.sum(axis=0)
        columns = [list(found), [n for n, _ in found.values()], [s for _, s in found.values()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, type=kind) for c, kind in zip(columns, (pa.int32(), pa.int64(), pa.list_(pa.float64())))], names=["length", "number", "sums"])

    parts = vectors.mapInArrow(partial, "length int, number long, sums array<double>")
    sums = parts.select("length", "number", F.posexplode("sums").alias("place", "value"))
    summed = sums.groupBy("length", "place").agg(F.sum("number").alias("number"), F.sum("value").alias("value"))
    # One length alone comes back, whatever lengths there are.
    best = summed.groupBy("length").agg(F.max("number").alias("number")).orderBy(F.desc("number"), F.desc("length")).first()
    if best is None:
        return 0, np.zeros(0)
    rows = summed.where(F.col("length") == best["length"]).toPandas().sort_values("place")
    return int(best["number"]), rows["value"].to_numpy()


def _factor(product: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = product; its diagonal is raised by ``shift``, or by more if there is no R else."""
    try:
        return np.linalg.cholesky(product + shift * np.eye(len(product))).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(product + (shift + 11 * len(product) * ROUNDING * np.trace(product)) * np.eye(len(product))).T


def fit_whitening(vectors: DataFrame, vector: str) -> Whitening:
    """Find mean and components of all usable vectors of the most frequent length.

    Directions in which the vectors don't vary are left out, so equal vectors,
    or none, have no components.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(vector).cast("array<double>").alias("vector"))
    count, sums = _sums(rows)
    width, factors = len(sums), []
    mean = sums / max(count, 1)
    rows = rows.where(F.size("vector") == width)

    def orthogonalised(block: np.ndarray) -> np.ndarray:
        centred = block - mean
        for factor in factors:
            centred = np.linalg.solve(factor.T, centred.T).T
        return centred

    total = 0.0
    for k in range(PASSES if width else 0):
        product = gram(rows, width, orthogonalised)
        trace = float(np.trace(product))
        if not trace:
            break
        total = total or trace
        shift = 11 * (count * width + width * (width + 1)) * ROUNDING * trace if k == 0 else 0.0
        factors = [*factors, _factor(product, shift)]
    if not factors:
        return Whitening(count, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    composed = np.eye(width)
    for factor in factors:
        composed = factor @ composed
    _, deviations, directions = np.linalg.svd(composed)
    kept = deviations > LEAST_DEVIATION * deviations[0]
    return Whitening(count, sums, directions[kept].T, deviations[kept] ** 2 / count, total / count)


def whiten(vector: Column, fitted: Whitening, components: int | None = None) -> Column:
    """Each vector's first ``components`` whitened coordinates, all by default.

    Null for vectors that are not usable or have another length than the fitted ones.
    """
    width = len(fitted.sums)

    def rotate(vectors: pa.Array) -> pa.Array:
        there = np.asarray(vectors.is_valid())
        rows = np.asarray(vectors.drop_null().flatten(), dtype=np.float64).reshape(-1, max(width, 1))
        out = iter(fitted.apply(rows, components)) if width else iter(())
        return pa.array([next(out) if x else None for x in there], type=pa.list_(pa.float64()))

    fits = usable(vector) & (F.size(vector) == width)
    return F.arrow_udf(rotate, "array<double>")(F.when(fits, vector.cast("array<double>")))


def identity_error(vectors: DataFrame, vector: str, fitted: Whitening, components: int | None = None) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity matrix."""
    width = len(fitted.sums)
    if not len(fitted.variances):
        return 0.0
    rows = vectors.where(usable(F.col(vector)) & (F.size(vector) == width)).select(F.col(vector).cast("array<double>").alias("vector"))
    # A column of ones makes the sums part of the product.
    product = gram(rows, width, lambda block: np.hstack([fitted.apply(block, components), np.ones((len(block), 1))])) / max(fitted.count, 1)
    means = product[-1, :-1]
    error = product[:-1, :-1] - np.outer(means, means) - np.eye(len(means))
    return float(np.abs(error).max(initial=0.0))
