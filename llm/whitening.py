"""Whitening of embeddings by spectral divide and conquer.

The covariance is split into invariant subspaces: the polar factor of the covariance
less a shift has the eigenvalues +1 above the shift and -1 below it, which gives the
projectors onto both sides.  A side is split again until single components are left;
sides without a wanted component are left whole.  The polar factor comes from the
dynamically weighted Halley iteration in its QR form.

Entries are rounded down to fixed point, so counts, sums and deviations are exact.
Spark works them and the covariance out over all distinct vectors; the driver holds
matrices as wide as a vector is long.  Mean and components are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harbor.session import run_dir

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    unit = np.eye(len(a))
    x = a / np.linalg.norm(a)
    low = _EPS / len(a)  # below the smallest singular value; the iteration raises it to 1
    while True:
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.concatenate((np.sqrt(wc) * x, unit)))
        after = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        after = (after + after.T) / 2
        change, x = np.linalg.norm(after - x), after
        low = min(low * (wa + wb * low ** 2) / (1 + wc * low ** 2), 1.0)
        if 1 - low <= 10 * _EPS and change <= (5 * _EPS) ** (1 / 3):
            return x


def _basis(projector: np.ndarray, size: int) -> np.ndarray:
    """Orthonormal columns that span what a projector of rank ``size`` keeps."""
    columns = np.random.default_rng(size).normal(size=(len(projector), size))
    for _ in range(2):
        columns, _ = np.linalg.qr(projector @ columns)
    return columns


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the subspaces of ``a`` above and below a shift; None where all
    eigenvalues are equal but for rounding."""
    size = len(a)
    unit, mean = np.eye(size), np.trace(a) / size
    spread = np.linalg.norm(a - mean * unit) / np.sqrt(size)
    if spread <= 10 * size * _EPS * np.linalg.norm(a):
        return None
    # The mean lies between the outermost eigenvalues; where it meets one, it is moved,
    # each time less and to the other side.
    for turn in range(2 * size + 20):
        move = 0.3 * spread * (-1) ** turn / turn if turn else 0.0
        upper = (unit + polar_factor(a - (mean + move) * unit)) / 2
        rank = round(np.trace(upper))
        if 0 < rank < size and np.linalg.norm(upper @ upper - upper) <= 1e-13 * size:
            return _basis(upper, rank), _basis(unit - upper, size - rank)
    raise ArithmeticError("no shift splits the eigenvalues")


def principal_components(a: np.ndarray, wanted: int) -> np.ndarray:
    """Unit eigenvectors of the ``wanted`` largest eigenvalues of a symmetric matrix, as
    columns by falling eigenvalue."""
    sides = _split(a) if len(a) > 1 else None
    if sides is None:
        return np.eye(len(a))[:, :wanted]
    found: list[np.ndarray] = []
    for side in sides:
        if wanted > 0:
            found.append(side @ principal_components(side.T @ a @ side, wanted))
            wanted -= found[-1].shape[1]
    return np.concatenate(found, axis=1)


@dataclass
class Whitening:
    """``count`` distinct vectors with ``sums`` per entry; ``components`` are unit
    columns with their ``variances`` and ``explained`` shares of the whole variance."""

    steps: int
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.count) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (count * x - sums) ** 2 per row; None where it exceeds 64 bits."""
        most = float(self.count) * np.abs(x).max(initial=0) + float(np.abs(self.sums).max(initial=0))
        if most ** 2 * x.shape[1] < 2.0 ** 62:
            return ((self.count * x - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((self.count * x.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [v if v < 1 << 63 else None for v in exact]


def fixed_point(vector: Column, steps: int) -> Column:
    """The entries in units of 1 / ``steps``, rounded down; null for a vector that is null
    or empty or has a null or non-finite entry."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when((F.size(vector) > 0) & ~bad, F.transform(
        vector, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of what ``measure`` gives for a batch (a flat array).  Each
    task adds up its own; the driver gets one value per place of the array."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = (vectors.mapInArrow(run, f"place bigint, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).collect())
    return np.array([r.value for r in sorted(rows)])


def _covariance(vectors: DataFrame, count: int, mean: np.ndarray,
                project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def products(x: np.ndarray) -> np.ndarray:
        centred = project(x) - mean
        return (centred.T @ centred).ravel()

    return _total(vectors, products, "double").reshape(len(mean), -1) / count


def fit(embeddings: DataFrame, vector: str = "embedding", wanted: int = 4, steps: int = 256) -> Whitening | None:
    """The ``wanted`` strongest components of all distinct vectors, each counted once.
    Directions without variance have no component.  None if no vector is usable."""
    spark, folder = embeddings.sparkSession, run_dir(embeddings.sparkSession, "whitening")
    embeddings.select(fixed_point(F.col(vector), steps).alias("x")).dropna().distinct().write.parquet(folder)
    vectors = spark.read.parquet(folder)
    count = vectors.count()
    if not count:
        return None
    sums = _total(vectors, lambda x: x.sum(axis=0), "bigint")
    covariance = _covariance(vectors, count, sums / count, lambda x: x)
    covariance = (covariance + covariance.T) / 2
    components = principal_components(covariance, wanted)
    variances = np.einsum("ik,ij,jk->k", components, covariance, components)
    real = variances > len(covariance) * _EPS * np.trace(covariance)
    model = Whitening(steps, count, sums, components[:, real], variances[real],
                      variances[real] / max(np.trace(covariance), _EPS))
    if real.any():
        mean = _total(vectors, lambda x: model.whiten(x).sum(axis=0), "double") / count
        model.identity_error = float(np.abs(_covariance(vectors, count, mean, model.whiten) - np.eye(len(mean))).max())
    return model


def whiten(embeddings: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows with a usable vector, with ``whitened`` (one value per component) and
    ``deviation`` (squared distance from the mean, times the squared count of vectors)."""
    shared = embeddings.sparkSession.sparkContext.broadcast(model)  # a few values per entry of a vector

    @F.pandas_udf("whitened array<double>, deviation bigint")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            x = np.stack(vectors) if len(vectors) else np.zeros((0, len(shared.value.sums)), dtype=np.int64)
            yield pd.DataFrame({"whitened": list(shared.value.whiten(x)),
                                "deviation": pd.array(shared.value.deviations(x), dtype="Int64")})

    rows = embeddings.withColumn("_x", fixed_point(F.col(vector), model.steps)).where("_x is not null")
    # Not to be run again by a filter on the result.
    return (rows.withColumn("_x", found.asNondeterministic()("_x")).withColumns(
        {"whitened": F.col("_x.whitened"), "deviation": F.col("_x.deviation")}).drop("_x"))
