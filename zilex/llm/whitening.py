"""Whitening of embeddings by shifted Cholesky QR.

The covariance is never formed from raw sums. Vectors are put on a grid of 1/64, so that
counts and sums are exact whole numbers; every row is centred with them before anything
is multiplied. Each distributed pass then forms the small Gram matrix of the rows, whose
shifted Cholesky factor R makes the rows nearly orthogonal by a triangular solve; repeating
this works even where one Gram matrix alone would lose the small variances. The product of
the factors has the singular values of all centred rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Steps of the grid per unit, and the largest grid value; entries beyond count as that.
STEPS = 64
LARGEST = 2**26
# Components kept at most.
COMPONENTS = 32
# Passes that orthogonalise; three reach full precision for any matrix of doubles.
PASSES = 3
# A component must have this share of the largest deviation; below lies rounding noise.
LEAST_SHARE = 1e-11
# Tasks that add up the matrices of all others.
ADDERS = 16


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))


def _grid(vectors: pa.Array, dims: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return np.clip(np.floor(STEPS * values), -LARGEST, LARGEST).astype(np.int64)


@dataclass
class Whitening:
    """What was learnt from ``n`` vectors: their sums on the grid, the principal
    ``components`` (unit columns, falling variance) with their ``variances`` and shares
    ``explained``, and how far the whitened vectors' covariance is from the identity."""

    n: int
    sums: np.ndarray
    factors: list[np.ndarray] = field(default_factory=list)
    components: np.ndarray | None = None
    variances: np.ndarray | None = None
    explained: np.ndarray | None = None
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (self.n * grid - self.sums) / self.n

    def orthogonal(self, grid: np.ndarray) -> np.ndarray:
        """The centred rows after solving for every factor so far."""
        rows = self.centred(grid).T
        for factor in self.factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ self.components / np.sqrt(self.variances)

    def deviations(self, grid: np.ndarray) -> pa.Array:
        """Squared distance of n times each row from the sums, exactly."""
        apart = self.n * grid - self.sums
        if np.abs(apart).max(initial=0) < 2**31 / apart.shape[1]:
            return pa.array((apart**2).sum(axis=1)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(int(d)) for d in (apart.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))


def _add_up(vectors: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part`` over all blocks of rows, each task adding up its own first.
    A few further tasks add those sums, so that the driver gets ``ADDERS`` of them."""

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(part(_grid(batch.column(0), dims)) for batch in batches if batch.num_rows)

    def add_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(
            np.array(total.values) for batch in batches for total in batch.column(0) if total.is_valid
        )

    kind = "array<bigint>" if part(np.zeros((1, dims), np.int64)).dtype == np.int64 else "array<double>"
    totals = vectors.mapInArrow(add_rows, f"total {kind}").repartition(ADDERS).mapInArrow(add_totals, f"total {kind}")
    rows = totals.toArrow().column(0)
    return sum(np.array(total.values) for total in rows) if len(rows) else None


def _total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for part in parts:
        total = part if total is None else total + part
    if total is not None:
        offsets = pa.array([0, len(total)], pa.int32())
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(total))], ["total"])


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learns the whitening of all usable vectors of the table.

    Vectors with null or non-finite entries are left out, as are those of another length
    than most. Directions without variance have no component, so there may be fewer than
    asked for. None if no vector is usable.
    """
    vectors = vectors.select(F.col(vector_col).alias("v")).where(usable(F.col("v")))
    usual = vectors.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if usual is None:
        return None
    dims = usual["dims"]
    vectors = vectors.where(F.size("v") == dims)
    counts = _add_up(vectors, dims, lambda x: np.append(x.sum(axis=0), len(x)))
    model = Whitening(int(counts[-1]), counts[:-1])

    def gram(rows: np.ndarray) -> np.ndarray:
        return (rows.T @ rows).ravel()

    while True:
        inner = _add_up(vectors, dims, lambda x: gram(model.orthogonal(x))).reshape(dims, dims)
        if len(model.factors) == PASSES or (model.factors and np.abs(inner - np.eye(dims)).max() < 1e-6):
            break
        shift = 10 * dims * np.finfo(float).eps * max(np.trace(inner), 0.5)
        model.factors.append(np.linalg.cholesky(inner + shift * np.eye(dims)).T)
    lengths, turned = np.linalg.eigh(inner)
    root = turned * np.sqrt(np.maximum(lengths, 0)) @ turned.T
    for factor in reversed(model.factors):
        root = root @ factor
    _, deviations, directions = np.linalg.svd(root)
    kept = int(np.sum(deviations[:components] > LEAST_SHARE * max(deviations[0], 1e-9)))
    model.components = directions[:kept].T
    model.variances = deviations[:kept] ** 2 / model.n
    model.explained = deviations[:kept] ** 2 / max(np.sum(deviations**2), np.finfo(float).tiny)
    model.factors = []
    if kept:
        totals = _add_up(vectors, dims, lambda x: np.append(gram(w := model.whitened(x)), w.sum(axis=0)))
        means = totals[kept * kept :] / model.n
        covariance = totals[: kept * kept].reshape(kept, kept) / model.n - np.outer(means, means)
        model.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """The rows with a usable vector, with ``whitened`` (one value per component) and
    ``deviation`` (the sum over dimensions of (n * x - S)^2, with x on the grid and S its
    sums). Columns of these names are replaced."""
    dims = len(model.sums)
    learnt = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            grid = _grid(batch, dims)
            values = learnt.value.whitened(grid)
            ends = pa.array(np.arange(len(grid) + 1) * values.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
            yield pa.StructArray.from_arrays([learnt.value.deviations(grid), lists], ["deviation", "whitened"])

    both = F.arrow_udf(project, "deviation decimal(38,0), whitened array<double>")
    return (
        vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) == dims))
        .withColumn("whitened", both(vector_col))
        .withColumns({"deviation": F.col("whitened.deviation"), "whitened": F.col("whitened.whitened")})
    )
