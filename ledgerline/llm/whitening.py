"""Whitening: embeddings in uncorrelated directions of variance 1.

The covariance of all vectors is summed up on the executors.  Its eigenvectors
are first solved in single precision and then corrected by the iterations of
Ogita and Aishima, which are matrix products in higher precision.  Eigenvalues
too close together for these are told apart by solving for their vectors alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import matrix

#: Vectors multiplied at a time.
BLOCK_ROWS = 8192
MOST_CORRECTIONS = 30
#: Part of the total variance below which a direction counts as having none.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors: their number and sums, and the directions (columns) with their variances, the largest first."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean.  Of whole numbers, the difference is exact up to its last division."""
        return (vectors * self.rows - self.sums) / self.rows

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)


def fixed_point(vector: Column, steps: int, shift: int = 0) -> Column:
    """A vector's components as whole numbers: steps of 1/``steps``, rounded down, plus ``shift``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps) + F.lit(shift).cast("long"))


def eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and the unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = np.abs(symmetric).max(initial=0) or 1
    a = np.asarray(symmetric, np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    enough = 4 * len(a) * np.finfo(np.longdouble).eps
    for _ in range(MOST_CORRECTIONS):
        apart = np.eye(len(a)) - x.T @ x
        inner = x.T @ a @ x
        inner = (inner + inner.T) / 2  # else its rounding errors, divided by small gaps, make vectors lean to each other
        values = np.diag(inner) / (1 - np.diag(apart))
        error = np.linalg.norm((inner - np.diag(values)).astype(np.float64)) + np.linalg.norm(apart.astype(np.float64))
        if error <= enough:
            break
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= 2 * error
        x = x + x @ np.where(close, apart / 2, (inner + values * apart) / np.where(close, 1, gaps))
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        for group in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(values) > 2 * error) + 1):
            if len(group) > 1:
                own = x[:, group]
                # Less their mean, the eigenvalues of the group are no longer close for their size.
                part = own.T @ a @ own - values[group].mean() * (own.T @ own)
                turn = np.linalg.eigh(part.astype(np.float64))[1].astype(np.longdouble)
                x[:, group] = own @ (turn @ (3 * np.eye(len(group)) - turn.T @ turn) / 2)
    order = np.argsort(-values)
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(0))
    return (values[order] * size).astype(np.float64), x.astype(np.float64)


def _added(vectors: DataFrame, make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of the matrices that ``make`` makes of blocks of the vectors (the only column); None without any."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = make(matrix(batch.column(0).slice(start, BLOCK_ROWS)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        return pa.table({"row": parts["row"][:1], "sums": pa.array([matrix(parts["sums"].combine_chunks()).sum(0)], pa.list_(pa.float64()))})

    kinds = "row long, sums array<double>"
    found = vectors.mapInArrow(of_partition, kinds).groupBy("row").applyInArrow(add, kinds).toArrow().sort_by("row")
    return matrix(found["sums"].combine_chunks()) if found.num_rows else None


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of all ``vectors``, a table of one column with equally long vectors; None without any.

    Vectors of whole numbers (see :func:`fixed_point`) are summed up without
    error while no sum exceeds 2**53, whatever the order.  The covariance has
    the number of vectors as its divisor.  Only its ``components`` largest
    eigenvalues are kept, and none that is 0 but for rounding.
    """
    found = _added(vectors, lambda x: np.append(x.sum(0), len(x))[None])
    if found is None:
        return None
    rows, sums = int(found[0, -1]), found[0, :-1]
    # Whole numbers stay whole less a whole number; what remains of the mean is taken off the products' sum.
    middle = np.rint(sums / rows)
    rest = ((sums - middle * rows) / rows).astype(np.longdouble)
    covariance = _added(vectors, lambda x: (x - middle).T @ (x - middle)).astype(np.longdouble) / rows - np.outer(rest, rest)
    total = float(np.trace(covariance))
    values, directions = eigenvectors(covariance)
    kept = np.flatnonzero(values > NO_VARIANCE * total)[:components]
    return Whitening(rows, sums, directions[:, kept], values[kept], total)


def whitened(vector: Column, whitening: Whitening) -> Column:
    """A vector less the mean, along each direction, in standard deviations; the vector must not be null."""

    @F.arrow_udf("array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        return pa.array(list(whitening.apply(matrix(vectors))), pa.list_(pa.float64()))

    return apply(vector)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """The largest difference between the covariance of all whitened ``vectors`` (the only column) and the identity matrix."""

    def sums(x: np.ndarray) -> np.ndarray:
        x = whitening.apply(x)
        return np.vstack([x.T @ x, x.sum(0)])

    found = _added(vectors, sums) / whitening.rows
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(found) - 1)).max(initial=0))
