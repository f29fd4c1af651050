"""Whitened embeddings: uncorrelated components of variance one, the strongest first.

The covariance is summed over all rows. Its leading eigenvectors come from
contour integration: solving shifted systems around an interval of eigenvalues
projects random vectors onto exactly the eigenvectors of that interval, and the
signs of elimination pivots tell how many there must be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import equal_vectors, matrix, sum_of_batches

SEED = 17
#: Points of the half circle at which shifted systems are solved.
NODES = 8
#: Eigenvalues below this share of their sum are rounding errors of zero.
NOTHING = 1e-12
PASSES = 60


def eigenvalues_above(covariance: np.ndarray, bound: float) -> int:
    """How many eigenvalues exceed ``bound``: the positive pivots of a symmetric elimination.

    Pivots are the largest entries: a diagonal one, or a pair of rows, which
    then has one eigenvalue of either sign.
    """
    rest = covariance - bound * np.eye(len(covariance))
    count = 0
    while len(rest):
        size = np.abs(rest)
        i, j = np.unravel_index(size.argmax(), size.shape)
        k = size.diagonal().argmax()
        if not size[i, j]:
            break
        pivot = [k] if size[k, k] >= 0.64 * size[i, j] else [i, j]
        count += len(pivot) == 2 or rest[k, k] > 0
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return int(count)


def eigenpairs_between(covariance: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between two bounds, largest first, and their unit eigenvectors as columns.

    Raises ArithmeticError unless exactly as many are found as pivots count.
    """
    size = len(covariance)
    expected = eigenvalues_above(covariance, low) - eigenvalues_above(covariance, high)
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    around = (high - low) / 2 * np.exp(0.5j * np.pi * (1 + nodes))
    basis = np.random.default_rng(SEED).normal(size=(size, min(size, 2 * expected + 4)))
    best = np.inf
    for _ in range(PASSES):
        solved = np.linalg.solve(((low + high) / 2 + around)[:, None, None] * np.eye(size) - covariance, basis)
        inside = np.linalg.qr(((weights * around)[:, None, None] * solved).real.sum(axis=0))[0]
        values, turned = np.linalg.eigh(inside.T @ covariance @ inside)
        basis = inside @ turned
        found = np.flatnonzero((values > low) & (values <= high))[::-1]
        pairs = values[found], basis[:, found]
        error = np.abs(covariance @ pairs[1] - pairs[1] * pairs[0]).max(initial=0) / high
        if len(found) == expected and error < 1e-11 and error >= best / 2:  # rounding errors are left
            return pairs
        best = min(best, error) if len(found) == expected else np.inf
    raise ArithmeticError(f"found {len(found)} of {expected} components")


def leading_eigenpairs(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors; fewer if the others are zero."""
    total = np.trace(covariance)
    count = min(count, eigenvalues_above(covariance, NOTHING * total)) if total > 0 else 0
    if not count:
        return np.zeros(0), np.zeros((len(covariance), 0))
    low, high, top = NOTHING * total, 1.001 * total, 1.001 * total
    while high - low > 0.01 * high:  # the last one wanted lies between
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(covariance, middle) >= count else (low, middle)
    while not eigenvalues_above(covariance, (low + top) / 2):
        top = (low + top) / 2
    values, vectors = eigenpairs_between(covariance, low, top)
    return values[:count], vectors[:, :count]


@dataclass
class Whitening:
    """A fitted whitening; a few numbers per dimension and component, whatever the data size.

    ``explained`` is each component's share of the total variance.
    ``identity_error`` is the largest entry by which the covariance of all
    whitened rows differs from the identity.
    """

    scale: int
    shift: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def wide(self, vectors: np.ndarray) -> np.ndarray:
        """n times the distance of every component from its mean, exactly."""
        return self.n * whole(vectors, self.scale, self.shift) - self.sums

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.wide(vectors) / self.n @ self.axes

    def apply(self, vector: Column) -> Column:
        """``whitened``, an array of the components, and ``deviation``: the squared distance from the mean, times n^2, exactly."""

        @F.arrow_udf("struct<whitened: array<double>, deviation: decimal(38,0)>")
        def applied(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                vectors = matrix(batch) if len(batch) else np.zeros((0, len(self.sums)))
                squares = (self.wide(vectors).astype(object) ** 2).sum(axis=1)  # exceeds 64 bits for many rows
                columns = [
                    pa.array(self.project(vectors).tolist(), pa.list_(pa.float64())),
                    pa.array([Decimal(int(square)) for square in squares], pa.decimal128(38, 0)),
                ]
                yield pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

        return applied(vector)


def whole(vectors: np.ndarray, scale: int, shift: int) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64) + shift


def fit_whitening(
    vectors: DataFrame, components: int, scale: int, shift: int = 0, vector_col: str = "embedding"
) -> tuple[DataFrame, Whitening | None]:
    """Fit the strongest ``components`` directions on all vectors.

    Components of vectors are taken as integers, floor(scale * x) + shift, so
    that means are exact. Returns the rows that take part, with all their
    columns, and the fitted whitening, or None without rows. Vectors that are
    null, empty, hold null or non-finite components or have another length
    than most take no part. Directions without variance are left out, so few
    or equal rows give fewer components. Only sums reach the driver, with one
    number for each pair of dimensions at most.
    """
    kept, length = equal_vectors(vectors, F.col(vector_col))
    if not length:
        return kept, None

    def first_sums(batch: np.ndarray) -> np.ndarray:
        return np.insert(whole(batch, scale, shift).sum(axis=0), 0, len(batch))

    n, *sums = sum_of_batches(kept, F.col(vector_col), first_sums).tolist()
    plain = Whitening(scale, shift, n, np.array(sums), np.eye(length), np.ones(0))

    def products(fitted: Whitening):
        def of_batch(batch: np.ndarray) -> np.ndarray:
            centred = fitted.project(batch)
            return np.vstack([centred.sum(axis=0), centred.T @ centred]).ravel()

        total = sum_of_batches(kept, F.col(vector_col), of_batch).reshape(-1, fitted.axes.shape[1]) / n
        return total[1:] - np.outer(total[0], total[0])  # what rounding leaves of the mean

    covariance = products(plain)
    values, axes = leading_eigenpairs(covariance, components)
    fitted = Whitening(scale, shift, n, plain.sums, axes / np.sqrt(values), values / max(np.trace(covariance), 1e-300))
    if len(values):
        fitted.identity_error = float(np.abs(products(fitted) - np.eye(len(values))).max())
    return kept, fitted
