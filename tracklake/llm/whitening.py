"""Whitens vectors: turns them so that their components are uncorrelated and have variance 1.

Numbers are taken as whole steps of 1/64, so that counts and sums are exact. Tasks
add up the scatter of the centred vectors; it has one entry for each pair of
dimensions, so it fits on the driver, which factors it: Cholesky with pivoting
leaves out dimensions that depend on others, and one-sided Jacobi rotations make
the columns of the triangular factor orthogonal. Their squared lengths are then
the eigenvalues of the scatter and their directions its eigenvectors. Working on
the factor instead of the scatter keeps small eigenvalues as precise as large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64
#: Numbers beyond this have no exact place among the steps; their vectors take no part.
LARGEST = 2.0**40

_LONG = (1 << 63) - 1
Batches = Iterator[pa.RecordBatch]


def in_steps(vectors: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be used, and the numbers of those as whole steps. Short vectors end in zeros."""
    used = np.array(vectors.is_valid())
    lengths = np.where(used, np.diff(vectors.offsets.to_numpy()), 0)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    good = np.abs(values) <= LARGEST
    used[np.repeat(np.arange(len(used)), lengths)[~good]] = False
    steps = np.zeros((len(used), max(width, int(lengths.max(initial=0)))), np.int64)
    steps[np.arange(steps.shape[1]) < lengths[:, None]] = np.floor(np.where(good, values, 0) * STEPS)
    return used, steps[used]


@dataclass(frozen=True)
class Centre:
    """The exact mean of ``n`` vectors of whole numbers: in each dimension ``whole + rest / n``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.whole) - self.rest / self.n

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """For each vector x the sum of (n * x - sum of all vectors)**2 over all dimensions, exactly; None beyond 64 bits."""
        off = steps - self.whole
        furthest = self.n * (int(np.abs(off).max(initial=0)) + 1)
        if furthest * furthest * max(1, off.shape[1]) > _LONG:
            off = off.astype(object)
        sums = ((off * self.n - self.rest) ** 2).sum(axis=1).tolist()
        return [x if x <= _LONG else None for x in sums]


def _sums(batches: Batches) -> Batches:
    """Count and exact sum of each dimension over one task's vectors; dimension -1 has the count of vectors."""
    n, total = 0, np.zeros(0, object)
    for batch in batches:
        _, steps = in_steps(batch.column(0), len(total))
        n, total = n + len(steps), np.pad(total, (0, steps.shape[1] - len(total))) + steps.sum(axis=0).astype(object)
    yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(total)), pa.int32()), pa.array([n, *map(int, total)], pa.decimal128(38))], names=["dimension", "total"])


def centre(vectors: DataFrame, column: str) -> Centre | None:
    """The mean of all usable vectors, or None if there are none."""
    rows = vectors.select(column).mapInArrow(_sums, "dimension int, total decimal(38,0)").groupBy("dimension").agg(F.sum("total").alias("total")).orderBy("dimension").collect()
    n, *sums = [int(r.total) for r in rows] or [0]
    return Centre(n, np.array([x // n for x in sums], np.int64), np.array([x % n for x in sums], np.int64)) if n else None


def scatter(vectors: DataFrame, column: str, centred: Callable[[pa.Array], np.ndarray], width: int) -> np.ndarray:
    """Sum of v v' over the vectors v that ``centred`` gives for each batch."""

    def products(batches: Batches) -> Batches:
        total = np.zeros((width, width))
        for batch in batches:
            part = centred(batch.column(0))
            total += part.T @ part
        row, col = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(row, pa.int32()), pa.array(col, pa.int32()), pa.array(total[row, col])], names=["a", "b", "total"])

    rows = vectors.select(column).mapInArrow(products, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total").alias("total")).toPandas()
    whole = np.zeros((width, width))
    whole[rows["a"], rows["b"]] = whole[rows["b"], rows["a"]] = rows["total"]
    return whole


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L L' = ``matrix``: a column for each dimension, without those that depend on others.

    The dimension with most left is taken next. One of which only rounding is
    left, next to its own size, depends on those taken before.
    """
    left, columns = matrix.copy(), []
    least = np.diag(matrix) * len(matrix) * 8 * np.finfo(float).eps
    while (np.diag(left) > least).any():
        pivot = int(np.argmax(np.where(np.diag(left) > least, np.diag(left), 0)))
        columns.append(left[:, pivot] / np.sqrt(left[pivot, pivot]))
        left -= np.outer(columns[-1], columns[-1])
        left[pivot, :] = left[:, pivot] = 0
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` turned from the right until its columns are orthogonal.

    Each step rotates half as many pairs as there are columns at once; the
    order is moved on so that every pair meets once a round.
    """
    turned = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half = np.arange(turned.shape[1]), turned.shape[1] // 2
    furthest = 1.0
    while half and furthest > 1e-15 * np.sqrt(len(factor)):
        furthest = 0.0
        for _ in range(2 * half - 1):
            p, q = order[:half], order[half:][::-1]
            x, y = turned[:, p], turned[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            meeting = xx * yy > 0
            cosine = np.divide(np.abs(xy), np.sqrt(xx) * np.sqrt(yy), out=np.zeros(half), where=meeting)
            furthest = max(furthest, cosine.max())
            slope = np.divide(yy - xx, 2 * xy, out=np.full(half, np.inf), where=meeting & (xy != 0))
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            cos = 1 / np.hypot(1, tangent)
            turned[:, p], turned[:, q] = cos * (x - tangent * y), cos * (tangent * x + y)
            order = np.append(order[:1], np.roll(order[1:], 1))
    return turned[:, (turned != 0).any(0)]


@dataclass(frozen=True)
class Whitening:
    """Turns vectors into components: ``axes`` has one column for each, a unit eigenvector over the root of its eigenvalue."""

    centre: Centre
    axes: np.ndarray
    explained: np.ndarray  # share of each component in the variance of all dimensions
    identity_error: float  # largest difference between the components' covariance and the identity matrix

    def components(self, steps: np.ndarray) -> np.ndarray:
        return self.centre.centred(steps) @ self.axes


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening | None:
    """The first ``components`` components of all usable vectors; None if no two vectors differ.

    Reads the vectors three times: for their mean, for their scatter, and for
    the covariance of the components that come out.
    """
    mean = centre(vectors, column)
    if mean is None or not len(mean.whole):
        return None
    width = len(mean.whole)
    covariance = scatter(vectors, column, lambda part: mean.centred(in_steps(part, width)[1]), width) / mean.n
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (turned * turned).sum(0)
    first = np.argsort(-eigenvalues, kind="stable")[:components]
    if not len(first):
        return None
    eigenvalues, axes = eigenvalues[first], turned[:, first] / eigenvalues[first]
    axes *= np.sign(axes[np.abs(axes).argmax(0), np.arange(len(first))])
    found = Whitening(mean, axes, eigenvalues / np.trace(covariance), 0.0)
    after = scatter(vectors, column, lambda part: found.components(in_steps(part, width)[1]), len(first)) / mean.n
    return Whitening(mean, axes, found.explained, float(np.abs(after - np.eye(len(first))).max()))


def whitened(vectors: DataFrame, whitening: Whitening, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key, deviation, whitened`` for each usable vector: its distance from the mean, see :meth:`Centre.deviations`, and its components."""
    width, n = len(whitening.centre.whole), len(whitening.explained)

    def turn(batches: Batches) -> Batches:
        for batch in batches:
            used, steps = in_steps(batch.column(1), width)
            flat = pa.array(whitening.components(steps).ravel())
            arrays = pa.ListArray.from_arrays(pa.array(np.arange(len(steps) + 1) * n, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(used)), pa.array(whitening.centre.deviations(steps), pa.int64()), arrays], names=[key, "deviation", "whitened"])

    rows = vectors.select(key, column)
    return rows.mapInArrow(turn, f"{key} {rows.schema[0].dataType.simpleString()}, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row for each vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Vectors that are null, or hold null, non-finite or huge numbers (see
    ``LARGEST``), take no part; shorter ones end in zeros. Repeated rows count
    as often as they occur. Dimensions that depend on others give no component
    of their own. An empty table, or one whose vectors are all equal, gives no rows.
    """
    found = fit(vectors, components=components)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(x)) for x in found.explained))
    rows = whitened(vectors, found).select(F.col("vec_id").cast("long").alias("vec_id"), "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.centre.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )
