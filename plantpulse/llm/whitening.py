"""Whitening of vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix A, spread over all tasks. Each
pass adds up the small matrix QᵀQ, starting with Q = A, and takes its Cholesky
factor; solving with the factors so far gives the rows of a better conditioned
Q. The first factor gets a small shift, which keeps it defined however close to
dependent the dimensions are. After three passes Q is orthonormal, so A = QR has
the singular values and directions of the composed R, which fits on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.tables import settle

PASSES = 3
#: Directions whose deviation is a smaller share of the largest one have no variance but rounding errors.
LEAST = 1e-12

_RESULT = "vec_id long, component int, deviation decimal(38,0), whitened double, explained double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(x: DataFrame, width: int) -> list[int]:
    """The exact sum of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * width
        for batch in batches:
            rows = _matrix(batch.column(0))
            high, low = (rows >> 32).sum(axis=0).tolist(), (rows & 0xFFFFFFFF).sum(axis=0).tolist()
            total = [t + (h << 32) + l for t, h, l in zip(total, high, low)]
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))], names=["at", "total"])

    found = x.mapInArrow(add, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    return [int(r["total"]) for r in found.orderBy("at").collect()]


def gram(x: DataFrame, rows_of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """QᵀQ for the rows Q that ``rows_of`` makes of those of ``x``; each of its rows is added up in a task of its own."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            q = rows_of(_matrix(batch.column(0)))
            total += q.T @ q
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["at", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, sums in zip(batch.column(0).to_pylist(), _matrix(batch.column(1))):
                total[at] = total.get(at, 0) + sums
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], names=["at", "sums"])

    schema = "at int, sums array<double>"
    found = x.mapInArrow(products, schema).repartition("at").mapInArrow(add, schema)
    return np.array([r["sums"] for r in found.orderBy("at").collect()])


def shifted_factor(g: np.ndarray, rows: int, always: bool) -> np.ndarray:
    """The upper Cholesky factor of ``g``, shifted if told to or if there is none otherwise."""
    width = len(g)
    shift = 11 * (rows * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(g, 2)
    if not always:
        try:
            return np.linalg.cholesky(g).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(g + shift * np.eye(width)).T


@dataclass
class Whitening:
    """What turns vectors into whitened components. ``sums`` and ``count`` are those of the different vectors."""

    count: int
    sums: list[int]
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    total_variance: float = 0.0
    identity_error: float = 0.0

    def _parts(self) -> tuple[np.ndarray, np.ndarray]:
        pairs = [divmod(s, self.count) for s in self.sums]
        return np.array([p[0] for p in pairs], np.int64), np.array([p[1] for p in pairs], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distances from the mean; whole numbers are subtracted first, so a large offset costs no digits."""
        whole, rest = self._parts()
        return (x - whole) - rest / self.count

    def deviations(self, x: np.ndarray) -> list[Decimal | None]:
        """The exact sums of squares of ``count * x - sums``; null beyond 38 digits."""
        whole, rest = self._parts()
        apart = x - whole
        most = (float(np.abs(apart).max(initial=0)) + 1) * self.count
        if most * most * x.shape[1] > 2.0**62:
            apart, rest = apart.astype(object), rest.astype(object)
        exact = ((apart * self.count - rest) ** 2).sum(axis=1).tolist()
        return [Decimal(v) if v < 10**38 else None for v in exact]

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)


def fit_whitening(x: DataFrame, components: int) -> Whitening:
    """Fit on the different rows of ``x``, a table with one column of equally long arrays of longs."""
    x = settle(x.distinct(), "different_vectors")
    size = x.agg(F.count("*"), F.max(F.size(x.columns[0]))).first()
    if not size[0] or not size[1]:
        return Whitening(size[0], [])
    model, width = Whitening(size[0], _sums(x, size[1])), size[1]
    factors: list[np.ndarray] = []

    def orthogonal(rows: np.ndarray) -> np.ndarray:
        q = model.centred(rows)
        for r in factors:
            q = np.linalg.solve(r.T, q.T).T
        return q

    for number in range(PASSES):
        g = gram(x, orthogonal, width)
        if not g.any():
            return model
        factors.append(shifted_factor(g, model.count, always=number == 0))
    composed = np.linalg.multi_dot([*reversed(factors)])
    _, sizes, directions = np.linalg.svd(composed)
    kept = np.flatnonzero(sizes > LEAST * sizes[0])[:components]
    model.directions, model.variances = directions[kept], sizes[kept] ** 2 / model.count
    model.total_variance = float((sizes**2).sum()) / model.count
    covariance = gram(x, model.whitened, len(kept)) / model.count
    model.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return model


def whole_vectors(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """``vec_id, x`` with every entry c of ``embedding`` as ``floor(scale * c) + offset``.

    Vectors that are null or hold null or non-finite entries are left out, and so
    are those with an entry of 2^61 or more after scaling, which no long can hold
    with room to subtract. Shorter vectors are filled up with entries of 0.
    """
    c: Column = F.col("embedding")
    sound = c.isNotNull() & F.forall(c, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < 2.0**61 / scale))
    rows = vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(c, lambda v: F.floor(scale * v.cast("double")) + offset).alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(offset).cast("long"), F.lit(width) - F.size("x"))))


def whiten(vectors: DataFrame, components: int, scale: int, offset: int = 0) -> DataFrame:
    """Whitened components of every vector: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Repeated vectors count once in the fit, over ``n`` different ones. Components
    are numbered from 1 by falling variance; those without any variance are left
    out, so equal vectors give no rows. ``deviation`` is the exact sum of squares of
    ``n * x`` minus the sum of all. Memory grows with the square of the dimensions.
    """
    rows = whole_vectors(vectors, scale, offset)
    model = fit_whitening(rows.select("x"), components)
    count = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and count:
                x = _matrix(batch.column(1))
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count)))
                spread = pa.array(model.deviations(x), pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(x)), count)))
                numbers = pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)))
                shares = pa.array(np.tile(model.variances / model.total_variance, len(x)))
                yield pa.RecordBatch.from_arrays([ids, numbers, spread, pa.array(model.whitened(x).ravel()), shares], names=["vec_id", "component", "deviation", "whitened", "explained"])

    found = rows.mapInArrow(project, _RESULT)
    return found.select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(model.identity_error).alias("identity_error")
    )
