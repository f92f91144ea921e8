"""Whitens embedding vectors with an exactly computed covariance.

Entries are first made whole numbers, so that sums over any number of vectors are
exact and do not depend on how the rows are spread. The covariance is recovered by
polarisation: only squares of centred values are added up, for every dimension and for
the sum of every two dimensions, and ``var(a + b) - var(a) - var(b)`` is twice the
covariance of a and b. The table of dimensions is small, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.common import staged
from macrospark.llm.vectors import matrix

#: Steps of an entry to one unit, and what is added so that usual entries are positive.
STEPS, SHIFT = 1024, 100_000
#: Entries of this size or more are taken as not finite, as their steps do not fit a long.
LIMIT = 2.0 ** 40


def complete(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite entries."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def in_steps(column: pa.Array) -> np.ndarray:
    return np.floor(STEPS * matrix(column)).astype(np.int64) + SHIFT


def exact(x: np.ndarray, largest: int) -> np.ndarray:
    """``x``, as Python's own integers where results of size ``largest`` exceed a long."""
    return x if largest < 2**63 else x.astype(object)


def _totals(vectors: DataFrame, totals: Callable[[np.ndarray], np.ndarray]) -> dict[int, int]:
    """The sum over all vectors of what ``totals`` gives for a batch, by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if len(batch):
                part = totals(in_steps(batch.column(0))).astype(object)
                found = part if found is None else found + part
        if found is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(found)), pa.int32()), pa.array(map(Decimal, found), pa.decimal128(38, 0))],
                ["place", "total"])

    rows = vectors.select("embedding").mapInArrow(run, "place int, total decimal(38, 0)")
    return {r.place: int(r.total) for r in rows.groupBy("place").agg(F.sum("total").alias("total")).collect()}


def pair_squares(z: np.ndarray) -> np.ndarray:
    """Sums of squares of each column and, behind it, of its sums with all later columns."""
    z = exact(z, 4 * int(np.abs(z).max()) ** 2 * len(z))
    out = []
    for i in range(z.shape[1]):
        sums = z[:, i:] + z[:, i:i + 1]
        sums[:, 0] = z[:, i]
        out.append((sums * sums).sum(0))
    return np.concatenate(out)


@dataclass
class Whitening:
    """What ``fit`` has learnt: ``n`` vectors with whole-number ``sums`` by dimension, the
    strongest components as columns, their variances, and the share of all variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``x`` less the nearest whole number to each mean, and what is missing to the mean, times n."""
        centre = np.array([round(s / self.n) for s in self.sums])
        return x - centre, np.array([s - self.n * int(c) for s, c in zip(self.sums, centre, strict=True)])


def fit(vectors: DataFrame, k: int = 8) -> Whitening | None:
    """The whitening by the ``k`` strongest components of all ``vectors``; None without
    any. All vectors must have the same number of entries."""
    vectors = complete(vectors)
    sums = _totals(vectors, lambda x: np.append(exact(x, int(np.abs(x).max()) * len(x)).sum(0), len(x)))
    if not sums:
        return None
    d = len(sums) - 1
    n = sums[d]
    known = Whitening(n, [sums[i] for i in range(d)], np.zeros((d, 0)), np.zeros(0), np.zeros(0))
    squares = _totals(vectors, lambda x: pair_squares(known.centred(x)[0]))
    rest = known.centred(np.zeros((1, d), np.int64))[1].tolist()
    first = np.cumsum([0, *range(d, 1, -1)])
    # n * n times the variance of each dimension, and of each sum of two.
    own = [n * squares[int(first[i])] - rest[i] ** 2 for i in range(d)]
    v = np.diag([x / n**2 for x in own])
    for i in range(d):
        for j in range(i + 1, d):
            both = n * squares[int(first[i]) + j - i] - (rest[i] + rest[j]) ** 2
            v[i, j] = v[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    variances, components = np.linalg.eigh(v)
    variances, components = variances[::-1][:k], components[:, ::-1][:, :k]
    trace = float(np.trace(v))
    return Whitening(n, known.sums, components, variances, variances / trace if trace else np.full(len(variances), np.nan))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for each complete vector, repeated ones included.

    ``whitened`` has the vector's place on each component, in standard deviations; it is
    null on components along which the fitted vectors do not vary. ``deviation`` is the
    exact sum over dimensions of ``(n * x - sum)**2``, null beyond 38 digits.
    """
    varies = model.variances > len(model.sums) * np.finfo(float).eps * model.variances.max(initial=0)
    scaled = model.components / np.sqrt(np.where(varies, model.variances, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            z, rest = model.centred(in_steps(batch.column("embedding")))
            places = (z - rest / model.n) @ scaled
            size = model.n * (int(np.abs(z).max()) + 1)
            y = model.n * exact(z, size**2 * z.shape[1]) - rest
            deviation = [Decimal(x) if x < 10**38 else None for x in (y * y).sum(1).tolist()]
            flat = pa.array(places.ravel(), mask=np.tile(~varies, len(places)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * places.shape[1], flat)],
                ["vec_id", "deviation", "whitened"])

    vectors = complete(vectors).select("vec_id", "embedding")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, deviation decimal(38, 0), whitened array<double>")


def identity_error(whitened: DataFrame, k: int) -> float | None:
    """How far the covariance of the whitened vectors is from the identity at most, over
    the components along which they vary; null if there are none."""
    at = lambda i: F.get("whitened", F.lit(i))
    found = whitened.agg(*[F.covar_pop(at(i), at(j)).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]).first()
    errors = [abs(found[f"c{i}_{j}"] - (i == j)) for i in range(k) for j in range(i, k) if found[f"c{i}_{j}"] is not None]
    return max(errors, default=None)


def whitened_components(vectors: DataFrame, k: int = 8) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``: a row for
    each complete vector and each of the ``k`` strongest components, numbered from 1.
    ``identity_error`` is measured on the whitened vectors themselves."""
    model = fit(vectors, k)
    if model is None:
        kind = vectors.schema["vec_id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {kind}, component int, n long, deviation decimal(38, 0), whitened double, "
                "explained double, identity_error double")
    rows = staged(whiten(vectors, model), "whitened-vectors")
    error = identity_error(rows, len(model.variances))
    explained = F.array(*[F.lit(None if np.isnan(x) else float(x)).cast("double") for x in model.explained])
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
