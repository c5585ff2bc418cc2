"""Whiten vectors: centre them and scale their main directions to unit variance.

The covariance comes from squares alone. For any two dimensions,
``2 * cov(a, b) = var(a + b) - var(a) - var(b)``, so one pass adds up the squares
of every dimension and of every sum of two dimensions. Components are whole
numbers, squares are taken of their distance from the whole number next to the
mean, and all sums are exact whatever their order; only the finished covariance
is rounded, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

_MOST = 1 << 45  # components beyond this count as this, so that sums of squares fit a decimal
_SMALL = 1 << 23  # squares of sums of two such numbers, over _ROWS rows, fit 64 bits
_ROWS = 1 << 13


@dataclass
class Fit:
    """Count, sums and nearest whole means of the distinct vectors, and their main directions."""

    n: int
    sums: list[int]
    middle: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def scaled(self) -> np.ndarray:
        """Directions over their deviation; those without variance become NaN."""
        spread = np.where(self.variances > self.total_variance * 1e-12, self.variances, np.nan)
        return self.directions / np.sqrt(spread)


def _values(column: pa.Array, n_dims: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.int64).reshape(-1, n_dims)


def _square_sums(rows: np.ndarray) -> dict[int, int]:
    """Sums of squares of every dimension, and of every sum of two, by ``first * dims + second``."""
    n_dims, exact = rows.shape[1], np.abs(rows).max(axis=1) < _SMALL
    totals: dict[int, int] = {}
    for part in (*np.array_split(rows[exact], exact.sum() // _ROWS + 1), rows[~exact].astype(object)):
        for first in range(n_dims if len(part) else 0):
            both = part[:, first:] + part[:, first : first + 1]
            both[:, 0] = part[:, first]
            for second, total in enumerate((both * both).sum(axis=0).tolist(), start=first):
                totals[first * n_dims + second] = totals.get(first * n_dims + second, 0) + total
    return totals


def _covariance(squares: dict[int, int], rest: list[int], n: int) -> np.ndarray:
    """Covariances from sums of squares around whole numbers that miss the means by ``rest / n``."""
    n_dims = len(rest)
    out = np.empty((n_dims, n_dims))

    def variance(first: int, second: int) -> int:  # times n^2
        off = rest[first] if first == second else rest[first] + rest[second]
        return n * squares[first * n_dims + second] - off * off

    for a in range(n_dims):
        out[a, a] = variance(a, a) / n**2
        for b in range(a + 1, n_dims):
            out[a, b] = out[b, a] = (variance(a, b) - variance(a, a) - variance(b, b)) / (2 * n**2)
    return out


def fit_directions(vectors: DataFrame, n_dims: int, k: int) -> Fit:
    """The ``k`` directions of greatest variance of distinct whole-number vectors in column ``x``."""
    found = (
        vectors.select(F.posexplode("x").alias("at", "value"))
        .groupBy("at")
        .agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("total"), F.count("*").alias("n"))
        .orderBy("at")
        .collect()
    )
    n, sums = found[0]["n"], [int(row["total"]) for row in found]
    middle = [(2 * total + n) // (2 * n) for total in sums]
    centre = np.array(middle, dtype=np.int64)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = _square_sums(_values(batch["x"], n_dims) - centre)
            yield pa.record_batch(
                [pa.array(totals.keys(), pa.int64()), pa.array(map(str, totals.values()), pa.string())],
                names=["pair", "total"],
            )

    added = vectors.select("x").mapInArrow(add_up, "pair long, total string").groupBy("pair")
    squares = {r["pair"]: int(r["total"]) for r in added.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    covariance = _covariance(squares, [total - n * mean for total, mean in zip(sums, middle, strict=True)], n)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:k], directions[:, ::-1][:, :k]
    largest = np.abs(directions).argmax(axis=0)
    directions = directions * np.where(directions[largest, np.arange(len(largest))] < 0, -1, 1)
    return Fit(n, sums, centre, variances, directions, float(np.trace(covariance)))


def _project(fit: Fit, rows: np.ndarray) -> np.ndarray:
    rest = np.array([(total - fit.n * int(mean)) / fit.n for total, mean in zip(fit.sums, fit.middle, strict=True)])
    return (rows - fit.middle - rest) @ fit.scaled()


def _deviations(fit: Fit, rows: np.ndarray) -> list[int | None]:
    """Exact squared distance from the mean times ``n``; none where 64 bits don't hold it."""
    sums = np.array(fit.sums, dtype=object)
    about = ((fit.n * rows.astype(float) - sums.astype(float)) ** 2).sum(axis=1)
    small = about < 2**62
    if small.all():
        return ((fit.n * rows - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((fit.n * rows.astype(object) - sums) ** 2).sum(axis=1)
    return [value if value < 2**63 else None for value in exact]


def identity_error(vectors: DataFrame, fit: Fit) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    kept = [i for i, column in enumerate(fit.scaled().T) if not np.isnan(column).any()]
    if not kept:
        return 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _project(fit, _values(batch["x"], len(fit.sums)))
            yield pa.record_batch([pa.array(values[:, i]) for i in kept], names=[f"w{i}" for i in kept])

    white = vectors.select("x").mapInArrow(project, ", ".join(f"w{i} double" for i in kept))
    pairs = [(a, b) for a in kept for b in kept if a <= b]
    found = white.agg(*[F.covar_pop(f"w{a}", f"w{b}") for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs, strict=True))


def whiten(
    vectors: DataFrame, k: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: up to ``k`` rows for each vector.

    Components become ``floor(scale * c)``. Each distinct vector counts once
    in the ``n`` vectors that means and variances come from; repeated rows all
    get results. ``deviation`` is the squared length of ``n * x - sums``, null
    where it exceeds 64 bits, and ``explained`` the component's share of all
    variance. Rows whose vector is null, empty, of another length than most (the
    longer of equally frequent ones) or holds a null or non-finite entry give
    none. Directions in which nothing varies have null ``whitened`` values.
    """
    c = F.col(vector_col)
    finite = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    limit = F.lit(float(_MOST))
    whole = F.transform(c, lambda v: F.floor(F.greatest(-limit, F.least(limit, v.cast("double") * scale))).cast("long"))
    rows = vectors.where(c.isNotNull() & (F.size(c) > 0)).where(finite).select(F.col(id_col).alias("vec_id"), whole.alias("x"))
    schema = (
        f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
        "whitened double, explained double, identity_error double"
    )
    lengths = rows.groupBy(F.size("x").alias("n_dims")).count().orderBy(F.desc("count"), F.desc("n_dims")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n_dims = lengths["n_dims"]
    rows = rows.where(F.size("x") == n_dims)
    distinct = materialize(rows.select("x").distinct(), "distinct-vectors")
    fit = fit_directions(distinct, n_dims, k)
    error = identity_error(distinct, fit)
    explained = fit.variances / fit.total_variance if fit.total_variance else np.zeros_like(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, count = _values(batch["x"], n_dims), len(fit.variances)
            white = _project(fit, values).reshape(-1)
            yield pa.record_batch(
                [
                    batch["vec_id"].take(pa.array(np.repeat(np.arange(len(values)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(values))),
                    pa.array(np.full(len(white), fit.n)),
                    pa.array(_deviations(fit, values), pa.int64()).take(pa.array(np.repeat(np.arange(len(values)), count))),
                    pa.array(white, mask=np.isnan(white)),
                    pa.array(np.tile(explained, len(values))),
                    pa.array(np.full(len(white), error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)
