"""Whitening of embedding vectors by their principal components.

Entries are put on a grid of 1/256, so all sums over the corpus are sums of
whole numbers and don't depend on the order of the rows. Every distinct vector
counts once in the statistics, however many copies there are.

1. Tasks add up each dimension, then the products of pairs of dimensions,
   centred at the nearest whole numbers to the means. Only the sums, whose
   number depends on the dimension alone, leave the tasks.
2. The eigenvectors of the covariance are found in single precision and then
   refined in extended precision by the iteration of Ogita and Aishima, which
   consists of matrix products and doubles the number of right digits each
   time. Eigenvalues too close for it form clusters; each cluster is solved
   on its own, in the subspace of its vectors, where the common part of the
   eigenvalues is taken off first.
3. The whitened vectors of the corpus are measured against the identity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochlens.llm.tables import stored

#: Steps of the grid per unit.
GRID = 256
COMPONENTS = 4
#: Eigenvalues closer than this, as a share of the largest entry, are always solved as a cluster.
_CLOSE = 1e-9
_ROUNDS = 12


@dataclass(frozen=True)
class Whitening:
    """Statistics and principal components of a corpus of vectors.

    n: distinct vectors; sums: per dimension, on the grid. ``vectors`` has a
    component in each column and ``values`` their eigenvalues, largest first.
    """

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float | None = None

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums], np.float64)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``; NaN where a component has no variance."""
        scale = np.where(self.values > 0, np.sqrt(np.maximum(self.values, 0)), np.nan)
        return (x - self.mean) @ self.vectors / scale


def on_grid(vector: Column) -> Column:
    """The entries as whole numbers of 1/256; null if any entry is null or not finite."""
    entry = lambda c: c.cast("double")
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(entry(c)) < float("inf")))
    return F.when(sound, F.transform(vector, lambda c: F.floor(entry(c) * GRID).cast("long")))


def _rows(batch: pa.RecordBatch, column: int) -> np.ndarray:
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _summed(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all batches of vectors; its size must not depend on their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_rows(batch, 0))
                total = own if total is None else total + own
        if total is not None:
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["i", "value"])

    sums = fit.select("x").mapInArrow(run, f"i long, value {kind}").groupBy("i").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values("i")
    return found["value"].to_numpy()


def _clusters(values: np.ndarray, gap: float) -> list[slice]:
    """Runs of two or more sorted values whose neighbours are at most ``gap`` apart."""
    breaks = np.flatnonzero(np.abs(np.diff(values)) > gap) + 1
    edges = [0, *breaks.tolist(), len(values)]
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:]) if b - a > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and eigenvectors of a symmetric matrix, to double precision."""
    a = np.asarray(matrix, np.longdouble)
    size = np.abs(a).max(initial=0)
    if size == 0:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    norm = np.sqrt((a * a).sum())
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    unit = np.eye(len(a), dtype=np.longdouble)
    tiny = 8 * np.finfo(np.longdouble).eps * len(a)
    for _ in range(_ROUNDS):
        r = unit - x.T @ x
        s = x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        if max(np.abs(off).max(), np.abs(r).max()) < tiny:
            break
        near = max(2 * (np.sqrt((off * off).sum()) + norm * np.sqrt((r * r).sum())), _CLOSE)
        apart = values[None, :] - values[:, None]
        far = np.abs(apart) > near
        x = x + x @ np.where(far, (s + values * r) / np.where(far, apart, 1), r / 2)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        for run in _clusters(values, near):
            own = x[:, run]
            middle = values[run].mean()
            inner = own.T @ (a @ own) - middle * (own.T @ own)
            scale = np.abs(inner).max()
            if scale > 0:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(np.float64))[1][:, ::-1]
                x[:, run] = own @ turn.astype(np.longdouble)
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return (values[order] * size).astype(np.float64), x.astype(np.float64)


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all distinct vectors; None if there are none.

    Vectors that are null, empty or hold null or non-finite entries don't
    count, nor do those of another length than most vectors have.
    """
    found = vectors.select(on_grid(F.col(vector_col)).alias("x")).where(F.size("x") > 0)
    distinct = stored(found.groupBy("x").agg(F.count("*").alias("copies")).select("x"), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if lengths is None:
        return None
    d, n = int(lengths["d"]), int(lengths["count"])
    distinct = distinct.where(F.size("x") == d)

    # Halves of 32 bits can't overflow their sums.
    halves = _summed(distinct, lambda x: np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]), "long")
    sums = tuple((int(high) << 32) + int(low) for high, low in halves.reshape(2, d).T)
    centre = [round(s / n) for s in sums]
    middle = np.array(centre, np.float64)

    def products(x: np.ndarray) -> np.ndarray:
        own = x - middle
        return own.T @ own

    rest = np.array([s - n * c for s, c in zip(sums, centre)], np.longdouble) / n
    covariance = _summed(distinct, products).reshape(d, d).astype(np.longdouble) / n - np.outer(rest, rest)
    values, axes = eigenvectors(covariance)
    total = float(np.trace(covariance))
    # What is left of the variance after rounding isn't a direction.
    values = np.where(values > 1e-13 * total, values, 0.0)[:components]
    model = Whitening(n, sums, values, axes[:, :components], total)

    k = int((values > 0).sum())
    if not k:
        return model

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.project(x)[:, :k]
        return np.vstack([white.sum(axis=0), white.T @ white])

    seen = _summed(distinct, moments).reshape(k + 1, k) / n
    error = float(np.abs(seen[1:] - np.outer(seen[0], seen[0]) - np.eye(k)).max())
    return Whitening(n, sums, values, axes[:, :components], total, error)


OUTPUT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component, with the coordinate ``whitened``.

    ``deviation`` is the squared distance to the mean, times n squared and on
    the grid, exact; null where it exceeds a long. ``explained`` is the
    component's share of the variance. A component without variance has null
    coordinates. Vectors that ``fit`` leaves out give no rows; repeated rows
    and null ids are kept. Other columns of ``vectors`` aren't read.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), on_grid(F.col(vector_col)).alias("x"))
    schema = f"`{id_col}` {kind}, {OUTPUT}"
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    k = len(model.values)
    share = [float(v / model.total) if model.total > 0 else None for v in model.values]
    # Sums beyond a long belong to deviations beyond a long.
    sums = np.array([s if abs(s) < 1 << 63 else 0 for s in model.sums], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rows(batch, 1)
            m = len(x)
            rough = ((model.n * (x - model.mean)) ** 2).sum(axis=1)
            with np.errstate(over="ignore"):
                exact = ((model.n * x - sums) ** 2).sum(axis=1)
            white = model.project(x).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(m), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, model.n, np.int64)),
                    pa.array(np.repeat(exact, k), mask=np.repeat(rough > 9.2e18, k)),
                    pa.array(white, mask=np.isnan(white)),
                    pa.array(share * m, pa.float64()),
                    pa.array([model.identity_error] * (m * k), pa.float64()),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.where(F.size("x") == len(model.sums)).mapInArrow(run, schema)
