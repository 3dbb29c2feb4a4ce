"""Whitening of vectors: projections on the main axes of their covariance, each scaled to variance 1.

The axes come from Chebyshev-filtered subspace iteration. A small block of
directions is multiplied by the covariance again and again; the products are
computed where the rows are, and only matrices as large as the block travel. Between the
products a polynomial recurrence damps every direction whose variance lies below that of
the block. Orthogonalisation and a small eigenproblem then sort out the axes, until what
the covariance does to each differs from plain scaling by no more than rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.vectors import matrix

DEGREE = 8  # products with the covariance between two orthogonalisations
CERTAIN = 1e-12  # largest residual of an axis, as a share of the greatest variance
MOST_FILTERS = 200


@dataclass
class Whitening:
    """``axes`` holds a unit vector per column, by falling ``variance``; ``sums`` and ``n`` describe the rows learned from."""

    n: int
    sums: list
    trace: float
    variance: np.ndarray
    axes: np.ndarray
    identity_error: float = 0.0

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - np.array(self.sums, float) / self.n) @ self.axes / np.sqrt(self.variance)


def _added_up(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(block)``, a flat array of fixed length, over all blocks of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(matrix(batch["vector"]).astype(float)) for batch in batches if len(batch)]
        if parts:
            total = np.sum(parts, axis=0)
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = rows.select("vector").mapInArrow(add, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(cells.collect())])


def _axes_of(basis: np.ndarray, product: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best approximate axes within an orthonormal ``basis``: variances (falling), axes, and their products."""
    small = basis.T @ product
    variance, turn = np.linalg.eigh((small + small.T) / 2)
    return variance[::-1], basis @ turn[:, ::-1], product @ turn[:, ::-1]


def _filtered(times, axes, product, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance applied to ``axes``: small between ``low`` and ``high``, 1 at ``top``."""
    half, middle = (high - low) / 2, (high + low) / 2
    scale = first = half / (top - middle)
    before, now = axes, (product - middle * axes) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * (2 * following / half) - before * (scale * following)
        scale = following
    return now


def fit_whitening(rows: DataFrame, components: int = 8) -> Whitening | None:
    """The main axes of column ``vector`` (finite numbers, one length), or None without rows.

    Rows that repeat count again. Directions without variance are no axes, so few or equal
    rows give fewer than ``components``. With whole numbers ``sums`` is exact. ``rows`` is read
    once for each product; let it come from files rather than from a long plan.
    """
    totals = (
        rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("x").alias("n")).collect()
    )
    if not totals:
        return None
    totals.sort()
    n, sums, width = totals[0].n, [r["sum"] for r in totals], len(totals)
    mean = np.array(sums, float) / n

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return (x.T @ (x @ block)).ravel()

        return _added_up(rows, part).reshape(block.shape) / n

    trace = float(_added_up(rows, lambda x: np.array([((x - mean) ** 2).sum()]))[0] / n)
    if trace == 0:
        return Whitening(n, sums, 0.0, np.zeros(0), np.zeros((width, 0)))
    size = min(width, 2 * components)
    start = np.linalg.qr(np.random.default_rng(1).normal(size=(width, size)))[0]
    basis = np.linalg.qr(np.hstack([start, times(start)])[:, :width])[0]
    variance, axes, product = _axes_of(basis, times(basis))
    # The least variance of all, by the least one seen and how far that is from certain.
    low = max(0.0, variance[-1] - np.linalg.norm(product[:, -1] - axes[:, -1] * variance[-1]))
    variance, axes, product = variance[:size], axes[:, :size], product[:, :size]
    for _ in range(MOST_FILTERS):
        rest = np.linalg.norm(product - axes * variance, axis=0)[:components]
        if rest.max() <= CERTAIN * variance[0]:
            break
        low = max(0.0, min(low, variance[-1]))
        high = max(variance[-1], low + 1e-6 * variance[0])
        basis = np.linalg.qr(_filtered(times, axes, product, low, high, max(variance[0], 1.001 * high)))[0]
        variance, axes, product = _axes_of(basis, times(basis))
    else:
        raise RuntimeError(f"axes are still uncertain by {rest.max() / variance[0]:.1e} after {MOST_FILTERS} filters")
    found = int((variance[:components] > 1e-11 * variance[0]).sum())
    model = Whitening(n, sums, trace, variance[:found], axes[:, :found])

    def moments(x: np.ndarray) -> np.ndarray:
        x = model.project(x)
        return np.r_[x.sum(0), (x.T @ x).ravel()]

    moment = _added_up(rows, moments) / n
    spread = moment[found:].reshape(found, found) - np.outer(moment[:found], moment[:found])
    model.identity_error = float(np.abs(spread - np.eye(found)).max())
    return model


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` with the array ``whitened``: the projection of ``vector`` on each axis over the root of its variance."""

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = model.project(matrix(batch).astype(float)) if len(batch) else np.zeros((0, 0))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(model.variance)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))

    project.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return rows.withColumn("whitened", F.arrow_udf(project, "array<double>")(F.col("vector")))
