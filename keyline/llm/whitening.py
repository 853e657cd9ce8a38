"""Embedding whitening with eigenvectors refined from single to double precision.

Spark sums the covariance exactly: entries are whole numbers on a fixed grid, centred on their rounded
mean before they are multiplied.  Only the small matrix of dimensions by dimensions reaches the
driver.  There float32 eigenvectors are corrected by Ogita and Aishima's iteration: a few matrix
products in extended precision, each of which about doubles the correct digits.  Where eigenvalues
lie too close to be told apart, a small eigenproblem over just their vectors is solved in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import read, saved
from keyline.session import ship_by_value

#: Steps of the grid in one unit, and the whole number that zero becomes.
STEPS, ZERO = 64, 1_000_000
#: Rows multiplied at once.
BLOCK = 1 << 12
#: Up to here whole numbers are exact as doubles.
EXACT = 1 << 53
#: Eigenvalues closer than this, as a share of the greatest entry, always count as a cluster: rounding
#: errors, divided by a smaller gap, would turn the vectors.
NEAR = 1e-9


def on_grid(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, x) of the usable rows: ``x`` holds the entries as whole steps of the grid.

    Rows whose vector is null, or holds a null or non-finite entry, are left out.
    """
    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    steps = F.transform(entries, lambda c: F.floor(c * STEPS) + ZERO)
    return vectors.where(finite).select(F.col(id_col).cast("long").alias("id"), steps.cast("array<long>").alias("x"))


@dataclass
class Whitening:
    """What the fit list says: its length and sums, and the components with their eigenvalues."""

    n: int
    sums: list[int]
    axes: np.ndarray
    spread: np.ndarray
    explained: np.ndarray
    identity_error: float


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * len(rows) < EXACT:
        own = rows.astype(np.float64)
        return (own.T @ own).astype(np.int64).astype(object)
    own = rows.astype(object)
    return own.T @ own


def covariance(x: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Length, sums and ``length**2`` times the covariance of the vectors in ``x``, all exact.

    What each task hands on, and what reaches the driver, has the size of one such matrix.
    """
    ship_by_value()
    sums = x.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(38,0)")).alias("s")).orderBy("i").collect()
    if not sums:
        return 0, [], np.zeros((0, 0), object)
    n, total = sums[0].n, [int(r.s) for r in sums]
    if any(r.n != n for r in sums):
        raise ValueError("the vectors differ in length")
    middle = np.array([round(s / n) for s in total])
    upper = np.triu_indices(len(total))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch["x"].slice(at, BLOCK).flatten().to_numpy().reshape(-1, len(middle)) - middle
                found = found + _exact_products(rows)
        if not np.isscalar(found):
            values = pa.array([str(v) for v in found[upper]])
            yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), values], ["i", "j", "v"])

    parts = x.mapInArrow(scan, "i long, j long, v string")
    whole = np.zeros((len(total),) * 2, object)
    for r in parts.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect():
        whole[r.i, r.j] = whole[r.j, r.i] = int(r.v)
    left = np.array([s - n * int(m) for s, m in zip(total, middle)], object)
    return n, total, n * whole - np.outer(left, left)


def _groups(values: np.ndarray, gap: float) -> Iterator[slice]:
    """Runs of neighbouring ``values`` (in order) less than ``gap`` apart."""
    starts = np.concatenate(([0], np.flatnonzero(np.abs(np.diff(values)) > gap) + 1, [len(values)]))
    yield from (slice(a, b) for a, b in zip(starts[:-1], starts[1:]) if b - a > 1)


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix in extended precision.

    Starts from float32 eigenvectors X.  With R = I - X'X and S = X'AX, X(I + E) is the next X, where
    E is (S + lR) / (l' - l) between vectors whose eigenvalues l and l' are apart, and R / 2 otherwise.
    The last rounds only correct, as a sub-solve is no more exact than double precision.
    """
    whole = matrix.astype(np.longdouble)
    scale = np.abs(whole).max(initial=0) or np.longdouble(1)
    whole = whole / scale
    vectors = np.linalg.eigh(whole.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    one = np.eye(len(whole), dtype=np.longdouble)
    for step in range(rounds):
        rest = one - vectors.T @ vectors
        turned = vectors.T @ whole @ vectors
        turned, rest = (turned + turned.T) / 2, (rest + rest.T) / 2
        values = np.diag(turned) / (1 - np.diag(rest))
        off = turned - np.diag(values)
        size = float(np.abs(off).sum(axis=1).max() + np.abs(rest).sum(axis=1).max())
        gaps = values[None, :] - values[:, None]
        near = max(16 * size, NEAR)
        apart = np.abs(gaps) > near
        correction = np.where(apart, (turned + values[None, :] * rest) / np.where(apart, gaps, 1), rest / 2)
        vectors = vectors + vectors @ correction
        if step >= rounds - 3:
            continue
        order = np.argsort(-values, kind="stable")
        vectors, values = vectors[:, order], values[order]
        for close in _groups(values, near):
            # The subspace is right, the directions in it are not: solve for them, without the common part.
            own = vectors[:, close]
            inner = own.T @ (whole @ own - own * values[close].mean())
            inner = (inner + inner.T) / 2
            inner = inner / (np.abs(inner).max() or 1)
            vectors[:, close] = own @ np.linalg.eigh(inner.astype(np.float64))[1][:, ::-1].astype(np.longdouble)
    vectors = vectors / np.sqrt((vectors * vectors).sum(axis=0))
    values = (vectors * (whole @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, vectors[:, order]


def fit(x: DataFrame, components: int = 16) -> Whitening:
    """Whitening learned from the distinct vectors of ``x``; at most ``components``, all with a spread.

    A direction in which the vectors don't differ can't be brought to unit variance and is no component.
    """
    n, sums, squares = covariance(saved(x.select("x").distinct(), "fit-list"))
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    spread = squares.astype(np.longdouble) / (np.longdouble(n) * n)
    values, vectors = refined_eigenvectors(spread)
    real = values > values[0] * len(values) * np.finfo(np.float64).eps
    values, vectors = values[real][:components], vectors[:, real][:, :components]
    axes = (vectors / np.sqrt(values)).astype(np.float64)
    # The covariance of whitened vectors, with the axes as they are applied.
    error = np.abs(axes.T.astype(np.longdouble) @ spread @ axes - np.eye(len(values))).max(initial=0)
    return Whitening(n, sums, axes, values, (values / np.trace(spread)).astype(np.float64), float(error))


def whiten(x: DataFrame, by: Whitening) -> DataFrame:
    """(id, x, whitened): every vector of ``x`` on the components of ``by``, an array."""
    ship_by_value()
    n, sums, axes = by.n, np.array(by.sums, object), by.axes
    middle = np.array([int(s) // n for s in sums], np.int64) if n else np.zeros(0, np.int64)
    left = np.array([(int(s) - int(m) * n) / n for s, m in zip(sums, middle)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["x"].flatten().to_numpy().reshape(len(batch), len(middle))
            values = ((rows - middle) - left) @ axes
            ends = np.arange(len(batch) + 1) * axes.shape[1]
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["x"], listed], ["id", "x", "whitened"])

    return x.mapInArrow(scan, "id long, x array<long>, whitened array<double>")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding on the first 16 components, with how far it lies from the mean.

    ``deviation`` is exact: the squared distance from the mean of the fit list, times the list's length squared.
    """
    x = on_grid(read(spark, base_dir, "embeddings"))
    by = fit(x)
    sums = F.array(*[F.lit(s) for s in by.sums]).cast("array<decimal(38,0)>")
    gaps = F.zip_with("x", sums, lambda v, s: v.cast("decimal(19,0)") * by.n - s)
    deviation = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), lambda total, gap: (total + gap * gap).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(e)) for e in by.explained]).cast("array<double>")
    return (
        whiten(x, by)
        .select("id", deviation.cast("long").alias("deviation"), F.posexplode("whitened").alias("k", "value"))
        .select(
            F.col("id").alias("vec_id"),
            (F.col("k") + 1).alias("component"),
            F.lit(by.n).cast("long").alias("n"),
            "deviation",
            F.col("value").alias("whitened"),
            F.get(explained, F.col("k")).alias("explained"),
            F.lit(by.identity_error).alias("identity_error"),
        )
    )
