"""Embedding whitening: project vectors on their leading components, at unit variance.

Spark sums the covariance over the distinct vectors.  Its leading eigenvalues are then found by
spectrum slicing.  The pivots of an LDLᵀ factorisation of the covariance less a shift have the
signs of its eigenvalues (its inertia), so counting positive pivots tells how many eigenvalues lie
above the shift.  Halving an interval by such counts isolates the k-th largest one; from there
Rayleigh quotient iteration converges cubically.  Counts just above and below the result certify
that it is the k-th and not a neighbour.

The covariance is brought to tridiagonal form before it is factorised.  That leaves the inertia as
it is, makes a count cheap, and keeps it reliable without exchanging rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.common import read_table, settle
from bazaarflow.llm.vectors import matrix, scaled_floor, usable_vectors

SCALE = 256
COMPONENTS = 4
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

_EPS = np.finfo(float).eps


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the one beside it of a tridiagonal matrix with the same eigenvalues."""
    a = symmetric.astype(float)
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        if not x[1:].any():
            continue
        first = -np.copysign(np.linalg.norm(x), x[0])
        x[0] -= first
        x /= np.linalg.norm(x)
        rest = a[k + 1 :, k + 1 :]
        product = rest @ x
        product -= (x @ product) * x
        rest -= 2 * (np.outer(x, product) + np.outer(product, x))
        a[k + 1, k] = first
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of LDLᵀ."""
    least = _EPS * max(np.abs(diagonal).max(), np.finfo(float).tiny / _EPS)
    pivot, count = 1.0, 0
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()]):
        pivot = entry - square / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def _iterate(symmetric: np.ndarray, shift: float, found: list[np.ndarray], tolerance: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, orthogonal to those ``found``, by Rayleigh quotient iteration."""
    size = len(symmetric)

    def cleared(vector: np.ndarray) -> np.ndarray:
        for other in [*found, *found]:
            vector = vector - (other @ vector) * other
        return vector / np.linalg.norm(vector)

    vector = cleared(np.random.default_rng(len(found)).standard_normal(size))
    value = shift
    for step in range(30):
        try:
            vector = cleared(np.linalg.solve(symmetric - value * np.eye(size), vector))
        except np.linalg.LinAlgError:  # the value is exact
            value += tolerance
            continue
        quotient = float(vector @ symmetric @ vector)
        if np.linalg.norm(symmetric @ vector - quotient * vector) <= tolerance:
            return quotient, vector
        if step > 1:  # the first steps stay at the shift, to settle on its neighbour
            value = quotient
    return quotient, vector


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Equal eigenvalues get any orthogonal vectors of their space.
    """
    size = len(covariance)
    scale = float(np.abs(covariance).sum(axis=1).max())  # no eigenvalue is larger
    if scale == 0:
        return np.zeros(count), np.eye(size)[:, :count]
    diagonal, beside = tridiagonal(covariance)
    tolerance = 4 * size * _EPS * scale
    values, vectors = [], []
    for k in range(1, count + 1):
        low, high = -2 * tolerance - scale, scale + 2 * tolerance
        while True:
            middle = (low + high) / 2
            above = count_above(diagonal, beside, middle)
            low, high = (middle, high) if above >= k else (low, middle)
            isolated = count_above(diagonal, beside, low) == k and count_above(diagonal, beside, high) == k - 1
            narrow = high - low <= tolerance
            if isolated or narrow:
                value, vector = _iterate(covariance, (low + high) / 2, vectors, tolerance)
                certain = count_above(diagonal, beside, value + 2 * tolerance) < k <= count_above(diagonal, beside, value - 2 * tolerance)
                if certain or narrow:
                    break
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).T


def _sum_matrices(vectors: DataFrame, add, kind: str) -> np.ndarray | None:
    """The sum of ``add(x)`` over blocks ``x`` of vectors.  Each task sends one matrix, row by row."""
    schema = f"place long, entries array<{kind}>"

    def partial(batches):
        parts = (add(matrix(rows.column("x"))) for rows in batches if rows.num_rows)
        total = sum(parts, start=np.int64(0))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["place", "entries"])

    def merge(rows: pa.Table) -> pa.Table:
        total = np.stack(rows.column("entries").to_numpy()).sum(axis=0)
        return pa.table({"place": rows.column("place").slice(0, 1), "entries": pa.array([total])})

    sums = vectors.mapInArrow(partial, schema).groupBy("place").applyInArrow(merge, schema).collect()
    return np.array([row["entries"] for row in sorted(sums)]) if sums else None


def whiten(rows: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``SCHEMA`` for each row of ``vec_id, embedding`` with a usable vector and each component.

    Entries are taken times ``scale``, rounded down.  Each distinct vector counts once in the ``n``
    vectors that the components are fitted to.  ``deviation`` is the squared distance from their
    mean times n², null where it passes a long.  ``explained`` is the component's share of the
    variance and ``identity_error`` the largest difference between the whitened vectors'
    covariance and the identity.  A component without variance (copies of one vector have none at
    all) has a null ``whitened``.  Without usable vectors the result is empty.
    """
    rows = usable_vectors(rows).select(F.col("vec_id").cast("long"), scaled_floor("embedding", scale).alias("x"))
    fit = settle(rows.select("x").distinct())
    exact = _sum_matrices(fit, lambda x: x.sum(axis=0, keepdims=True), "long")
    if exact is None:
        return rows.sparkSession.createDataFrame([], SCHEMA)
    n, exact = fit.count(), exact[0]
    mean = exact / n
    covariance = _sum_matrices(fit, lambda x: (x - mean).T @ (x - mean), "double") / n
    variance = float(np.trace(covariance))
    values, vectors = leading_components(covariance, min(components, len(exact)))
    varied = values > len(exact) * _EPS * variance
    basis = vectors[:, varied] / np.sqrt(values[varied])
    error = 0.0
    if varied.any():
        whitened_covariance = _sum_matrices(fit, lambda x: ((x - mean) @ basis).T @ ((x - mean) @ basis), "double") / n
        error = float(np.abs(whitened_covariance - np.eye(basis.shape[1])).max())
    explained = np.where(varied, values / (variance or 1.0), 0.0)

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"))
            whitened = np.full((len(x), len(values)), np.nan)
            whitened[:, varied] = (x - mean) @ basis
            distance = n * x - exact
            passes = (distance.astype(float) ** 2).sum(axis=1) >= 2.0**63
            deviation = pa.array((distance**2).sum(axis=1), mask=passes)
            row = np.repeat(np.arange(len(x)), len(values))
            columns = [
                batch.column("vec_id").take(pa.array(row)),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)),
                deviation.take(pa.array(row)),
                pa.array(whitened.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in SCHEMA.split(", ")])

    return rows.mapInArrow(project, SCHEMA)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the four leading components."""
    return whiten(read_table(spark, folder, "embeddings"))
