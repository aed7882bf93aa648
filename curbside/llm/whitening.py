"""Whitening of embeddings: uncorrelated components of unit variance, largest first.

Vectors become whole numbers first, so sums and distances are exact and copies are told for sure.
Spark sums the covariance of the distinct vectors. Its size depends on the vectors' length alone, so
the driver can take it apart, and what the tasks need to whiten every row is a few short vectors.

The covariance is split by spectral divide and conquer. The polar factor of the covariance less a
shift has eigenvalue 1 where the covariance lies above the shift and -1 where it lies below, which
gives projectors onto two subspaces that the covariance never mixes. Each is split again until only
single directions are left. The polar factor comes from the QDWH iteration (QR-based, dynamically
weighted Halley), which needs at most about six steps however close the shift lies to an eigenvalue.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import cut_lineage, free_name

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by the QDWH iteration."""
    size = len(a)
    x, low = a / np.linalg.norm(a), EPS  # low: a lower bound for the singular values of x
    for _ in range(12):
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        wa = sqrt(1 + d) + sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * sqrt(1 + d))) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        if wc > 100:
            q, _ = np.linalg.qr(np.vstack((sqrt(wc) * x, np.eye(size))))
            step = q[:size] @ q[size:].T / sqrt(wc)
        else:
            step = np.linalg.solve(np.eye(size) + wc * x.T @ x, x.T).T
        after = wb / wc * x + (wa - wb / wc) * step
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        moved, x = np.linalg.norm(after - x), (after + after.T) / 2
        if moved < EPS ** (1 / 3) and 1 - low < 1e-12:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces above and below a shift; None if all eigenvalues are equal."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / sqrt(size)
    if spread <= 4 * EPS * abs(mean) * sqrt(size) or spread == 0:
        return None
    start = np.random.default_rng(size).standard_normal((size, size))
    for nudge in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        # A shift that meets an eigenvalue leaves the trace between two whole numbers; the next is tried then.
        above = (polar_factor(a - (mean + nudge * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and abs(np.trace(above) - rank) < 1e-9:
            mixed = np.hstack((above @ start[:, :rank], start[:, rank:] - above @ start[:, rank:]))
            basis, _ = np.linalg.qr(mixed)
            return basis[:, :rank], basis[:, rank:]
    return None


def leading_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Only subspaces that hold a wanted component are split further.
    """
    found: list[np.ndarray] = []
    waiting = [np.eye(len(a))]
    while waiting and len(found) < wanted:
        basis = waiting.pop()
        parts = _split(basis.T @ a @ basis) if basis.shape[1] > 1 else None
        if parts:
            waiting += [basis @ parts[1], basis @ parts[0]]
        else:
            found += list(basis.T)
    vectors = np.array(found[:wanted]).reshape(-1, len(a)).T
    return np.einsum("ij,ij->j", vectors, a @ vectors), vectors


def whole_vectors(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows whose vector is complete and finite, with the vector as floor(scale * entry)."""
    complete = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))
    return df.where(F.col(vector).isNotNull() & complete).withColumn(vector, whole)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(vectors: DataFrame, dims: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the matrix that ``of`` makes of them; its size must not depend on the rows.

    Every task sums what it has. Lines of these matrices meet by number, so no task gets more than one line's worth.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch.column(0), dims))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], names=["line", "values"])

    def add(lines: pa.Table) -> pa.Table:
        total = np.sum(lines["values"].to_pylist(), axis=0)
        return pa.table({"line": lines["line"][:1], "values": pa.array([total.tolist()])})

    schema = f"line int, values array<{kind}>"
    rows = vectors.mapInArrow(partial, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.array([row["values"] for row in sorted(rows, key=lambda row: row["line"])])


def whiten(df: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """One row per usable row of ``df`` and component, with all other columns of ``df`` and

    - component: 1 for the direction of largest variance, and so on,
    - n: number of distinct vectors, which alone shape the components, so copies don't count,
    - deviation (decimal): squared distance of n times the vector from the sum of all distinct ones, exact,
    - whitened: the vector's place along the component, in standard deviations,
    - explained: the component's share of the total variance,
    - identity_error: how far the covariance of the whitened vectors is from the identity, at most.

    Rows whose vector is null or holds a null or non-finite entry are left out. Shorter vectors are
    filled up with zeros. Repeated rows give repeated results. Directions without variance are no
    components, so a table with fewer than two different vectors gives no rows, nor does an empty
    one. New columns get an underscore before their name where ``df`` has it already.
    """
    usable = whole_vectors(df, vector, scale)
    dims = usable.agg(F.max(F.size(vector))).first()[0] or 0
    usable = usable.withColumn(vector, F.concat(vector, F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size(vector))))
    fitted = cut_lineage(usable.select(vector).distinct())
    n = fitted.count()
    rest = [f for f in df.schema.fields if f.name != vector]
    names = [free_name(df, x) for x in ("component", "n", "deviation", "whitened", "explained", "identity_error")]
    kinds = ("int", "long", "decimal(38,0)", "double", "double", "double")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), *(f"`{x}` {kind}" for x, kind in zip(names, kinds))])
    if not n or not dims:
        return df.sparkSession.createDataFrame([], schema)

    sums = _summed(fitted, dims, lambda x: x.sum(axis=0, keepdims=True), "long")[0]
    mean = sums / n
    covariance = _summed(fitted, dims, lambda x: (x - mean).T @ (x - mean), "double") / n
    variances, directions = leading_components((covariance + covariance.T) / 2, min(components, dims))
    real = variances > dims * EPS * np.trace(covariance)
    count, whitener = int(real.sum()), directions[:, real] / np.sqrt(variances[real])
    if not count:
        return df.sparkSession.createDataFrame([], schema)
    explained = variances[real] / np.trace(covariance)
    white = _summed(fitted, dims, lambda x: ((x - mean) @ whitener).T @ ((x - mean) @ whitener), "double")
    error = float(np.abs(white / n - np.eye(count)).max())
    sum_of_squares = sum(int(s) ** 2 for s in sums)
    high, low = sums >> 31, sums & (2**31 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(vector), dims)
            # Whole numbers without a bound: n squared times a vector's length passes 64 bits.
            product = ((x @ high).astype(object) << 31) + (x @ low).astype(object)
            deviation = n * n * (x * x).sum(axis=1).astype(object) - 2 * n * product + sum_of_squares
            again = np.repeat(np.arange(len(x)), count)
            new = [
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(again), n)),
                pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)).take(pa.array(again)),
                pa.array(((x - mean) @ whitener).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(again), error)),
            ]
            kept = batch.select([f.name for f in rest]).take(pa.array(again))
            yield pa.RecordBatch.from_arrays([*kept.columns, *new], names=[*kept.schema.names, *names])

    return usable.mapInArrow(run, schema)
