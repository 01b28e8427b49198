"""Whitening of embeddings: their first principal components, each scaled to variance 1.

Spark sums the covariance over all vectors; it has as many entries as two
dimensions have pairs, whatever the number of vectors. Its largest eigenvalues are
then found by contour integration: solving the matrix shifted to points on a circle in the complex plane, and
adding up the solutions, keeps only those parts of some start vectors that belong to eigenvalues inside the circle.
The number of eigenvalues inside is known from the signs of a factorisation, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..runtime import materialize

#: Points on the upper half of the circle.
_POINTS = 8
_ROUNDS = 40


def above(matrix: np.ndarray, limit: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``limit``: the positive pivots of its shifted factorisation."""
    a = matrix - limit * np.eye(len(matrix))
    least = np.finfo(float).eps * max(np.abs(matrix).max(), abs(limit), np.finfo(float).tiny)
    count = 0
    for i in range(len(a)):
        pivot = a[i, i] if abs(a[i, i]) > least else -least
        count += pivot > 0
        a[i + 1:, i + 1:] -= np.outer(a[i + 1:, i] / pivot, a[i, i + 1:])
    return int(count)


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero to double precision are left out, so there may be fewer. Equal eigenvalues share a
    space, of which some orthonormal basis is returned.
    """
    size, high = len(matrix), float(np.trace(matrix))
    if not high > 0:
        return np.zeros(0), np.zeros((size, 0))
    low = high * size * np.finfo(float).eps
    inside = above(matrix, low)
    wanted, top = min(wanted, inside), high
    # Narrow the interval until it holds few eigenvalues more than are wanted, or they lie too close together.
    while inside > 2 * wanted and top - low > 1e-6 * high:
        middle = (low + top) / 2
        count = above(matrix, middle)
        if count >= wanted:
            low, inside = middle, count
        else:
            top = middle
    # The lower end moves to the middle of the gap between two eigenvalues, as far as that is known.
    edge = low
    for _ in range(8):
        middle = (edge + top) / 2
        edge, top = (middle, top) if above(matrix, middle) == inside else (edge, middle)
    low = (low + edge) / 2
    # The upper end comes close to the largest eigenvalue, which makes the circle small and its border sharp.
    high *= 1 + 1e-9
    while not above(matrix, (low + high) / 2):
        high = (low + high) / 2
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(_POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))
    inverses = [np.linalg.inv((centre + radius * t) * np.eye(size) - matrix) for t in turns]
    filtered = sum((w / 2 * radius * t * inverse).real for w, t, inverse in zip(weights, turns, inverses))
    start = min(size, 2 * inside + 4)
    basis = np.random.default_rng(0).standard_normal((size, start))
    for _ in range(_ROUNDS):
        basis, _ = np.linalg.qr(filtered @ basis)
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        basis, values = basis @ small[:, ::-1], values[::-1]
        gaps = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        if gaps[:wanted].max() <= 1e-14 * size * values[0] and np.count_nonzero(values > low) == inside:
            return values[:wanted], basis[:, :wanted]
    raise ArithmeticError(f"only {np.count_nonzero(values > low)} of {inside} eigenvalues above {low} were found")


def _added(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], length: int, dtype: type) -> np.ndarray:
    """The sum over all vectors in column ``x`` of the matrix that ``measure`` makes of a block of them.

    Each task adds up its own vectors and returns one row per line of the matrix. Lines are then added by number.
    """
    kind = "long" if dtype is np.int64 else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(_matrix(batch.column(0)))
        if not np.isscalar(total):
            yield _lines(range(len(total)), total)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, total = None, 0
        for batch in batches:
            if batch.num_rows:
                line, total = batch.column(0)[0].as_py(), total + _matrix(batch.column(1)).sum(axis=0)
        yield _lines([line], np.array([total]))

    schema = f"line long, total array<{kind}>"
    found = rows.select("x").mapInArrow(add, schema).groupBy("line").applyInArrow(join, schema).collect()
    out = np.zeros((length, len(found[0]["total"]) if found else 0), dtype)
    for r in found:
        out[r["line"]] = r["total"]
    return out


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _lines(numbers, matrix: np.ndarray) -> pa.RecordBatch:
    values = pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1])
    return pa.record_batch([pa.array(numbers, pa.int64()), values.cast(pa.list_(values.type.value_type))], ["line", "total"])


def _eigenpairs_in_task(spark: SparkSession, matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`largest_eigenpairs`, worked out by an executor."""

    def solve(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, vectors = largest_eigenpairs(matrix, wanted)
        if len(values):
            yield pa.record_batch([pa.array(values), _lines(range(len(values)), vectors.T).column(1)], ["value", "vector"])

    found = spark.range(0, 1, 1, 1).mapInArrow(solve, "value double, vector array<double>").collect()
    return np.array([r["value"] for r in found]), np.array([r["vector"] for r in found]).reshape(len(found), len(matrix)).T


def on_grid(vector: str | Column, steps: int) -> Column:
    """``vector`` in whole steps of ``1 / steps``, rounded down; null if it is null or empty or an entry is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4,
           steps: int = 256) -> DataFrame:
    """Every vector in the space of the first principal components, scaled to variance 1 in each.

    Vectors are first rounded down to a grid. Mean and covariance weigh each distinct grid vector once, so
    copies don't count. Returns one row per row of ``rows`` and component:

    * ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors);
    * ``deviation``: squared distance from the mean, times ``n`` squared, exact (null if it exceeds a long);
    * ``whitened``: the coordinate; ``explained``: the component's share of the whole variance;
    * ``identity_error``: how far the covariance of all whitened vectors is from the identity at most.

    Rows whose vector is null, empty, or has a null or infinite entry are left out, as are vectors that lack
    the most common length (of equals, the longer one). Without variance there are no components and no rows.
    """
    grid = rows.select(F.col(key).alias("key"), on_grid(vector, steps).alias("x")).where("x IS NOT NULL")
    lengths = grid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 1
    grid = grid.where(F.size("x") == size)
    distinct = materialize(grid.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    sums = _added(distinct, lambda x: x.sum(axis=0, keepdims=True), 1, np.int64)[0] if n else np.zeros(size, np.int64)
    mean = sums / max(n, 1)

    def spread(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return x.T @ x

    covariance = _added(distinct, spread, size, float) / n if n else np.zeros((size, size))
    values, vectors = _eigenpairs_in_task(rows.sparkSession, covariance, components)
    whitening = vectors / np.sqrt(values)
    explained = values / np.trace(covariance) if len(values) else values

    def moments(x: np.ndarray) -> np.ndarray:
        """Sums of the products of the whitened coordinates, and of the coordinates themselves in the last line."""
        x = (x - mean) @ whitening
        return np.vstack([x.T @ x, x.sum(axis=0)])

    error = 0.0
    if len(values):
        found = _added(distinct, moments, len(values) + 1, float) / n
        error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not len(values):
                continue
            x, k = _matrix(batch.column(1)), len(values)
            # Whole numbers wrap around, so the sum is exact whenever it fits.
            deviation = ((x * n - sums) ** 2).sum(axis=1)
            too_large = ((x.astype(float) * n - sums) ** 2).sum(axis=1) > 2.0 ** 63 * (1 - 1e-9)
            repeat = np.repeat(np.arange(len(x)), k)
            yield pa.record_batch([
                batch.column(0).take(pa.array(repeat)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(repeat), n)), pa.array(deviation[repeat], mask=too_large[repeat]),
                pa.array(((x - mean) @ whitening).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(repeat), error))],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    out = grid.mapInArrow(project, f"key {grid.schema['key'].dataType.simpleString()}, component int, n long, "
                                   "deviation long, whitened double, explained double, identity_error double")
    return out.withColumnRenamed("key", key)
