"""Embedding whitening by leading principal components.

Every entry is first made an integer, so sums over all vectors are exact and do
not depend on how they are spread over tasks.  Two passes give the means and the
centred covariance; both send one matrix from each task, whatever the number of
vectors.  The covariance is as wide as a vector, so its eigenvectors are found on
one machine: Householder reflections make it tridiagonal, bisection on Sturm
counts finds the leading eigenvalues, and inverse iteration their vectors, which
are made orthogonal again where eigenvalues lie close together.  The components
travel to all tasks with the projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.tables import extend_batch, schema_with
from tillflow.plans.storage import materialize
from tillflow.sources.tables import read_table

COMPONENTS = 8
# An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
# Entries from here on would leave the range of exact integers and count as damaged.
LARGEST_ENTRY = 2.0 ** 40
_EPSILON = np.finfo(float).eps
# Eigenvalues nearer than this share of the matrix norm form a cluster.
_CLUSTER = 1e-3


@dataclass(frozen=True)
class Whitening:
    """What the projection needs: sums over ``n`` integer vectors and the components as columns."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def _position(rows: pa.RecordBatch, column: str) -> int:
    return rows.schema.get_field_index(column)


def integer_vectors(rows: pa.RecordBatch, column: str, size: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows with a whole vector of ``size`` entries, and these as a matrix of integers."""
    rows = rows.filter(pc.fill_null(pc.equal(pc.list_value_length(rows.column(_position(rows, column))), size), False))
    entries = rows.column(_position(rows, column)).flatten().cast(pa.float64())
    values = entries.to_numpy(zero_copy_only=False).reshape(-1, size)
    # A null entry reads as NaN, which no comparison accepts.
    whole = (np.abs(values) < LARGEST_ENTRY).all(axis=1)
    return rows.filter(pa.array(whole)), np.floor(values[whole] * SCALE).astype(np.int64) + SHIFT


# --- eigenvectors of a symmetric matrix ----------------------------------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit reflectors that lead from ``matrix`` to them."""
    a, reflectors = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1:, k])
        reflectors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def count_below(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of ``shifts``: the negative terms of the Sturm sequence."""
    tiny = _EPSILON * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    squares = np.append(0.0, beside ** 2)
    term, below = np.ones(len(shifts)), np.zeros(len(shifts), int)
    for d, square in zip(diagonal, squares):
        term = d - shifts - square / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, number: int) -> np.ndarray:
    """The ``number`` largest eigenvalues, falling, each bisected to the last bit."""
    radius = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(number, (diagonal - radius).min())
    high = np.full(number, (diagonal + radius).max())
    high += _EPSILON * np.abs(high) + np.finfo(float).tiny
    wanted = len(diagonal) - np.arange(number)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, beside, middle) >= wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, value: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """The solution x of (T - value) x = right, eliminated with row exchanges."""
    n = len(diagonal)
    main, next_, after = (diagonal - value).tolist(), [*beside.tolist(), 0.0], [0.0] * n
    x = right.tolist()
    for i in range(n - 1):
        below, its_main, its_next = float(beside[i]), main[i + 1], next_[i + 1]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i], next_[i], after[i], old = below, its_main, its_next, next_[i]
            main[i + 1], next_[i + 1] = old - factor * its_main, -factor * its_next
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        elif below:
            factor = below / main[i]
            main[i + 1] -= factor * next_[i]
            x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        known = (next_[i] * x[i + 1] if i + 1 < n else 0.0) + (after[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (main[i] if abs(main[i]) > tiny else tiny)
    return np.array(x)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors for the falling eigenvalues ``values``, as columns."""
    norm = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    random, found, cluster = np.random.default_rng(5), [], 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > _CLUSTER * norm:
            cluster = i
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve(diagonal, beside, value, x / np.linalg.norm(x), _EPSILON * norm)
            x /= np.abs(x).max()
            for _ in range(2):
                for other in found[cluster:]:
                    x -= (x @ other) * other
        found.append(x / np.linalg.norm(x))
    return np.array(found).T


def principal_components(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance ``matrix``, falling, and their vectors as columns.

    Directions without variance are left out, so there may be fewer than ``number``.
    """
    scale = float(np.trace(matrix))
    if not scale > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    diagonal, beside, reflectors = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, beside, min(number, len(matrix)))
    values = values[values > 8 * len(matrix) * _EPSILON]
    vectors = eigenvectors(diagonal, beside, values)
    for k in range(len(reflectors) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(reflectors[k], reflectors[k] @ vectors[k + 1:])
    return values * scale, vectors


# --- distributed passes --------------------------------------------------------------------------

def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The leading components of all whole vectors in ``column``; None if there are none.

    Null vectors and those with null, non-finite or immense entries are left out, and
    so are vectors of another length than most have (of equally frequent lengths the
    longer one counts).
    """
    vectors = vectors.select(column)
    length = (vectors.groupBy(F.size(column).alias("size")).count().where("size > 0")
              .orderBy(F.desc("count"), F.desc("size")).first())
    if length is None:
        return None
    size = length["size"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integer_vectors(batch, column, size)[1]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(np.append(x.sum(axis=0), len(x)))],
                                             names=["place", "total"])

    added = vectors.mapInArrow(add, "place long, total long").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    *sums, n = (int(row.total) for row in added)
    if not n:
        return None
    centre = np.array([round(s / n) for s in sums])
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            # Products of small integers add up exactly, in any order.
            y = (integer_vectors(batch, column, size)[1] - centre).astype(float)
            products += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(products[upper])],
                                         names=["place", "total"])

    multiplied = vectors.mapInArrow(multiply, "place long, total double").groupBy("place").agg(
        F.sum("total").alias("total")).toPandas()
    covariance = np.zeros((size, size))
    covariance[upper] = multiplied.sort_values("place")["total"].to_numpy() / n
    covariance += np.triu(covariance, 1).T
    rest = _rest(sums, n, centre)
    covariance -= np.outer(rest, rest)
    values, found = principal_components(covariance, components)
    return Whitening(n, tuple(sums), found, values, float(np.trace(covariance)))


def _rest(sums: tuple[int, ...] | list[int], n: int, centre: np.ndarray) -> np.ndarray:
    """The means less the integers ``centre``, without loss in the subtraction."""
    return np.array([(s - n * int(c)) / n for s, c in zip(sums, centre)])


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` that the model was fitted on, with two more columns.

    ``whitened`` holds the vector's coordinates on the components, each with mean 0
    and variance 1 over the fitted rows; ``deviation`` is the exact sum over all
    dimensions of (n*x - S)^2.  Repeated rows and keys pass through; input columns
    named like an added one are replaced.
    """
    schema = schema_with(vectors, [("whitened", T.ArrayType(T.DoubleType())), ("deviation", T.DecimalType(38, 0))])
    size, n = len(model.sums), model.n
    centre = np.array([round(s / n) for s in model.sums])
    rest, projection = _rest(model.sums, n, centre), model.components / np.sqrt(model.eigenvalues)
    shift = [s - n * int(c) for s, c in zip(model.sums, centre)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = integer_vectors(batch, column, size)
            y = x - centre
            largest = (int(np.abs(y).max(initial=0)) + 1) * n
            # Beyond the range of machine integers Python's own take over.
            y_exact = y if size * largest ** 2 < 1 << 63 else y.astype(object)
            deviation = ((y_exact * n - np.array(shift, y_exact.dtype)) ** 2).sum(axis=1)
            whitened = (y - rest) @ projection
            offsets = np.arange(len(x) + 1, dtype=np.int32) * projection.shape[1]
            yield extend_batch(rows, schema, {
                "whitened": pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.ravel())),
                "deviation": pa.array(map(int, deviation), pa.decimal128(38, 0))})

    return vectors.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of ``whitened`` differs from the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.select(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's whitened coordinates, a row for each component, with the quality of the fit."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    columns = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")
    model = fit_whitening(vectors)
    if model is None or not len(model.eigenvalues):
        return spark.createDataFrame([], columns)
    whitened = materialize(whiten(vectors, model).drop("embedding"), "whitened-embeddings")
    error = identity_error(whitened, len(model.eigenvalues))
    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"))
