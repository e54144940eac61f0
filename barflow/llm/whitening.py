"""Whitening of embeddings with a covariance made of variances only.

Values are taken on a grid of whole numbers, so that all sums are exact. For
every dimension and for the sum of every two dimensions, tasks add up squares
of the values less their rounded mean. As var(a + b) = var(a) + var(b) +
2 cov(a, b), differences of these variances give every covariance. Only this
matrix, which doesn't grow with the rows, is decomposed in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from barflow.session import shared_root
from barflow.sources.tables import read_table

#: Steps of the grid in a unit, and the number that stands for 0.
STEPS, ZERO = 1024, 100_000
#: Entries of this size or more are treated like infinite ones.
LARGEST = 1e9
COMPONENTS = 8
#: Rows that are worked on at once.
SOME_ROWS = 1024

WHITENED = "struct<deviation: decimal(38,0), values: array<double>>"


class Whitening(NamedTuple):
    """What ``whiten`` needs to know of the fitted vectors."""

    n: int
    sums: list[int]  # of each dimension, on the grid
    components: np.ndarray  # unit vectors, one per column, by falling variance
    variances: np.ndarray  # along each component
    total_variance: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds only numbers below ``LARGEST``."""
    return F.coalesce(F.forall(vector, lambda c: F.abs(c.cast("double")) < LARGEST) & (F.size(vector) > 0), F.lit(False))


def on_grid(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * values).astype(np.int64).reshape(-1, dimensions) + ZERO


def _roomy(values: np.ndarray, factor: int) -> np.ndarray:
    """The values as Python numbers of any size where squares times ``factor`` wouldn't fit into 64 bits."""
    largest = int(np.abs(values).max(initial=0))
    return values if largest * largest * factor < 1 << 63 else values.astype(object)


def _decimals(values: np.ndarray) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))


def dimension_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension, for vectors of the most frequent length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                rows = on_grid(batch.column("vector").filter(pa.array(lengths == size)), size)
                yield pa.RecordBatch.from_pydict({"size": [size] * size, "place": np.arange(size),
                                                  "n": [len(rows)] * size, "total": rows.sum(axis=0)})

    found = (vectors.mapInArrow(add, "size long, place long, n long, total long")
             .groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
             .orderBy(F.desc("n"), F.desc("size"), "place").collect())
    own = [row for row in found if row["size"] == found[0]["size"]]
    return (own[0]["n"], [int(row["total"]) for row in own]) if own else (0, [])


def squares(vectors: DataFrame, centre: list[int]) -> np.ndarray:
    """Sums of squares of the centred dimensions, on the diagonal, and of the sums of every two, above it."""
    dimensions = len(centre)
    first, second = np.triu_indices(dimensions)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions), object)
        for batch in batches:
            for at in range(0, batch.num_rows, SOME_ROWS):
                rows = on_grid(batch.column("vector").slice(at, SOME_ROWS), dimensions) - np.array(centre)
                rows = np.ascontiguousarray(_roomy(rows, 4 * SOME_ROWS).T)
                for i in range(dimensions):
                    pairs = rows[i:] + rows[i]
                    pairs[0] = rows[i]
                    total[i, i:] += (pairs * pairs).sum(axis=1).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(first * dimensions + second), _decimals(total[first, second])],
                                         ["pair", "squares"])

    out = np.zeros(dimensions * dimensions, object)
    added = vectors.mapInArrow(add, "pair long, squares decimal(38,0)").groupBy("pair").agg(F.sum("squares"))
    for pair, value in added.collect():
        out[pair] = int(value)
    return out.reshape(dimensions, dimensions)


def covariances(squared: np.ndarray, n: int, rest: np.ndarray) -> np.ndarray:
    """The covariance matrix times the square of ``n``, in whole numbers.

    ``rest`` is what each dimension still sums to after centring, as means
    are rounded for it; taking it out makes the squares those of exactly
    centred values.
    """
    dimensions = len(rest)
    both = rest[:, None] + rest[None, :]
    np.fill_diagonal(both, rest)
    variances = n * squared - both * both
    own = variances.diagonal()
    upper = np.triu((variances - own[:, None] - own[None, :]) // 2, 1)
    out = upper + upper.T
    out[np.arange(dimensions), np.arange(dimensions)] = own
    return out


def _vectors(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.col(column).alias("vector")).where(usable(F.col("vector"))).select(
        F.col("vector").cast("array<double>").alias("vector"))


def fit_whitening(rows: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learns the directions of largest variance from all usable vectors of ``column``.

    Vectors that are null or empty, hold a null, NaN or infinite entry, or one
    of a billion or more, are left out, and so are those of another length
    than most. Repeated rows count as often as they occur. Without any usable
    vector there is nothing to learn and the result is None.
    """
    vectors = _vectors(rows, column)
    n, sums = dimension_sums(vectors)
    if not n:
        return None
    centre = [round(total / n) for total in sums]
    squared = squares(vectors.where(F.size("vector") == len(sums)), centre)
    exact = covariances(squared, n, np.array([s - n * c for s, c in zip(sums, centre)], object))
    matrix = (exact / (n * n)).astype(np.float64)
    variances, directions = np.linalg.eigh(matrix)
    return Whitening(n, sums, directions[:, ::-1][:, :components], variances[::-1][:components], float(np.trace(matrix)))


def whiten(rows: DataFrame, fit: Whitening, column: str = "embedding", name: str = "whitened") -> DataFrame:
    """Adds the struct ``name`` to every row: ``deviation`` and ``values``, one number per component.

    ``values`` have mean 0 and variance 1 over the fitted vectors and don't
    correlate. A component along which these don't vary gives null.
    ``deviation`` is the exact squared distance from the mean, times the
    square of ``fit.n``. Vectors that ``fit_whitening`` would leave out get a
    null struct. A column called ``name`` is replaced.
    """
    dimensions, n = len(fit.sums), fit.n
    centre = np.array([round(total / n) for total in fit.sums])
    rest = np.array([s - n * int(c) for s, c in zip(fit.sums, centre)])
    varied = fit.variances > 1e-13 * max(fit.total_variance, 1e-300)
    scaled = fit.components / np.sqrt(np.where(varied, fit.variances, 1))
    kind = pa.struct([("deviation", pa.decimal128(38, 0)), ("values", pa.list_(pa.float64()))])

    @arrow_udf(WHITENED)
    def project(vectors: pa.Array) -> pa.Array:
        there = np.asarray(vectors.is_valid())
        rows = on_grid(vectors.drop_null(), dimensions) - centre
        wide = rows if n * int(np.abs(rows).max(initial=0) + 1) < 1 << 62 else rows.astype(object)
        away = _roomy(n * wide - rest, dimensions)
        values = (rows - rest / n) @ scaled
        values = pa.array(values.reshape(-1), mask=np.tile(~varied, len(values)))
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(varied))
        found = pa.StructArray.from_arrays([_decimals((away * away).sum(axis=1)), pa.ListArray.from_arrays(ends, values)],
                                           fields=list(kind))
        place = np.cumsum(there) - 1
        return found.take(pa.array(place, pa.int64(), mask=~there))

    vector = F.col(column)
    fits = usable(vector) & (F.size(vector) == dimensions)
    return rows.withColumn(name, project(F.when(fits, vector.cast("array<double>"))))


def identity_error(whitened: DataFrame, components: int, values: str = "whitened.values") -> float:
    """How far the covariance of whitened values is from the identity matrix, at its worst entry.

    Components without variance don't count.
    """
    one = lambda i: F.get(values, F.lit(i))
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(one(i), one(j)).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max((abs(value - (i == j)) for (i, j), value in zip(pairs, found) if value is not None), default=0.0)


def whitened_embeddings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitens all embeddings: one row per vector and component.

    ``deviation`` is null where it doesn't fit into 64 bits.
    """
    shared_root(spark)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    fit = fit_whitening(vectors)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    found = whiten(vectors, fit).where("whitened IS NOT NULL").select("vec_id", "whitened").checkpoint()
    explained = [float(v / fit.total_variance) if fit.total_variance else 0.0 for v in fit.variances]
    return (found.select("vec_id", F.col("whitened.deviation").try_cast("long").alias("deviation"),
                         F.posexplode("whitened.values").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(F.array(*map(F.lit, explained)), "place").alias("explained"),
                    F.lit(identity_error(found, len(explained))).alias("identity_error")))
