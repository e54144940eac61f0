"""Whitening of embeddings against numpy on small rows made up for the test."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from barflow.llm.whitening import covariances, fit_whitening, identity_error, squares, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string, vector string"


def _grid(vector):
    return [math.floor(1024 * float(np.float32(c))) + 100_000 for c in vector]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    mixed = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 3).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5, [1e30] * 5, [1.0, 2.0]]
    return [*enumerate(mixed), *[(7, mixed[7])] * 40, (None, mixed[3]), *[(1000 + i, v) for i, v in enumerate(odd)]]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(4)


def test_covariances_are_exact(spark, vectors, rows):
    grid = [_grid(v) for _, v in rows if v and len(v) == 5 and None not in v and max(v) < 1e9]
    n, sums = len(grid), [sum(column) for column in zip(*grid)]
    centre = [round(s / n) for s in sums]
    kept = spark.createDataFrame([(v,) for _, v in rows[:341]], "vector array<float>").selectExpr(
        "cast(vector as array<double>) vector")
    found = covariances(squares(kept, centre), n, np.array([s - n * c for s, c in zip(sums, centre)], object))
    means = [Fraction(s, n) for s in sums]
    for i in range(5):
        for j in range(5):
            assert found[i, j] == n * sum((x[i] - means[i]) * (x[j] - means[j]) for x in grid)


def test_whitened_vectors_equal_numpy(vectors, rows):
    kept = [(i, _grid(v)) for i, v in rows if v and len(v) == 5 and None not in v and max(v) < 1e9]
    grid = np.array([x for _, x in kept], np.int64)
    fit = fit_whitening(vectors, components=3)
    assert fit.n == len(grid) and fit.sums == grid.sum(axis=0).tolist()
    away = fit.n * grid - grid.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    values = (away / fit.n) @ directions[:, :-4:-1] / np.sqrt(variances[:-4:-1])
    assert np.allclose(fit.variances, variances[:-4:-1])
    found = whiten(vectors, fit).checkpoint()
    assert found.columns == vectors.columns and found.count() == len(rows)
    own = found.where("whitened IS NOT NULL").select("vec_id", "whitened.*").collect()
    expected = [(i, int(d), v) for (i, _), d, v in zip(kept, (away * away).sum(axis=1), np.abs(values))]
    for (i, deviation, row), (j, d, v) in zip(sorted(own, key=lambda r: (r[0] is None, r[0] or 0)),
                                              sorted(expected, key=lambda r: (r[0] is None, r[0] or 0)), strict=True):
        assert (i, deviation) == (j, d) and np.allclose(np.abs(row), v, atol=1e-9)
    assert identity_error(found, 3) < 1e-9


def test_without_variance_or_rows(spark, vectors):
    assert fit_whitening(vectors.where("false")) is None
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")
    found = whiten(same, fit_whitening(same))
    assert [tuple(row) for row in found.select("whitened.*").collect()] == [(0, [None, None])] * 3
    assert identity_error(found, 2) == 0


def test_large_numbers_stay_exact(spark):
    rows = [(i, [float(i * 10_000_000), float(-i * i)]) for i in range(60)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    grid = [_grid_wide(v) for _, v in rows]
    sums = [sum(c) for c in zip(*grid)]
    found = {row[0]: int(row[1]) for row in whiten(data, fit_whitening(data)).select("vec_id", "whitened.deviation").collect()}
    assert found == {i: sum((60 * x - s) ** 2 for x, s in zip(v, sums)) for i, v in enumerate(grid)}


def _grid_wide(vector):
    return [math.floor(1024 * c) + 100_000 for c in vector]
