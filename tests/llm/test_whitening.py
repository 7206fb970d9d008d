"""Whitened vectors against a plain eigendecomposition of the covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulus.llm import whitening


def _plain(x: np.ndarray, components: int):
    """Eigenvalues' shares, exact deviations and whitened rows, from the distinct rows' covariance."""
    points = np.unique(x, axis=0)
    centre = points.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov((points - centre).T, bias=True).reshape(x.shape[1], -1))
    order = np.argsort(-values)[:components]
    sums, n = points.sum(axis=0), len(points)
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return n, values[order] / values.sum(), deviation, (x - centre) @ vectors[:, order] / np.sqrt(values[order])


def test_matches_a_plain_eigendecomposition(spark):
    random = np.random.default_rng(3)
    rows = random.normal(size=(400, 12)) @ np.diag(np.linspace(3, 0.2, 12)) @ random.normal(size=(12, 12))
    x = np.floor(64 * np.vstack([rows, rows[:50]])).astype(int) + 1_000_000
    table = spark.createDataFrame([(i, row, "a") for i, row in enumerate(x.tolist())], "vec_id int, x array<long>, n string")
    got = sorted(whitening.whitened(table.repartition(5), components=7).collect())
    n, shares, deviation, white = _plain(x, 7)
    assert [r.vec_id for r in got] == list(range(450)) and {r.n for r in got} == {n} == {400}
    assert [int(r.deviation) for r in got] == deviation
    np.testing.assert_allclose(got[0].explained, shares, rtol=1e-9)
    found = np.array([r.whitened for r in got])
    np.testing.assert_allclose(found * np.sign((found * white).sum(axis=0)), white, atol=1e-8)
    assert got[0].identity_error < 1e-9


def test_equal_deviations_and_flat_directions(spark):
    corners = [[2, 0, 0, 5], [0, 2, 0, 5], [0, 0, 2, 5], [-2, 0, 0, 5], [0, -2, 0, 5], [0, 0, -2, 5]]
    got = whitening.whitened(spark.createDataFrame(list(enumerate(corners)), "vec_id long, x array<long>")).collect()
    np.testing.assert_allclose(got[0].explained, [1 / 3] * 3)
    assert got[0].identity_error < 1e-9 and len(got) == 6


def test_few_steps_find_what_stands_out():
    random = np.random.default_rng(1)
    rows = random.normal(size=(500, 60)) * np.array([100, 50, 25, *[0.01] * 57])
    steps = []

    def product(w):
        steps.append(1)
        return (rows @ w) @ (rows @ w), rows.T @ (rows @ w)

    values, vectors = whitening.bidiagonalised(product, 60, 3)
    _, want, turned = np.linalg.svd(rows)
    np.testing.assert_allclose(values, want[:3], rtol=1e-12)
    np.testing.assert_allclose(np.abs((vectors * turned[:3]).sum(axis=1)), 1, rtol=1e-12)
    assert len(steps) < 20


def test_odd_vectors(spark):
    odd = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("inf")], [0.5, -0.01], [0.5, -0.01], [3.0]]
    table = spark.createDataFrame(list(enumerate(odd)), "vec_id long, embedding array<float>")
    points = table.select("vec_id", whitening.fixed_point("embedding", 64, 10).alias("x"))
    assert [r.x for r in points.orderBy("vec_id").collect()] == [None, [], None, None, None, [42, 9], [42, 9], [202]]
    got = sorted(whitening.whitened(points).collect())
    assert [(r.vec_id, r.n, int(r.deviation), r.whitened, r.explained) for r in got] == [(i, 1, 0, [], []) for i in (5, 6, 7)]
    assert whitening.whitened(points.where("vec_id < 5")).collect() == []
