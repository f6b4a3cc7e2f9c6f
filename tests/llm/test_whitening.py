"""Whitening of small tables of vectors made up for the tests, against numpy's eigenvectors and exact whole numbers."""

from __future__ import annotations

import random

import numpy as np

from tracklake.llm import whitening

VECTORS = "vec_id long, embedding array<double>"


def by_vector(rows):
    found = {}
    for r in rows:
        found.setdefault(r.vec_id, {})[r.component] = r
    return found


def test_against_eigenvectors(spark):
    rng = random.Random(1)
    rows = [(k, [rng.gauss(0, 10.0 ** -(j % 4)) + k % 3 for j in range(9)]) for k in range(200)]
    odd = [(900, None), (901, [None] * 9), (902, [float("nan")] * 9), (903, [float("inf")] + [0.0] * 8), (904, [1e300] * 9)]
    got = by_vector(whitening.whitened_components(spark.createDataFrame(rows + [rows[0]] + odd, VECTORS).repartition(5), 8).collect())
    x = np.floor(64 * np.array([v for _, v in rows + [rows[0]]])) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    wanted = (x - x.mean(0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert set(got) == set(range(200))
    for c in range(8):
        own = np.array([got[k][c + 1].whitened for k in range(200)])
        assert np.allclose(own * np.sign(own @ wanted[:200, c]), wanted[:200, c], atol=1e-7)
        assert abs(got[0][c + 1].explained / (values[::-1][c] / values.sum()) - 1) < 1e-9
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(c) for c in zip(*whole)]
    assert all(r.deviation == sum((201 * v - s) ** 2 for v, s in zip(whole[k], sums)) and r.n == 201 and r.identity_error < 1e-9 for k in got for r in got[k].values())


def test_dimensions_that_depend_on_others(spark):
    rows = [(k, [k % 7.0, k % 5.0, k % 7.0 + k % 5.0, 3.0]) for k in range(70)] + [(70, [1.0])]  # the last one is short
    got = whitening.whitened_components(spark.createDataFrame(rows, VECTORS)).collect()
    assert {r.component for r in got} == {1, 2, 3} and max(r.identity_error for r in got) < 1e-9
    assert abs(sum({r.component: r.explained for r in got}.values()) - 1) < 1e-12


def test_tables_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [2.0, 3.0])], [(1, [2.0]), (2, [2.0])]):
        assert whitening.whitened_components(spark.createDataFrame(rows, VECTORS)).collect() == []


def test_sums_beyond_64_bits():
    centre = whitening.Centre(1 << 40, np.array([0]), np.array([5]))
    assert centre.deviations(np.array([[1], [1 << 45]])) == [None, None]
    assert whitening.Centre(1 << 31, np.array([0]), np.array([5])).deviations(np.array([[1], [3]])) == [((1 << 31) - 5) ** 2, None]
