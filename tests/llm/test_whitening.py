"""Whitening against a direct eigendecomposition, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedwash.llm.whitening import leading_eigenpairs, minres, whiten

VECTORS = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("dims", [1, 5, 64, 400])
def test_eigenpairs_reach_double_precision(dims):
    rng = np.random.default_rng(dims)
    root = rng.standard_normal((2 * dims, dims)) * np.linspace(1, 2, dims)
    matrix, count = root.T @ root, min(dims, 8)
    values, vectors = leading_eigenpairs(lambda x: matrix @ x, dims, count)
    exact = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.abs(values - exact).max() <= 1e-13 * exact[0]
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= 1e-13 * exact[0]
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-13


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(2)
    root = rng.standard_normal((20, 20))
    matrix = root + root.T
    wanted = rng.standard_normal((20, 3))
    assert np.allclose(minres(lambda x: matrix @ x, matrix @ wanted, 200, 1e-13), wanted, atol=1e-8)


def test_whitening_matches_a_direct_solution(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((500, 12)) * np.linspace(0.5, 3, 12)).astype(np.float32)
    vectors[100:220] = vectors[100]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] + [0.0] * 11), (905, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *odd], VECTORS).withColumns({c: F.lit("x") for c in ("id", "ids", "component", "n")})
    got = whiten(table.repartition(3), components=5).orderBy("vec_id", "component").toPandas()
    assert got["vec_id"].tolist() == [i for i in range(500) for _ in range(5)]
    assert got["component"].tolist() == [1, 2, 3, 4, 5] * 500

    whole = np.floor(1024 * vectors.astype(float)).astype(np.int64)
    away = 500 * whole - whole.sum(axis=0)
    assert got["n"].eq(500).all() and got["deviation"][::5].tolist() == (away**2).sum(axis=1).tolist()
    values, directions = np.linalg.eigh((away / 500).T @ (away / 500) / 500)
    expected = (away / 500) @ directions[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    found = got["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(got["explained"][:5], values[::-1][:5] / values.sum(), rtol=1e-10)
    assert np.allclose(np.cov(found.T, bias=True), np.eye(5), atol=1e-9) and got["identity_error"].max() < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).isEmpty()
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], VECTORS)).isEmpty()
    line = whiten(spark.createDataFrame([(None, [1.0, 2.0]), (2, [3.0, 6.0]), (2, [3.0, 6.0])], VECTORS))
    assert sorted((r["vec_id"] or 0, r["component"]) for r in line.collect()) == [(0, 1), (2, 1), (2, 1)]
