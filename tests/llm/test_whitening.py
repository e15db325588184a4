"""Whitened embeddings against numpy's dense eigenvectors."""

import numpy as np
import pytest

from fleetstream.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string, n int")


def dense(entries):
    levels = np.floor(64 * entries)
    values, directions = np.linalg.eigh(np.cov(levels.T, bias=True))
    return levels, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("dims, components", [(64, 32), (5, 32), (300, 6)])
def test_components_equal_dense_ones(spark, dims, components):
    random = np.random.default_rng(4)
    entries = random.normal(size=(900, dims)) @ (random.normal(size=(dims, dims)) * np.linspace(1, 0.05, dims)) + 9
    rows = [(i, list(map(float, e)), "x", 1) for i, e in enumerate(entries)]
    got = whitening.whiten(vectors(spark, rows), components).toPandas()
    levels, values, directions = dense(entries)
    k = min(components, dims)
    assert len(got) == len(rows) * k and set(got["n"]) == {len(rows)}
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    plain = (levels - levels.mean(axis=0)) @ directions[:, :k] / np.sqrt(values[:k])
    assert np.allclose(found * np.sign((found * plain).sum(axis=0)), plain, atol=1e-7)
    assert np.allclose(got.groupby("component")["explained"].first(), values[:k] / values.sum(), rtol=1e-9)
    assert got["identity_error"].max() < 1e-9
    exact = [sum((len(rows) * int(x) - int(s)) ** 2 for x, s in zip(row, levels.sum(axis=0))) for row in levels]
    assert got.drop_duplicates("vec_id").sort_values("vec_id")["deviation"].tolist() == exact


def test_eigenpairs_reach_double_precision():
    random = np.random.default_rng(5)
    turn = np.linalg.qr(random.normal(size=(200, 200)))[0]
    values = np.concatenate([[9.0, 9.0, 8.999], np.geomspace(5, 1e-6, 197)])  # ties and near ties
    matrix = (turn * values) @ turn.T
    found, directions = whitening.largest_eigenpairs(lambda x: matrix @ x, 200, 12)
    assert np.allclose(found, values[:12], rtol=1e-13)
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12
    assert np.abs(directions.T @ directions - np.eye(12)).max() < 1e-13


def test_minres_solves_small_systems():
    random = np.random.default_rng(6)
    half = random.normal(size=(8, 8))
    matrix, right = half + half.T, random.normal(size=(8, 3))
    assert np.allclose(matrix @ whitening.minres(lambda x: matrix @ x, right, 8), right, atol=1e-6)


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(i), float(i * i % 7)], "x", 1) for i in range(10)]
    odd = [(90, None, "x", 1), (91, [], "x", 1), (92, [1.0, None], "x", 1), (93, [nan, 1.0], "x", 1), (94, [inf, 1.0], "x", 1), (95, [1.0], "x", 1)]
    got = whitening.whiten(vectors(spark, good + odd + good[:1])).toPandas()
    assert sorted(got["vec_id"]) == sorted([*range(10), 0] * 2) and set(got["n"]) == {11}


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "x", 1)], [(i, [1.0, 2.0], "x", 1) for i in range(3)]])
def test_nothing_to_whiten(spark, rows):
    got = whitening.whiten(vectors(spark, rows))
    assert got.count() == 0 and got.columns[:4] == ["vec_id", "component", "n", "deviation"]
