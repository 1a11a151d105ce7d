"""Whitening of made-up vectors against a decomposition of their whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from cardwatch.llm import whitening

RNG = np.random.default_rng(3)


def test_updates_equal_a_new_decomposition():
    rows = RNG.integers(-2, 3, (300, 9)).astype(float)
    rows[:, 3], rows[:, 5] = rows[:, 2], 0  # equal and constant dimensions leave eigenvalues that repeat
    values, vectors = np.zeros(9), np.eye(9)
    for n, row in enumerate(rows, 1):
        values, vectors = whitening.rank_one_update(values, vectors, row)
        if n in (1, 2, 5, 300):
            whole = rows[:n].T @ rows[:n]
            assert np.allclose(vectors * values @ vectors.T, whole, atol=1e-9)
            assert np.allclose(vectors.T @ vectors, np.eye(9), atol=1e-10)


@pytest.mark.parametrize(("kind", "offset"), [("long", 1_000_000), ("double", 0.5)])
def test_whitened_vectors_have_unit_covariance(spark, kind, offset):
    x = np.floor(RNG.normal(size=(700, 12)) @ RNG.normal(size=(12, 12)) * 20) + offset
    every = [*(x.astype(int) if kind == "long" else x).tolist(), None, [], [None] * 12, [1] * 5]
    every = [v if v is None or kind == "long" else [None if e is None else float(e) for e in v] for v in every]
    every += [[float("nan")] * 12, [float("inf")] * 12] if kind == "double" else []
    rows = [(i, v, "x") for i, v in enumerate(every)]
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, whitened string").repartition(7)
    model = whitening.fit_whitening(table, components=5, fan=2)
    found = {r.vec_id: r.whitened for r in whitening.whitened(table, model).collect()}
    assert sorted(found) == list(range(700)) and model.sums == pytest.approx(x.sum(0).tolist(), abs=1e-6)
    own = np.array([found[i] for i in range(700)])
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    expected = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(own * np.sign((own * expected).sum(0)), expected, atol=1e-7)
    assert model.total == pytest.approx(values.sum()) and whitening.identity_error(table, model) < 1e-9


def test_directions_without_variance_are_left_out(spark):
    flat = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i]) for i in range(10)], "vec_id int, embedding array<double>")
    assert whitening.fit_whitening(flat).basis.shape == (3, 1)
    one = flat.where("vec_id = 3")
    assert [r.whitened for r in whitening.whitened(one, whitening.fit_whitening(one)).collect()] == [[]]
    assert whitening.fit_whitening(flat.limit(0)) is None and whitening.whitened(flat, None).count() == 0
