"""Whitening against a dense eigensolver on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from starload.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("size", [2, 16, 60, 300])
def test_eigenpairs_of_close_values(size):
    turned = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    values = np.linspace(2, 1, size)
    matrix = turned * values @ turned.T
    found, vectors = whitening.largest_eigenpairs(lambda block: matrix @ block, size, 8)
    assert np.abs(found - values[:8]).max() < 1e-12
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12


def test_rows_equal_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((500, 20)) * np.linspace(3, 1, 20)).astype(np.float32).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(3, vectors[3], "x"), (None, vectors[4], "x")]
    bad = [(900, None, "x"), (901, [None, *vectors[0][1:]], "x"), (902, [float("nan"), *vectors[0][1:]], "x")]
    bad += [(903, [float("-inf"), *vectors[0][1:]], "x"), (904, [1.0], "x"), (905, [], "x")]
    found = whitening.whiten(spark.createDataFrame(rows + bad, SCHEMA), components=5).collect()
    assert len(found) == 5 * len(rows)

    whole = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    n, total = len(whole), whole.sum(axis=0)
    centred = (n * whole - total) / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1], turn[:, ::-1]
    exact = ((n * whole - total) ** 2).sum(axis=1)
    wanted = centred @ turn[:, :5] / np.sqrt(values[:5])
    got = {(r.vec_id, r.component): r for r in found}
    signs = [np.sign(got[0, k + 1].whitened * wanted[0, k]) for k in range(5)]
    for i in range(n):
        for k in range(5):
            row = got[i, k + 1]
            assert (row.n, row.deviation) == (n, exact[i])
            assert abs(row.whitened * signs[k] - wanted[i, k]) < 1e-9
            assert abs(row.explained - values[k] / values.sum()) < 1e-9
            assert row.identity_error < 1e-9


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i), 2.0, float(i)], "x") for i in range(10)]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}
    for few in ([], rows[:1], [rows[0]] * 5, [(1, None, "x")]):
        assert whitening.whiten(spark.createDataFrame(few, SCHEMA)).collect() == []
