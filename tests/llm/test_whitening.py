"""Whitened embeddings against numpy's eigenvectors. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from medledger.llm.whitening import above, largest_eigenpairs, whiten


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (5, 3), (40, 40), (30, 2)])
def test_eigenpairs_equal_those_of_a_full_decomposition(size, rank):
    rng = np.random.default_rng(size)
    x = rng.standard_normal((300, rank)) @ rng.standard_normal((rank, size))
    matrix = np.cov(x.T, bias=True).reshape(size, size)
    values, vectors = largest_eigenpairs(matrix, 4)
    want, basis = np.linalg.eigh(matrix)
    want, basis = want[::-1][:min(4, rank)], basis[:, ::-1][:, :min(4, rank)]
    np.testing.assert_allclose(values, want, rtol=1e-12)
    np.testing.assert_allclose(np.abs((vectors * basis).sum(axis=0)), 1, atol=1e-12)
    assert above(matrix, want[-1] * 0.999) >= len(want)


def test_equal_and_zero_eigenvalues():
    values, vectors = largest_eigenpairs(np.diag([3.0, 7.0, 3.0, 3.0, 3.0, 1.0]), 4)
    np.testing.assert_allclose(values, [7, 3, 3, 3])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)
    assert len(largest_eigenpairs(np.zeros((3, 3)), 4)[0]) == 0


def test_rows_are_whitened_with_copies_counted_once(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((60, 6)) * [1, 5, 2, 4, 3, 1]).tolist()
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(100 + i, vectors[0], 0) for i in range(30)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int").repartition(5)).collect()
    assert len(found) == 4 * 90 and all(r["n"] == 60 for r in found) and found[0]["identity_error"] < 1e-12
    x = np.floor(np.array(vectors) * 256).astype(int)
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 5):
        got = {r["vec_id"]: r for r in found if r["component"] == k}
        want = (x - x.mean(axis=0)) @ basis[:, -k] / math.sqrt(values[-k])
        got_all = np.array([got[i]["whitened"] for i in range(60)])
        np.testing.assert_allclose(got_all * np.sign(got_all[0] * want[0]), want, atol=1e-9)
        assert got[100]["whitened"] == got[0]["whitened"]
        assert got[7]["deviation"] == ((60 * x[7] - x.sum(axis=0)) ** 2).sum()
        assert got[7]["explained"] == pytest.approx(values[-k] / values.sum())


def test_tables_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
