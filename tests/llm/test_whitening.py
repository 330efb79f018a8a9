"""Whitening against a direct eigendecomposition, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import whitening
from pitwall.llm.bidiagonal import right_singular_vectors
from pitwall.llm.tables import written


def _direct(x):
    distinct = np.unique(x, axis=0)
    centre = distinct.mean(axis=0)
    values, vectors = np.linalg.eigh((distinct - centre).T @ (distinct - centre) / len(distinct))
    return distinct, centre, values[::-1], vectors[:, ::-1]


def test_matches_a_direct_solution(spark, tmp_path):
    pick = np.random.default_rng(4)
    spread = np.linalg.qr(pick.normal(size=(12, 12)))[0] * np.linspace(3, 0.2, 12)
    rows = pick.normal(size=(500, 12)) @ spread.T + 5
    rows[300:] = rows[0]                                       # two fifths are copies of one
    table = [(i, v.tolist(), "own") for i, v in enumerate(rows)]
    table += [(900, None, ""), (901, [float("nan")] * 12, ""), (902, [None] * 12, ""), (903, [], ""), (904, [float("inf")], "")]
    spark.createDataFrame(table, "vec_id long, embedding array<double>, x string").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["component", "vec_id"])
    assert len(found) == 4 * 500

    x = np.floor(rows * 256)
    distinct, centre, values, vectors = _direct(x)
    sums = distinct.sum(axis=0)
    for c in range(4):
        part = found[found.component == c + 1]
        assert part.vec_id.tolist() == list(range(500)) and set(part.n) == {len(distinct)}
        want = (x - centre) @ vectors[:, c] / np.sqrt(values[c])
        got = part.whitened.to_numpy()
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-9)
        assert np.allclose(part.explained, values[c] / values.sum(), rtol=1e-9)
        assert part.deviation.tolist() == ((len(distinct) * x - sums) ** 2).sum(axis=1).astype(int).tolist()
    assert found.identity_error.max() < 1e-9


def test_short_vectors_end_in_zeros_and_flat_directions_are_left_out(spark):
    rows = spark.createDataFrame([([1.0],), ([1.0, 0.0],), ([3.0, 0.0],)], "embedding array<double>")
    distinct = written(whitening.whole_vectors(rows, scale=1).select("x").distinct(), "test-vectors")
    model = whitening.fit_whitening(distinct, 4)
    assert model.count == 2 and model.sums.tolist() == [4, 0]
    assert model.variances.tolist() == pytest.approx([1]) and model.explained.tolist() == pytest.approx([1])
    assert whitening.squared_deviations(np.array([[1, 0], [2 ** 40, 0]]), model) == [4, None]
    assert whitening.fit_whitening(distinct.where(F.lit(False)), 4) is None


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(0).normal(size=(40, 40)), np.eye(5), np.diag([3.0, 3, 2, 2, 0, 0]), np.zeros((3, 3)),
    np.outer(np.arange(6.0), np.ones(6)), np.diag(10.0 ** -np.arange(12)) @ np.triu(np.ones((12, 12)))])
def test_singular_vectors(matrix):
    values, vectors = right_singular_vectors(matrix, len(matrix))
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert len(values) == (want > want[0] * 1e-26).sum() and np.allclose(values, want[:len(values)], rtol=1e-9)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, atol=1e-9 * want[0])
