"""Whitened vectors against numpy's own eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxmart.llm import eigen, queries, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, white string, size long"


def stored_vectors(folder, vectors):
    return folder(embeddings=([(i, v, None, "other", 7) for i, v in enumerate(vectors)], SCHEMA))


def test_equals_numpy(spark, folder):
    random = np.random.default_rng(1)
    sound = (random.normal(size=(300, 12)) * np.linspace(1, 4, 12)).astype(np.float32)
    odd = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12, []]
    vectors = [*sound.tolist(), *sound[:40].tolist(), *odd]
    rows = queries.whitened_vectors(spark, stored_vectors(folder, vectors)).collect()
    x = np.floor(1024 * np.concatenate([sound, sound[:40]]).astype(float)).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    assert len(rows) == n * 8 and {r.n for r in rows} == {n} and {r.identity_error for r in rows}.pop() < 1e-10
    assert {(r.vec_id, r.deviation) for r in rows} == set(enumerate(((n * x - sums) ** 2).sum(axis=1).tolist()))
    for k in range(1, 9):
        own = sorted((r for r in rows if r.component == k), key=lambda r: r.vec_id)
        expected = centred @ vectors[:, -k] / np.sqrt(values[-k])
        found = np.array([r.whitened for r in own])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-9
        assert own[0].explained == pytest.approx(values[-k] / np.trace(covariance))


def test_each_length_on_its_own_and_only_directions_that_vary(spark, folder):
    vectors = [[float(i), 0.0, 1.0] for i in range(5)] + [[float(i), float(i * i)] for i in range(4)] + [[2.0]]
    rows = queries.whitened_vectors(spark, stored_vectors(folder, vectors)).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, 1) for i in range(5)] + [(i, k) for i in range(5, 9) for k in (1, 2)]
    assert [round(r.whitened, 6) ** 2 for r in rows if r.vec_id == 2] == [0]


def test_empty_table(spark, folder):
    assert queries.whitened_vectors(spark, stored_vectors(folder, [])).count() == 0


def test_vectors_that_were_not_fitted(spark):
    fitted = whitening.fit(spark.createDataFrame([([1.0, 2.0],), ([2.0, 1.0],), ([5.0, 5.0],)], "v array<double>"))
    rows = spark.createDataFrame([([1.0, 2.0],), ([1.0],), (None,)], "v array<double>")
    assert [r.white is None for r in whitening.whiten(rows, "v", fitted).collect()] == [False, True, True]


@pytest.mark.parametrize("matrix", [np.eye(9), np.ones((7, 7)), np.zeros((3, 3)), np.array([[2.0]]), np.diag([3.0, 3, 3, 1, 1, 1, 1]),
                                    np.kron(np.eye(4), np.array([[2.0, 1], [1, 2]]))], ids=["equal", "one", "none", "single", "clusters", "blocks"])
def test_repeated_eigenvalues(matrix):
    values, vectors = eigen.leading(matrix, 5)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values))) and np.allclose(vectors @ matrix, values[:, None] * vectors)
