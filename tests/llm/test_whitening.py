import math

import numpy as np
import pytest

from tidewater.llm.bidiagonal import bidiagonalise, right_vectors, squared_singular_values
from tidewater.llm.whitening import fit_whitening, identity_error, whiten, whitened_embeddings, whole_vectors
from tidewater.session import read_table


def matrices():
    random = np.random.default_rng(5)
    turn = np.linalg.qr(random.normal(size=(6, 6)))[0]
    return {
        "any": random.normal(size=(40, 40)),
        "one": np.array([[-3.0]]),
        "zeros": np.zeros((5, 5)),
        "equal values": np.diag([5, 5, 5, 2, 2, 1.0]) @ turn,
        "few directions": random.normal(size=(30, 4)) @ random.normal(size=(4, 30)),
        "graded": np.diag(10.0 ** -np.arange(12)) @ random.normal(size=(12, 12)),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_vectors(name):
    given = matrices()[name]
    a, b, turned = bidiagonalise(given)
    squares = squared_singular_values(a, b)
    want = np.linalg.svd(given)[1] ** 2
    assert np.allclose(squares, want, rtol=1e-11, atol=1e-14 * max(want[0], 1e-300))
    kept = squares[squares > 1e-18 * max(want[0], 1e-300)]
    vectors = turned @ right_vectors(a, b, kept)
    assert np.allclose(vectors.T @ vectors, np.eye(len(kept)), atol=1e-9)
    assert np.allclose(given.T @ (given @ vectors), vectors * kept, atol=1e-11 * max(want[0], 1.0))


def test_whitened_embeddings_equal_numpy(spark, small_folder):
    vectors = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int) for r in read_table(spark, small_folder, "embeddings").collect()}
    fitted = np.unique(np.array(list(vectors.values())), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    rows = whitened_embeddings(spark, small_folder).collect()
    assert len(rows) == 4 * len(vectors) and {r.component for r in rows} == {1, 2, 3, 4}
    signs = {}
    for r in rows:
        x, k = vectors[r.vec_id], -r.component
        want = (x - sums / n) @ directions[:, k] / math.sqrt(values[k])
        sign = signs.setdefault(r.component, math.copysign(1, want * r.whitened))
        assert abs(r.whitened - sign * want) < 1e-8
        assert r.n == n and r.deviation == int(((n * x - sums) ** 2).sum())
        assert abs(r.explained / (values[k] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "b"), (2, [3.0], "c"), (3, None, "d"), (4, [float("nan"), 1.0], "e"), (5, [None, 1.0], "f"), (6, [-0.0, 1e15], "g")]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string")
    vectors = whole_vectors(given, 2)
    assert sorted((r.id, r.x) for r in vectors.collect()) == [(1, [2, 4]), (1, [2, 4]), (2, [6, 0]), (6, [0, 2 * 10**15])]
    fit = fit_whitening(vectors.distinct(), 4)
    found = {(r.id, r.component): r for r in whiten(vectors, fit).collect()}
    assert identity_error(vectors.select("x").distinct(), fit) < 1e-4 and len(fit.variances) <= 2
    assert found[6, 1].deviation == 2**63 - 1 and all(math.isfinite(r.whitened) for r in found.values())


def test_vectors_without_variance_have_no_direction(spark):
    vectors = whole_vectors(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>"), 256)
    assert whiten(vectors, fit_whitening(vectors, 4)).collect() == []
    assert whiten(vectors.limit(0), fit_whitening(vectors.limit(0), 4)).collect() == []


def test_many_factors_are_reduced_in_groups(spark):
    random = np.random.default_rng(2)
    rows = [(i, random.integers(-50, 50, 3).tolist()) for i in range(400)]
    vectors = spark.createDataFrame(rows, "id long, x array<long>").repartition(70)
    fit = fit_whitening(vectors, 3)
    values = np.linalg.eigvalsh(np.cov(np.array([x for _, x in rows]).T, bias=True))
    assert np.allclose(fit.variances, values[::-1])
