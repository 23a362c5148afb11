"""Whitened components against a plain eigendecomposition.  All vectors are made up for the tests."""

import numpy as np
import pytest

from rillet.llm import spectrum, whitening

SCHEMA = "vec_id long, embedding array<double>, component int"


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 12)) * np.linspace(1, 3, 12)
    odd = [None, [], [float("nan")] * 12, [float("inf")] * 12, [None] * 12, [1.0] * 11, [1e300] * 12]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(500 + i, v, 0) for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=5).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * vectors).astype(int) + 100_000
    sums = x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    plain = (x - sums / 300) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    whitened = found["whitened"].to_numpy().reshape(300, 5)
    assert np.allclose(whitened * np.sign(whitened[0]), plain * np.sign(plain[0]), atol=1e-8)
    assert found["vec_id"].tolist() == np.repeat(np.arange(300), 5).tolist() and set(found["n"]) == {300}
    assert found["deviation"].tolist()[::5] == ((300 * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(found["explained"][:5], values[::-1][:5] / values.sum())
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0)] * 3, SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 0.0, -float(i)], 0) for i in range(4)], SCHEMA)
    assert {(r.component, round(r.explained, 9)) for r in whitening.whiten(line).collect()} == {(1, 1.0)}


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[3, 5], [10 ** 9, 0]])
    assert whitening._exact_squares(x, 1000, np.array([4000, 3000])) == [1000 ** 2 + 2000 ** 2, None]
    assert whitening._exact_squares(x, 2, np.array([0, 0])) == [6 ** 2 + 10 ** 2, 4 * 10 ** 18]


@pytest.mark.parametrize("size", [1, 2, 3, 20, 70])
def test_leading_eigenpairs(size):
    random = np.random.default_rng(size)
    basis = np.linalg.qr(random.normal(size=(size, size)))[0]
    for values in (random.normal(size=size) ** 2, np.resize([9.0, 9.0, 5.0, 1.0], size), np.resize([4.0, 0.0], size),
                   np.full(size, 2.0), 1 + 1e-7 * np.arange(size), 10.0 ** -np.arange(size)):
        matrix = basis @ np.diag(values) @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = spectrum.leading_eigenpairs(matrix, 8)
        plain = np.sort(values)[::-1][:8]
        assert np.allclose(found, plain[:len(found)], atol=1e-12 * plain[0]) and (plain[len(found):] < 1e-10 * plain[0]).all()
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * plain[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert len(spectrum.leading_eigenpairs(np.zeros((size, size)), 8)[0]) == 0
