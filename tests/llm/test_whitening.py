"""Whitening against NumPy's eigenvectors, and its exact parts against plain versions."""

import numpy as np
import pytest

from learnlytics.llm import jobs
from learnlytics.llm.whitening import (
    characteristic_modulo,
    characteristic_polynomial,
    exact_products,
    is_prime,
    root_by_rank,
    roots_above,
    whiten,
    whitened_table,
)


def table(spark, vectors, first=0):
    rows = [(first + i, v if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")


def columns_of(rows, width):
    found = {}
    for r in rows:
        found.setdefault(r["vec_id"], np.zeros(width))[r["component"] - 1] = r["whitened"]
    return np.array([found[i] for i in sorted(found)])


def test_whitening_equals_eigenvectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((500, 40)) @ rng.standard_normal((40, 40))
    odd = [None, [], [1.0], [None] * 40, [float("nan")] * 40, [float("inf")] * 40]
    rows = table(spark, vectors).union(table(spark, odd, 1000)).repartition(5)
    rows.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whiten_job(spark, str(tmp_path)).collect()
    steps = np.floor(vectors * 64)
    values, components = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, components = values[::-1], components[:, ::-1]
    assert len(found) == 500 * 32 and {r["n"] for r in found} == {500}
    whitened = columns_of(found, 32)
    expected = (steps - steps.mean(axis=0)) @ components[:, :32] / np.sqrt(values[:32])
    np.testing.assert_allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    shares = {r["component"]: r["explained"] for r in found}
    np.testing.assert_allclose([shares[i + 1] for i in range(32)], values[:32] / values.sum(), rtol=1e-12)
    away = 500 * steps.astype(int) - steps.astype(int).sum(axis=0)
    assert {r["vec_id"]: r["deviation"] for r in found} == dict(enumerate((away**2).sum(axis=1).tolist()))
    (error,) = {r["identity_error"] for r in found}
    assert 0 < error < 1e-9


def test_equal_variances_get_directions_of_their_own(spark):
    corners = np.vstack([np.eye(6), -np.eye(6)])
    corners[:, 5] *= 3
    found = whitened_table(table(spark, np.vstack([corners, corners]))).collect()
    whitened = columns_of(found, 6)
    np.testing.assert_allclose(whitened.T @ whitened / 24, np.eye(6), atol=1e-12)
    shares = sorted({(r["component"], r["explained"]) for r in found})
    assert [s for _, s in shares] == pytest.approx([9 / 14] + [1 / 14] * 5)


def test_components_without_variance_are_left_out(spark):
    found, fitted = whiten(table(spark, [[1, 2, 3], [2, 4, 3], [3, 6, 3], [3, 6, 3]]))
    assert [len(r["whitened"]) for r in found.collect()] == [1] * 4 and fitted.explained.tolist() == [1.0]
    found, fitted = whiten(table(spark, [[1, 2]] * 3))
    assert [(r["deviation"], r["whitened"]) for r in found.collect()] == [(0, [])] * 3
    assert whitened_table(table(spark, [[1, 2]] * 3)).count() == 0
    for empty in ([], [None], [[]]):
        assert whitened_table(table(spark, empty)).count() == 0


def test_huge_entries_stay_exact(spark):
    vectors = [[2.0**40, 1], [-(2.0**40), 1], [0, 3], [1e300, 2]]
    found, _ = whiten(table(spark, vectors))
    steps = [[2**46, 64], [-(2**46), 64], [0, 192], [2**50, 128]]
    sums = [sum(column) for column in zip(*steps)]
    expected = [sum((4 * x - s) ** 2 for x, s in zip(row, sums)) for row in steps]
    assert [int(r["deviation"]) for r in found.orderBy("vec_id").collect()] == expected


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for size in (10, 1 << 19, 1 << 50):
        rows = rng.integers(-size, size, (300, 4))
        plain = rows.astype(object)
        assert (exact_products(rows) == plain.T @ plain).all()


def test_polynomial_and_roots(spark):
    # Eigenvalues 0, 0, 3, 3 and 10, turned by an orthogonal matrix times 9.
    turn = 9 * np.eye(5, dtype=int) - 2 * np.outer([1, 2, 0, 0, 2], [1, 2, 0, 0, 2])
    matrix = (turn @ np.diag([0, 3, 10, 0, 3]) @ turn.T).astype(object)
    polynomial = characteristic_polynomial(spark, matrix)
    expected = np.array([1], dtype=object)
    for root in (0, 0, 3 * 81, 3 * 81, 10 * 81):
        expected = np.append(0, expected) - root * np.append(expected, 0)
    assert polynomial == expected.tolist()
    assert [root_by_rank(polynomial, k, 2000) for k in range(1, 6)] == [810, 243, 243, 0, 0]
    assert [roots_above(polynomial, v) for v in (-1, 0, 242, 243, 810)] == [5, 3, 3, 1, 0]
    assert characteristic_modulo(matrix, 101).tolist() == [c % 101 for c in polynomial]


def test_primes():
    sieve = [n for n in range(63, 9000) if all(n % d for d in range(2, int(n**0.5) + 1))]
    assert [n for n in range(63, 9000, 2) if is_prime(n)] == sieve
