"""Whitening and exact eigenvalues against numpy, on small numbers made up for the tests."""

import numpy as np
import pytest

from ledgerlake.llm.spectrum import enough_primes, is_prime, join_remainders, polynomial_modulo, positive_root, root_vector, roots_above
from ledgerlake.llm.whitening import whiten


def polynomial(matrix):
    return join_remainders({p: polynomial_modulo(matrix, p).tolist() for p in enough_primes(matrix)})


def test_primes():
    odd = range(3, 2000, 2)
    assert [n for n in odd if is_prime(n)] == [n for n in odd if all(n % d for d in range(3, int(n**0.5) + 1, 2))]


def test_polynomial_of_a_known_matrix_and_counted_roots():
    matrix = np.diag([5, 5, 2, 0]).astype(object)
    assert polynomial(matrix) == [1, -12, 45, -50, 0]
    assert [roots_above([1, -12, 45, -50, 0], t) for t in (-1, 0, 1, 2, 4, 5)] == [4, 3, 3, 2, 2, 0]
    assert positive_root([1, -12, 45, -50, 0], 3) is None


@pytest.mark.parametrize("width,copies", [(1, 1), (5, 1), (4, 2), (12, 1)])
def test_vectors_solve_the_matrix_and_are_at_right_angles(width, copies):
    rows = np.hstack([np.random.default_rng(width).integers(-99, 99, (30, width))] * copies).astype(object)
    matrix = rows.T @ rows
    found = [positive_root(polynomial(matrix), k) for k in range(width)]
    values = np.array([(r.low + 0.5) / 2**r.scale for r in found])
    assert np.allclose(values, np.linalg.eigvalsh(matrix.astype(float))[::-1][:width], rtol=1e-10)
    vectors = np.array([root_vector(matrix, r) for r in found])
    assert np.allclose(vectors @ vectors.T, np.eye(width), atol=1e-14)
    assert np.allclose(matrix.astype(float) @ vectors.T, vectors.T * values, rtol=1e-9, atol=1e-6)


def test_repeated_roots_have_different_vectors():
    matrix = np.diag([3, 3, 3, 1]).astype(object)
    vectors = np.array([root_vector(matrix, positive_root(polynomial(matrix), k)) for k in range(4)])
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-14)


def test_whitened_vectors(spark):
    mixing = np.random.default_rng(3).normal(size=(6, 6))
    rows = (np.random.default_rng(4).normal(size=(500, 6)) @ mixing * 50).astype(int) + 1_000_000
    data = [(i, row.tolist(), "x") for i, row in enumerate(rows)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1, 2], "x")]
    out = whiten(spark.createDataFrame(data + odd, "vec_id long, vector array<long>, component string"), 4).toPandas()
    assert len(out) == 500 * 4 and set(out.n) == {500} and out.identity_error.max() < 1e-9
    got = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    want = ((rows - rows.mean(0)) @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-7)
    assert np.allclose(out.explained[:4], values[::-1][:4] / values.sum())
    deviation = ((500 * rows.astype(object) - rows.sum(0)) ** 2).sum(1)
    assert [int(d) for d in out.deviation[::4]] == list(deviation)


def test_numbers_too_large_for_doubles_and_longs_stay_exact(spark):
    data = [(1, [2**40, 0]), (2, [-(2**40), 1]), (2, [5, 3])]
    out = whiten(spark.createDataFrame(data, "vec_id long, vector array<long>"), 1).collect()
    assert sorted(int(r.deviation) for r in out) == sorted((3 * a - 5) ** 2 + (3 * b - 4) ** 2 for _, (a, b) in data)


def test_nothing_to_whiten(spark):
    for data in ([], [(1, None)], [(1, [4, 5])], [(1, [4, 5]), (2, [4, 5])]):
        assert whiten(spark.createDataFrame(data, "vec_id long, vector array<long>")).collect() == []
