import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagstream.llm.bidiagonal import bidiagonalise, right_singular_vectors, squared_singular_values


def with_values(values, seed):
    rng = np.random.default_rng(seed)
    n = len(values)
    left, _ = np.linalg.qr(rng.normal(size=(n, n)))
    right, _ = np.linalg.qr(rng.normal(size=(n, n)))
    return left @ np.diag(values) @ right


def check(matrix, most):
    squares, vectors = right_singular_vectors(matrix, most)
    want = np.linalg.svd(matrix)[1] ** 2
    assert np.allclose(squares, want[: len(squares)], rtol=1e-10, atol=1e-12 * want[0])
    assert (want[len(squares) : most] <= 1e-20 * want[0]).all()
    assert np.allclose(vectors @ vectors.T, np.eye(len(squares)), atol=1e-6)
    assert np.allclose(matrix.T @ (matrix @ vectors.T), vectors.T * squares, atol=1e-8 * want[0])


@given(st.integers(1, 24), st.integers(0, 2**32 - 1))
@settings(max_examples=100, deadline=None)
def test_random_matrices(n, seed):
    check(np.triu(np.random.default_rng(seed).normal(size=(n, n))), n)


@pytest.mark.parametrize(
    "values",
    [
        [1.0] * 12,
        [5, 5, 5, 2, 2, 1, 1e-3, 1e-3, 1e-6],
        [3, 2, 1, 0, 0, 0],
        [1, 1 - 1e-12, 1 - 2e-12, 0.5],
        [1e8, 1e4, 1, 1e-4],
        [7],
    ],
)
def test_repeated_close_and_zero_values(values):
    for seed in range(5):
        check(with_values(values, seed), 4)
        check(np.linalg.qr(with_values(values, seed))[1], len([v for v in values if v > 1e-5 * values[0]]))


def test_degenerate_matrices():
    check(np.diag([2.0, 2, 1, 1, 3]), 5)
    check(np.diag([0.0, 2, 0, 1]) + np.diag([1.0, 0, 0], 1), 4)
    assert len(right_singular_vectors(np.zeros((3, 3)), 3)[0]) == 0


def test_small_values_keep_their_digits():
    diagonal, upper = 10.0 ** -np.arange(12), 10.0 ** -np.arange(11) / 3
    got = np.sort(squared_singular_values(diagonal, upper))
    # Singular values of the inverse, taken by another way, are the reciprocals.
    inverse = np.linalg.inv(np.diag(diagonal) + np.diag(upper, 1))
    assert np.isclose(got[0], np.linalg.svd(inverse)[1][0] ** -2, rtol=1e-12)
    matrix = np.random.default_rng(0).normal(size=(6, 6))
    d, u, right = bidiagonalise(matrix)
    assert np.allclose(right @ right.T, np.eye(6)) and np.allclose(np.linalg.svd(np.diag(d) + np.diag(u, 1))[1], np.linalg.svd(matrix)[1])
