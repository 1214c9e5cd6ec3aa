import math

import numpy as np
import pytest

from fuelstar.llm.whitening import leading_eigenpairs, whiten_vectors

COLUMNS = "vec_id long, embedding array<float>, label int, x string, component string"


def whitened(spark, vectors, **options):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "x", "y") for i, v in enumerate(vectors)]
    return whiten_vectors(spark.createDataFrame(rows, COLUMNS), **options).collect()


def coded(vectors):
    return [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors]


def test_equals_a_full_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((300, 12)) * np.linspace(3, 0.5, 12)
    odd = [None, [math.nan] + [0.0] * 11, [math.inf] + [0.0] * 11, [None] + [0.0] * 11]
    got = whitened(spark, [*odd, *vectors], components=5)
    assert len(got) == 300 * 5 and {r.n for r in got} == {300}

    x = coded(vectors)
    sums = [sum(column) for column in zip(*x)]
    centred = np.array(x) - np.array(sums) / 300
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    expected = centred @ directions / np.sqrt(values)
    mine = np.zeros((300, 5))
    for r in got:
        mine[r.vec_id - 4, r.component - 1] = r.whitened
        assert r.deviation == sum((300 * c - s) ** 2 for c, s in zip(x[r.vec_id - 4], sums))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(centred.T @ centred / 300), rel=1e-12)
        assert r.identity_error < 1e-12
    signs = np.sign((mine * expected).sum(axis=0))
    assert np.abs(mine * signs - expected).max() < 1e-10


def test_directions_without_variance_are_left_out(spark):
    got = whitened(spark, [[1, 2, 3], [2, 4, 3], [3, 6, 3], [3, 6, 3]])
    assert {r.component for r in got} == {1} and len(got) == 4


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2], [1, 2]], [[]]])
def test_nothing_to_whiten(spark, vectors):
    assert whitened(spark, vectors) == []


def test_shorter_vectors_are_filled_up_with_zeros(spark):
    short, full = whitened(spark, [[1], [3, 1], [0, 5]]), whitened(spark, [[1, 0], [3, 1], [0, 5]])
    for a, b in zip(sorted(short), sorted(full), strict=True):
        assert a[:4] == b[:4] and a.whitened == pytest.approx(b.whitened)


def spectrum(values):
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize(
    "values",
    [np.linspace(1, 2, 150), np.arange(1, 151.0) ** -2, [4.0] * 9 + [2.0] * 30 + [1.0] * 80, [3.0] * 2 + [0.0] * 60, [7.0]],
)
def test_eigenpairs_are_exact_to_double_precision(values):
    matrix = spectrum(np.asarray(values, float))
    found, vectors = leading_eigenpairs(lambda columns: matrix @ columns, len(values), 10)
    largest = max(values)
    assert np.abs(found - np.sort(values)[::-1][:10]).max() < 1e-13 * largest
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * largest
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13
