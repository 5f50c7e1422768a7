"""Whitened embeddings against numpy and exact rational arithmetic, on invented vectors."""

import math
from fractions import Fraction

import numpy as np
import pytest

from stormline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, n int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def steps(vectors):
    return np.floor(np.array(vectors, np.float32).astype(float) * 1024)


def test_whitened_values_agree_with_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).tolist()
    odd = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], []]
    rows = whitening.whitened_embeddings(frame(spark, vectors + odd)).collect()
    x = steps(vectors)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert {r.n for r in rows} == {300} and len(rows) == 300 * 8
    assert rows[0].identity_error < 1e-9
    for k in range(1, 9):
        mine = np.array([r.whitened for r in sorted(rows, key=lambda r: r.vec_id) if r.component == k])
        other = (x - x.mean(axis=0)) @ directions[:, -k] / math.sqrt(values[-k])
        assert min(abs(mine - other).max(), abs(mine + other).max()) < 1e-8
        share = next(r.explained for r in rows if r.component == k)
        assert share == pytest.approx(values[-k] / values.sum(), rel=1e-10)
    sums = x.sum(axis=0)
    for row in rows[:50]:
        assert int(row.deviation) == sum(int(300 * a - s) ** 2 for a, s in zip(x[row.vec_id], sums, strict=True))


def test_equal_variances_and_missing_directions(spark):
    square = [[a, b, 5.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]  # two equal variances, one direction without any
    rows = whitening.whitened_embeddings(frame(spark, square)).collect()
    assert {r.component for r in rows} == {1, 2}
    assert all(r.explained == pytest.approx(0.5) for r in rows) and rows[0].identity_error < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_components(spark, vectors):
    assert whitening.whitened_embeddings(frame(spark, vectors)).count() == 0


def test_huge_entries_stay_exact(spark):
    rows = whitening.whitened_embeddings(frame(spark, [[2.0**40, 0.0], [0.0, 1.0], [-(2.0**40), 3.0]])).collect()
    assert {r.component for r in rows} == {1, 2} and rows[0].identity_error < 1e-6


def test_characteristic_polynomial_is_exact(spark):
    rng = np.random.default_rng(2)
    root = rng.integers(-1000, 1000, (6, 4)).astype(object)
    matrix = root @ root.T  # rank 4, so two roots are zero
    found = whitening.characteristic_polynomial(spark, matrix)
    for x in (-3, 0, 7, 10**6):
        rows = [[Fraction(int(v)) for v in row] for row in x * np.eye(6, dtype=int).astype(object) - matrix]
        determinant = Fraction(1)
        for j in range(6):
            pivot = next((i for i in range(j, 6) if rows[i][j]), None)
            if pivot is None:
                determinant = Fraction(0)
                break
            if pivot != j:
                rows[j], rows[pivot], determinant = rows[pivot], rows[j], -determinant
            determinant *= rows[j][j]
            for i in range(j + 1, 6):
                factor = rows[i][j] / rows[j][j]
                rows[i] = [a - factor * b for a, b in zip(rows[i], rows[j], strict=True)]
        assert sum(c * x**k for k, c in enumerate(found)) == determinant
    assert found[:2] == [0, 0] and found[2] != 0


def test_roots_are_counted_with_multiplicity():
    polynomial = [-12, 16, -7, 1]  # (x - 2)² (x - 3)
    assert [whitening.roots_above(polynomial, a) for a in (0, 1, 2, 3)] == [3, 3, 1, 0]
    roots = [r / 2.0**64 for r in whitening.largest_roots(polynomial, 3)]
    assert roots == pytest.approx([3, 2, 2])
