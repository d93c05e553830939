"""Whitening against exact integer arithmetic and a plain eigenvalue decomposition."""

import numpy as np
import pytest

from climetrics.llm import whitening


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "made up") for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, whitened string")


def test_coordinates_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(400, 12)) * np.linspace(1, 3, 12)) @ rng.normal(size=(12, 12)) * 0.2
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e300] * 12, [1.0] * 5]
    rows = whitening.whiten(table(spark, data.tolist() + odd), most=5).toPandas()
    assert rows.groupby("vec_id").size().tolist() == [5] * 400
    x = np.floor(data * 1024).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got * signs, expected, atol=1e-9)
    deviation = ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in rows[rows.component == 1].sort_values("vec_id").deviation] == deviation.tolist()
    assert np.allclose(rows[rows.vec_id == 0].sort_values("component").explained, values[::-1][:5] / values.sum(), rtol=1e-12)
    assert rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-9


def test_repeated_eigenvalues_have_components_at_right_angles(spark):
    corners = [[s if k == j else 0.0 for k in range(4)] for j in range(4) for s in (1.0, -1.0)]
    rows = whitening.whiten(table(spark, corners)).toPandas()
    assert sorted(rows.component.unique()) == [1, 2, 3, 4]
    assert rows.identity_error.max() < 1e-9 and np.allclose(rows.explained, 0.25)


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None]])
def test_tables_without_variance_give_no_rows(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).count() == 0


def test_fewer_directions_than_components(spark):
    rows = whitening.whiten(table(spark, [[k * 1.0, k * 2.0, 0.0] for k in range(5)])).toPandas()
    assert set(rows.component) == {1} and np.allclose(rows.explained, 1)


def test_very_large_entries_stay_exact(spark):
    data = [[9e8, -9e8], [-9e8, 1.0], [5.0, 7e8]]
    rows = whitening.whiten(table(spark, data)).toPandas()
    x = [[int(v * 1024) for v in row] for row in data]
    sums = [sum(c) for c in zip(*x)]
    expected = [sum((3 * v - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert [int(d) for d in rows[rows.component == 1].sort_values("vec_id").deviation] == expected


def test_polynomial_of_a_known_matrix(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 5]], object)
    assert whitening.characteristic_polynomial(spark, matrix) == [1, -9, 23, -15]
    roots = whitening.largest_roots([1, -9, 23, -15], 3)
    assert [round(r / 2**whitening.POINT, 12) for r in roots] == [5, 3, 1]
