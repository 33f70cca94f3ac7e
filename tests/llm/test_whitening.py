"""Whitening against the eigenvectors that numpy finds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from coalflow.llm.whitening import components, polar_factor, whiten

SCHEMA = "vec_id long, embedding array<double>, vector string, n string"


def turned(values: list[float]) -> np.ndarray:
    """A symmetric matrix with these eigenvalues."""
    turn, _ = np.linalg.qr(np.random.default_rng(len(values)).normal(size=(len(values),) * 2))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [3, 2, 1], [1, 1, 1, 1], [5, 3, 3, 1, 0], [1, 1 + 1e-9, 1 + 2e-9, 0.5], list(10.0 ** -np.arange(12)), [0, 0, 0], [2],
    list(np.random.default_rng(3).gamma(1, size=64)),
])
def test_components_are_the_leading_eigenvectors(values):
    matrix = turned(values)
    axes = components(matrix, 4)
    expected = np.sort(values)[::-1][:4]
    size = max(values) or 1
    assert np.allclose(matrix @ axes, axes * expected, rtol=0, atol=1e-13 * size)
    assert np.allclose(axes.T @ axes, np.eye(len(expected)), atol=1e-13)


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    values = np.array([4, 0.5, 1e-6, -1e-6, -2, -9])
    turn = np.linalg.eigh(turned(list(values)))[1]
    assert np.allclose(polar_factor(turned(list(values))), turn @ np.diag(np.sign(np.sort(values))) @ turn.T, atol=1e-9)


def test_whitened_vectors_equal_those_of_numpy(spark):
    draw = np.random.default_rng(5)
    held = draw.normal(size=(80, 6)) * [3, 2, 1, 0.7, 0.4, 0.2] + 1
    rows = [(i, vector.tolist()) for i, vector in enumerate(held)]
    good = rows + [(None, rows[0][1]), (200, rows[1][1]), rows[2]]
    odd = [(300, None), (301, [None] + [1.0] * 5), (302, [math.nan] * 6), (303, [math.inf] * 6), (304, []), (305, [1.0, 2.0])]
    table = spark.createDataFrame([(*row, "x", "y") for row in good + odd], SCHEMA).repartition(4)
    got = whiten(table).collect()

    whole = {i: np.floor(256 * np.array(vector)).astype(int) for i, vector in good}
    fitted = np.unique(np.stack(list(whole.values())), axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert sorted(((r.vec_id, r.component) for r in got), key=str) == sorted(((i, c) for i, _ in good for c in (1, 2, 3, 4)), key=str)
    signs = {}
    for row in sorted(got, key=lambda r: str(r.vec_id)):
        vector, value, axis = whole[row.vec_id], values[-row.component], axes[:, -row.component]
        want = (vector - sums / n) @ axis / math.sqrt(value)
        sign = signs.setdefault(row.component, math.copysign(1, want * row.whitened))
        assert row.whitened == pytest.approx(sign * want, abs=1e-9)
        assert row.deviation == int(((n * vector - sums) ** 2).sum()) and row.n == n
        assert row.explained == pytest.approx(value / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_vectors_without_variance(spark):
    alike = whiten(spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in alike) == [
        (i, c, 1, 0, None, None, None) for i in (1, 2) for c in (1, 2)]
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []


def test_huge_entries_keep_an_exact_or_no_deviation(spark):
    got = whiten(spark.createDataFrame([(1, [1e300, 0.0], "", ""), (2, [0.0, 2.0**40], "", "")], SCHEMA)).collect()
    top = 2**63 - 1
    assert {r.deviation for r in got} == {None if top**2 + 2**96 >= 10**38 else top**2 + 2**96}
