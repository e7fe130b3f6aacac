"""Spectrum slicing against numpy's eigenvalues, and whitening against a direct calculation, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from streamlab.llm.eigen import count_above, leading
from streamlab.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, grid string"


def with_eigenvalues(values: list[float], seed: int = 1) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [
    [9.0, 5.0, 4.0, 1.0, 0.5], [3.0, 3.0, 3.0, 1.0], [2.0] * 6, [5.0, 5.0 - 1e-9, 1.0], [7.0, 2.0, 0.0, 0.0],
    [1e12, 1e3, 1e-5], list(np.linspace(60, 50, 40)),
])
def test_leading_eigenvectors(values):
    matrix = with_eigenvalues(values)
    found, axes = leading(matrix, 5)
    scale, want = max(values), [v for v in sorted(values, reverse=True) if v > 1e-12 * max(values)][:5]
    assert np.allclose(found, want, rtol=0, atol=1e-12 * scale * len(values))
    assert np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-13)
    assert np.linalg.norm(matrix @ axes - axes * found) < 1e-12 * scale * len(values)


def test_counts_follow_every_shift():
    matrix = np.random.default_rng(2).normal(size=(12, 12))
    matrix = matrix + matrix.T
    values = np.linalg.eigvalsh(matrix)
    for shift in [*(values + 1e-6), *(values - 1e-6), 0.0, 100.0]:
        assert count_above(matrix, shift) == (values > shift).sum()
    assert count_above(np.zeros((4, 4)), 0.0) == 0
    assert len(leading(np.zeros((4, 4)), 3)[0]) == 0 and len(leading(np.full((1, 1), 2.0), 3)[0]) == 1


def test_whitening_equals_direct_calculation(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) * [5, 3, 1, 1, 0.5, 0.1]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[7][1], "x") for i in range(200)]  # one vector in many copies
    rows += [(2000, None, "x"), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (2002, [float("nan")] * 6, "x"), (2003, [float("inf")] * 6, "x"),
             (2004, [], "x"), (2005, [1.0, 2.0], "x"), (None, rows[3][1], None)]
    got = whitened(spark.createDataFrame(rows, SCHEMA).repartition(7), components=4).toPandas()

    kept = [(i, np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000) for i, v, _ in rows if i is None or i < 2000]
    fitted = np.unique([x for _, x in kept], axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(got) == len(kept) * 4 and set(got.n) == {n}
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    for k in range(1, 5):
        own = got[got.component == k].set_index("id")
        value, axis = values[-k], axes[:, -k]
        assert np.allclose(own.explained, value / values.sum(), rtol=1e-9)
        want = np.array([(x - sums / n) @ axis / np.sqrt(value) for i, x in kept if i is not None])
        given = own.loc[[i for i, _ in kept if i is not None], "whitened"].to_numpy()
        assert np.allclose(given, want, atol=1e-8) or np.allclose(given, -want, atol=1e-8)
        assert own.loc[[i for i, _ in kept if i is not None], "deviation"].tolist() == [int(((n * x - sums) ** 2).sum()) for i, x in kept if i is not None]


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None, "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]):
        assert whitened(spark.createDataFrame(rows, SCHEMA)).count() == 0
