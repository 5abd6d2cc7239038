"""Whitening against numpy's eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


@pytest.mark.parametrize("repeated", [False, True])
def test_rank_one_updates(repeated):
    rnd = np.random.default_rng(4)
    x = rnd.integers(-50, 50, (60, 12))
    if repeated:  # equal entries and equal vectors give equal eigenvalues, and zeros
        x[:, 5:9] = x[:, 4:5]
        x[30:] = x[:30]
    parts = [whitening.Spectrum(12) for _ in range(3)]
    for k, vector in enumerate(x):
        parts[k % 3].add(vector)
    whole = parts[0]
    whole.combine(parts[1])
    whole.combine(parts[2])
    scatter = np.cov(x.T, bias=True) * len(x)
    assert np.allclose((whole.vectors * whole.values) @ whole.vectors.T, scatter, atol=1e-5 * scatter.max())
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-12)
    assert (whole.n, whole.sums.tolist()) == (60, x.sum(0).tolist())


def test_whitened_coordinates(spark):
    rnd = np.random.default_rng(7)
    good = rnd.normal(size=(300, 6)) * [5, 3, 2, 1, 1, 0.5]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(good)] + [(k, good[0].tolist(), 0) for k in range(1000, 1100)]
    rows += [(2000, None, 0), (2001, [], 0), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (2003, [float("nan")] * 6, 0)]
    rows += [(2004, [float("inf")] * 6, 0), (2005, [1.0, 2.0], 0)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    x = np.floor(256 * good.astype(np.float32).astype(float)).astype(np.int64)
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert sorted(set(found.vec_id)) == [*range(300), *range(1000, 1100)] and len(found) == 1600 and set(found.n) == {n}
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    for c in range(1, 5):
        own = found[(found.component == c) & (found.vec_id < 1000)].sort_values("vec_id")
        want = (x - sums / n) @ vectors[:, -c] / np.sqrt(values[-c])
        assert np.allclose(own.whitened, want * np.sign(want[0] * own.whitened.iloc[0]))
        assert np.allclose(own.explained, values[-c] / values.sum())
        assert own.deviation.tolist() == ((n * x - sums) ** 2).sum(1).tolist()


def test_deviations_beyond_a_long_are_null():
    x = np.array([[3 << 30, 1], [0, 0]])
    assert whitening._deviations(x, 2, x.sum(0)) == [None, None]
    assert whitening._deviations(x[1:], 1, np.array([1 << 31, 0])) == [1 << 62]


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, 0)], [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)]):
        found = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
        assert found.columns == whitening.OUTPUT_NAMES and found.collect() == []
