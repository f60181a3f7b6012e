"""Whitening against a decomposition of the covariance matrix by numpy, on invented vectors."""

import numpy as np
import pytest

from starmart.llm import whitening

SCHEMA = "vec_id long, embedding array<long>, n long, size string, part int, whitened_before double"


def test_rank_one_updates_with_ties_and_untouched_directions():
    rng = np.random.default_rng(4)
    for _ in range(500):
        size = rng.integers(1, 9)
        values = np.sort(rng.choice([0, 1, 1, 2, 3.5, 1e-9, 1e6], size)).astype(float)
        axes = np.linalg.qr(rng.normal(size=(size, size)))[0]
        row = rng.choice([0, 1, -2, 1e-12, 1e3], size) @ axes.T if rng.random() < 0.5 else rng.normal(size=size)
        plain = axes * values @ axes.T + np.outer(row, row)
        found, turned = whitening.raised(values, axes.copy(), row)
        assert np.allclose(turned * found @ turned.T, plain, rtol=0, atol=1e-12 * max(1, np.abs(plain).max()))
        assert np.allclose(turned.T @ turned, np.eye(size), atol=1e-12)


def test_spectra_added_in_parts_equal_the_whole():
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(900, 7)) @ rng.normal(size=(7, 7)) * 50).astype(np.int64) + 1_000_000
    a, b = (whitening.spectrum_with(whitening.empty_spectrum(7), part) for part in (x[:200], x[200:]))
    both = a.plus(b.n, b.sums, b.rows())
    assert both.n == 900 and (both.sums == x.sum(axis=0)).all()
    assert np.allclose(both.values, np.linalg.eigvalsh(np.cov(x.T, bias=True) * 900), rtol=1e-9)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(3000, 5)) @ rng.normal(size=(5, 5)) * 40).astype(np.int64) + 1_000_000
    x[:, 4] = x[:, 0] + x[:, 1]  # one direction without variance
    values = [*x.tolist(), *[[7, i] for i in range(4)], [5, 5, 5], None, [], [1, 2, None, 4, 5]]
    rows = [(i, v, 0, "s", 0, None) for i, v in enumerate(values)] + [(0, values[0], 0, "s", 0, None)]
    return np.vstack([x, x[:1]]), spark.createDataFrame(rows, SCHEMA).repartition(37)


def test_components_equal_those_of_the_covariance_matrix(vectors):
    x, rows = vectors
    fitted = whitening.fit_whitening(rows)
    assert sorted(fitted) == [2, 3, 5] and len(fitted[3].variances) == 0
    assert np.allclose(fitted[2].variances, [1.25])
    w = fitted[5]
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert w.n == len(x) and (w.sums == x.sum(axis=0)).all()
    assert np.allclose(w.variances, values[:0:-1], rtol=1e-12)
    assert np.isclose(w.total, values.sum()) and w.error < 1e-9
    assert np.allclose(np.abs(np.sum(w.components * axes[:, :0:-1], axis=0)), 1, atol=1e-13)

    found = {r["vec_id"]: r["whitened"] for r in whitening.whiten(rows, fitted).collect()}
    assert len(found) == 3008 and found[3005] is None and found[3007] is None and found[3004] == []
    whitened = np.array([found[i] for i in range(3000)])
    assert np.allclose(whitened, (x[:3000] - x.mean(axis=0)) @ w.components / np.sqrt(w.variances), atol=1e-9)
    assert np.allclose(np.cov(np.vstack([whitened, whitened[:1]]).T, bias=True), np.eye(4), atol=1e-9)


def test_doubles_and_a_limit_on_components(spark):
    x = np.random.default_rng(7).normal(size=(200, 6))
    rows = [(v,) for v in x.tolist()] + [([float("nan")] * 6,), ([float("inf")] * 6,)]
    w = whitening.fit_whitening(spark.createDataFrame(rows, "embedding array<double>"), components=2)[6]
    assert w.n == 200 and np.allclose(w.variances, np.linalg.eigvalsh(np.cov(x.T, bias=True))[:3:-1])


def test_a_table_without_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert whitening.fit_whitening(none) == {} and whitening.whiten(none, {}).collect() == []
