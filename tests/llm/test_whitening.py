"""Incremental spectra and whitened vectors against numpy's decomposition of the whole covariance."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from rowpair.llm import whitening
from rowpair.llm.queries import whitened_embeddings
from rowpair.llm.spectra import Spectrum, rank_one_update
from rowpair.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def plain(vectors: np.ndarray, components: int = 8):
    """Each vector's deviation, its components at unit variance and the shares of variance."""
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh((x - sums / n).T @ (x - sums / n) / n)
    best = np.argsort(-values)[:components]
    deviation = [sum((n * v - s) ** 2 for v, s in zip(row, sums.tolist())) for row in x.tolist()]
    return deviation, (x - sums / n) @ axes[:, best] / np.sqrt(values[best]), values[best] / values.sum()


@pytest.mark.parametrize("width,rows", [(1, 1), (1, 9), (5, 3), (12, 400)])
def test_updates_follow_the_whole_covariance(width, rows):
    rng = np.random.default_rng(width)
    x = (rng.normal(size=(rows, width)) * 900).astype(np.int64) + 100_000
    if width > 3:
        x[:, 1], x[:, 2] = x[:, 0], 7  # a repeated and a constant entry
    cut = rows // 2
    found, other = Spectrum.empty(width), Spectrum.empty(width)
    found.add_rows(x[:cut])
    for row in x[cut:]:
        other.add_rows(row[None])
    found.merge(other)
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, atol=1e-12 * max(1, np.abs(scatter).max()))
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(width), atol=1e-12)
    assert found.n == rows and (found.sums == x.sum(0)).all()


def test_an_update_by_nothing_changes_nothing():
    values, vectors = rank_one_update(np.array([1.0, 2.0]), np.eye(2), np.zeros(2))
    assert values.tolist() == [1, 2] and (vectors == np.eye(2)).all()


def test_all_usable_vectors_are_whitened(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_MERGED", 3)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(700, 10)) * np.linspace(0.02, 0.3, 10)).astype(np.float32)
    vectors[5] = vectors[6]
    odd = [None, [], [1.0], [None] + [0.0] * 9, [float("nan")] + [0.0] * 9, [float("inf")] + [0.0] * 9]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)] + [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    rows[3] = (None, *rows[3][1:])
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(11)).collect()
    deviation, components, explained = plain(vectors)
    by_id = defaultdict(dict)
    for r in found:
        by_id[r.vec_id][r.component] = r
        assert r.n == 700 and r.identity_error < 1e-12 and np.isclose(r.explained, explained[r.component - 1], rtol=1e-12)
    assert Counter(len(own) for own in by_id.values()) == {8: 700} and len(found) == 5600
    signs = np.sign([by_id[0][c].whitened * components[0, c - 1] for c in range(1, 9)])
    for i in by_id:
        place = 3 if i is None else i
        assert {int(r.deviation) for r in by_id[i].values()} == {deviation[place]}
        assert np.allclose([by_id[i][c].whitened for c in range(1, 9)], signs * components[place], atol=1e-9)


def test_vectors_without_variance_give_no_rows(spark):
    make = lambda rows: spark.createDataFrame([(i, v, None, None) for i, v in enumerate(rows)], SCHEMA)
    assert whiten(make([])).count() == whiten(make([[1.0, 2.0]])).count() == whiten(make([None, [1.0], [1.0]])).count() == 0
    flat = whiten(make([[1.0, 2.0], [1.0, 5.0], [1.0, 1e30]])).collect()
    assert [r.component for r in flat] == [1, 1, 1] and all(np.isfinite(r.whitened) for r in flat)


def test_the_query_reads_the_embeddings_table(spark, tmp_path):
    rows = [(i, np.random.default_rng(i).normal(size=9).tolist(), None, None) for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path))
    assert dict(found.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
    assert found.count() == 320 and found.where("deviation is null").isEmpty()
