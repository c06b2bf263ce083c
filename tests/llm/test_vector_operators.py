"""Top-k search and whitening against plain numpy over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from paddock.llm import pivot_search, whitening

# A vector column with columns beside it whose names the operators use themselves.
SCHEMA = "vec_id long, embedding array<double>, distance string, n int"
UNUSABLE = [(9001, None), (9002, [None] * 8), (9003, [float("nan")] * 8), (9004, [float("inf")] + [0.0] * 7)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)


def clustered(rng, n: int, size: int = 8) -> np.ndarray:
    return rng.normal(size=(12, size))[rng.integers(12, size=n)] + rng.normal(size=(n, size)) * 0.1


def test_matches_agree_with_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK", 50)
    rng = np.random.default_rng(1)
    points = clustered(rng, 3000)
    points[500:1500] = points[500]  # A third of all vectors are equal.
    points[10] *= 40
    ids = rng.permutation(3000)
    vectors = table(spark, [(int(i), p.tolist()) for i, p in zip(ids, points)] + UNUSABLE + [(9050, []), (None, [1.0] * 8)])
    out = {}
    for r in pivot_search.top_matches(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 9000")).collect():
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    grid = np.floor(256 * np.concatenate([points, np.zeros((1, 8))])).astype(int)
    ids = np.append(ids, 9050)
    assert set(out) == {i for i in ids if i % 50 == 0}
    for i, row in zip(ids, grid):
        if i % 50 == 0:
            best = sorted((-s, j) for s, j in zip((grid @ row).tolist(), ids.tolist()) if j != i)[:5]
            assert sorted(out[i]) == [(k + 1, j, -s) for k, (s, j) in enumerate(best)]


def test_search_reads_only_rings_that_can_matter(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK", 50)
    seen = spark.sparkContext.accumulator(0)
    highest = pivot_search.products

    def counted(a, b):
        seen.add(a.shape[0] * b.shape[0])
        return highest(a, b)

    monkeypatch.setattr(pivot_search, "products", counted)
    rng = np.random.default_rng(2)
    points = clustered(rng, 3000, 6)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = table(spark, [(i, p.tolist()) for i, p in enumerate(points)])
    pivot_search.top_matches(vectors, vectors.where("vec_id = 7")).collect()
    assert 0 < seen.value < 2000


def test_few_or_no_vectors_to_search(spark):
    vectors = table(spark, [(0, [1.0, 2.0]), (50, [1.0]), (51, [1e300, -1e300])])
    out = pivot_search.top_matches(vectors, vectors.where("vec_id < 51")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in out) == [(0, 1, 50), (0, 2, 51), (50, 1, 51), (50, 2, 0)]
    assert pivot_search.top_matches(vectors, vectors.limit(0)).collect() == []
    assert pivot_search.top_matches(vectors.limit(0), vectors).collect() == []
    alone = vectors.where("vec_id = 0")
    assert pivot_search.top_matches(alone, alone).collect() == []


def test_whitened_components_agree_with_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(700, 8)) * np.arange(1, 9)
    points[100:300] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    out = whitening.whitened(table(spark, rows + UNUSABLE), most=5).toPandas()
    x = np.floor(64 * points).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    assert set(out["vec_id"]) == set(range(700)) and set(out["n"]) == {700}
    assert out["identity_error"].max() < 1e-10 and out["identity_error"].nunique() == 1
    exact = ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert (out["deviation"] == exact[out["vec_id"]]).all()
    for c, own in out.groupby("component"):
        own = own.sort_values("vec_id")["whitened"].to_numpy()
        expected = centred @ axes[:, c - 1] / np.sqrt(values[c - 1])
        assert min(np.abs(own - expected).max(), np.abs(own + expected).max()) < 1e-9
        assert out.loc[out["component"] == c, "explained"].iloc[0] == pytest.approx(values[c - 1] / values.sum(), rel=1e-9)
    assert out["component"].max() == 5


def test_directions_without_spread_and_empty_tables(spark):
    flat = [(1, [1.0, 0.0]), (1, [1.0, 1.0]), (None, [1.0]), (4, [1.0, 3.0])]
    out = whitening.whitened(table(spark, flat)).collect()
    assert len(out) == 4 and {r.component for r in out} == {1}
    for rows in ([], UNUSABLE, flat[:1], flat[:1] * 3, [(1, [])]):
        assert whitening.whitened(table(spark, rows)).collect() == []


def test_deviations_beyond_64_bits_are_null(spark):
    out = whitening.whitened(table(spark, [(1, [1e9]), (2, [-1e9]), (3, [0.0])])).collect()
    assert {r.vec_id: r.deviation for r in out} == {1: None, 2: None, 3: 0}


@pytest.mark.parametrize("spreads", [[5, 5, 5, 1, 1], [1], [1e9, 1, 1e-3], [2, 2], [3, 0, 0, 0]])
def test_equal_and_uneven_spreads(spreads):
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(len(spreads),) * 2))[0]
    matrix = turn @ np.diag(np.array(spreads, float)) @ turn.T
    values, axes = whitening.components(matrix, len(spreads))
    assert np.allclose(values, spreads, rtol=1e-12, atol=1e-14 * max(spreads))
    assert np.allclose(matrix @ axes, axes * values, atol=1e-13 * max(spreads))
    assert np.allclose(axes.T @ axes, np.eye(len(spreads)), atol=1e-13)
