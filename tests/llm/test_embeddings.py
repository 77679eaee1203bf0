"""Whitening and clustering of embeddings against plain NumPy versions on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tessera.llm import centroids, queries, whitening


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    """Vectors around a few centres, with equal rows, bad rows and a column whose name the operators use themselves."""
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (9, 64))
    rows = [(k, (centres[k % 9] + rng.normal(0, 0.1, 64)).astype("f4").tolist(), 1) for k in range(700)]
    rows += [(1000 + k, rows[3][1], 1) for k in range(60)]
    rows += [(2000, None, 1), (2001, [None] + [0.5] * 63, 1), (2002, [float("nan")] * 64, 1), (2003, [float("inf")] + [0.1] * 63, 1)]
    folder = str(tmp_path_factory.mktemp("embeddings"))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, block int")
    table.repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder, {r[0]: np.array(r[1], "f4").astype(float) for r in rows[:-4]}


def test_whitened_rows_match_numpy(spark, embeddings):
    folder, kept = embeddings
    found = queries.whitened_embeddings(spark, folder).collect()
    ids = sorted(kept)
    x = np.array([np.floor(1024 * kept[k]) + 100_000 for k in ids]).astype(int)
    n, sums = len(x), x.sum(0)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    places = (x - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    got = np.full((n, 8), np.nan)
    row = {k: i for i, k in enumerate(ids)}
    for r in found:
        got[row[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[row[r.vec_id]] - sums)
        assert r.explained == pytest.approx(variances[-r.component] / variances.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    assert len(found) == 8 * n
    sign = np.sign((got * places).sum(0))
    np.testing.assert_allclose(got * sign, places, atol=1e-7)


def test_whitening_without_spread_or_rows(spark):
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(5)] + [(9, [1.0])], "vec_id long, embedding array<double>")
    rows, fit = whitening.whiten(same)
    assert [r.whitened for r in rows.collect()] == [[None, None]] * 5 and fit.explained == [None, None]
    rows, fit = whitening.whiten(same.limit(0))
    assert rows.columns == ["vec_id", "vector", "whitened"] and rows.count() == 0 and fit.n == 0


def plain_clusters(vectors: dict[int, list[int]], k: int, rounds: int, seed: int):
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    middles = [list(vectors[i]) for i in first]
    for turn in range(rounds + 1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middles)) for i, v in vectors.items()}
        if turn < rounds:
            for c in range(len(middles)):
                own = [vectors[i] for i, (_, at) in near.items() if at == c]
                if own:
                    middles[c] = [sum(column) // len(own) for column in zip(*own)]
    return near, middles


def test_clusters_match_plain_rounds(spark, embeddings):
    folder, kept = embeddings
    near, middles = plain_clusters({i: [int(x) for x in np.floor(256 * v)] for i, v in kept.items()}, 40, 5, 2)
    found = queries.embedding_clusters(spark, folder).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == near and len(found) == len(near)
    for r in found:
        assert r.inertia == sum(d for d, _ in near.values())
        assert r.cluster_inertia == sum(d for d, c in near.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middles[r.cluster])).encode()).hexdigest()


def test_few_large_equal_and_missing_vectors(spark):
    rows = [(1, [2**40, 0]), (2, [2**40, 0]), (3, [-(2**40), 5]), (4, None), (None, [1, 1])]
    found = centroids.cluster(spark.createDataFrame(rows, "vec_id long, vector array<long>"), k=2, rounds=3)
    near, middles = plain_clusters({i: v for i, v in rows if i and v}, 2, 3, 2)
    assert {r.vec_id: (r.distance, r.cluster) for r in found.members.collect()} == near and found.centroids == middles
    none = centroids.cluster(spark.createDataFrame([], "vec_id long, vector array<long>"))
    assert none.members.columns == ["vec_id", "cluster", "distance"] and none.members.count() == 0 and none.centroids == []


def test_bounds_spare_comparisons():
    rng = np.random.default_rng(1)
    middles = rng.integers(-500, 500, (10, 16))
    vectors = np.repeat(middles, 50, 0) + rng.integers(-20, 20, (500, 16))
    none = np.zeros(500, np.int64)
    block = centroids.Block(vectors, none.copy(), none - 1, none.copy(), none.copy())
    history = [middles]
    assert block.reassign(history, centroids.steps_since(history)) == 500
    for _ in range(4):
        history.append(history[-1] + rng.integers(-3, 4, middles.shape))
        assert block.reassign(history, centroids.steps_since(history)) < 25
        assert (block.cluster == centroids.squared_distances(vectors, history[-1]).argmin(1)).all()
